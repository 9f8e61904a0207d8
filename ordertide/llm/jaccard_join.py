"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Exact duplicates are collapsed, with the minimum id as their representative.
2. Each shingle gets a document frequency and a *leader*, the minimum id of a document containing it.
3. Similar sets must share one of their rarest shingles (prefix filtering), so a document is
   assigned to the *block* of each such shingle's leader. Most documents have enough unique
   shingles to need no block.
4. Signature trees find the similar pairs within each tile of a block. Pairs are never shuffled:
   each task emits a spanning forest, and connected components merges the forests.
5. In multi-tile blocks, members are then compared across tiles, unless they are already connected
   or pruned by size. This avoids an all-pairs comparison in large near-duplicate clusters.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.llm import arrays
from ordertide.llm.components import connected_components
from ordertide.llm.corpus import (
    hash_partition_id,
    get_partition_count,
    deduplicate_documents,
)
from ordertide.llm.packets import PACKET_SCHEMA, from_packets, make_records, to_packets
from ordertide.llm.signature_tree import (
    Level,
    common_bits,
    find_similar_pairs,
    build_token_bitmaps,
)
from ordertide.llm.words import shingle_sets, split_words
from ordertide.operators.joins import lookup_join
from ordertide.scratch import release, materialize_as_parquet

_CHUNK_BYTES = 4 * 2**20
_TILE_SETS = 768
_TILE_SHINGLES = 400_000
# One in _VISITOR_SHARE members is replicated to its parent tile. _TILE_CHILDREN is the fan-out.
_VISITOR_SHARE, _TILE_CHILDREN = 32, 8

# Member kinds. A comparison is skipped if both members are already connected, or if both can only
# match sets smaller than themselves.
_OPEN, _CONNECTED, _NEEDS_SMALLER = _KINDS = range(3)

_SHINGLE_COUNT_DTYPE = np.dtype(
    [("key", "<u8"), ("count", "<u4"), ("leader", "<i8"), ("chunk", "<u4")]
)
_SHINGLE_SET_SCHEMA = (
    "doc_id long, copies long, n_shingles long, shingles binary,"
    " blocks array<struct<block: long, reach: long>>"
)
_TILE_LINKS_SCHEMA = "doc_id long, root long, n_links long"


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    count_links: bool = False,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    Reads ``doc_id`` and ``text``, and ignores other columns. Returns one row per document with
    ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its connected component.
    ``count_links`` adds ``n_links``, the number of other documents it matches, including exact
    duplicates. This requires comparing every pair of distinct texts in a near-duplicate cluster.

    ASCII letters are lowercased, and shingles are compared by 64-bit hash. A text with fewer than
    ``shingle_words`` words is a single shingle. Null or blank text has no shingles and matches
    nothing. Null and duplicate ids are handled by
    :func:`~ordertide.llm.corpus.deduplicate_documents`. Empty input returns no rows.
    """
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError("shingles need a word, and percent must be from 1 to 100")
    docs = deduplicate_documents(docs.select(F.col("doc_id").cast("long"), "text"))
    duplicates, text_bytes = _find_exact_duplicates(docs)
    unique_docs = (
        lookup_join(docs, duplicates, ["doc_id"], "left")
        .filter(F.coalesce("original", "doc_id") == F.col("doc_id"))
        .select("doc_id", "text", F.coalesce("copies", F.lit(1)).alias("copies"))
    )
    num_chunks = get_partition_count(docs.sparkSession, text_bytes, _CHUNK_BYTES)
    sets = materialize_as_parquet(
        _build_blocked_sets(unique_docs, num_chunks, shingle_words, percent), "sets"
    )
    components_fn = _find_components_and_links if count_links else _find_components
    components = components_fn(sets.select("*", F.inline("blocks")), percent)

    labeled = (
        sets.select("doc_id", "copies", "n_shingles")
        .join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .withColumn("component", F.coalesce("component", "doc_id"))
    )
    originals = labeled.filter(F.col("copies") > 1).withColumnRenamed(
        "doc_id", "original"
    )
    copies = duplicates.filter(F.col("doc_id") != F.col("original")).drop("copies")
    all_docs = labeled.unionByName(
        lookup_join(copies, originals, ["original"]).drop("original")
    )

    has_words = F.col("n_shingles") > 0
    output_cols = {
        "component_id": F.when(has_words, F.col("component")).otherwise(F.col("doc_id"))
    }
    if count_links:
        n_links = F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1
        output_cols["n_links"] = F.when(has_words, n_links).otherwise(0)
    return all_docs.withColumns(output_cols).select(
        "doc_id", "n_shingles", *output_cols
    )


def _find_exact_duplicates(docs: DataFrame) -> tuple[DataFrame, int | None]:
    """Return ``original`` and ``copies`` per duplicated document, and estimated corpus bytes."""
    digest = F.unhex(F.md5("text")).alias("digest")
    size = F.octet_length("text").alias("size")
    digests = materialize_as_parquet(docs.select("doc_id", digest, size), "digests")
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("copies")
    )
    duplicates = lookup_join(digests, groups.filter(F.col("copies") > 1), ["digest"])
    duplicates = materialize_as_parquet(
        duplicates.select("doc_id", "original", "copies"), "copies"
    )
    row_bytes = F.coalesce("size", F.lit(0)) + 32
    text_bytes = digests.agg(F.sum(row_bytes)).first()[0]
    release(digests)
    return duplicates, text_bytes


def _build_blocked_sets(
    df: DataFrame, num_chunks: int, width: int, percent: int
) -> DataFrame:
    """Return each document's set size and blocks, plus its shingles if it belongs to any block.

    Each block entry includes the document's ``reach``: the size of the largest set it could match,
    assuming their rarest common shingle belongs to that block.

    Shingle counts are pre-aggregated per chunk of documents, so a very frequent shingle produces
    one record per chunk rather than one per document.
    """
    by_chunk = df.withColumn("chunk", hash_partition_id(num_chunks, "doc_id")).groupBy(
        "chunk"
    )
    counts = by_chunk.applyInArrow(
        lambda docs: _count_chunk_shingles(width, num_chunks, docs), PACKET_SCHEMA
    )
    totals = counts.groupBy("target").applyInArrow(
        _aggregate_bucket_counts, PACKET_SCHEMA
    )
    assign_fn = partial(_assign_blocks, width, num_chunks, percent)
    return by_chunk.cogroup(totals.groupBy("target")).applyInArrow(
        assign_fn, _SHINGLE_SET_SCHEMA
    )


def _extract_shingles(docs: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    return shingle_sets(split_words(pc.ascii_lower(docs["text"])), width)


def _shingle_keys(shingles: np.ndarray, buckets: int) -> np.ndarray:
    """Reduce shingle hashes to keys made of a bucket id and 32 bits.

    The few shingles that collide are counted together. This can add a block but never loses a
    match, since prefix filtering is valid for any ordering shared by all documents.
    """
    return shingles // np.uint64(-(-(2**32) // buckets))


def _count_chunk_shingles(width: int, buckets: int, docs: pa.Table) -> pa.Table:
    shingles, offsets = _extract_shingles(docs, width)
    order = np.argsort(shingles)
    keys = _shingle_keys(shingles[order], buckets)
    doc_ids = np.repeat(docs["doc_id"].to_numpy(), np.diff(offsets))[order]
    runs = arrays.run_offsets(keys)
    keys = keys[runs[:-1]]
    leaders = np.minimum.reduceat(doc_ids, runs[:-1])
    records = make_records(
        _SHINGLE_COUNT_DTYPE, keys, np.diff(runs), leaders, docs["chunk"][0].as_py()
    )
    return to_packets(records, keys >> 32)


def _aggregate_bucket_counts(packets: pa.Table) -> pa.Table:
    """Compute each non-unique shingle's global count and leader, and route them to its chunks."""
    records = from_packets(packets, _SHINGLE_COUNT_DTYPE)
    records = records.take(np.argsort(records["key"]))
    runs = arrays.run_offsets(records["key"])
    counts = np.add.reduceat(records["count"], runs[:-1], dtype=np.int64)
    records["count"] = np.repeat(np.minimum(counts, 2**32 - 1), np.diff(runs))
    records["leader"] = np.repeat(
        np.minimum.reduceat(records["leader"], runs[:-1]), np.diff(runs)
    )
    shared = records[records["count"] > 1]
    return to_packets(shared, shared["chunk"])


def _assign_blocks(
    width: int, buckets: int, percent: int, docs: pa.Table, packets: pa.Table
) -> pa.Table:
    shingles, offsets = _extract_shingles(docs, width)
    sizes = np.diff(offsets)
    totals = from_packets(packets, _SHINGLE_COUNT_DTYPE)
    totals = totals.take(np.argsort(totals["key"]))
    idx = arrays.find_sorted(totals["key"].copy(), _shingle_keys(shingles, buckets))
    rows = arrays.offsets_to_row_indices(offsets)[idx >= 0]
    shared = totals.take(idx[idx >= 0])

    # A match shares at least `min_overlap` shingles with the set, so one of them must be in the
    # prefix that excludes the `min_overlap - 1` most frequent.
    min_overlap = -(-percent * sizes // 100)
    shared_counts = np.bincount(rows, minlength=len(sizes))
    prefix_sizes = np.clip(shared_counts - min_overlap + 1, 0, shared_counts)
    rarest_first = np.lexsort((shared["leader"], shared["count"], rows))
    ranks = arrays.concatenate_ranges(0, prefix_sizes)
    prefix = rarest_first[
        np.repeat(arrays.lengths_to_offsets(shared_counts)[:-1], prefix_sizes) + ranks
    ]
    pairs = np.stack([rows[prefix], shared["leader"][prefix]])
    (rows, leaders), first_idx = np.unique(pairs, axis=1, return_index=True)
    max_overlaps = shared_counts[rows] - ranks[first_idx]
    max_match_sizes = max_overlaps * (100 + percent) // percent - sizes[rows]
    blocks = pa.StructArray.from_arrays([leaders, max_match_sizes], ["block", "reach"])

    has_block = prefix_sizes > 0
    member_shingles = shingles[np.repeat(has_block, sizes)]
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "copies": docs["copies"],
            "n_shingles": sizes,
            "shingles": arrays.binary_column(
                member_shingles, arrays.lengths_to_offsets(sizes * has_block)
            ),
            "blocks": arrays.list_column(
                blocks, np.searchsorted(rows, np.arange(len(offsets)))
            ),
        }
    )


def _find_components(members: DataFrame, percent: int) -> DataFrame:
    """Join within tiles, then across tiles where a match could still merge components."""
    blocks = members.groupBy("block").agg(F.count("*").alias("size"), _tile_count())
    members = lookup_join(
        members, blocks.filter(F.col("size") > 1).drop("size"), ["block"]
    )

    tile_id = hash_partition_id(F.col("tiles"), "doc_id", "block")
    replicate = (tile_id > 0) & (hash_partition_id(_VISITOR_SHARE, "doc_id") == 0)
    tiles = F.array_compact(
        F.array(tile_id, F.when(replicate, F.floor(tile_id / _TILE_CHILDREN)))
    )
    tiled = members.withColumn("tile", F.explode(tiles)).withColumn(
        "other_tile", F.col("tile")
    )
    components = connected_components(
        _join_tile_pairs(tiled, percent).select("doc_id", "root")
    )

    multi_tile = members.filter(F.col("tiles") > 1).drop("tiles")
    if multi_tile.isEmpty():
        return components
    multi_tile = lookup_join(
        multi_tile, components.toDF("doc_id", "component"), ["doc_id"], "left"
    )
    multi_tile = multi_tile.withColumn("component", F.coalesce("component", "doc_id"))
    component_sizes = multi_tile.groupBy("block", "component").count()
    largest = component_sizes.groupBy("block").agg(
        F.max_by("component", "count").alias("largest")
    )
    multi_tile = lookup_join(multi_tile, largest, ["block"])
    tile_pairs = _expand_tile_pairs(
        multi_tile, is_connected=F.col("component") == F.col("largest")
    )
    links = _join_tile_pairs(tile_pairs, percent).select("doc_id", "root")
    return connected_components(components.union(links))


def _find_components_and_links(members: DataFrame, percent: int) -> DataFrame:
    """Join all tiles of each block, counting each pair only in its lowest shared block."""
    lower_blocks = F.filter("blocks.block", lambda block: block < F.col("block"))
    with_max_reach = members.withColumn("reach", F.array_max("blocks.reach"))
    links = _join_tile_pairs(
        _expand_tile_pairs(with_max_reach, F.lit(False)), percent, lower_blocks
    )
    links = materialize_as_parquet(
        links.withColumnRenamed("doc_id", "node"), "tile-links"
    )
    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    return degrees.join(
        connected_components(links.select("node", "root")), "node", "left"
    )


def _tile_count() -> Column:
    """Return an aggregate expression for the number of ``tiles`` a group of members needs."""
    required_tiles = F.greatest(
        F.count("*") / _TILE_SETS, F.sum("n_shingles") / _TILE_SHINGLES
    )
    return F.least(F.ceil(required_tiles), F.count("*")).alias("tiles")


def _expand_tile_pairs(members: DataFrame, is_connected: Column) -> DataFrame:
    """Assign each member a ``tile`` and emit a row per candidate ``other_tile`` in its block.

    This is the top level of the block's tree: one node per member kind, with its size bounds.
    """
    size, reach, kind, other_kind = map(F.col, ("n_shingles", "reach", "kind", "other"))
    kind_by_size = F.when(reach < size, _NEEDS_SMALLER).otherwise(_OPEN)
    members = members.withColumn(
        "kind", F.when(is_connected, _CONNECTED).otherwise(kind_by_size)
    )
    size_bounds = members.groupBy("block", kind.alias("other")).agg(
        F.min(size).alias("min_size"), F.max(reach).alias("max_reach")
    )
    in_bounds = (size <= F.col("max_reach")) & (F.col("min_size") <= reach)
    needs_comparison = (kind != other_kind) | (kind == _OPEN)
    candidates = lookup_join(members, size_bounds, ["block"]).filter(
        in_bounds & needs_comparison
    )

    join_keys = ["block", "kind", "other"]
    counts = candidates.groupBy(*join_keys).agg(_tile_count())
    counts = counts.join(
        counts.toDF("block", "other", "kind", "other_tiles"), join_keys
    )
    tile_id = hash_partition_id(F.col("tiles"), "doc_id", "block") * len(_KINDS) + kind
    other_tiles = F.sequence(
        other_kind, F.col("other_tiles") * len(_KINDS) - 1, F.lit(len(_KINDS))
    )
    tiled = lookup_join(candidates, counts, join_keys).withColumn("tile", tile_id)
    return tiled.withColumn("other_tile", F.explode(other_tiles))


def _join_tile_pairs(
    dealt: DataFrame, percent: int, skip: Column | None = None
) -> DataFrame:
    """Join each pair of tiles, returning one row per matched document in that pair.

    Matches between documents that share a block in ``skip`` are excluded.
    """
    df = dealt.select(
        *("block", "tile", "doc_id", "copies", "shingles"),
        F.least("tile", "other_tile").alias("low"),
        F.greatest("tile", "other_tile").alias("high"),
        (F.array() if skip is None else skip).cast("array<long>").alias("skip_blocks"),
    )
    by_tile_pair = df.groupBy("block", "low", "high")
    return by_tile_pair.applyInArrow(
        lambda members: _join_tiles(percent, members), _TILE_LINKS_SCHEMA
    )


def _join_tiles(percent: int, members: pa.Table) -> pa.Table:
    data, offsets = arrays.flatten_bytes(members["shingles"])
    shingles, offsets = data.view("<u8"), offsets // 8
    bitmaps = build_token_bitmaps(shingles, offsets)
    sizes = np.diff(offsets)
    # Similar sets tend to share their minimum shingle, so sorting by it keeps node bitmaps sparse.
    order = np.lexsort((sizes, shingles[offsets[:-1]]))

    def build_leaf_level(tile: int) -> tuple[np.ndarray, Level]:
        rows = order[members["tile"].to_numpy()[order] == tile]
        return rows, Level(bitmaps[rows], sizes[rows], sizes[rows])

    low_tile = members["low"][0].as_py()
    high_tile = members["high"][0].as_py()
    left_rows, left = build_leaf_level(low_tile)
    right_rows, right = (
        (left_rows, None) if high_tile == low_tile else build_leaf_level(high_tile)
    )
    src, dst = find_similar_pairs(left, right, percent)
    src, dst = left_rows[src], right_rows[dst]

    skip_blocks, skip_offsets = arrays.flatten_lists(members["skip_blocks"])
    if len(skip_blocks):
        skip_blocks = build_token_bitmaps(skip_blocks.to_numpy(), skip_offsets)
        keep_mask = common_bits(skip_blocks, skip_blocks, src, dst) == 0
        src, dst = src[keep_mask], dst[keep_mask]

    doc_ids = members["doc_id"].to_numpy()
    copies = members["copies"].to_numpy()
    n_links = np.zeros(len(doc_ids), np.int64)
    np.add.at(n_links, src, copies[dst])
    np.add.at(n_links, dst, copies[src])
    roots = doc_ids[_find_roots(len(doc_ids), src, dst)]
    return pa.table({"doc_id": doc_ids, "root": roots, "n_links": n_links}).filter(
        n_links > 0
    )


def _find_roots(count: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum node in the connected component of each of ``count`` nodes."""
    roots = np.arange(count)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        src, dst = roots[src], roots[dst]
        src, dst = src[src != dst], dst[src != dst]
    return roots
