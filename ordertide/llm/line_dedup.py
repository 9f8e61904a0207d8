"""Line-level deduplication that uses a suffix array to find repeated runs of lines.

Each document is encoded as a sequence of line ids. A line that occurs only once cannot be part of a
repeat, so only the distinct segments between such lines are added to the suffix array. Its LCP
intervals then give every maximal run that also occurs earlier in the corpus.
"""

from itertools import accumulate
from string import whitespace

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertide.llm.corpus import (
    deduplicate_documents,
    use_small_batches,
    with_struct_fields,
)
from ordertide.llm.suffix_array import build_suffix_array, find_longest_earlier_matches
from ordertide.operators.joins import lookup_join
from ordertide.scratch import release, materialize_as_parquet

_RESULT_SCHEMA = "text string, n_lines long, n_removed_lines long, runs array<struct<start:int, length:int>>"
_RUNS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())]))


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 1, min_chars: int = 0
) -> DataFrame:
    """Remove every run of lines that also starts earlier, in a lower ``doc_id`` or the same text.

    By default only the first occurrence of a non-blank line is kept, regardless of length. Blank
    lines (only ASCII whitespace) separate paragraphs, so they are removed only as part of a run
    that also contains text. Runs shorter than ``min_lines`` lines or ``min_chars`` characters,
    excluding line breaks, are kept. Lines are split on ``\\n`` and matched exactly by 128-bit hash.

    Returns the documents with deduplicated ``text``, plus ``n_lines`` (before removal),
    ``n_removed_lines`` and the maximal ``runs`` (0-based start line and length). Existing columns
    with those names are replaced. A null or empty text has no lines and is unchanged. Null and
    duplicate ids are handled as in :func:`~ordertide.llm.corpus.deduplicate_documents`. Empty input
    returns no rows.
    """
    use_small_batches(docs.sparkSession)
    docs = deduplicate_documents(docs)
    segments = _find_candidate_segments(
        docs.select(F.col("doc_id").cast("long"), "text")
    )
    earliest = F.min(F.struct("doc_id", "start")).alias("earliest")
    distinct_segments = (
        segments.groupBy("symbols").agg(earliest).select("earliest.*", "symbols")
    )
    distinct_segments = materialize_as_parquet(distinct_segments, "distinct-stretches")

    duplicates = segments.join(distinct_segments, ["doc_id", "start"], "left_anti")
    duplicates = duplicates.select("doc_id", "start", F.size("symbols").alias("length"))
    matches = find_longest_earlier_matches(build_suffix_array(distinct_segments)).toDF(
        *duplicates.columns
    )
    end = F.col("start") + F.col("length")
    is_maximal = end > F.lag(end, default=0).over(
        Window.partitionBy("doc_id").orderBy("start")
    )
    runs = (
        matches.union(duplicates)
        .withColumn("is_maximal", is_maximal)
        .filter("is_maximal")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("start", "length"))).alias("runs"))
    )

    @F.arrow_udf(_RESULT_SCHEMA)
    def remove_runs(texts: pa.Array, repeated_runs: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), repeated_runs.to_pylist())
        columns = zip(*(_remove_line_runs(*row, min_lines, min_chars) for row in rows))
        field_types = (pa.string(), pa.int64(), pa.int64(), _RUNS_TYPE)
        field_names = ["text", "n_lines", "n_removed_lines", "runs"]
        return pa.StructArray.from_arrays(
            list(map(pa.array, columns, field_types)), field_names
        )

    docs_with_runs = lookup_join(docs.drop("runs"), runs, ["doc_id"], "left")
    return with_struct_fields(docs_with_runs, remove_runs("text", "runs"))


def _find_candidate_segments(texts: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``symbols`` for each segment of non-unique lines."""
    lines = texts.filter(F.col("text") != "").select(
        "doc_id", F.posexplode(F.split("text", "\n"))
    )
    hash_columns = {"high": F.xxhash64("col"), "low": F.xxhash64(F.lit(1), "col")}
    lines = materialize_as_parquet(lines.withColumns(hash_columns).drop("col"), "lines")
    repeated_lines = lines.groupBy(*hash_columns).count().filter(F.col("count") > 1)
    line_ids = repeated_lines.select(
        *hash_columns, F.monotonically_increasing_id().alias("symbol")
    )

    gaps_before = F.col("pos") - F.row_number().over(
        Window.partitionBy("doc_id").orderBy("pos")
    )
    symbols = F.sort_array(F.collect_list(F.struct("pos", "symbol")))["symbol"]
    segments = (
        lookup_join(lines, line_ids, list(hash_columns))
        .withColumn("gaps_before", gaps_before)
        .groupBy("doc_id", "gaps_before")
        .agg(F.min("pos").alias("start"), symbols.alias("symbols"))
    )
    segments = materialize_as_parquet(segments.drop("gaps_before"), "stretches")
    release(lines)
    return segments


def _remove_line_runs(
    text: str | None, runs: list[dict] | None, min_lines: int, min_chars: int
) -> tuple[str | None, int, int, list[dict]]:
    if not runs:
        return text, text.count("\n") + 1 if text else 0, 0, []
    lines = text.split("\n")
    chars_before = [0, *accumulate(map(len, lines))]
    non_blank_before = [0, *accumulate(bool(line.strip(whitespace)) for line in lines)]
    retained_lines, removed_runs, cursor = [], [], 0
    for run in runs:
        start = run["start"]
        end = run["start"] + run["length"]
        if non_blank_before[end] == non_blank_before[start]:
            continue
        if (
            end - start >= min_lines
            and chars_before[end] - chars_before[start] >= min_chars
        ):
            retained_lines += lines[cursor:start]
            removed_runs.append(run)
            cursor = end
    retained_lines += lines[cursor:]
    return (
        "\n".join(retained_lines),
        len(lines),
        len(lines) - len(retained_lines),
        removed_runs,
    )
