"""Predefined queries that run the corpus operators on a data directory.

Each public function takes ``(spark, data_dir)``. The directory contains, as ``<name>.parquet``:

- ``documents``: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``
- ``labels``: ``doc_id``, ``quality`` and ``toxic`` (0 or 1), for a subset of the documents
- ``pages``: ``page_id``, ``url``, ``html``
- ``embeddings``: ``vec_id``, ``embedding``

Texts and token ids are reported as digests, so that runs can be compared.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm.bpe import BytePairCodec
from ordertide.llm.capture_index import build_capture_index
from ordertide.llm.jaccard_join import jaccard_join
from ordertide.llm.line_dedup import remove_repeated_lines
from ordertide.llm.neighbours import OneBitIndex
from ordertide.llm.packing import pack_best_fit
from ordertide.llm.pieces import tokenize_into_pieces
from ordertide.llm.quality import grade_documents, train_quality_model
from ordertide.llm.substring_dedup import remove_repeated_passages
from ordertide.llm.tables import GOOD, read_ratings, read_table
from ordertide.llm.url_filter import ALLOW, BLOCK, filter_urls
from ordertide.llm.warc import list_captures, read_archives, write_archives
from ordertide.scratch import new_scratch_path

# Pages have no fetch timestamps, so all are archived with the crawl timestamp.
CRAWL_TIME = "2024-03-12 00:00:00"

# Each rule is (host, path, verdict).
URL_RULES = [
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
]


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and near-duplicate cluster at Jaccard similarity 0.8."""
    return jaccard_join(_read_texts(spark, data_dir))


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    codec = BytePairCodec(spark)
    docs = _read_texts(spark, data_dir)
    return docs.select("doc_id", codec.encode("text").alias("ids")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's sequence and offset."""
    pieces = tokenize_into_pieces(_read_texts(spark, data_dir))
    return pack_best_fit(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product for every twentieth embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return OneBitIndex.build(vectors).search(vectors.filter(F.col("vec_id") % 20 == 0))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 13 or more words found in an earlier document and report the removals."""
    deduplicated = remove_repeated_passages(_read_texts(spark, data_dir))
    normalized_text = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"\s{2,}|[\x09-\x0D]", " "
    )
    digest = F.sha2(F.trim(normalized_text), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest, "spans")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip pages through WARC archives and return each page's capture index entry."""
    archive_dir = new_scratch_path(spark, "warc")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir, F.lit(CRAWL_TIME))
    return build_capture_index(list_captures(read_archives(spark, archive_dir))).select(
        *("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"),
        *(
            "url_key",
            "captured_at",
            "position",
            "capture_number",
            "archive",
            "offset",
            "size",
        ),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document after line-level deduplication, along with the removed runs."""
    return remove_repeated_lines(_read_texts(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed or blocked, by a direct rule match or via an alias."""
    rule_structs = (F.struct(*map(F.lit, rule)) for rule in URL_RULES)
    rules = spark.tvf.inline(F.array(*rule_structs)).toDF("host", "path", "verdict")
    return filter_urls(read_table(spark, data_dir, "pages"), rules)


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade from toxic (0) to good (2), and whether to keep it."""
    docs = _read_texts(spark, data_dir)
    model = train_quality_model(docs, read_ratings(spark, data_dir))
    return grade_documents(docs, model, GOOD).drop("text")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
