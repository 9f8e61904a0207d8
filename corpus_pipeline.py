"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the tables described in
:mod:`ordertide.llm.queries`. All stages but the last return exactly the columns of ``documents``.

The first stage filters each row independently and drops null and blank texts. The other stages drop
rows with a null id and deduplicate by id, keeping the maximum text. They pass null or blank text
through unchanged, and it is packed as a single end token. Nulls in other columns are preserved.
Ties are broken by the lowest id, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm.corpus import deduplicate_documents
from ordertide.llm.jaccard_join import jaccard_join
from ordertide.llm.line_dedup import remove_repeated_lines
from ordertide.llm.packing import pack_best_fit
from ordertide.llm.pieces import tokenize_into_pieces
from ordertide.llm.quality import grade_documents, train_quality_model
from ordertide.llm.substring_dedup import remove_repeated_passages
from ordertide.llm.tables import GOOD, read_ratings, read_table
from ordertide.operators.joins import lookup_join
from ordertide.scratch import releasing, materialize_as_parquet

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop blank documents and those a model trained on ``labels`` rates toxic or low quality."""
    model = train_quality_model(docs, read_ratings(spark, sf_dir))
    graded_df = grade_documents(docs.select(DOCUMENT_COLUMNS), model, GOOD)
    return graded_df.filter("keep").select(DOCUMENT_COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and drop documents left blank."""
    return _get_remaining_documents(
        remove_repeated_lines(docs.select(DOCUMENT_COLUMNS)), "n_removed_lines"
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near-duplicates."""
    docs = deduplicate_documents(docs.select(DOCUMENT_COLUMNS))
    duplicate_ids_df = (
        jaccard_join(docs)
        .filter(F.col("doc_id") != F.col("component_id"))
        .select("doc_id")
    )
    return lookup_join(docs, duplicate_ids_df, ["doc_id"], "left_anti")


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur in an earlier document, and drop documents left blank."""
    return _get_remaining_documents(
        remove_repeated_passages(docs.select(DOCUMENT_COLUMNS)), "n_removed"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document piece with its token ids and its position in a training sequence."""
    return pack_best_fit(
        tokenize_into_pieces(docs).withColumn("ids_crc32", F.crc32("ids"))
    ).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", drop_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each reads the previous stage's output from Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with releasing() as retain:
            docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
            retain(docs)
    return docs


def _get_remaining_documents(
    deduplicated_df: DataFrame, removed_count_col: str
) -> DataFrame:
    is_unchanged = F.col(removed_count_col) == 0
    remaining_df = deduplicated_df.filter(is_unchanged | F.col("text").rlike(r"\S"))
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    return remaining_df.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)
