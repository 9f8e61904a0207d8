"""Shared Spark helpers for document deduplication, partitioning and batch sizing."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.operators.parsing import with_parsed_column

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 * 2**20


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, preserving all columns.

    Rows with a null id are dropped. For duplicate ids, the row with the lexicographically greatest
    text is kept. Texts are shuffled only if there are duplicate ids.
    """
    docs = docs.filter(F.col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().filter(F.col("count") > 1).isEmpty():
        return docs
    max_text_row = F.max_by(F.struct("*"), F.struct("text")).alias("row")
    return docs.groupBy("doc_id").agg(max_text_row).select("row.*")


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields to ``df`` as top-level columns, replacing any with the same name."""
    temp_name = f"result_{uuid4().hex}"
    parsed = with_parsed_column(df, temp_name, struct_col)
    fields = {
        field: F.col(temp_name)[field]
        for field in parsed.schema[temp_name].dataType.names
    }
    return parsed.withColumns(fields).drop(temp_name)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_partition_count(
    spark: SparkSession, total_size: int | None, partition_size: int
) -> int:
    """Return ``ceil(total_size / partition_size)``, but at least the shuffle partition count."""
    return max(get_shuffle_partitions(spark), -(-(total_size or 0) // partition_size))


def hash_partition_id(num_partitions: int | Column, *columns: str | Column) -> Column:
    """Hash columns to a zero-based partition id that is deterministic across task retries."""
    return F.pmod(F.xxhash64(*columns), F.lit(num_partitions))


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    Word-level processing takes about 40 times as much memory as the input text. The setting must
    stay in place because Spark reads it at execution time.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(_BATCH_BYTES))
