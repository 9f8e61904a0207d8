"""Readers and writers for the order log.

A log's location is a single string, one of:

* ``kafka://host:port[,host:port]``: Kafka brokers, through Spark's Kafka connector;
* the path of a Parquet file or folder of raw records;
* the path of an archive written by :mod:`ordertide.streaming.archive`, for batch reads.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.functions.clock import to_utc_ntz
from ordertide.schemas import LOG_POSITION, LOG_RECORD
from ordertide.sources.files import Folder
from ordertide.sources.layout import Layout
from ordertide.sources.parquet import read_files, stream_files

# The orders topic and the log's retention period.
ORDER_TOPIC = "orders"
RETENTION_HOURS = 168

ARCHIVE = Layout(LOG_RECORD, "record_time", key=LOG_POSITION, rebalance=False)

_KAFKA = "kafka://"
_BATCH_RECORDS_PER_CORE = 5_000_000
_TIMESTAMP_TYPE_CREATE_TIME = 0
_ROWS_PER_TASK_LIMIT = (
    2**33
)  # The low 33 bits of monotonically_increasing_id index a task's rows.


def read_log(spark: SparkSession, source: str, topic: str) -> DataFrame:
    """Read all retained records of a topic as a batch."""
    if source.startswith(_KAFKA):
        return from_kafka(
            spark.read.load(
                format="kafka", **_subscription_options(spark, source, topic)
            )
        )
    return read_files(spark, source, LOG_RECORD).filter(F.col("topic") == topic)


def stream_log(
    spark: SparkSession, source: str, topic: str, split_backlog: bool = True
) -> DataFrame:
    """Stream a topic's records, starting from the earliest retained offset.

    See :func:`~ordertide.sources.parquet.stream_files` for ``split_backlog``.
    """
    if source.startswith(_KAFKA):
        reader = spark.readStream
        if split_backlog:
            batch_size = spark.sparkContext.defaultParallelism * _BATCH_RECORDS_PER_CORE
            reader = reader.option("maxOffsetsPerTrigger", batch_size)
        return from_kafka(
            reader.load(format="kafka", **_subscription_options(spark, source, topic))
        )
    return stream_files(spark, source, LOG_RECORD, split_backlog).filter(
        F.col("topic") == topic
    )


def write_log(records: DataFrame, destination: str) -> None:
    """Write encoded records to Kafka, or append them to a Parquet folder that emulates it.

    For a folder, each task writes one log partition, with offsets above the folder's maximum.
    """
    if destination.startswith(_KAFKA):
        to_kafka(records).write.save(format="kafka", **_broker_options(destination))
        return
    task_row_index = F.monotonically_increasing_id() % _ROWS_PER_TASK_LIMIT
    log_records = records.withColumns(
        {
            "record_partition": F.spark_partition_id(),
            "record_offset": task_row_index
            + _end_offset(records.sparkSession, destination),
            "time_type": F.lit(_TIMESTAMP_TYPE_CREATE_TIME),
        }
    )
    log_records.to(LOG_RECORD).write.parquet(destination, mode="append")


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the log record schema."""
    return records.select(
        "topic",
        F.col("partition").cast("long").alias("record_partition"),
        F.col("offset").alias("record_offset"),
        to_utc_ntz("timestamp").alias("record_time"),
        F.col("timestampType").alias("time_type"),
        F.col("key").alias("record_key"),
        F.col("value").alias("record_value"),
    )


def to_kafka(records: DataFrame) -> DataFrame:
    """Convert log records to rows for Spark's Kafka sink, which timestamps them at send time."""
    return records.select(
        "topic", F.col("record_key").alias("key"), F.col("record_value").alias("value")
    )


def _broker_options(address: str) -> dict[str, str]:
    return {"kafka.bootstrap.servers": address.removeprefix(_KAFKA)}


def _subscription_options(
    spark: SparkSession, address: str, topic: str
) -> dict[str, str]:
    """Build Kafka source options. ``minPartitions`` splits skewed partitions across tasks."""
    return _broker_options(address) | {
        "subscribe": topic,
        "startingOffsets": "earliest",
        "minPartitions": str(spark.sparkContext.defaultParallelism),
    }


def _end_offset(spark: SparkSession, folder: str) -> int:
    if not Folder(spark, folder).exists():
        return 0
    max_offset = (
        read_files(spark, folder, LOG_RECORD).agg(F.max("record_offset")).first()[0]
    )
    return 0 if max_offset is None else max_offset + 1
