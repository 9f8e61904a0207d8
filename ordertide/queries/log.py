"""Order log queries: decoding, publishing, retention and health checks."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ordertide.analytics import log_health
from ordertide.analytics.message_fields import detect_schema_drift
from ordertide.plans.retention import expire_archive
from ordertide.plans.transcode import decode_log, publish_orders
from ordertide.queries._inputs import read_landed_orders, get_log_path
from ordertide.schemas import ORDER
from ordertide.scratch import new_scratch_path
from ordertide.sources.dataset import Dataset
from ordertide.sources.log import ARCHIVE, ORDER_TOPIC, RETENTION_HOURS, read_log
from ordertide.sources.table import DailyTable


def order_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each record of the order topic into a typed order or a rejection reason."""
    folder = new_scratch_path(spark, "decoded")
    decoded = decode_log(spark, get_log_path(spark, data_dir), ORDER_TOPIC, folder)
    return decoded.select("record_partition", "record_offset", "status", *ORDER.names)


def order_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the landed orders to a file-backed topic and return the messages."""
    folder = new_scratch_path(spark, "published")
    publish_orders(
        read_landed_orders(spark, data_dir),
        f"{folder}/log",
        ORDER_TOPIC,
        f"{folder}/quarantine",
    )
    records = read_log(spark, f"{folder}/log", ORDER_TOPIC)
    return records.select("topic", "record_key", "record_time", "record_value")


def order_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the whole log and apply a 168-hour retention period as of 2024-03-12 18:01."""
    folder = new_scratch_path(spark, "archive")
    archive = DailyTable(spark, folder, ARCHIVE)
    archive.overwrite(Dataset(spark, data_dir).read("order_log"))
    expire_archive(
        spark, folder, as_of=datetime(2024, 3, 12, 18, 1), hours=RETENTION_HOURS
    )
    return archive.read()


def order_message_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types that producers send on the order topic each day."""
    return detect_schema_drift(
        read_log(spark, get_log_path(spark, data_dir), ORDER_TOPIC)
    )


def order_log_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset gaps in the retained log, to check its completeness before a replay."""
    return log_health.find_offset_gaps(Dataset(spark, data_dir).read("order_log"))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each consumer group's lag and whether its committed offset is still retained."""
    dataset = Dataset(spark, data_dir)
    return log_health.consumer_lag(
        dataset.read("order_log"), dataset.read("offset_commits")
    )


def offset_commit_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consumer group offset rewinds, which may have caused orders to be double-counted."""
    return log_health.find_offset_rewinds(
        Dataset(spark, data_dir).read("offset_commits")
    )
