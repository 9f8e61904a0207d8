"""Convert orders between log messages and typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.operators.messages import OK, decode, encode
from ordertide.operators.orders import filter_complete_orders, incomplete_orders
from ordertide.schemas import ORDER
from ordertide.session import run_concurrently
from ordertide.sources.log import read_log, write_log
from ordertide.sources.parquet import read_files
from ordertide.sources.store import Quarantine


def decode_log(
    spark: SparkSession, source: str, topic: str, output_folder: str
) -> DataFrame:
    """Decode a topic into a new folder in one pass, then read back and return the output.

    Accepted orders go to the ``status=ok`` partition. Rejected records are partitioned by reason
    and keep their log position and original bytes.
    """
    masked_order_cols = {
        name: F.when(F.col("status") == OK, F.col(name)) for name in ORDER.names
    }
    decoded = decode(read_log(spark, source, topic)).withColumns(masked_order_cols)
    decoded.write.partitionBy("status").parquet(output_folder)
    return read_files(spark, output_folder, decoded.schema)


def publish_orders(
    landed_orders: DataFrame, destination: str, topic: str, quarantine_folder: str
) -> None:
    """Publish complete orders to the log and quarantine the rest, listing their missing fields."""
    spark = landed_orders.sparkSession
    quarantine = Quarantine(spark, quarantine_folder)
    run_concurrently(
        spark,
        lambda: write_log(
            encode(filter_complete_orders(landed_orders), topic), destination
        ),
        lambda: quarantine.incomplete_orders.append(incomplete_orders(landed_orders)),
    )
