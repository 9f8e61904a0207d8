"""Access to the pipeline's tables, stored as ``<name>.parquet`` in a data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ordertide import schemas
from ordertide.sources.parquet import read_files, stream_files

TABLES = {
    "order_events": schemas.LANDED_ORDER,
    "order_log": schemas.LOG_RECORD,
    "offset_commits": schemas.OFFSET_COMMIT,
    "stored_metrics": schemas.METRICS,
    "metric_loads": schemas.STAGED_METRICS,
    "key_lookups": schemas.KEY_LOOKUP,
    "range_lookups": schemas.RANGE_LOOKUP,
}


@dataclass(frozen=True)
class Dataset:
    """Reads tables from a data directory using their declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        return read_files(self.spark, self.path(table), TABLES[table])

    def stream(self, table: str) -> DataFrame:
        return stream_files(self.spark, self.path(table), TABLES[table])
