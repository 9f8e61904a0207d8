"""Batch and streaming readers for Parquet inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordertide.revisions import REVISIONS
from ordertide.schemas import METRICS
from ordertide.sources.files import Folder, escape_glob
from ordertide.sources.table import DailyTable

_BATCH_BYTES_PER_CORE = 2**30


def read_files(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file, Parquet folder or table folder with an explicit schema.

    A metrics table at a later schema revision is returned with the column names of ``schema``, but
    keeps its wider types.
    """
    if DailyTable.exists(spark, path):
        table = DailyTable.open(spark, path)
        if schema == METRICS:
            return REVISIONS[table.layout.revision].from_stored(table.read())
        return table.read().select(*schema.names).to(schema)
    return spark.read.schema(schema).parquet(path)


def stream_files(
    spark: SparkSession, path: str, schema: StructType, split_backlog: bool = True
) -> DataFrame:
    """Read a Parquet file or folder as a stream.

    A backlog is processed in micro-batches sized to the cluster, oldest files first. Files may
    overlap in time, so a job that closes windows needs ``split_backlog=False``: each batch then
    reads all pending files, and the result doesn't depend on their size.
    """
    if DailyTable.exists(spark, path):
        raise ValueError(
            f"{path} is a table folder, whose files get rewritten: read it as a batch"
        )
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if split_backlog:
        cores = spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", cores * _BATCH_BYTES_PER_CORE)
    return reader.parquet(
        _to_file_glob(path) if Folder(spark, path).is_file() else path
    )


def _to_file_glob(file_path: str) -> str:
    """Build a glob for one file, as the streaming file source accepts only folders and globs."""
    folder, slash, name = file_path.rpartition("/")
    return f"{folder}{slash}{{{escape_glob(name)}}}"
