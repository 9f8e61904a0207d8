"""Readers for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOXIC, POOR, GOOD = 0, 1, 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the toxicity and quality labels as a single ``grade``: toxic, poor or good.

    The grade is null when the labels are inconclusive.
    """
    toxic, quality = F.col("toxic"), F.col("quality")
    grade = F.when(toxic == 1, TOXIC).when(quality == 0, POOR)
    grade = grade.when((quality == 1) & (toxic == 0), GOOD)
    return read_table(spark, data_dir, "labels").select("doc_id", grade.alias("grade"))
