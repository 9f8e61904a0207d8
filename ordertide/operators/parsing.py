"""Avoid repeated evaluation of expensive parsing expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_parsed_column(df: DataFrame, name: str, parse_expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, evaluated once per row regardless of downstream operations.

    Catalyst inlines a plain column's expression into every filter on that column. This adds it
    through a one-row generator, which blocks predicate pushdown.
    """
    return df.select("*", F.stack(F.lit(1), parse_expr).alias(name))
