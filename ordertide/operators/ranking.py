"""Top-k reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_n_by_revenue(
    df: DataFrame, by: Sequence[str], tie_breaker: str, n: int
) -> DataFrame:
    """Return the top ``n`` rows by ``revenue`` in each group, with their rank in ``place``.

    Spark applies the row number filter within each task before the shuffle, so a skewed group
    shuffles only ``n`` rows per task.
    """
    rank_window = Window.partitionBy(*by).orderBy(F.desc("revenue"), tie_breaker)
    return df.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= n
    )
