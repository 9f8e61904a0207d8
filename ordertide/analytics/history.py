"""Version history (SCD Type 2) of metric rows across loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.operators.orders import all_not_null
from ordertide.operators.running import (
    running_max,
    running_min,
    running_sum,
    with_running_aggregates,
)
from ordertide.schemas import KEY, MEASURES, REVENUE, VOLUME
from ordertide.scratch import materialize

_BLOCK_BITS = 14


def build_version_history(staged_df: DataFrame) -> DataFrame:
    """Return one row per key and version, with the range of loads for which it was valid.

    Duplicate keys within a load resolve to the last staged row. To limit skew, a hot key present in
    every load, such as a health check's, is processed in blocks of 16,384 load ids.
    """
    block = F.shiftright("load_id", _BLOCK_BITS)
    values = F.col("values")
    previous_values = F.col("previous.values")
    deduplicated_df = materialize(
        staged_df.filter(all_not_null(KEY))
        .groupBy(*KEY, "load_id")
        .agg(F.max_by(F.struct(*MEASURES), "row_id").alias("values"))
    )
    with_previous_df = with_running_aggregates(
        deduplicated_df,
        KEY,
        block,
        ["load_id"],
        previous=running_max(F.struct("load_id", values)).before(),
    )
    changes_df = with_previous_df.filter(~values.eqNullSafe(previous_values)).select(
        *KEY,
        "load_id",
        values[REVENUE].alias("revenue"),
        values[VOLUME].alias("order_volume"),
        (values[REVENUE] - previous_values[REVENUE]).alias("revenue_change"),
    )
    versions_df = with_running_aggregates(
        materialize(changes_df),
        KEY,
        block,
        ["load_id"],
        version_number=running_sum(F.lit(1)),
        to_load_id=running_min("load_id").backwards().before(),
    )
    return versions_df.select(
        *KEY,
        F.col("version_number").cast("int"),
        F.col("load_id").alias("from_load_id"),
        "to_load_id",
        "revenue",
        "order_volume",
        "revenue_change",
    )
