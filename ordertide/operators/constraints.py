"""DataFrame checks for the metrics table's constraints, since Parquet enforces none of them.

``limits`` is the table's schema, with the column types of its revision.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from ordertide.operators.orders import all_not_null
from ordertide.schemas import KEY, MAX_CATEGORY_LENGTH, MEASURES, METRICS


def _violation_sql(name: str, limits: StructType) -> str:
    """Build a SQL expression that returns a column's violation reason, or null if it is valid."""
    checks = {"null": f"{name} IS NULL"}
    if name == "product_category":
        checks["too_long"] = f"length({name}) > {MAX_CATEGORY_LENGTH}"
    if isinstance(data_type := limits[name].dataType, NumericType):
        checks["out_of_range"] = (
            f"try_cast({name} AS {data_type.simpleString()}) IS NULL"
        )
    branches = (
        f"WHEN {condition} THEN '{reason}'" for reason, condition in checks.items()
    )
    return f"CASE {' '.join(branches)} END"


def _violation_sql_by_column(limits: StructType) -> dict[str, str]:
    return {name: _violation_sql(name, limits) for name in (*KEY, *MEASURES)}


class ConstraintError(ValueError):
    """Raised when rows violate the table's constraints. Nothing has been written."""


def validate(df: DataFrame, limits: StructType = METRICS) -> DataFrame:
    """Add ``violations``: a ``column`` and ``reason`` per violated constraint, in column order.

    Reasons are ``null``, ``too_long`` and ``out_of_range``. Amounts are checked after rounding.
    """
    reasons = _violation_sql_by_column(limits).items()
    structs = (
        f"struct('{name}' AS column, {reason_sql} AS reason)"
        for name, reason_sql in reasons
    )
    violations = (
        f"filter(array({', '.join(structs)}), finding -> finding.reason IS NOT NULL)"
    )
    return df.withColumn("violations", F.expr(violations))


def is_valid(limits: StructType = METRICS) -> Column:
    """Return whether a metric row satisfies all of the table's column constraints."""
    return F.expr(
        f"coalesce({', '.join(_violation_sql_by_column(limits).values())}) IS NULL"
    )


def conform(
    df: DataFrame, keep: Sequence[str] = (), limits: StructType = METRICS
) -> DataFrame:
    """Cast valid rows to the table's seven-column schema, preceded by the ``keep`` columns.

    Amounts are rounded to cents, with ties rounded away from zero.
    """
    casts = (
        f"CAST({c.name} AS {c.dataType.simpleString()}) AS {c.name}" for c in limits
    )
    return df.selectExpr(*keep, *casts)


def filter_valid_rows(
    df: DataFrame, keep: Sequence[str] = (), limits: StructType = METRICS
) -> DataFrame:
    """Return the valid rows, cast to the table's schema."""
    return conform(df.filter(is_valid(limits)), keep, limits)


def filter_invalid_rows(df: DataFrame, limits: StructType = METRICS) -> DataFrame:
    """Return the invalid rows, unchanged and never truncated, with their ``violations``."""
    return validate(df.filter(~is_valid(limits)), limits)


def has_nul() -> Column:
    """Return whether the category contains U+0000, which messages allow but PostgreSQL rejects."""
    return F.col("product_category").contains(F.char(F.lit(0)))


def find_nul_violations(df: DataFrame) -> DataFrame:
    """Return otherwise valid rows that match :func:`has_nul`, with a ``nul_character`` violation."""
    violations = (
        "array(struct('product_category' AS column, 'nul_character' AS reason))"
    )
    return df.filter(is_valid() & has_nul()).withColumn(
        "violations", F.expr(violations)
    )


def find_duplicate_keys(df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the duplicate keys ``within`` each group, and whether their values differ."""
    values = F.struct(*MEASURES)
    return (
        df.filter(all_not_null(KEY))
        .groupBy(*within, *KEY)
        .agg(
            F.count("*").alias("row_count"),
            (F.min(values) != F.max(values)).alias("values_differ"),
        )
        .filter(F.col("row_count") > 1)
    )


def validate_constraints(df: DataFrame) -> None:
    """Raise :class:`ConstraintError` on a schema mismatch, invalid rows or duplicate keys."""
    types = {field.name: field.dataType for field in df.schema}
    mismatched_columns = [
        field.name for field in METRICS if types.get(field.name) != field.dataType
    ]
    if mismatched_columns:
        raise ConstraintError(
            f"columns missing or of another type: {', '.join(mismatched_columns)}"
        )
    n_invalid, n_duplicates = (
        df.groupBy(*KEY)
        .agg(F.count_if(~is_valid()).alias("invalid"), F.count("*").alias("copies"))
        .agg(F.sum("invalid"), F.count_if(F.col("copies") > 1))
        .first()
    )
    if n_invalid or n_duplicates:
        raise ConstraintError(
            f"{n_invalid} rows break a limit and {n_duplicates} keys are repeated"
        )
