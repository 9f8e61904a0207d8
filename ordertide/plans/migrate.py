"""Migrate a stored metrics table between schema revisions.

A migration writes a complete copy to new subfolders and only then records the new revision, so a
failed run changes nothing. The old copy stays readable through ``DailyTable.read_version``.
"""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ordertide.operators.constraints import ConstraintError
from ordertide.revisions import REVISIONS
from ordertide.schemas import METRICS
from ordertide.sources.table import DailyTable


def migrate(spark: SparkSession, table_folder: str, target: str) -> DailyTable:
    """Upgrade or downgrade a table to the ``target`` revision, unless it is already current.

    Raises :class:`ConstraintError` if any value would be truncated or lost.
    """
    if target not in REVISIONS:
        raise ValueError(f"unknown revision {target!r}; known: {', '.join(REVISIONS)}")
    table = DailyTable.open(spark, table_folder)
    old = REVISIONS[table.layout.revision]
    new = REVISIONS[target]
    if table.layout.schema != old.schema:
        raise ValueError(
            f"{table_folder} doesn't have the columns of revision {old.name}"
        )
    if old != new:
        source_names = {new.name_of(name): old.name_of(name) for name in METRICS.names}
        migrated_df = convert_to_schema(
            table.read(), new.schema, source_names, {**old.defaults, **new.defaults}
        )
        table.overwrite_as(
            replace(table.layout, schema=new.schema, revision=target), migrated_df
        )
    return table


def convert_to_schema(
    df: DataFrame,
    schema: StructType,
    source_names: Mapping[str, str],
    defaults: Mapping[str, object],
) -> DataFrame:
    """Rename, cast, add and drop columns to match ``schema``, raising if data would be lost.

    Added columns get their default, and a column may be dropped only if it holds its default.
    """
    select_exprs = []
    loss_conditions = {}
    unused_cols = set(df.columns)
    for field in schema:
        name = source_names.get(field.name, field.name)
        if name not in df.columns:
            select_exprs.append(F.lit(defaults.get(field.name)).cast(field.dataType))
            continue
        unused_cols.discard(name)
        select_exprs.append(F.col(name).cast(field.dataType))
        if df.schema[name].dataType != field.dataType:
            loss_conditions[name] = _is_lossy_cast(df.schema[name], field)
    loss_conditions |= {
        name: ~F.col(name).eqNullSafe(F.lit(defaults.get(name))) for name in unused_cols
    }
    _require_no_data_loss(df, loss_conditions)
    return df.select(*select_exprs).toDF(*schema.names)


def _is_lossy_cast(source: StructField, target: StructField) -> Column:
    value = F.col(source.name)
    return ~value.try_cast(target.dataType).try_cast(source.dataType).eqNullSafe(value)


def _require_no_data_loss(df: DataFrame, loss_conditions: Mapping[str, Column]) -> None:
    if loss_conditions:
        counts = df.agg(
            *(
                F.count_if(is_lossy).alias(name)
                for name, is_lossy in loss_conditions.items()
            )
        ).first()
        violations = [
            f"{count} in {name}" for name, count in counts.asDict().items() if count
        ]
        if violations:
            raise ConstraintError(
                f"values would be cut or lost: {', '.join(violations)}"
            )
