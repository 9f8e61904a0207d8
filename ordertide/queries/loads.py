"""Queries that validate staged metric rows and write, load and migrate tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.analytics.history import build_version_history
from ordertide.operators.constraints import (
    is_valid,
    find_duplicate_keys,
    filter_valid_rows,
    validate,
)
from ordertide.operators.loads import screen_loads, upsert, winning_rows
from ordertide.plans import load
from ordertide.plans.migrate import migrate
from ordertide.plans.rollups import build_rollup, refresh_rollup
from ordertide.queries._inputs import (
    copy_stored_metrics,
    read_staged_metrics,
    read_stored_metrics,
)
from ordertide.scratch import new_scratch_path
from ordertide.sources.store import Quarantine


def metrics_table_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored metrics, write them for time and category lookups, and read them back."""
    return load.write_table(
        read_stored_metrics(spark, data_dir), new_scratch_path(spark, "metrics")
    ).read()


def metrics_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each staged row against the table's constraints, listing every column that fails."""
    staged = read_staged_metrics(spark, data_dir)
    load.split_by_validity(staged, new_scratch_path(spark, "validated"))
    failed_columns = F.col("violations.column").alias("failed_columns")
    return validate(staged).select(
        "row_id", "load_id", is_valid().alias("is_valid"), failed_columns
    )


def metrics_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the valid staged rows to the table's types, rounding monetary values to cents."""
    return filter_valid_rows(read_staged_metrics(spark, data_dir), keep=["row_id"])


def metrics_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys within each load."""
    return find_duplicate_keys(read_staged_metrics(spark, data_dir), within=["load_id"])


def metrics_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the version history of each metric row across loads."""
    return build_version_history(read_staged_metrics(spark, data_dir))


def metrics_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview an upsert of the staged loads into the stored table, without writing a table."""
    incoming = winning_rows(screen_loads(read_staged_metrics(spark, data_dir)).accepted)
    return upsert(read_stored_metrics(spark, data_dir), incoming)


def metrics_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged loads into a copy of the stored table and return the result."""
    return load.load_metrics(
        read_staged_metrics(spark, data_dir), copy_stored_metrics(spark, data_dir)
    ).table.read()


def metrics_upsert_keep_existing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert staged rows with new keys into a copy of the stored table, keeping existing rows."""
    folder = copy_stored_metrics(spark, data_dir)
    return load.load_metrics(
        read_staged_metrics(spark, data_dir), folder, on_conflict="ignore"
    ).table.read()


def metrics_insert_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert each load atomically under the primary key constraint and return its outcome."""
    return load.insert_loads(
        read_staged_metrics(spark, data_dir), copy_stored_metrics(spark, data_dir)
    )


def metrics_rollup_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the rollup hours affected by the staged loads and return their old and new totals."""
    folder = new_scratch_path(spark, "rollup")
    metrics = read_stored_metrics(spark, data_dir)
    build_rollup(metrics, folder)
    incoming = load.admit_loads(
        read_staged_metrics(spark, data_dir), Quarantine.of_table(spark, folder)
    )
    return refresh_rollup(upsert(metrics, incoming), incoming, folder)


def metrics_schema_migrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upgrade the table to revision 2: widen numeric types, rename a column, add window length."""
    return migrate(spark, copy_stored_metrics(spark, data_dir), "2").read()


def metrics_load_after_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upgrade the table to revision 2, then upsert the staged loads under the new constraints."""
    folder = copy_stored_metrics(spark, data_dir)
    migrate(spark, folder, "2")
    return load.load_metrics(read_staged_metrics(spark, data_dir), folder).table.read()


def metrics_schema_downgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upgrade the table to revision 2, then roll it back to revision 1."""
    folder = copy_stored_metrics(spark, data_dir)
    migrate(spark, folder, "2")
    return migrate(spark, folder, "1").read()
