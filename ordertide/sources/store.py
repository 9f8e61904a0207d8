"""The metrics table and the quarantine tables for rejected records."""

from dataclasses import dataclass, replace
from datetime import datetime
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType

from ordertide.operators.constraints import (
    has_nul,
    filter_invalid_rows,
    find_nul_violations,
    filter_valid_rows,
)
from ordertide.revisions import FIRST_REVISION, REVISIONS, Revision
from ordertide.schemas import (
    COMPUTED_METRICS,
    KEY,
    LANDED_ORDER,
    LOG_POSITION,
    LOG_RECORD,
    LONG,
    METRICS,
    STAGED_METRICS,
    TEXT,
    TIME,
    columns,
    extend_schema,
)
from ordertide.session import run_concurrently
from ordertide.sources.database_table import DatabaseTable
from ordertide.sources.layout import Layout
from ordertide.sources.table import DailyTable

METRICS_LAYOUT = Layout.keyed(METRICS, KEY)

_VIOLATIONS_TYPE = ArrayType(columns(column=TEXT, reason=TEXT))


class Quarantine:
    """One table per kind of rejected record, preserving the full row and the rejection reason."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    @classmethod
    def of_table(cls, spark: SparkSession, table_folder: str) -> "Quarantine":
        """Return the quarantine stored in a table's ``_quarantine`` subfolder."""
        return cls(spark, f"{table_folder}/_quarantine")

    @cached_property
    def messages(self) -> DailyTable:
        """Log records that don't decode to an order, with their log position and raw bytes."""
        schema = extend_schema(LOG_RECORD, reason=TEXT)
        return self._table("messages", Layout(schema, "record_time", LOG_POSITION))

    @cached_property
    def incomplete_orders(self) -> DailyTable:
        """Landed orders with a null field."""
        schema = extend_schema(LANDED_ORDER, missing_fields=ArrayType(TEXT))
        return self._table("incomplete_orders", Layout(schema, "received_at"))

    @cached_property
    def late_orders(self) -> DailyTable:
        """Orders that arrived after their window had closed."""
        return self._table("late_orders", Layout(LANDED_ORDER, "received_at"))

    @cached_property
    def metric_rows(self) -> DailyTable:
        """Computed metric rows that violate a table constraint."""
        schema = extend_schema(COMPUTED_METRICS, violations=_VIOLATIONS_TYPE)
        return self._table("metric_rows", Layout.keyed(schema, KEY))

    @cached_property
    def staged_rows(self) -> DailyTable:
        """Staged rows that violate a table constraint."""
        schema = extend_schema(STAGED_METRICS, violations=_VIOLATIONS_TYPE)
        return self._table("staged_rows", Layout(schema, "window_start", ("row_id",)))

    @cached_property
    def failed_loads(self) -> DailyTable:
        """Rows from loads that were rejected in full."""
        schema = extend_schema(STAGED_METRICS, outcome=TEXT)
        return self._table("failed_loads", Layout(schema, "window_start", ("row_id",)))

    @cached_property
    def repeated_keys(self) -> DailyTable:
        """Duplicate keys that caused a load to be rejected."""
        schema = columns(
            load_id=LONG, window_start=TIME, product_category=TEXT, row_count=LONG
        )
        return self._table("repeated_keys", Layout.keyed(schema, (*KEY, "load_id")))

    def _table(self, name: str, layout: Layout) -> DailyTable:
        return DailyTable(self._spark, f"{self._path}/{name}", layout)


class KeyedTable(Protocol):
    """The metrics table interface used by jobs, backed by a folder or a database table."""

    def read(self) -> DataFrame: ...

    def read_around(self, df: DataFrame) -> DataFrame: ...

    def append(self, df: DataFrame) -> None: ...

    def upsert(self, df: DataFrame, removed: DataFrame | None = None) -> None: ...

    def overwrite(self, df: DataFrame) -> None: ...

    def overwrite_from(self, start: datetime, df: DataFrame) -> None: ...


@dataclass(frozen=True)
class MetricsStore:
    """Validates computed metric rows and routes each to the table or the quarantine.

    The input is read once per destination, so cache or materialize it first.
    """

    table: KeyedTable
    quarantine: Quarantine
    revision: Revision = FIRST_REVISION
    stores_nul: bool = True

    @classmethod
    def in_folder(cls, spark: SparkSession, path: str) -> "MetricsStore":
        """Open a folder-backed store at its current schema revision, or the first if it is new."""
        layout = METRICS_LAYOUT
        if DailyTable.exists(spark, path):
            revision = REVISIONS[DailyTable.open(spark, path).layout.revision]
            layout = replace(layout, schema=revision.schema, revision=revision.name)
        table = DailyTable(spark, path, layout)
        return cls(table, Quarantine.of_table(spark, path), REVISIONS[layout.revision])

    @classmethod
    def in_database(
        cls, table: DatabaseTable, quarantine_folder: str
    ) -> "MetricsStore":
        """Open a database-backed store, creating the table if it doesn't exist."""
        table.create_if_absent()
        quarantine = Quarantine(table.spark, quarantine_folder)
        return cls(table, quarantine, stores_nul=table.database.dialect.stores_nul)

    def replace_all(self, metrics: DataFrame) -> None:
        """Overwrite the table and the quarantined metric rows with ``metrics``."""
        valid, invalid = self.split(metrics)
        run_concurrently(
            metrics.sparkSession,
            lambda: self.table.overwrite(valid),
            lambda: self.quarantine.metric_rows.overwrite(invalid),
        )

    def replace_keys(self, metrics: DataFrame, withdraw_invalid: bool = True) -> None:
        """Upsert ``metrics`` by key.

        New orders can make a valid row violate a constraint, or the reverse, which moves its key
        between the table and the quarantine. With ``withdraw_invalid=False``, the table keeps the
        previous row for a key that becomes invalid.
        """
        valid, invalid = self.split(metrics)
        quarantined = self.quarantine.metric_rows

        def update_quarantine() -> None:
            recovered = (
                quarantined.read_around(metrics)
                .select(*KEY)
                .join(valid.select(*KEY), list(KEY))
            )
            quarantined.upsert(invalid, removed=recovered)

        run_concurrently(
            metrics.sparkSession,
            lambda: self.table.upsert(
                valid, removed=invalid if withdraw_invalid else None
            ),
            update_quarantine,
        )

    def split(self, metrics: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the valid rows in the table's schema, and the invalid rows with violations."""
        limits = self.revision.limits
        valid = filter_valid_rows(metrics, limits=limits)
        invalid = filter_invalid_rows(metrics, limits)
        if not self.stores_nul:
            valid = valid.filter(~has_nul())
            invalid = invalid.unionByName(find_nul_violations(metrics))
        return self.revision.to_stored(valid), invalid
