"""Parallel JDBC reads and writes for the metrics table.

Spark's JDBC writer has no upsert, commits per task, and can write duplicates on task retries.
For atomic changes, tasks therefore write to a run-specific staging table, and a single transaction
inserts the staged rows into the target, deduplicated by key. Bulk copies insert directly.

Timestamps are read and written as strings because JDBC would shift them by the JVM time zone.
"""

import re
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from datetime import datetime
from itertools import pairwise
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from ordertide.functions.clock import as_utc
from ordertide.operators.constraints import conform, has_nul
from ordertide.operators.lookups import filter_by_category
from ordertide.schemas import (
    AVERAGE,
    KEY,
    MAX_CATEGORY_LENGTH,
    MEASURES,
    METRICS,
    PRODUCTS,
    REVENUE,
    VOLUME,
    extend_schema,
)
from ordertide.scratch import materialize, releasing
from ordertide.sources.database import Database

# Names of the metrics table and its two secondary indexes.
TABLE_NAME = "metrics_in_30_seconds"
INDEXES = {
    "idx_product_category": "product_category",
    "idx_window_start": "window_start",
}

_JDBC_BATCH_SIZE = 1_000
_FETCH_FIRST_ROW = "FETCH FIRST 1 ROW ONLY"
_STAGING_SCHEMA = extend_schema(METRICS, removed=BooleanType())
_TIMESTAMP_COLUMNS = ("window_start", "loaded_at")


class DatabaseTable:
    """A JDBC-backed metrics table that uses at most ``connections`` concurrent connections."""

    def __init__(
        self,
        spark: SparkSession,
        database: Database,
        name: str = TABLE_NAME,
        connections: int = 8,
    ):
        if not re.fullmatch(r"[a-z][a-z0-9_]{0,39}", name):
            raise ValueError(
                f"not a plain lower-case table name of up to 40 characters: {name!r}"
            )
        self.spark = spark
        self.database = database
        self.name = name
        self.connections = connections
        self._dialect = database.dialect
        # If comparisons ignore trailing spaces, add the length to the key to distinguish 'a' from 'a '.
        self._key = (*KEY, "category_length") if self._dialect.pads_text else KEY
        self._keeps_stage = False
        self._idle_stages: list[str] = []

    def create_if_absent(self) -> None:
        """Create the table, if missing, with its primary key, six non-null columns and two indexes."""
        if not self.database.has_table(self.spark, self.name):
            self._execute(*self.definition())

    def definition(self) -> list[str]:
        """Return the DDL for the table and its indexes, which an administrator can also run manually."""
        primary_key = f"PRIMARY KEY ({', '.join(self._key)})"
        suffix = "" if self.name == TABLE_NAME else f"_{self.name}"
        return [
            f"CREATE TABLE {self.name} ({self._columns()}, {primary_key})",
            *(
                f"CREATE INDEX {name}{suffix} ON {self.name} ({column})"
                for name, column in INDEXES.items()
            ),
        ]

    def copy(self, df: DataFrame) -> None:
        """Bulk insert rows with unique keys directly into the table, one key range per connection.

        Each range commits independently. Existing rows are skipped, so an interrupted copy is safe
        to rerun. If an insert fails, e.g. when a task is retried after committing, the copy retries
        as long as it makes progress. An existing key with different values raises an error.
        """
        df = df.to(METRICS)
        pending_count = None
        last_error = None
        with releasing():
            while True:
                is_empty = self._select(
                    f"SELECT 1 AS n FROM {self.name} {_FETCH_FIRST_ROW}"
                ).isEmpty()
                pending_df = (
                    df if is_empty else materialize(df.subtract(self.read_around(df)))
                )
                previous_count, pending_count = pending_count, pending_df.count()
                if pending_count == previous_count:
                    raise last_error
                try:
                    return self._insert(pending_df)
                except Py4JJavaError as error:
                    last_error = error

    def keep_stage(self) -> Callable[[], None]:
        """Reuse one staging table across writes until the returned cleanup function is called."""

        def drop_staging_tables() -> None:
            self._keeps_stage = False
            while self._idle_stages:
                self._execute(f"DROP TABLE {self._idle_stages.pop()}")

        self._keeps_stage = True
        return drop_staging_tables

    def append(self, df: DataFrame) -> None:
        """Insert rows with new keys. If any key already exists, the entire insert is rolled back."""
        with self._staged(df) as staging_table:
            self._execute(self._insert_from(staging_table))

    def overwrite(self, df: DataFrame) -> None:
        """Replace all rows, preserving the primary key and indexes."""
        with self._staged(df) as staging_table:
            self._execute(f"DELETE FROM {self.name}", self._insert_from(staging_table))

    def overwrite_from(self, start: datetime, df: DataFrame) -> None:
        """Replace rows from ``start`` onward with ``df``, which must not share keys with earlier rows."""
        with self._staged(df) as staging_table:
            delete_sql = f"DELETE FROM {self.name} WHERE {_time_range_predicate('window_start', start, None)}"
            self._execute(delete_sql, self._insert_from(staging_table))

    def upsert(self, df: DataFrame, removed: DataFrame | None = None) -> None:
        """Upsert ``df`` and delete the ``removed`` keys. Keys in ``df`` must be unique and not in ``removed``."""
        if removed is not None:
            tombstones_df = removed.filter(self._is_storable()).select(
                *KEY, F.lit(True).alias("removed")
            )
            df = df.unionByName(tombstones_df, allowMissingColumns=True)
        with self._staged(df) as staging_table:
            key_match_sql = f"SELECT 1 FROM {staging_table} s WHERE {self._same_key('s', self.name)}"
            delete_sql = f"DELETE FROM {self.name} WHERE EXISTS ({key_match_sql})"
            self._execute(delete_sql, self._insert_from(staging_table))

    def read(self) -> DataFrame:
        """Read the full table in parallel."""
        return self.read_range(None, None)

    def read_range(self, start: datetime | None, end: datetime | None) -> DataFrame:
        """Read rows with ``window_start`` in ``[start, end)``."""
        return self._read_where(_time_range_predicate("window_start", start, end))

    def read_categories(self, categories: Collection[str]) -> DataFrame:
        """Read all rows that exactly match one of ``categories``, using the category index."""
        literals = [
            "'" + category.replace("'", "''") + "'"
            for category in categories
            if len(category) <= MAX_CATEGORY_LENGTH
            and (self._dialect.stores_nul or "\0" not in category)
        ]
        condition = (
            f"product_category IN ({', '.join(literals)})" if literals else "1 = 0"
        )
        return filter_by_category(self._read_where(condition), categories)

    def read_around(self, df: DataFrame) -> DataFrame:
        """Return a deduplicated snapshot of the stored rows whose keys appear in ``df``.

        The distinct keys are staged in the database and joined on the primary key, so only
        matching rows are fetched, however sparse the keys are.
        """
        with self._staged(
            df.filter(self._is_storable()).select(*KEY).distinct()
        ) as staging_table:
            query = (
                f"SELECT {_SELECT_LIST}, s.reader"
                f" FROM {staging_table} s JOIN {self.name} t ON {self._same_key('s', 't')}"
            )
            matched_df = self._select(
                query, [f"reader = {n}" for n in range(self.connections)]
            )
            return materialize(conform(matched_df).distinct())

    def _read_where(self, condition: str) -> DataFrame:
        """Read rows matching ``condition``, with one time-range partition per connection."""
        bounds = [None, *self._cuts(condition), None]
        predicates = [
            _time_range_predicate("slice_time", *time_range)
            for time_range in pairwise(bounds)
        ]
        query = f"SELECT {_SELECT_LIST}, window_start AS slice_time FROM {self.name} t"
        return conform(self._select(f"{query} WHERE {condition}", predicates))

    def _is_storable(self) -> Column:
        """Return a predicate that checks whether a row's key satisfies the table's constraints."""
        has_valid_length = F.length("product_category") <= MAX_CATEGORY_LENGTH
        is_valid_key = has_valid_length & F.col("window_start").isNotNull()
        return is_valid_key if self._dialect.stores_nul else is_valid_key & ~has_nul()

    def _cuts(self, condition: str) -> list[datetime]:
        """Compute partition boundaries that roughly balance the matching rows across connections.

        Boundaries are based on daily row counts. With equal-width time ranges, a single outlier
        dated 1970 would skew all the work onto one connection.
        """
        min_max_exprs = (
            _cast_to_varchar(f"{agg}(window_start)", f"{agg}_start")
            for agg in ("min", "max")
        )
        daily_stats = self._select(
            f"SELECT {', '.join(min_max_exprs)}, COUNT(*) AS row_count FROM {self.name}"
            f" WHERE {condition} GROUP BY CAST(window_start AS DATE)"
        ).collect()
        rows_per_partition = sum(count for *_, count in daily_stats) / self.connections
        boundaries, cumulative_count = set(), 0
        for *time_range, count in sorted(daily_stats):
            min_ts, max_ts = map(datetime.fromisoformat, time_range)
            fractions = (
                (rows_per_partition * n - cumulative_count) / count
                for n in range(1, self.connections)
            )
            boundaries.update(
                min_ts + (max_ts - min_ts) * fraction
                for fraction in fractions
                if 0 <= fraction < 1
            )
            cumulative_count += count
        return sorted(boundaries)

    def _select(self, query: str, predicates: list[str] | None = None) -> DataFrame:
        options = self.database.options() | {
            "fetchsize": str(_JDBC_BATCH_SIZE),
            "pushDownPredicate": str(not self._dialect.pads_text).lower(),
        }
        url = self.database.url
        return self.spark.read.jdbc(
            url, f"({query}) q", predicates=predicates, properties=options
        )

    def _execute(self, *statements: str) -> None:
        self.database.execute(self.spark, *statements)

    def _insert(self, df: DataFrame) -> None:
        """Insert rows, omitting ``loaded_at`` where null, as timestamp columns reject string-typed nulls."""
        has_loaded_at = F.col("loaded_at").isNotNull()
        for subset_df in (
            df.filter(has_loaded_at),
            df.filter(~has_loaded_at).drop("loaded_at"),
        ):
            string_casts = {
                name: F.col(name).cast("string")
                for name in _TIMESTAMP_COLUMNS
                if name in subset_df.columns
            }
            partitioned_df = subset_df.repartitionByRange(self.connections, *KEY)
            self._send(partitioned_df.withColumns(string_casts), self.name)

    def _send(self, df: DataFrame, table: str) -> None:
        options = self.database.options() | {"batchsize": str(_JDBC_BATCH_SIZE)}
        df.write.jdbc(self.database.url, table, mode="append", properties=options)

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[str]:
        """Write ``df`` at least once to a run-specific staging table, yield its name and clean up on exit."""
        string_casts = {
            name: F.coalesce(F.col(name).cast("string"), F.lit(""))
            for name in _TIMESTAMP_COLUMNS
        }
        metadata_columns = {
            "reader": F.spark_partition_id(),
            "copy_id": _row_attempt_id(),
        }
        staging_df = (
            df.to(_STAGING_SCHEMA)
            .repartition(self.connections, *KEY)
            .withColumns(string_casts | metadata_columns)
        )
        is_new = not self._idle_stages
        staging_table = self._create_stage() if is_new else self._idle_stages.pop()
        try:
            self._send(staging_df, staging_table)
            index_columns = ", ".join([*self._key, "copy_id"])
            index_ddl = (
                [
                    f"CREATE INDEX {staging_table}_key ON {staging_table} ({index_columns})"
                ]
                if is_new
                else []
            )
            self._execute(*index_ddl, self._dialect.analyse.format(table=staging_table))
            yield staging_table
        finally:
            if self._keeps_stage:
                self._execute(f"TRUNCATE TABLE {staging_table}")
                self._idle_stages.append(staging_table)
            else:
                self._execute(f"DROP TABLE {staging_table}")

    def _create_stage(self) -> str:
        staging_table = f"stage_{uuid4().hex}"
        column_defs = self._columns(
            required=KEY,
            loaded_at="VARCHAR(26)",
            removed="BOOLEAN",
            reader="INTEGER",
            copy_id="CHAR(36)",
        )
        self._execute(f"CREATE TABLE {staging_table} ({column_defs})")
        return staging_table

    def _insert_from(self, staging_table: str) -> str:
        column_list = ", ".join(name for name in METRICS.names if name != "loaded_at")
        duplicate_check_sql = (
            f"SELECT 1 FROM {staging_table} e WHERE {self._same_key('e', 's')}"
            " AND e.copy_id < s.copy_id"
        )
        return (
            f"INSERT INTO {self.name} ({column_list}, loaded_at)"
            f" SELECT {column_list}, CAST(NULLIF(loaded_at, '') AS TIMESTAMP) FROM {staging_table} s"
            f" WHERE s.removed IS NULL AND NOT EXISTS ({duplicate_check_sql})"
        )

    def _same_key(self, left: str, right: str) -> str:
        return " AND ".join(f"{left}.{name} = {right}.{name}" for name in self._key)

    def _columns(
        self, required: Collection[str] = (*KEY, *MEASURES), **type_overrides: str
    ) -> str:
        """Build the table's column definitions, with ``type_overrides`` changing or adding columns."""
        column_types = {
            "window_start": "TIMESTAMP",
            "product_category": self._dialect.category_type,
            REVENUE: "NUMERIC(15, 2)",
            AVERAGE: "NUMERIC(10, 2)",
            VOLUME: "INTEGER",
            PRODUCTS: self._dialect.text_type,
            "loaded_at": "TIMESTAMP",
        }
        if self._dialect.pads_text:
            length_ddl = (
                "INTEGER NOT NULL GENERATED ALWAYS AS (LENGTH(product_category))"
            )
            column_types["category_length"] = length_ddl
        return ", ".join(
            f"{name} {sql_type}{' NOT NULL' if name in required else ''}"
            for name, sql_type in (column_types | type_overrides).items()
        )


def _row_attempt_id() -> Column:
    """Generate a UUID that is unique to each row write attempt, including task retries.

    Spark's ``uuid`` produces the same values on retry. An identity column makes all writers share
    one counter, and Derby fails on lock contention for that counter instead of blocking.
    """
    return F.java_method(F.lit("java.util.UUID"), F.lit("randomUUID"))


def _cast_to_varchar(timestamp_expr: str, name: str) -> str:
    return f"CAST({timestamp_expr} AS VARCHAR(29)) AS {name}"


_SELECT_LIST = ", ".join(
    _cast_to_varchar(f"t.{c}", c) if c in _TIMESTAMP_COLUMNS else f"t.{c}"
    for c in METRICS.names
)


def _time_range_predicate(
    column: str, start: datetime | None, end: datetime | None
) -> str:
    conditions = [
        f"{column} {operator} CAST('{as_utc(bound)}' AS TIMESTAMP)"
        for operator, bound in ((">=", start), ("<", end))
        if bound is not None
    ]
    return " AND ".join(conditions) or "1 = 1"
