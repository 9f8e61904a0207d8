"""Test the JDBC metrics table against an embedded database."""

from dataclasses import replace
from datetime import datetime
from unittest.mock import patch

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from ordertide.functions.clock import DAY, HOUR
from ordertide.schemas import (
    KEY,
    LOG_RECORD,
    METRICS,
    PRODUCTS,
    REVENUE,
    STAGED_METRICS,
    VOLUME,
)
from ordertide.sources.database import Database
from ordertide.sources.database_table import DatabaseTable
from tests.builders import (
    time_at,
    make_df,
    generate_metrics,
    make_metric,
    values,
)

# Dummy credentials for testing only.
ENVIRONMENT = {
    "POSTGRES_USER": "writer",
    "POSTGRES_PASSWORD": "p@ss/word",
    "POSTGRES_HOST": "db.example",
    "POSTGRES_PORT": "5433",
    "POSTGRES_DB": "sales?eu",
}


@pytest.fixture
def table(spark, tmp_path):
    table = DatabaseTable(
        spark, Database.embedded(spark, str(tmp_path / "db")), connections=3
    )
    table.create_if_absent()
    return table


@pytest.fixture
def rows(spark):
    return lambda *metrics: make_df(spark, METRICS, metrics)


def query_catalog_names(table, query):
    database = table.database
    names_df = table.spark.read.jdbc(
        database.url, f"({query}) q", properties=database.options()
    )
    return {name.lower() for (name,) in names_df.collect()}


def test_reads_config_from_environment_and_hides_password_in_repr():
    database = Database.from_environment(ENVIRONMENT)
    assert database.url.startswith("jdbc:postgresql://db.example:5433/sales%3Feu?")
    assert (
        database.options().items()
        >= {"user": "writer", "password": "p@ss/word"}.items()
    )
    assert "p@ss" not in repr(database)


def test_partial_config_raises_instead_of_falling_back_to_embedded(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setenv("POSTGRES_HOST", "db.example")
    with pytest.raises(
        KeyError, match="POSTGRES_USER, POSTGRES_PASSWORD, POSTGRES_PORT"
    ):
        Database.configured_or_embedded(spark, str(tmp_path))


def test_postgresql_ddl_has_expected_types_primary_key_and_indexes(spark):
    table_ddl, *index_ddl = DatabaseTable(
        spark, Database.from_environment(ENVIRONMENT)
    ).definition()
    assert table_ddl == (
        "CREATE TABLE metrics_in_30_seconds (window_start TIMESTAMP NOT NULL,"
        " product_category VARCHAR(400) NOT NULL,"
        " revenue_per_window_per_category NUMERIC(15, 2) NOT NULL,"
        " avg_order_value_per_category NUMERIC(10, 2) NOT NULL,"
        " order_volume_per_continent INTEGER NOT NULL,"
        " unique_products_ordered_per_window TEXT NOT NULL,"
        " loaded_at TIMESTAMP, PRIMARY KEY (window_start, product_category))"
    )
    assert index_ddl == [
        "CREATE INDEX idx_product_category ON metrics_in_30_seconds (product_category)",
        "CREATE INDEX idx_window_start ON metrics_in_30_seconds (window_start)",
    ]


def test_rejects_invalid_table_name(spark):
    with pytest.raises(ValueError, match="table name"):
        DatabaseTable(spark, Database.from_environment(ENVIRONMENT), "t; DROP TABLE t")


def test_upsert_updates_inserts_and_deletes_by_exact_key(table, rows):
    table.append(
        rows(
            make_metric(0, "A"),
            make_metric(0, "A "),
            make_metric(0, "a"),
            make_metric(30, "A"),
        )
    )
    updates_df = rows(make_metric(0, "A ", "2"), make_metric(0, "A  ", "3"))
    for _ in range(2):
        table.upsert(updates_df, removed=rows(make_metric(30, "A")))
    table.create_if_absent()

    stored_rows = values(table.read(), "product_category", REVENUE)
    assert stored_rows == [("A", 1), ("A ", 2), ("A  ", 3), ("a", 1)]
    assert values(table.read().filter("product_category = 'A'"), REVENUE) == [1]
    tables = query_catalog_names(
        table, "SELECT tablename FROM sys.systables WHERE tabletype = 'T'"
    )
    indexes = query_catalog_names(
        table, "SELECT conglomeratename FROM sys.sysconglomerates"
    )
    assert tables == {table.name} and indexes > {
        "idx_product_category",
        "idx_window_start",
    }


def test_upsert_deduplicates_rows_staged_by_retried_task(table, rows):
    table.upsert(rows(make_metric(0), make_metric(30), make_metric(0)))
    assert values(table.read(), "window_start") == [time_at(0), time_at(30)]


def test_repeated_staging_write_does_not_duplicate_upserts_or_lookups(table, rows):
    metrics_df = rows(*(make_metric(30 * n) for n in range(9)))
    original_send = DatabaseTable._send

    def send_twice(self, df, table_name):
        original_send(self, df, table_name)
        original_send(self, df, table_name)

    with patch.object(DatabaseTable, "_send", send_twice):
        table.upsert(metrics_df)
        assert values(table.read_around(metrics_df)) == values(metrics_df)
    assert values(table.read()) == values(metrics_df)


def test_staging_does_not_require_lock_on_shared_sequence(spark, table):
    metrics_df = generate_metrics(spark, windows=30, categories=10)
    original_send = DatabaseTable._send

    def send_with_sequences_locked(self, df, table_name):
        with self.database._connection(spark) as lock_connection:
            locking_query = "SELECT * FROM sys.syssequences WITH RS"
            result_set = lock_connection.createStatement().executeQuery(locking_query)
            while result_set.next():
                pass
            original_send(self, df, table_name)

    with patch.object(DatabaseTable, "_send", send_with_sequences_locked):
        table.upsert(metrics_df)
    assert values(table.read()) == values(metrics_df)


def test_constraint_violation_leaves_table_unchanged(table, rows):
    table.append(rows(make_metric(0)))
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        table.append(rows(make_metric(30), make_metric(0)))
    with pytest.raises(Py4JJavaError, match="NULL"):
        table.upsert(
            rows(make_metric(0, revenue="2"), make_metric(30, **{PRODUCTS: None}))
        )
    with pytest.raises(Py4JJavaError, match="NULL"):
        table.upsert(rows(make_metric(0, **{VOLUME: None})))
    assert values(table.read(), "window_start", REVENUE) == [(time_at(0), 1)]


def test_copy_writes_in_parallel_without_staging(spark, table, tasks):
    metrics_df = generate_metrics(spark, windows=30, categories=10)
    with tasks() as task_metrics, patch.object(
        DatabaseTable, "_create_stage", side_effect=AssertionError
    ):
        table.copy(metrics_df)
    rows_per_writer = [
        task.shuffled_rows for task in task_metrics if task.shuffled_rows > 50
    ]
    assert rows_per_writer == [pytest.approx(100, abs=10)] * table.connections
    assert values(table.read()) == values(metrics_df)


def test_copy_is_idempotent_when_tasks_retry_after_commit(table, rows):
    metrics_df = rows(
        *(
            make_metric(30 * n, loaded_at=time_at(n) if n % 2 else None)
            for n in range(9)
        )
    )
    original_send = DatabaseTable._send
    committed_row_counts = [3]

    def send_with_partial_retry(self, df, table_name):
        if table_name == table.name and committed_row_counts:
            original_send(self, df.limit(committed_row_counts.pop()), table_name)
        original_send(self, df, table_name)

    with patch.object(DatabaseTable, "_send", send_with_partial_retry):
        table.copy(metrics_df)
    table.copy(metrics_df)
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        table.copy(rows(make_metric(0, revenue="2")))
    assert values(table.read()) == values(metrics_df)


def test_key_and_category_filters_are_pushed_down(spark, table, rows, tasks):
    old_metric = make_metric(-20_000 * DAY, "O'Neill")
    table.copy(
        generate_metrics(spark, windows=50, categories=20).union(rows(old_metric))
    )
    unmatched_keys = [make_metric(0, "7 "), make_metric(1, "7"), make_metric(0, None)]
    keys_df = rows(old_metric, *[make_metric(1_470, "7")] * 3, *unmatched_keys)

    with tasks() as task_metrics:
        key_matches = values(table.read_around(keys_df), *KEY)
        category_matches = values(
            table.read_categories(["O'Neill", "7", "8 ", "x" * 40_000]), KEY[1]
        )

    assert key_matches == [(time_at(-20_000 * DAY), "O'Neill"), (time_at(1_470), "7")]
    assert (
        category_matches == ["7"] * 50 + ["O'Neill"]
        and table.read_categories([]).isEmpty()
    )
    assert sum(task.scanned_rows for task in task_metrics) < 150


def test_stream_reuses_staging_table_across_batches(table, rows):
    def list_staging_tables() -> set[str]:
        return query_catalog_names(
            table, "SELECT tablename FROM sys.systables WHERE tablename LIKE 'STAGE%'"
        )

    drop_staging_table = table.keep_stage()
    table.upsert(rows(make_metric(0), make_metric(30)))
    (staging_table,) = list_staging_tables()
    table.upsert(rows(make_metric(60)), removed=rows(make_metric(0)))
    assert list_staging_tables() == {staging_table}
    drop_staging_table()
    assert not list_staging_tables() and values(table.read(), "window_start") == [
        time_at(30),
        time_at(60),
    ]


@pytest.mark.parametrize("readers", [1, 2, 7])
def test_parallel_reads_return_each_row_exactly_once(spark, table, rows, readers):
    window_starts = [-20_000 * DAY, 0, 1e-6, 30, 60, 9_000, DAY]
    metrics_df = rows(
        *(make_metric(start, **{PRODUCTS: "é" * 40_000}) for start in window_starts)
    )
    table.overwrite(metrics_df)
    reader = DatabaseTable(spark, table.database, connections=readers)
    assert values(reader.read()) == values(metrics_df)
    assert values(reader.read_range(time_at(1e-6), time_at(60)), "window_start") == [
        time_at(1e-6),
        time_at(30),
    ]


def test_read_partitions_are_balanced_with_outlier_timestamp(table, rows):
    table.append(
        rows(make_metric(-20_000 * DAY), *(make_metric(900 * n) for n in range(299)))
    )
    partition_sizes = values(
        table.read().groupBy(F.spark_partition_id()).count(), "count"
    )
    assert partition_sizes == [pytest.approx(100, abs=2)] * table.connections


@pytest.fixture
def jvm_in_california(spark):
    timezone_class = spark._jvm.java.util.TimeZone
    original_timezone = timezone_class.getDefault()
    timezone_class.setDefault(timezone_class.getTimeZone("America/Los_Angeles"))
    yield
    timezone_class.setDefault(original_timezone)


def test_timestamps_are_stored_unchanged_regardless_of_jvm_timezone(
    jvm_in_california, table, rows
):
    dst_gap = datetime(2024, 3, 10, 2, 30, 0, 1)
    dst_overlap = datetime(2024, 11, 3, 1, 30)
    timestamps = [datetime.min, time_at(0), dst_gap, dst_overlap, datetime.max]
    table.append(
        rows(*(make_metric(window_start=ts, loaded_at=ts) for ts in timestamps))
    )

    assert values(table.read(), "window_start", "loaded_at") == [
        (ts, ts) for ts in timestamps
    ]
    assert values(table.read_range(time_at(1), time_at(3 * HOUR)), "window_start") == [
        dst_gap
    ]
    hours = query_catalog_names(
        table, f"SELECT TRIM(CHAR(HOUR(window_start))) AS h FROM {table.name}"
    )
    assert hours == {"0", "1", "2", "23"}
