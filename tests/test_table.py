"""Tests for DailyTable: atomic appends, overwrites, upserts and deletes by key."""

import shutil
from datetime import timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ordertide.functions.clock import DAY
from ordertide.schemas import KEY, METRICS, REVENUE, VOLUME
from ordertide.sources.journal import Journal
from ordertide.sources.log import ARCHIVE
from ordertide.sources.store import METRICS_LAYOUT
from ordertide.sources.table import BatchId, DailyTable, vacuum_replaced_folders
from tests.builders import time_at, make_df, generate_metrics, make_metric, values


@pytest.fixture
def table(spark, tmp_path):
    return DailyTable(spark, str(tmp_path), METRICS_LAYOUT)


@pytest.fixture
def rows(spark):
    return lambda *metrics: make_df(spark, METRICS, metrics)


def data_files(folder: Path) -> set[Path]:
    return set(folder.rglob("*.parquet"))


def test_new_table_is_empty_with_expected_schema(table):
    assert table.read().schema == METRICS and table.read().isEmpty()


def test_random_writes_match_reference_model(spark, tmp_path, rows):
    table = DailyTable(spark, str(tmp_path), METRICS_LAYOUT, merge_at=2)
    rng, model = Random(1), {}
    keys = [
        (seconds, name) for seconds in (0, 30, DAY, 2 * DAY) for name in ("A", "A ")
    ]
    for step in range(16):
        sampled_keys = rng.sample(keys, 4)
        written_keys, deleted_keys = sampled_keys[:2], sampled_keys[2:]
        if step % 4 == 3:
            written_keys, deleted_keys = [
                key for key in sampled_keys if key not in model
            ], []
            table.append(rows(*(make_metric(*key, str(step)) for key in written_keys)))
        else:
            updates_df = rows(*(make_metric(*key, str(step)) for key in written_keys))
            table.upsert(
                updates_df, removed=rows(*(make_metric(*key) for key in deleted_keys))
            )
        model = {key: value for key, value in model.items() if key not in deleted_keys}
        model |= dict.fromkeys(written_keys, step)
        expected = sorted(
            (time_at(seconds), name, value) for (seconds, name), value in model.items()
        )
        assert values(table.read(), *KEY, REVENUE) == expected
    table.compact()
    assert (
        values(DailyTable.open(spark, str(tmp_path)).read(), *KEY, REVENUE) == expected
    )
    assert len(table.read().inputFiles()) == len(table.days())


def test_upsert_writes_only_upserted_rows(tmp_path, table, rows):
    table.overwrite(rows(*(make_metric(30 * n) for n in range(50)), make_metric(DAY)))
    files_before = data_files(tmp_path)
    table.upsert(rows(make_metric(0, revenue="2")))
    assert files_before < data_files(tmp_path)
    assert [
        pq.read_metadata(path).num_rows for path in data_files(tmp_path) - files_before
    ] == [1]


def test_small_upserts_are_compacted_without_rewriting_partition(spark, tmp_path, rows):
    table = DailyTable(spark, str(tmp_path), METRICS_LAYOUT, merge_at=2)
    table.overwrite(generate_metrics(spark, windows=100, categories=10))
    base_files = data_files(tmp_path)
    for step in range(4):
        table.upsert(rows(make_metric(30 * step, "new")))
    assert (
        max(
            pq.read_metadata(path).num_rows
            for path in data_files(tmp_path) - base_files
        )
        == 4
    )
    assert (
        table.read().count() == 1_004
        and len(table.read().inputFiles()) == len(base_files) + 1
    )


def test_large_partition_is_clustered_by_category(spark, tmp_path, setting, table):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    table.overwrite(generate_metrics(spark, windows=200, categories=100))
    file_stats = [
        pq.read_metadata(f).row_group(0).column(1).statistics
        for f in data_files(tmp_path)
    ]
    assert (
        len(file_stats) == 8
        and sum(stats.min <= "42" <= stats.max for stats in file_stats) <= 2
    )


def test_files_are_partitioned_by_day_and_sorted_by_category(tmp_path, table, rows):
    table.overwrite(
        rows(
            make_metric(0, "B"),
            make_metric(30, "A"),
            make_metric(60, "B"),
            make_metric(DAY, "C"),
        )
    )
    (first_day_file,) = data_files(tmp_path / "day=2024-03-10")
    assert pq.ParquetFile(first_day_file).read()["product_category"].to_pylist() == [
        "A",
        "B",
        "B",
    ]
    range_df = table.read_range(time_at(30), time_at(60))
    assert values(range_df, *KEY) == [(time_at(30), "A")]
    assert range_df.inputFiles() == [first_day_file.as_uri().replace("%3D", "=")]


def test_failed_write_leaves_table_unchanged(table, rows):
    table.overwrite(rows(make_metric(0), make_metric(DAY)))
    rows_before = values(table.read())
    fails_on_b = F.when(
        F.col("product_category") == "B", F.raise_error("lost")
    ).otherwise(2)
    with pytest.raises(PySparkException, match="lost"):
        table.overwrite(
            rows(make_metric(0), make_metric(DAY, "B")).withColumn(VOLUME, fails_on_b)
        )
    assert values(table.read()) == rows_before


def test_uncommitted_files_are_ignored(table, rows, crash):
    table.overwrite(rows(make_metric(0)))
    with crash(Journal, "add"):
        table.upsert(rows(make_metric(0, revenue="2"), make_metric(DAY)))
    assert values(table.read(), REVENUE) == [Decimal(1)]
    assert len(table.obsolete_folders()) == 2


def test_append_is_idempotent_per_batch_id(spark, tmp_path, table, rows):
    table.append(rows(make_metric(0)), BatchId("first", 0))
    reopened_table = DailyTable.open(spark, str(tmp_path))
    reopened_table.append(rows(make_metric(0)), BatchId("first", 0))
    reopened_table.append(rows(make_metric(30)), BatchId("second", 0))
    assert values(table.read(), "window_start") == [time_at(0), time_at(30)]


def test_reads_have_snapshot_isolation(table, rows):
    table.overwrite(rows(make_metric(0)))
    snapshot_df = table.read()
    table.overwrite(rows(make_metric(30)))
    assert values(snapshot_df, "window_start") == [time_at(0)]
    assert values(table.read_version(1)) == values(snapshot_df)


def test_cleanup_deletes_only_files_written_by_current_run(spark, tmp_path, rows):
    DailyTable(spark, str(tmp_path / "original"), METRICS_LAYOUT).overwrite(
        rows(make_metric(0))
    )
    folder = shutil.copytree(tmp_path / "original", tmp_path / "of-earlier-run")
    (folder / "notes.txt").write_text("someone else's")
    (previous_run_file,) = data_files(folder)

    table = DailyTable(spark, str(folder), METRICS_LAYOUT, reader_grace=timedelta(0))
    for revenue in "234":
        table.overwrite(rows(make_metric(0, revenue=revenue)))

    assert len(data_files(folder)) == 2 and (folder / "notes.txt").exists()
    assert table.obsolete_folders() == [str(previous_run_file.parent)]


def test_overwritten_table_reads_as_plain_parquet_after_vacuum(
    spark, tmp_path, table, rows
):
    table.overwrite(rows(make_metric(0), make_metric(DAY)))
    DailyTable.open(spark, str(tmp_path)).overwrite(rows(make_metric(0, revenue="2")))
    vacuum_replaced_folders(str(tmp_path))
    assert values(spark.read.parquet(str(tmp_path)).drop("day", "write")) == values(
        table.read()
    )


def test_journal_detects_concurrent_write_conflict(spark, tmp_path):
    first = Journal(spark, str(tmp_path))
    second = Journal(spark, str(tmp_path))
    first.add(0, {"by": "first"})
    with pytest.raises(FileExistsError):
        second.add(0, {"by": "second"})
    assert second.latest() == (1, {"by": "first"})


def test_long_running_writer_bounds_file_count_and_journal_history(
    spark, tmp_path, rows
):
    table = DailyTable(spark, str(tmp_path / "table"), METRICS_LAYOUT, merge_at=2)
    for number in range(5):
        table.append(rows(make_metric(30 * number)), BatchId("stream", number))
    assert table.read().count() == 5 and len(table.read().inputFiles()) <= 2
    assert table.has_applied(BatchId("stream", 4))

    previous_run_journal = Journal(spark, str(tmp_path / "journal"))
    previous_run_journal.add(0, {})
    journal = Journal(spark, str(tmp_path / "journal"), history=2)
    for number in range(1, 6):
        journal.add(number, {"n": number})
    assert sorted(int(path.stem) for path in tmp_path.glob("journal/*.json")) == [
        1,
        5,
        6,
    ]
    assert previous_run_journal.latest() == (6, {"n": 5})


def test_read_rejects_schema_mismatch(spark, tmp_path, table, rows):
    table.overwrite(rows(make_metric(0)))
    with pytest.raises(ValueError, match="holds struct<window_start"):
        DailyTable(spark, str(tmp_path), ARCHIVE).read()
