"""Tests for rebuild, replay, catch-up, repair, retention and migration. Malformed messages are synthetic."""

import shutil

import pytest

from ordertide.functions.clock import DAY, HOUR
from ordertide.plans.catch_up import catch_up
from ordertide.plans.migrate import migrate
from ordertide.plans.replay import replay, align_to_windows
from ordertide.plans.retention import expire_archive
from ordertide.schemas import LOG_RECORD, METRICS, OFFSET_COMMIT, VOLUME
from ordertide.sources.database import Database
from ordertide.sources.database_table import DatabaseTable
from ordertide.sources.journal import Journal
from ordertide.sources.log import ARCHIVE
from ordertide.sources.store import MetricsStore
from ordertide.sources.table import DailyTable
from tests.builders import (
    add_parquet_file,
    time_at,
    make_df,
    order,
    make_record,
    values,
)


@pytest.fixture(params=["folder", "database"])
def any_store(request, spark, tmp_path):
    if request.param == "folder":
        return MetricsStore.in_folder(spark, str(tmp_path / "table"))
    table = DatabaseTable(
        spark, Database.embedded(spark, str(tmp_path / "db")), connections=2
    )
    return MetricsStore.in_database(table, str(tmp_path / "quarantine"))


def test_replay_scans_full_log_and_reports_incomplete_coverage(spark, tmp_path, caplog):
    offset_times = enumerate([-HOUR, 0, HOUR, 5 * DAY], 1)
    records = [
        make_record(offset, order(0), record_time=time_at(seconds))
        for offset, seconds in offset_times
    ]
    source = add_parquet_file(
        tmp_path / "log", LOG_RECORD, [make_record(0, order(-2 * HOUR)), *records]
    )
    store = MetricsStore.in_folder(spark, str(tmp_path / "table"))

    assert replay(
        spark, source, "orders", store, time_at(0), time_at(30)
    ).uncovered.isEmpty()
    assert (
        values(store.table.read(), VOLUME) == [4]
        and "the log starts" not in caplog.text
    )

    coverage = replay(spark, source, "orders", store, time_at(-DAY), time_at(30))
    assert coverage.log_start == time_at(-HOUR) and "1 earlier rows" in caplog.text
    assert values(coverage.uncovered, "window_start") == [time_at(-2 * HOUR)]


def test_align_to_windows_preserves_aligned_range_and_rejects_empty_range():
    assert align_to_windows(time_at(30), time_at(60)) == (time_at(30), time_at(60))
    with pytest.raises(ValueError, match="empty"):
        align_to_windows(time_at(40), time_at(40))


def test_catch_up_saves_offsets_last_and_is_idempotent(spark, tmp_path, crash):
    log_dir = tmp_path / "log"
    offsets_dir = tmp_path / "positions"
    store = MetricsStore.in_folder(spark, str(tmp_path / "table"))
    consumed = [
        make_record(10, order(0)),
        make_record(11, order(30)),
        make_record(12, b"read"),
    ]
    unconsumed = [make_record(13, order(31)), make_record(15, b"unread")]
    never_committed = [make_record(4, order(60), record_partition=1)]
    source = add_parquet_file(
        log_dir, LOG_RECORD, consumed + unconsumed + never_committed
    )
    commit = {"consumer_group": "writer", "topic": "orders", "record_partition": 0}
    commit_history = [
        commit | {"commit_id": 1, "next_offset": 16},
        commit | {"commit_id": 2, "next_offset": 13},
        commit | {"commit_id": 3, "next_offset": 0, "consumer_group": "other"},
    ]

    def run_catch_up():
        commits_df = make_df(spark, OFFSET_COMMIT, commit_history)
        catch_up(spark, source, "orders", "writer", commits_df, store, str(offsets_dir))

    with crash(MetricsStore, "replace_keys"):
        run_catch_up()
    assert not offsets_dir.exists()

    run_catch_up()
    assert values(store.table.read(), "window_start", VOLUME) == [
        (time_at(30), 2),
        (time_at(60), 1),
    ]
    assert values(store.quarantine.messages.read(), "record_value") == [b"unread"]
    offsets_df = DailyTable.open(spark, str(offsets_dir)).read()
    assert values(offsets_df, "record_partition", "next_offset") == [(0, 16), (1, 5)]

    files_before = set(tmp_path.rglob("*"))
    run_catch_up()
    assert set(tmp_path.rglob("*")) == files_before

    add_parquet_file(log_dir, LOG_RECORD, [make_record(16, order(61))])
    run_catch_up()
    assert values(store.table.read(), "window_start", VOLUME) == [
        (time_at(30), 2),
        (time_at(60), 2),
    ]


def test_catch_up_shuffles_only_keys_of_unconsumed_orders(spark, tmp_path, tasks):
    records = [make_record(offset, order(30 * offset - 30)) for offset in range(2_000)]
    source = add_parquet_file(
        tmp_path / "log", LOG_RECORD, [*records, make_record(2_000, order(-1))]
    )
    commit = {
        "commit_id": 1,
        "consumer_group": "g",
        "topic": "orders",
        "record_partition": 0,
    }
    commits_df = make_df(spark, OFFSET_COMMIT, [commit | {"next_offset": 2_000}])
    store = MetricsStore.in_folder(spark, str(tmp_path / "table"))
    with tasks() as task_metrics:
        coverage = catch_up(
            spark, source, "orders", "g", commits_df, store, str(tmp_path / "saved")
        )
    assert sum(task.shuffled_rows for task in task_metrics) < 100
    assert (
        values(store.table.read(), VOLUME) == values(coverage.uncovered, VOLUME) == [2]
    )


def test_retention_rewrites_only_cutoff_day_partition(spark, tmp_path, crash):
    times = [-DAY, HOUR - 1e-6, HOUR, DAY, 30 * DAY]
    records = [
        make_record(offset, None, record_time=time_at(seconds))
        for offset, seconds in enumerate(times)
    ]
    archive = DailyTable(spark, str(tmp_path), ARCHIVE)
    archive.overwrite(make_df(spark, LOG_RECORD, records))
    later_files = archive.read(["2024-03-11"]).inputFiles()

    with crash(Journal, "add"):
        expire_archive(spark, str(tmp_path), as_of=time_at(169 * HOUR))
    assert archive.read().count() == 5
    for _ in range(2):
        (uncommitted_path,) = expire_archive(
            spark, str(tmp_path), as_of=time_at(169 * HOUR)
        )

    assert (
        values(archive.read(), "record_offset") == [2, 3, 4] and archive.version() == 2
    )
    assert archive.read(["2024-03-11"]).inputFiles() == later_files
    assert "day=2024-03-10" in uncommitted_path and not list(
        tmp_path.glob("day=2024-03-09/*")
    )


def test_retention_deletes_current_run_files_and_reports_previous_run_files(
    spark, tmp_path
):
    records = [
        make_record(offset, None, record_time=time_at(seconds))
        for offset, seconds in enumerate([-DAY, 0, HOUR])
    ]
    current_run_dir = str(tmp_path / "own")
    DailyTable(spark, current_run_dir, ARCHIVE).overwrite(
        make_df(spark, LOG_RECORD, records)
    )
    previous_run_dir = str(
        shutil.copytree(current_run_dir, tmp_path / "of-earlier-run")
    )

    assert expire_archive(spark, current_run_dir, as_of=time_at(169 * HOUR)) == []
    orphaned_paths = expire_archive(spark, previous_run_dir, as_of=time_at(169 * HOUR))

    assert values(spark.read.parquet(current_run_dir), "record_offset") == [2]
    assert values(spark.read.parquet(*orphaned_paths), "record_offset") == [0, 1, 2]
    assert values(DailyTable.open(spark, previous_run_dir).read(), "record_offset") == [
        2
    ]
