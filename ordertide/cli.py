"""Command-line interface: ``python -m ordertide <command> --help``.

Each command is a registered function whose parameters after the Spark session become its options.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from typing import get_args

from pyspark.sql import SparkSession

from ordertide.operators.loads import ConflictPolicy
from ordertide.operators.lookups import filter_by_category, filter_by_keys
from ordertide.operators.metrics import ProductScope
from ordertide.plans import (
    catch_up,
    late_repair,
    load,
    migrate,
    rebuild,
    replay,
    retention,
    rollups,
    transcode,
)
from ordertide.queries.catalog import all_queries
from ordertide.revisions import REVISIONS
from ordertide.schemas import (
    KEY_LOOKUP,
    LANDED_ORDER,
    METRICS,
    OFFSET_COMMIT,
    STAGED_METRICS,
)
from ordertide.session import get_session
from ordertide.sources.database import Database
from ordertide.sources.database_table import DatabaseTable
from ordertide.sources.log import ORDER_TOPIC, RETENTION_HOURS
from ordertide.sources.parquet import read_files, stream_files
from ordertide.sources.store import MetricsStore
from ordertide.sources.table import DailyTable, vacuum_replaced_folders
from ordertide.streaming import (
    alerts,
    archive,
    closed_windows,
    live_tables,
    metrics,
    watermark,
)
from ordertide.streaming.runner import LogJob, OrderJob, Run

LOG_JOBS: dict[str, LogJob] = {
    "continent-volume": live_tables.stream_continent_volume,
    "partition-traffic": live_tables.stream_partition_traffic,
    "reject-rate": live_tables.stream_reject_rate,
}
ORDER_JOBS: dict[str, OrderJob] = {
    "metrics": metrics.stream_orders_to_table,
    "deduplicated": metrics.stream_distinct_orders,
    "by-arrival": metrics.stream_by_arrival,
    "closed-windows": closed_windows.stream_closed_windows,
    "admitted-sales": watermark.stream_admitted_sales,
    "sliding-revenue": live_tables.stream_sliding_revenue,
    "hourly-rollup": live_tables.stream_hourly_rollup,
    "product-estimates": live_tables.stream_product_estimates,
    "spikes": alerts.stream_volume_spikes,
    "silences": alerts.stream_silences,
}
# These jobs close windows as time advances, so they read a backlog in a single batch, because its
# files may overlap in time.
_WINDOW_CLOSING_JOBS = {"by-arrival", "closed-windows", "admitted-sales"}

_POSTGRES = "postgres"
_TIME_OPTION = {"type": datetime.fromisoformat, "metavar": "TIME"}
_OPTIONS = {
    "source": {
        "help": "the order log: kafka://host:port, a Parquet path or an archive"
    },
    "destination": {"help": "the log to write to: kafka://host:port or a folder"},
    "topic": {"help": "the topic that holds the orders"},
    "orders": {"help": "Parquet files of typed orders"},
    "rows": {"help": "Parquet files of metric rows"},
    "staged": {"help": "Parquet files of staged metric rows, with row_id and load_id"},
    "commits": {"help": "Parquet files of the consumers' saved offsets"},
    "group": {"help": "the consumer group to take over from"},
    "table": {"help": "the table folder"},
    "rollup": {"help": "the table folder of the hourly totals"},
    "archive_folder": {"help": "the archive of the log"},
    "quarantine": {"help": "the folder for rejected rows"},
    "output": {"help": "a new folder for the result"},
    "checkpoint": {"help": "the stream's checkpoint folder; reuse it to resume"},
    "trigger": {
        "help": "a batch interval like '30 seconds'; without one, stop when caught up"
    },
    "lateness_seconds": {
        "type": int,
        "help": "close windows this long after their end",
    },
    "log_job": {"choices": LOG_JOBS},
    "order_job": {"choices": ORDER_JOBS},
    "positions": {"help": "the folder for the read positions that this job saves"},
    "database": {
        "help": f"'{_POSTGRES}' for the one that POSTGRES_* names, or a local folder"
    },
    "start": _TIME_OPTION | {"help": "the start of the range, inclusive"},
    "end": _TIME_OPTION | {"help": "the end of the range, exclusive"},
    "category": {
        "action": "append",
        "help": "a category to keep; may be given several times",
    },
    "loaded_at": _TIME_OPTION | {"help": "the load time to stamp; now if left out"},
    "keys": {
        "help": "Parquet files with the window_start and product_category to look up"
    },
    "keep_history": {
        "action": "store_true",
        "help": "keep the rows from before the log's start",
    },
    "as_of": _TIME_OPTION | {"help": "the time to count back from; now if left out"},
    "hours": {"type": int, "help": "how long records are kept"},
    "on_conflict": {
        "choices": get_args(ConflictPolicy),
        "help": "what to do if a key exists",
    },
    "product_scope": {
        "choices": get_args(ProductScope),
        "help": "whose products a row lists",
    },
    "revision": {"choices": list(REVISIONS)},
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "data": {
        "help": "a folder with order_events.parquet, order_log.parquet and the other tables"
    },
}
_COMMANDS: dict[str, Callable[..., None]] = {}


def _command(function: Callable[..., None]) -> Callable[..., None]:
    _COMMANDS[function.__name__.strip("_").replace("_", "-")] = function
    return function


@_command
def _stream_database(
    spark,
    source,
    checkpoint,
    quarantine,
    topic=ORDER_TOPIC,
    trigger=None,
    lateness_seconds=None,
    database=_POSTGRES,
):
    """Stream the order log into the metrics table in the database."""
    table = _open_database_table(spark, database)
    run_config = Run(checkpoint, trigger)
    job = metrics.stream_log_to_database(
        spark, source, topic, table, quarantine, run_config, lateness_seconds
    )
    job.wait()


@_command
def _stream_table(
    spark,
    source,
    table,
    checkpoint,
    topic=ORDER_TOPIC,
    trigger=None,
    lateness_seconds=None,
):
    """Stream the order log into a metrics table folder."""
    run_config = Run(checkpoint, trigger)
    metrics.stream_log_to_table(
        spark, source, topic, table, run_config, lateness_seconds
    ).wait()


@_command
def _archive(
    spark,
    source,
    archive_folder,
    checkpoint,
    topic=ORDER_TOPIC,
    trigger=None,
    hours=None,
):
    """Archive the raw order log, partitioned by day."""
    run_config = Run(checkpoint, trigger)
    archive.archive_log(spark, source, topic, archive_folder, run_config, hours).wait()


@_command
def _stream_log(
    spark, log_job, source, table, checkpoint, topic=ORDER_TOPIC, trigger=None
):
    """Run the selected streaming job to update a table from the order log."""
    LOG_JOBS[log_job](spark, source, topic, table, Run(checkpoint, trigger)).wait()


@_command
def _stream_orders(spark, order_job, orders, table, checkpoint, trigger=None):
    """Run the selected streaming job to update a table from a landing folder of typed orders."""
    orders_df = stream_files(
        spark, orders, LANDED_ORDER, split_backlog=order_job not in _WINDOW_CLOSING_JOBS
    )
    ORDER_JOBS[order_job](orders_df, table, Run(checkpoint, trigger)).wait()


@_command
def _rebuild(
    spark,
    source,
    table,
    topic=ORDER_TOPIC,
    loaded_at=None,
    keep_history=False,
    database=None,
):
    """Rebuild the metrics table from the log. With a database, the folder only holds rejects."""
    store = _open_store(spark, table, database)
    if keep_history:
        coverage = rebuild.rebuild_keeping_history(
            spark, source, topic, store, loaded_at
        )
        print(
            f"The log starts at {coverage.log_start}. Kept rows that have orders in it:"
        )
        coverage.uncovered.show()
    else:
        rebuild.rebuild_from_log(spark, source, topic, store, loaded_at)


@_command
def _summarize(spark, orders, table, loaded_at=None, product_scope="category"):
    """Rebuild the whole metrics table from typed orders."""
    orders_df = read_files(spark, orders, LANDED_ORDER)
    rebuild.rebuild_from_orders(orders_df, table, loaded_at, product_scope)


@_command
def _replay(
    spark, source, table, start, end, topic=ORDER_TOPIC, loaded_at=None, database=None
):
    """Recompute a time range from the log. With a database, the folder only holds rejects."""
    store = _open_store(spark, table, database)
    replay.replay(spark, source, topic, store, start, end, loaded_at)


@_command
def _catch_up(
    spark, source, group, commits, positions, table, topic=ORDER_TOPIC, database=None
):
    """Resume from a stopped consumer's offsets. With a database, the folder only holds rejects."""
    commits_df = read_files(spark, commits, OFFSET_COMMIT)
    store = _open_store(spark, table, database)
    catch_up.catch_up(spark, source, topic, group, commits_df, store, positions)


@_command
def _repair(spark, orders, table, loaded_at=None, database=None):
    """Recompute the rows affected by quarantined late orders, using typed orders."""
    orders_df = read_files(spark, orders, LANDED_ORDER)
    late_repair.repair_late_orders(
        orders_df, _open_store(spark, table, database), loaded_at
    )


@_command
def _repair_from_log(
    spark, source, table, topic=ORDER_TOPIC, loaded_at=None, database=None
):
    """Recompute the rows affected by quarantined late orders, using the log.

    With a database, the folder is the stream's quarantine.
    """
    late_repair.repair_from_log(
        spark, source, topic, _open_store(spark, table, database), loaded_at
    )


@_command
def _write_table(spark, rows, table):
    """Validate metric rows and write them to a table folder."""
    load.write_table(read_files(spark, rows, METRICS), table)


@_command
def _validate(spark, staged, output):
    """Split staged rows into valid and invalid rows without loading them."""
    load.split_by_validity(read_files(spark, staged, STAGED_METRICS), output)


@_command
def _load(spark, staged, table, on_conflict="replace"):
    """Apply staged loads to a table folder."""
    load.load_metrics(read_files(spark, staged, STAGED_METRICS), table, on_conflict)


@_command
def _load_database(spark, staged, quarantine, database=_POSTGRES):
    """Merge staged loads into the database table."""
    staged_df = read_files(spark, staged, STAGED_METRICS)
    changes_df = load.merge_into_database(
        staged_df, _open_database_table(spark, database), quarantine
    )
    changes_df.groupBy("change_kind").count().show()


@_command
def _copy_to_database(spark, table, database=_POSTGRES):
    """Copy a table folder into the database table."""
    load.copy_to_database(
        read_files(spark, table, METRICS), _open_database_table(spark, database)
    )


@_command
def _export_database(spark, output, category=None, keys=None, database=_POSTGRES):
    """Export the database table as plain Parquet, optionally filtered by category or key."""
    table = _open_database_table(spark, database)
    if keys:
        df = table.read_around(read_files(spark, keys, KEY_LOOKUP))
    else:
        df = table.read_categories(category) if category else table.read()
    (filter_by_category(df, category) if category else df).write.parquet(output)


@_command
def _roll_up(spark, table, rollup, staged=None):
    """Build a table's hourly rollup, or refresh only the hours affected by loaded staged rows."""
    if staged:
        daily_table = DailyTable.open(spark, table)
        staged_df = read_files(spark, staged, STAGED_METRICS)
        affected_days_df = REVISIONS[daily_table.layout.revision].from_stored(
            daily_table.read_around(staged_df)
        )
        rollups.refresh_rollup(affected_days_df, staged_df, rollup)
    else:
        rollups.build_rollup(read_files(spark, table, METRICS), rollup)


@_command
def _migrate(spark, table, revision):
    """Upgrade or downgrade a table folder to a schema revision."""
    migrate.migrate(spark, table, revision)


@_command
def _decode(spark, source, output, topic=ORDER_TOPIC):
    """Decode the log and write orders and rejected records to separate folders."""
    transcode.decode_log(spark, source, topic, output)


@_command
def _publish(spark, orders, destination, quarantine, topic=ORDER_TOPIC):
    """Publish typed orders to the log as messages."""
    orders_df = read_files(spark, orders, LANDED_ORDER)
    transcode.publish_orders(orders_df, destination, topic, quarantine)


@_command
def _expire(spark, archive_folder, as_of=None, hours=RETENTION_HOURS):
    """Expire old records from a log archive and list the subfolders that can be deleted."""
    obsolete_folders = retention.expire_archive(
        spark, archive_folder, as_of or datetime.now(UTC), hours
    )
    for folder in obsolete_folders:
        print(folder)


@_command
def _compact(spark, table):
    """Compact the small files that a stream has appended to each daily partition of a table."""
    DailyTable.open(spark, table).compact()


@_command
def _obsolete(spark, table):
    """List a table's replaced and expired subfolders, which can be deleted."""
    for folder in DailyTable.open(spark, table).obsolete_folders():
        print(folder)


@_command
def _export(spark, table, output, start=None, end=None, category=None, keys=None):
    """Export a table as plain Parquet, optionally filtered by time range, category or key."""
    df = DailyTable.open(spark, table).read_range(start, end)
    if keys:
        df = filter_by_keys(df, read_files(spark, keys, KEY_LOOKUP))
    (filter_by_category(df, category) if category else df).write.parquet(output)


@_command
def _query(spark, name, data, output=None):
    """Run a predefined query over a data folder, and write its result or show the first rows."""
    result_df = all_queries()[name](spark, data)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show()


def _open_database_table(spark: SparkSession, database: str) -> DatabaseTable:
    if database == _POSTGRES:
        return DatabaseTable(spark, Database.from_environment())
    return DatabaseTable(spark, Database.embedded(spark, database))


def _open_store(spark: SparkSession, folder: str, database: str | None) -> MetricsStore:
    if database is None:
        return MetricsStore.in_folder(spark, folder)
    return MetricsStore.in_database(_open_database_table(spark, database), folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ordertide")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        _, *options = inspect.signature(function).parameters.values()
        for option in options:
            is_required = option.default is inspect.Parameter.empty
            subparser.add_argument(
                f"--{option.name.replace('_', '-')}",
                required=is_required,
                default=None if is_required else option.default,
                **_OPTIONS[option.name],
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    logging.basicConfig()
    logging.getLogger("ordertide").setLevel(logging.INFO)
    try:
        _COMMANDS[command](get_session(f"ordertide {command}"), **options)
    finally:
        vacuum_replaced_folders()
