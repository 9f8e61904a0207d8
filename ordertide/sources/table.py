"""Parquet tables partitioned by day, with atomic commits.

Overwriting Parquet in place loses rows if the job fails midway. Instead, every write goes to new
subfolders, ``day=<date>/write=<id>``, and becomes visible once a journal entry references them.

Late orders make each batch touch many partitions, which are too large to rewrite every time.
Upserts are therefore merge-on-read: only the changed rows are written, as a patch that is applied
at read time.
"""

import logging
import time
from collections.abc import Collection, Iterable
from dataclasses import replace
from datetime import datetime, timedelta
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from ordertide.functions.clock import as_utc, in_time_range
from ordertide.schemas import LONG, extend_schema
from ordertide.sources.files import Folder
from ordertide.sources.journal import Journal
from ordertide.sources.layout import Layout, Snapshot, list_subfolders

_JOURNAL_DIR = "_journal"
_JOURNAL_ENTRY_GLOB = f"{_JOURNAL_DIR}/*.json"

_log = logging.getLogger(__name__)

# Subfolders written by this process, and the replacement time of those it has since replaced. No
# other subfolder is ever deleted.
_owned_folders: set[str] = set()
_replaced_owned_folders: dict[tuple[Folder, str], float] = {}


def vacuum_replaced_folders(
    table_folder: str | None = None, grace: timedelta = timedelta(0)
) -> None:
    """Delete subfolders that this process wrote and then replaced at least ``grace`` ago.

    Applies to all tables unless ``table_folder`` is given.
    """
    for (folder, name), replaced_at in _replaced_owned_folders.copy().items():
        matches_table = table_folder is None or folder.path == table_folder.rstrip("/")
        if matches_table and time.monotonic() - replaced_at >= grace.total_seconds():
            folder.remove(name)
            _replaced_owned_folders.pop((folder, name), None)


class BatchId(NamedTuple):
    """Identifies a stream's micro-batch, so that a replay after a crash can be detected."""

    stream: str
    number: int


class DailyTable:
    """A day-partitioned table that supports a single writer and any number of readers.

    Small writes are compacted in groups of ``merge_at``, through at most ``merges`` tiers, which
    bounds both the subfolders per partition and the cost of any one commit. Only :meth:`compact`
    compacts whole partitions. Subfolders that this process wrote and later replaced are deleted
    after ``reader_grace``, so in-flight reads can finish; :meth:`obsolete_folders` lists the rest.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: Layout,
        merge_at: int = 12,
        merges: int = 2,
        reader_grace: timedelta = timedelta(minutes=30),
    ):
        self.spark = spark
        self.layout = layout
        self._folder = Folder(spark, path)
        self._journal = Journal(spark, self._folder / _JOURNAL_DIR)
        self._merge_at, self._merges = merge_at, merges
        self._reader_grace = reader_grace

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        folder = Folder(spark, path)
        return (
            folder.exists()
            and not folder.is_file()
            and bool(folder.glob(_JOURNAL_ENTRY_GLOB, last=1))
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "DailyTable":
        """Open an existing table with the layout of its latest snapshot."""
        version, entry = Journal(spark, f"{path}/{_JOURNAL_DIR}").latest()
        if not version:
            raise FileNotFoundError(f"no table in {path}")
        return cls(spark, path, Snapshot.from_json(entry).layout)

    def version(self) -> int:
        """Return the current table version, which is the number of commits."""
        return self._journal.latest()[0]

    def days(self) -> list[str]:
        """Return the table's day partitions in sorted order."""
        return sorted(self._current().writes)

    def has_applied(self, batch: BatchId) -> bool:
        return batch.number <= self._current().last_batches.get(batch.stream, -1)

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally only ``days``. Later commits are not visible."""
        current = self._current()
        return self._read(current, current.writes if days is None else days)

    def read_range(self, start: datetime | None, end: datetime | None) -> DataFrame:
        """Read the time range ``[start, end)``. Other partitions are pruned before file listing."""
        first, last = (
            bound and as_utc(bound).date().isoformat() for bound in (start, end)
        )
        days = [day for day in self.days() if (first or day) <= day <= (last or day)]
        return self.read(days).filter(
            in_time_range(self.layout.time_column, start, end)
        )

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read the partitions that ``df`` touches, which hold all rows that could match by key."""
        if not self.days():
            return self.read()
        return self.read(df.agg(F.collect_set(self.layout.day())).first()[0])

    def read_version(self, version: int) -> DataFrame:
        """Read the table as of ``version``, in that version's layout. Its files must still exist."""
        snapshot = Snapshot.from_json(self._journal.entry(version))
        return self._read(snapshot, snapshot.writes)

    def append(self, df: DataFrame, batch: BatchId | None = None) -> None:
        """Append rows. This is a no-op if ``batch`` has already been applied."""
        if batch is None or not self.has_applied(batch):
            self._change(df, batch=batch)
            self._merge_small_pieces()

    def upsert(self, df: DataFrame, removed: DataFrame | None = None) -> None:
        """Upsert ``df`` and delete the keys in ``removed``.

        Keys in ``df`` must be unique and must not appear in ``removed``.
        """
        layout, days = self.layout, self.days()
        if not layout.key:
            raise ValueError(f"{self._folder.path} has no key to replace rows by")
        if removed is not None and days:
            tombstones = removed.filter(layout.day().isin(days)).select(
                *{*layout.key, layout.time_column}, F.lit(True).alias("_removed")
            )
            df = df.unionByName(tombstones, allowMissingColumns=True)
        self._change(df, is_patch=True)
        self._merge_small_pieces()

    def replace_days(self, df: DataFrame, days: Collection[str]) -> None:
        """Overwrite the partitions in ``days``. Those with no rows in ``df`` become empty."""
        self._change(df, self._current().subfolders(days))

    def overwrite(self, df: DataFrame, batch: BatchId | None = None) -> None:
        """Replace all rows."""
        self._change(df, self._current().subfolders(self.days()), batch=batch)

    def overwrite_from(self, start: datetime, df: DataFrame) -> None:
        """Replace rows from ``start`` on with ``df``, which must share no key with earlier rows."""
        days = [day for day in self.days() if day >= as_utc(start).date().isoformat()]
        retained = self.read(days[:1]).filter(
            in_time_range(self.layout.time_column, None, start)
        )
        self.replace_days(retained.unionByName(df), days)

    def overwrite_as(self, layout: Layout, df: DataFrame) -> None:
        """Replace all rows and the layout. Running jobs will fail and must reopen the table."""
        self._change(df, self._current().subfolders(self.days()), layout=layout)
        self.layout = layout

    def compact(self) -> None:
        """Compact each partition that has multiple subfolders into a single subfolder."""
        current = self._current()
        if days := [
            day for day in current.writes if len(current.subfolders([day])) > 1
        ]:
            self.replace_days(self._read(current, days), days)

    def obsolete_folders(self) -> list[str]:
        """List unreferenced subfolders: replaced, expired or orphaned by a failed write.

        They are safe to delete when no writer is running and earlier readers have finished.
        """
        current = self._current()
        obsolete = set(self._folder.glob("day=*/write=*")) - set(
            current.subfolders(current.writes)
        )
        return [self._folder / name for name in sorted(obsolete)]

    def _current(self) -> Snapshot:
        version, entry = self._journal.latest()
        snapshot = Snapshot.from_json(entry) if version else Snapshot(self.layout)
        actual = snapshot.layout.schema
        expected = self.layout.schema
        if actual != expected:
            raise ValueError(
                f"{self._folder.path} holds {actual.simpleString()}, not {expected.simpleString()}"
            )
        return snapshot

    def _scan(self, schema: StructType, subfolders: list[str]) -> DataFrame:
        if subfolders:
            return self.spark.read.schema(schema).parquet(
                *(self._folder / s for s in subfolders)
            )
        null_columns = (
            f"CAST(NULL AS {c.dataType.simpleString()}) {c.name}" for c in schema
        )
        return self.spark.sql(f"SELECT {', '.join(null_columns)} LIMIT 0")

    def _read(self, snapshot: Snapshot, days: Collection[str]) -> DataFrame:
        schema = snapshot.layout.schema
        key = list(snapshot.layout.key)
        patched_days = set(days) & set(snapshot.patches)
        unpatched = self._scan(
            schema, list_subfolders(snapshot.writes, set(days) - patched_days)
        )
        if not patched_days:
            return unpatched
        patches = self._scan(
            _patch_schema(schema), list_subfolders(snapshot.patches, patched_days)
        )
        base = self._scan(schema, list_subfolders(snapshot.writes, patched_days))
        unchanged = base.join(patches.select(*key), key, "left_anti")
        if any(len(snapshot.patches[day]) > 1 for day in patched_days):
            patches = _latest_by_key(patches, key)
        upserted = patches.filter("_removed IS NULL").select(*schema.names)
        return unpatched.unionByName(unchanged).unionByName(upserted)

    def _merge_small_pieces(self) -> None:
        """Run tiered compaction, skipping each partition's first write as it may be large."""
        schema = self.layout.schema
        key = list(self.layout.key)
        for tier in range(self._merges):
            current = self._current()
            appended = (
                w[1:] for day, w in current.writes.items() if day not in current.patches
            )
            if to_compact := self._due(appended, tier):
                self._change(self._scan(schema, to_compact), to_compact, tier=tier + 1)
            if to_compact := self._due(current.patches.values(), tier):
                latest = _latest_by_key(
                    self._scan(_patch_schema(schema), to_compact), key
                )
                self._change(latest, to_compact, is_patch=True, tier=tier + 1)

    def _due(self, folders_by_day: Iterable[list[str]], tier: int) -> list[str]:
        in_tier = (
            [name for name in names if f"write={tier}-" in name]
            for names in folders_by_day
        )
        return [
            name for names in in_tier if len(names) >= self._merge_at for name in names
        ]

    def _change(
        self,
        df: DataFrame,
        replaced: Collection[str] = (),
        is_patch: bool = False,
        batch: BatchId | None = None,
        layout: Layout | None = None,
        tier: int = 0,
    ) -> None:
        """Commit a snapshot that drops the ``replaced`` subfolders and adds ``df``."""
        version = self.version()
        current = self._current()
        layout = layout or self.layout
        retained = current.without(set(replaced))
        needs_patch_schema = retained.patches or (is_patch and retained.writes)
        schema = _patch_schema(layout.schema) if needs_patch_schema else layout.schema
        if "_version" not in df.columns:
            df = df.withColumn("_version", F.lit(version + 1))
        written = self._write(df.to(schema), layout, f"{tier}-{uuid4().hex[:16]}")
        updated = replace(
            retained.adding(written, is_patch),
            layout=layout,
            last_batches=current.last_batches
            | ({batch.stream: batch.number} if batch else {}),
        )
        if updated != current or not version:
            self._journal.add(version, updated.to_json())
            _log.info(
                "%s: version %d wrote %d days",
                self._folder.path,
                version + 1,
                len(written),
            )

        _owned_folders.update(self._folder / name for name in written.values())
        for name in replaced:
            if self._folder / name in _owned_folders:
                _owned_folders.remove(self._folder / name)
                _replaced_owned_folders[self._folder, name] = time.monotonic()
        vacuum_replaced_folders(self._folder.path, self._reader_grace)

    def _write(self, df: DataFrame, layout: Layout, write_id: str) -> dict[str, str]:
        """Write one new subfolder per day in ``df`` and return the subfolders keyed by day."""
        # The union rebinds the write to the table's session. The session of a stateful stream's
        # micro-batch disables adaptive query execution, which is needed to size the output files.
        partitioned = (
            self._scan(df.schema, []).union(df).withColumn("day", layout.day())
        )
        if layout.sort_by:
            partitioned = partitioned.repartitionByRange("day", *layout.sort_by)
        elif layout.rebalance:
            partitioned = partitioned.hint("rebalance", "day")
        ordered = partitioned.withColumn("write", F.lit(write_id))
        ordered = ordered.sortWithinPartitions("day", "write", *layout.sort_by)
        ordered.write.partitionBy("day", "write").parquet(
            self._folder.path, mode="append"
        )
        subfolders = self._folder.glob(f"day=*/write={write_id}")
        return {name.split("/")[0].removeprefix("day="): name for name in subfolders}


def _patch_schema(schema: StructType) -> StructType:
    """Extend the table schema with each row's commit version and a tombstone flag."""
    return extend_schema(schema, _version=LONG, _removed=BooleanType())


def _latest_by_key(patches: DataFrame, key: list[str]) -> DataFrame:
    version_rank = F.row_number().over(
        Window.partitionBy(*key).orderBy(F.desc("_version"))
    )
    return patches.withColumn("_age", version_rank).filter("_age = 1")
