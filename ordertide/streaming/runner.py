"""Utilities for starting, awaiting and stopping streaming queries."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ordertide.scratch import cached
from ordertide.session import default_settings, is_local
from ordertide.sources.arrivals import Playback
from ordertide.sources.files import Folder
from ordertide.sources.layout import Layout
from ordertide.sources.table import BatchId, DailyTable

BatchWriter = Callable[[DataFrame, BatchId], object]

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_POLL_SECONDS = 0.5

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Run:
    """Checkpoint location and trigger settings for a streaming job.

    ``trigger`` is an interval such as ``"30 seconds"``. If unset, the job processes the available
    data and stops. In both modes, a job restarted with the same folder resumes from its checkpoint.
    ``after_batch`` is called after each micro-batch written by the job's first query.
    """

    checkpoint_folder: str
    trigger: str | None = None
    after_batch: Callable[[], object] | None = None

    def state_table(self, spark: SparkSession, name: str, layout: Layout) -> DailyTable:
        """Return a table for the job's internal state, stored under its checkpoint folder."""
        folder = f"{self.checkpoint_folder}/tables/{name}"
        return DailyTable(spark, folder, layout, reader_grace=timedelta(0))


class Job:
    """A group of streaming queries that maintain a result table and stop together."""

    def __init__(
        self,
        run: Run,
        read_result: Callable[[], DataFrame],
        on_stop: Callable[[], object] | None = None,
    ):
        self.queries: list[StreamingQuery] = []
        self.read_result = read_result
        self._run = run
        self._on_stop = on_stop

    def start(self, name: str, stream_df: DataFrame, write_batch: BatchWriter) -> "Job":
        """Start a query that passes each micro-batch's new or updated rows to ``write_batch``.

        The last batch is replayed after a crash, so ``write_batch`` must be idempotent.
        """
        try:
            self.queries.append(self._start_query(name, stream_df, write_batch))
        except BaseException:
            self.stop()
            raise
        return self

    def wait(self) -> DataFrame:
        """Wait for all queries to terminate and return the result table. Stop all if any fails."""
        try:
            running = self.queries
            while running:
                running = [
                    query
                    for query in running
                    if not query.awaitTermination(_POLL_SECONDS)
                ]
        finally:
            self.stop()
        return self.read_result()

    def drain(self) -> DataFrame:
        """Process all available input, stop the queries and return the result table."""
        try:
            for query in self.queries:
                query.processAllAvailable()
        finally:
            self.stop()
        return self.read_result()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()
        if self._on_stop:
            self._on_stop()

    def _start_query(
        self, name: str, stream_df: DataFrame, write_batch: BatchWriter
    ) -> StreamingQuery:
        run, spark = self._run, stream_df.sparkSession
        checkpoint = Folder(spark, run.checkpoint_folder)
        stream_id = f"{name}-{_get_checkpoint_id(checkpoint)}"
        after_batch = None if self.queries else run.after_batch

        def process_batch(batch_df: DataFrame, batch_number: int) -> None:
            start_time = time.monotonic()
            write_batch(batch_df, BatchId(stream_id, batch_number))
            _log.info(
                "%s: batch %d took %.1f s",
                name,
                batch_number,
                time.monotonic() - start_time,
            )
            if after_batch:
                after_batch()

        trigger = (
            {"processingTime": run.trigger} if run.trigger else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .trigger(**trigger)
            .foreachBatch(process_batch)
        )
        with default_settings(spark, _state_store_settings(spark)):
            return writer.start(
                queryName=stream_id, checkpointLocation=checkpoint / name
            )


LogJob = Callable[[SparkSession, str, str, str, Run], Job]
"""Starts a job given a Spark session, log source, topic, table folder and run config."""
OrderJob = Callable[[DataFrame, str, Run], Job]
"""Starts a job given a stream of landed orders, a table folder and a run config."""


def start_upsert_stream(
    updates_df: DataFrame, key_columns: tuple[str, ...], table_folder: str, run: Run
) -> Job:
    """Start a job that upserts a streaming aggregate's updated rows into a table by key."""
    table = DailyTable(
        updates_df.sparkSession,
        table_folder,
        Layout.keyed(updates_df.schema, key_columns),
    )

    def upsert_batch(batch_df: DataFrame, _: BatchId) -> None:
        with cached(batch_df):
            table.upsert(batch_df)

    return Job(run, table.read).start("totals", updates_df, upsert_batch)


def run_playback(
    playback: Playback, start_job: OrderJob, table_folder: str, checkpoint_folder: str
) -> DataFrame:
    """Run a job over a full playback, one micro-batch per slice, and return its result table.

    Each slice is delivered at the end of the previous batch, while the stream isn't listing
    files. This prevents partial reads on file systems where directory moves aren't atomic.
    """
    playback.deliver_next()
    run = Run(checkpoint_folder, trigger="0 seconds", after_batch=playback.deliver_next)
    return start_job(playback.stream(), table_folder, run).drain()


def _state_store_settings(spark: SparkSession) -> dict[str, str]:
    """Return RocksDB settings so that state can exceed memory and batches upload only changelogs.

    Every state partition commits in every batch, so local mode uses one per core instead of 200.
    """
    settings = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if is_local(spark):
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return settings


def _get_checkpoint_id(checkpoint: Folder) -> str:
    """Get or create an ID with the same lifetime as the checkpoint and its batch numbers."""
    if not checkpoint.exists("identity"):
        checkpoint.create_text("identity", uuid4().hex)
    return checkpoint.read_text("identity")
