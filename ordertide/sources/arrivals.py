"""Replay stored rows as a stream in arrival order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.functions.clock import to_utc_date
from ordertide.scratch import new_scratch_path
from ordertide.sources.files import Folder
from ordertide.sources.parquet import stream_files


class Playback:
    """Replays a table into a stream's input directory, one numbered slice at a time.

    Parquet files have no ordering guarantee, but jobs that close windows depend on input order.
    Slices are written as partitions in a single parallel pass, each with any number of files.
    """

    def __init__(self, rows: DataFrame, slice_number: Column):
        self._rows = rows
        self._folder = Folder(
            rows.sparkSession, new_scratch_path(rows.sparkSession, "playback")
        )
        self._folder.make("inbox")
        self.inbox = self._folder / "inbox"
        sliced_df = rows.withColumn("slice", slice_number.cast("long"))
        sliced_df.write.partitionBy("slice").parquet(self._folder / "waiting")

    @classmethod
    def by_arrival(
        cls, landed_orders: DataFrame, days_per_slice: int = 1
    ) -> "Playback":
        """Create a playback of landed orders, partitioned into slices by ``received_at`` date."""
        return cls(
            landed_orders,
            F.floor(F.unix_date(to_utc_date("received_at")) / days_per_slice),
        )

    def stream(self) -> DataFrame:
        """Stream the input directory without splitting a delivered slice across micro-batches."""
        spark = self._rows.sparkSession
        return stream_files(spark, self.inbox, self._rows.schema, split_backlog=False)

    def deliver_next(self) -> None:
        """Move the lowest-numbered pending slice, if any, to the input directory."""
        pending_slices = [
            int(name.partition("=")[2]) for name in self._folder.glob("waiting/slice=*")
        ]
        if pending_slices:
            self.deliver(min(pending_slices))

    def deliver(self, slice_number: int) -> None:
        """Move the given slice to the input directory. This is a no-op for an empty slice."""
        if self._folder.exists(f"waiting/slice={slice_number}"):
            self._folder.move(
                f"waiting/slice={slice_number}", f"inbox/slice-{slice_number}"
            )
