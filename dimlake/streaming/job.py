"""Base class for streaming jobs."""

import uuid
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dimlake.plans.suppression import drop_erased_users
from dimlake.sources.lake import Lake


class StreamJob(ABC):
    """Incrementally updates lake tables from a stream of staged events.

    On restart, Spark replays the unfinished micro-batch through :meth:`apply` with the same ID, so
    every job must make that call idempotent. The checkpoint is stored in the lake, alongside the
    job's tables. Rows for users who were erased from the lake are never written.
    """

    name: str

    def __init__(self, lake: Lake):
        self.lake = lake

    def start(
        self, events: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job.

        Args:
            trigger_interval: A processing-time interval such as "1 minute". If omitted, the job
                processes all available data and then stops.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        checkpoint = f"{self.lake.root}/_streams/{self.name}"
        batch_prefix = f"{self.name}-{self._series_id(checkpoint)}"

        def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
            if "user_id" in batch_df.columns:
                batch_df = drop_erased_users(self.lake, batch_df)
            self.apply(batch_df, f"{batch_prefix}-{epoch_id}")

        return (
            self.prepare(events)
            .writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(process_batch)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, events: DataFrame) -> None:
        """Process all available data, blocking until done."""
        self.start(events).awaitTermination()

    @abstractmethod
    def prepare(self, events: DataFrame) -> DataFrame:
        """Select the rows and columns the job needs, so that the source reads only those."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        """Apply one micro-batch of prepared rows to the job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current output."""

    def _series_id(self, checkpoint: str) -> str:
        """Get or create the checkpoint's unique ID.

        A new checkpoint numbers batches from 0 again, so they must not be mistaken for replays.
        """
        id_path = f"{checkpoint}/_SERIES"
        if not self.lake.files.exists(id_path):
            self.lake.files.write_text(id_path, uuid.uuid4().hex)
        return self.lake.files.read_text(id_path)
