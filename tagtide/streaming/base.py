"""Base classes for streaming jobs.

Posts can arrive days late and must still be counted, which rules out watermarks. Jobs therefore
keep their state in stored tables rather than executor memory. Each micro-batch is aggregated
independently and appended as deltas, so its cost depends on its own size, not the table's. Its
batch ID is recorded so that a micro-batch replayed by Spark after a restart is skipped.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tagtide.storage.paths import SharedPath
from tagtide.storage.versioned import ChangeId


class StreamingJob(ABC):
    """A streaming job that stores its tables and checkpoint in one shared directory."""

    def __init__(self, spark: SparkSession, job_dir: str):
        self.folder = SharedPath(spark, job_dir)

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query.

        Without a trigger ``interval`` such as '1 minute', process the available data and stop.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        checkpoint_dir = self.folder / "progress"
        writer = self._writer(stream_df).option(
            "checkpointLocation", checkpoint_dir.path
        )
        return writer.trigger(**trigger).start()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the stream's transformations and configure its sink."""


class MergingJob(StreamingJob):
    """A job that merges each micro-batch into versioned tables."""

    @abstractmethod
    def absorb(self, batch_df: DataFrame, change_id: ChangeId) -> None:
        """Merge one micro-batch idempotently; repeating a ``change_id`` is a no-op."""

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: self.absorb(
                batch_df, ChangeId("stream", batch_id)
            )
        )
