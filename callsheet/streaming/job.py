"""Base class for streaming jobs: output folder, checkpointing and writes versioned by batch id."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from callsheet.sources.scratch import scratch_scope, store
from callsheet.sources.tables import StoredTable


class StreamJob(ABC):
    """A streaming job that writes each micro-batch to tables under one folder.

    On restart, Spark replays the unfinished micro-batch with the same batch id. Writes are
    versioned by batch id and a table commits each version only once, so no rows are lost or
    duplicated. Scratch tables are cleaned up after each micro-batch.

    Attributes:
        is_stateful: Whether `prepare` aggregates, so that a micro-batch holds the updated groups.
        table: The job's output table.
    """

    is_stateful = False
    table: StoredTable

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query, triggered by `interval` (e.g. `"5 minutes"`) if given.

        Without an interval, the query processes all available data and stops.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream)
            .writeStream.outputMode("update" if self.is_stateful else "append")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._on_batch)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the output table."""
        self.start(stream).awaitTermination()
        return self.table.read()

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `foreachBatch`."""

    @abstractmethod
    def apply(self, batch: DataFrame, version: int) -> None:
        """Write one micro-batch of prepared rows to the job's tables."""

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            if self.is_stateful:
                # Consuming a batch commits its state, so materialize it exactly once, even in a
                # replay where all writes are already committed. Read it back with the job's own
                # session, because adaptive execution is disabled in a stateful stream's session.
                batch = store(batch, read_with=self.spark)
            # Version 0 is reserved for a table's initial load.
            self.apply(batch, batch_id + 1)
