"""Base class for streaming jobs."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from roomledger.sources.scratch import scratch_scope
from roomledger.sources.warehouse import Warehouse


class StreamJob(ABC):
    """A streaming job that incrementally updates a stored result from each micro-batch.

    The job's tables and streaming checkpoint share the warehouse folder ``name``, so recreating the job
    with the same warehouse resumes it. Spark may then replay the last batch, so ``apply`` must be
    idempotent regardless of where the previous attempt stopped.
    """

    name: ClassVar[str]

    def __init__(self, warehouse: Warehouse) -> None:
        self._spark = warehouse.spark
        self._checkpoint = warehouse.folder(f"{self.name}.checkpoint")

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current stored result."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. '1 minute'), or ``availableNow`` if omitted."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self._spark):
                self.apply(batch_df, batch_id)

        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = stream.writeStream.foreachBatch(process_batch).option(
            "checkpointLocation", self._checkpoint
        )
        return writer.trigger(**trigger).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, then stop and return the result."""
        self.start(stream).awaitTermination()
        return self.read()
