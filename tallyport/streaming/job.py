"""Base class for streaming jobs, handling query startup, triggers and the checkpoint location."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


class StreamJob(ABC):
    """A job that processes a stream and writes its results under ``output``.

    On restart, Spark replays the unfinished batch with the same batch id, so ``process`` must be
    idempotent. No job sets a watermark, so late rows are never dropped.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark, self.output = spark, output

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run on the streaming DataFrame, such as a stateful aggregation."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Write the results for one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the results written so far."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as ``"1 minute"``, or ``availableNow`` if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.output}/_checkpoint")
            .trigger(**trigger)
            .foreachBatch(self.process)
            .start()
        )

    def drain(self, stream: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(stream).awaitTermination()
        return self.result()
