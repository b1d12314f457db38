"""Start streaming queries with a ``foreachBatch`` sink."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


@dataclass(frozen=True)
class Runner:
    """Run a streaming query with the given checkpoint location and trigger interval.

    Without ``every`` (such as ``"5 minutes"``), the query processes all available data and stops. A
    query restarted with the same ``checkpoint`` resumes where it left off, first retrying any
    uncommitted batch with the same rows and batch ID. Every job in this package is safe to retry.

    Streams that append their changes to a `Journal` compact it after ``compact_every`` batches.
    """

    checkpoint: str
    every: str | None = None
    compact_every: int = 100

    def start(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            stream_df.writeStream.foreachBatch(process_batch)
            .outputMode(mode)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )
