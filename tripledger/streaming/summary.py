"""Incrementally update silver as trips land in bronze."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripledger.plans.silver import Silver
from tripledger.schema import Labels
from tripledger.sources import files
from tripledger.sources.catalog import Table
from tripledger.sources.workspace import Workspace
from tripledger.streaming.feeds import replay
from tripledger.streaming.runner import Runner


def start_summary(
    raw_df: DataFrame, silver: Table, runner: Runner, labels: Labels | None = None
) -> StreamingQuery:
    """Start a stream that adds each batch to silver's existing totals for the affected days.

    Totals are stored with the table instead of in streaming state, so the stream can run after a refresh
    or before a merge. Silver identifies a stream by its checkpoint path and skips batches already applied.
    """
    feed_id = files.qualify_path(raw_df.sparkSession, runner.checkpoint)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        silver_table = Silver(silver, labels)
        if any(
            batch_range.stop > batch_id + 1
            for batch_range in silver_table.batches(feed_id)
        ):
            raise ValueError(
                f"{silver.name} already holds later batches than {batch_id}. "
                "Was the stream restarted without its checkpoint?"
            )
        if silver_table.claim(feed_id, batch_id):
            silver_table.add(silver_table.totals_of(batch_df))

    Silver(silver).open()
    # Column pruning does not cross the foreachBatch boundary, so select the required columns first.
    return runner.start(
        raw_df.select("data_inicio", "categoria", "proposito", "distancia"), merge_batch
    )


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw trips into silver and return it. The result matches a full refresh."""
    workspace = Workspace(spark, "stream_summary")
    silver = workspace.table("daily_trips")
    runner = Runner(workspace.path("progress"))
    with replay(spark, data_dir, "trips_raw") as raw_df:
        start_summary(raw_df, silver, runner).awaitTermination()
    return silver.read()
