"""Exactly-once ingestion streams that clean or deduplicate incoming trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripledger.operators.cleaning import (
    clean_and_flag,
    add_pushdown_barrier,
    is_malformed,
)
from tripledger.schema import TRIP_COLUMNS
from tripledger.session import settings
from tripledger.sources.catalog import BATCH_COLUMN, Table
from tripledger.sources.workspace import Workspace
from tripledger.streaming.feeds import replay
from tripledger.streaming.runner import Runner

# State grows with the number of records, so keep it on disk and checkpoint it incrementally.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_cleaning(raw_df: DataFrame, target: Table, runner: Runner) -> StreamingQuery:
    """Append cleaned valid trips to the target and malformed raw rows to ``<target>_quarantine``."""
    quarantine = target.sibling("quarantine")

    def get_valid_trips(df: DataFrame) -> DataFrame:
        flagged_df = clean_and_flag(df.select("trip_id", "upload_id", *TRIP_COLUMNS))
        return (
            add_pushdown_barrier(flagged_df, "malformed")
            .filter(~F.col("malformed"))
            .drop("malformed")
        )

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        target.write_batch(get_valid_trips(batch_df), batch_id)
        quarantine.write_batch(batch_df.filter(is_malformed()), batch_id)

    target.create_batched(get_valid_trips(raw_df).schema)
    quarantine.create_batched(raw_df.schema)
    return runner.start(raw_df, route_batch)


def start_deduplication(
    raw_df: DataFrame, target: Table, runner: Runner
) -> StreamingQuery:
    """Deduplicate on the trip ID and six raw columns, appending each record's first occurrence.

    ``dropDuplicates`` would send all duplicates of a record to one task, whereas partial aggregation
    combines them before the shuffle. The aggregation emits every record in the batch with the
    timestamps of the first and last batches that contained it; these are equal for a new record.
    """
    records_df = raw_df.select("trip_id", *TRIP_COLUMNS)
    # In a streaming query, current_timestamp() is the batch timestamp and is stable across retries.
    timestamped_df = records_df.withColumn("seen_at", F.current_timestamp())
    new_records_df = (
        timestamped_df.groupBy(*records_df.columns)
        .agg((F.min("seen_at") == F.max("seen_at")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )
    target.create_batched(records_df.schema)
    with settings(raw_df.sparkSession, _ROCKSDB_STATE_STORE_CONF):
        return runner.start(new_records_df, target.write_batch, mode="update")


def stream_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw trips through the cleaning stream and return the valid ones."""
    workspace = Workspace(spark, "stream_clean")
    target = workspace.table("clean_trips")
    runner = Runner(workspace.path("progress"))
    with replay(spark, data_dir, "trips_raw") as raw_df:
        start_cleaning(raw_df, target, runner).awaitTermination()
    return target.read().drop(BATCH_COLUMN)


def stream_drop_resent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw trips and return deduplicated records. Revisions count as distinct records."""
    workspace = Workspace(spark, "stream_records")
    target = workspace.table("trip_records")
    runner = Runner(workspace.path("progress"))
    with replay(spark, data_dir, "trips_raw") as raw_df:
        start_deduplication(raw_df, target, runner).awaitTermination()
    return target.read().drop(BATCH_COLUMN)
