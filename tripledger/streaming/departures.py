"""Aggregate demand per start location in one-hour windows that slide every 30 minutes.

Windows never close, so the totals are stored in a table instead of streaming state. They are additive,
so each batch appends partial totals to ``<target>_changes`` without reading earlier ones. The target
is a view that sums them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripledger.functions.text import is_non_empty
from tripledger.functions.times import period_start_epoch_day
from tripledger.operators.cleaning import clean_with_times, filter_not_null
from tripledger.schema import BUSINESS
from tripledger.sources.catalog import PARTITION_COLUMN, Table
from tripledger.sources.journal import Journal
from tripledger.sources.workspace import Workspace
from tripledger.streaming.feeds import replay
from tripledger.streaming.runner import Runner

_NET_DEPARTURES_SQL = f"""
    SELECT local_inicio, window_start, window_end, sum(trips) AS trips,
        sum(business_trips) AS business_trips,
        CAST(sum(total_distance) AS DECIMAL(20, 1)) AS total_distance, {PARTITION_COLUMN}
    FROM {{changes}}
    GROUP BY ALL
"""


def start_departures(
    raw_df: DataFrame, target: Table, runner: Runner, period: str = "month"
) -> StreamingQuery:
    """Start a stream that appends each batch's departure totals, partitioned by ``period``."""
    journal = Journal(target.sibling("changes"), _NET_DEPARTURES_SQL, target.name)

    def append_totals(batch_df: DataFrame, batch_id: int) -> None:
        journal.begin(batch_id, runner.compact_every)
        journal.write(journal.reduce(batch_df), batch_id)

    departures_df = _windowed_departures(raw_df, period)
    journal.create(journal.reduce(departures_df).schema, stored_by=period)
    return runner.start(departures_df, append_totals)


def _windowed_departures(raw_df: DataFrame, period: str) -> DataFrame:
    """Expand each trip into two rows, one per sliding window, with the metrics to be summed."""
    trips_df = filter_not_null(
        clean_with_times(raw_df.filter(is_non_empty(F.col("local_inicio")))),
        "started_at",
    )
    return trips_df.withColumn(
        "window", F.window("started_at", "60 minutes", "30 minutes")
    ).select(
        "local_inicio",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        period_start_epoch_day(F.col("window.start"), period).alias(PARTITION_COLUMN),
        F.lit(1).alias("trips"),
        F.col("categoria").eqNullSafe(BUSINESS).cast("int").alias("business_trips"),
        F.col("distancia").alias("total_distance"),
    )


def stream_place_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw trips and return the departures per location and window."""
    workspace = Workspace(spark, "stream_departures")
    target = workspace.table("place_departures")
    runner = Runner(workspace.path("progress"))
    with replay(spark, data_dir, "trips_raw") as raw_df:
        start_departures(raw_df, target, runner).awaitTermination()
    return target.read().drop(PARTITION_COLUMN)
