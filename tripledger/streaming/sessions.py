"""Sessionize each rider's trips, allowing at most three hours between consecutive start times.

Spark's session windows need a watermark, which would drop late trips, and sort all of a rider's
trips in one task. Instead, trips are pre-aggregated per rider and three-hour tumbling window, since
trips in one window always share a session. This yields at most eight partial sessions per rider per
day, regardless of skew. Partial and stored sessions are both time spans and use the same merge logic.

Each batch appends new sessions (``sign`` 1) and retractions of the ones they supersede (``sign`` -1) to
``<target>_changes``. The target is a view of the current sessions.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripledger.functions.times import period_start_epoch_day
from tripledger.operators.cleaning import clean_with_times, filter_not_null
from tripledger.schema import TOTAL_DISTANCE_TYPE
from tripledger.sources.catalog import BATCH_COLUMN, PARTITION_COLUMN, Table
from tripledger.sources.journal import Journal
from tripledger.sources.revisions import parts_of
from tripledger.sources.scratch import set_aside
from tripledger.sources.workspace import Workspace
from tripledger.streaming.feeds import replay
from tripledger.streaming.runner import Runner

_SESSION_GAP = "180 minutes"
# Sentinel partition for session windows that cross a period boundary: at most one per rider and period.
_OUTLASTING = 2**31 - 1
_SESSION_COLUMNS = "rider_id, first_start, last_start, trips, total_distance"
_NET_SESSIONS_SQL = f"""
    SELECT {_SESSION_COLUMNS}, CAST(sum(sign) AS INT) AS sign, {PARTITION_COLUMN}
    FROM {{changes}} AS changes
    GROUP BY {_SESSION_COLUMNS}, {PARTITION_COLUMN}
    HAVING sum(changes.sign) != 0
"""


def start_sessions(
    raw_df: DataFrame, target: Table, runner: Runner, period: str = "month"
) -> StreamingQuery:
    """Merge each batch into the stored sessions. Use a shorter ``period`` for higher-volume feeds.

    A batch reads the affected period partitions, merges sessions only for the riders it contains, and
    appends the changes without rewriting existing rows.
    """
    view_sql = f"SELECT {_SESSION_COLUMNS} FROM {{net}} WHERE sign > 0"
    journal = Journal(
        target.sibling("changes"), _NET_SESSIONS_SQL, target.name, view_sql
    )
    start_period, end_period = (
        period_start_epoch_day(ts, period)
        for ts in (F.col("first_start"), _session_window_end())
    )

    def to_changelog(sessions_df: DataFrame, sign: int) -> DataFrame:
        partition = F.when(start_period == end_period, start_period).otherwise(
            _OUTLASTING
        )
        return sessions_df.withColumns(
            {"sign": F.lit(sign), PARTITION_COLUMN: partition}
        )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        journal.begin(batch_id, runner.compact_every)
        with set_aside(
            _aggregate_spans(batch_df, F.window("first_start", _SESSION_GAP)["start"])
        ) as spans_df:
            partitions = parts_of(
                spans_df.select(
                    F.explode(F.array(start_period, end_period)).alias(PARTITION_COLUMN)
                )
            )
            history_df = journal.read([*partitions, _OUTLASTING]).filter(
                F.col(BATCH_COLUMN) < batch_id
            )
            existing_df = journal.reduce(
                history_df.join(spans_df, "rider_id", "semi")
            ).drop("sign", PARTITION_COLUMN)
            merged_df = _merge_spans(existing_df.unionByName(spans_df))
            changes_df = to_changelog(merged_df, 1).unionByName(
                to_changelog(existing_df, -1)
            )
            with set_aside(journal.reduce(changes_df)) as net_changes_df:
                journal.write(net_changes_df, batch_id)

    trips_df = filter_not_null(
        clean_with_times(raw_df.filter(F.isnotnull("rider_id"))), "started_at"
    ).select(
        "rider_id",
        F.col("started_at").alias("first_start"),
        F.col("started_at").alias("last_start"),
        F.lit(1).cast("bigint").alias("trips"),
        F.col("distancia").cast(TOTAL_DISTANCE_TYPE).alias("total_distance"),
    )
    journal.create(to_changelog(trips_df, 1).schema, stored_by=period)
    return runner.start(trips_df, merge_batch)


def _session_window_end(last_start_col: str = "last_start") -> Column:
    """Return the latest trip start time that would still extend the session."""
    return F.col(last_start_col) + F.expr(f"INTERVAL {_SESSION_GAP}")


def _aggregate_spans(spans_df: DataFrame, group_key: Column) -> DataFrame:
    """Aggregate spans into one per rider and grouping key."""
    return (
        spans_df.groupBy("rider_id", group_key.alias("grouping"))
        .agg(
            F.min("first_start").alias("first_start"),
            F.max("last_start").alias("last_start"),
            F.sum("trips").alias("trips"),
            F.sum("total_distance").cast(TOTAL_DISTANCE_TYPE).alias("total_distance"),
        )
        .drop("grouping")
    )


def _merge_spans(spans_df: DataFrame) -> DataFrame:
    rider_window = Window.partitionBy("rider_id").orderBy("first_start")
    max_previous_end = F.max(_session_window_end()).over(
        rider_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = spans_df.withColumn(
        "after_pause", F.col("first_start") > max_previous_end
    )
    sessionized_df = flagged_df.withColumn(
        "session_no", F.count_if("after_pause").over(rider_window)
    )
    return _aggregate_spans(sessionized_df, F.col("session_no"))


def stream_rider_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw trips and return every rider's sessions."""
    workspace = Workspace(spark, "stream_sessions")
    target = workspace.table("rider_sessions")
    runner = Runner(workspace.path("progress"))
    with replay(spark, data_dir, "trips_raw") as raw_df:
        start_sessions(raw_df, target, runner).awaitTermination()
    return target.read()
