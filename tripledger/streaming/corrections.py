"""Apply the CDC feed of trip edits to silver, retracting the previous contributions of changed trips.

Rewriting all trips for each micro-batch would not scale, so each batch appends to two journals:

- ``<silver>_trip_versions`` holds the initial load and each batch's edits, partitioned by ID range.
  Deletes are kept as tombstones so that an older edit cannot restore a trip. The
  ``<silver>_current_trips`` view exposes the latest version of each non-deleted trip.
- ``<silver>_counts`` holds trip count deltas per day and distance, partitioned by quarter. Unlike a
  stored maximum, these allow the maximum distance to be recomputed after the longest trip is retracted.

A batch reads only the partitions it affects. It is computed from earlier batches and overwrites its
own rows, so retries are idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripledger.functions.times import period_start_epoch_day
from tripledger.operators.cleaning import clean
from tripledger.operators.joins import join_days
from tripledger.operators.summary import (
    count_metric_conditions,
    merged_totals,
    sum_or_zero,
)
from tripledger.operators.versions import (
    DELETE,
    EDIT_ORDER,
    get_latest_edits,
    latest_versions,
)
from tripledger.plans.silver import CURRENT_TRIPS, Silver
from tripledger.schema import COUNT_METRICS, TRIP_COLUMNS, Labels
from tripledger.sources.catalog import BATCH_COLUMN, PARTITION_COLUMN, Table
from tripledger.sources.datasets import load
from tripledger.sources.id_ranges import IdRanges
from tripledger.sources.journal import SEED_BATCH_ID, Journal
from tripledger.sources.workspace import Workspace
from tripledger.streaming.feeds import replay
from tripledger.streaming.runner import Runner

_VERSION_COLUMNS = (*EDIT_ORDER, "edit_kind", *TRIP_COLUMNS)
_COUNTS_PARTITION_PERIOD = "quarter"
_LATEST_VERSIONS_SQL = f"""
    SELECT trip_id, newest.*, {PARTITION_COLUMN}
    FROM (
        SELECT trip_id, {PARTITION_COLUMN}, max(struct({", ".join(_VERSION_COLUMNS)})) AS newest
        FROM {{changes}}
        GROUP BY ALL
    )
"""
_CURRENT_TRIPS_SQL = (
    f"SELECT * EXCEPT ({PARTITION_COLUMN}) FROM {{net}} WHERE edit_kind != '{DELETE}'"
)
_NET_COUNTS_SQL = f"""
    SELECT dt_refe, distancia, {", ".join(f"sum({name}) {name}" for name in COUNT_METRICS)}, {PARTITION_COLUMN}
    FROM {{changes}}
    GROUP BY ALL
"""


def seed_trips(raw_df: DataFrame, silver: Table, labels: Labels | None = None) -> None:
    """Initialize the current trips and silver from bronze, unless they are already seeded."""
    # A null edited_at sorts first, so any edit takes precedence over the initial load.
    initial_df = latest_versions(raw_df).select(
        "trip_id",
        F.lit(None).cast("timestamp_ntz").alias("edited_at"),
        F.lit(None).cast("bigint").alias("edit_id"),
        F.lit("load").alias("edit_kind"),
        *TRIP_COLUMNS,
    )
    silver_table, (versions_journal, counts_journal) = Silver(
        silver, labels, CURRENT_TRIPS
    ), _open_journals(silver)

    def count_trips(trips_df: DataFrame) -> DataFrame:
        return _net_counts(trips_df.withColumn("sign", F.lit(1)), silver_table.labels)

    versions_journal.create(IdRanges().place(initial_df).schema, stored_by="trip_id")
    counts_journal.create(
        count_trips(initial_df).schema, stored_by=_COUNTS_PARTITION_PERIOD
    )
    if IdRanges.of(versions_journal.table):
        silver_table.require_same_counting()
        silver_table.open()
        return

    id_ranges = IdRanges.fitted_to(raw_df)
    versions_journal.write(id_ranges.place(initial_df), SEED_BATCH_ID)
    counts_journal.write(count_trips(versions_journal.read()), SEED_BATCH_ID)
    silver_table.replace_all(_totals_from_counts(counts_journal.read()))
    id_ranges.record(versions_journal.table)


def start_corrections(
    edits: DataFrame, silver: Table, runner: Runner
) -> StreamingQuery:
    """Start a stream that recomputes the days affected by each batch of edits. Seed silver first."""
    versions_journal, counts_journal = _open_journals(silver)
    id_ranges = IdRanges.of(versions_journal.table)
    if id_ranges is None:
        raise ValueError(f"{silver.name} has not been seeded with trips.")

    def apply_edits(batch_df: DataFrame, batch_id: int) -> None:
        silver_table = Silver(silver, basis=CURRENT_TRIPS)
        silver_table.require_same_counting()
        for journal in (versions_journal, counts_journal):
            journal.begin(batch_id, runner.compact_every)

        versions_journal.write(id_ranges.place(get_latest_edits(batch_df)), batch_id)
        changes_df = _build_signed_changes(
            versions_journal.read(versions_journal.parts_of(batch_id)), batch_id
        )
        counts_journal.write(_net_counts(changes_df, silver_table.labels), batch_id)

        counts_df = counts_journal.read(counts_journal.parts_of(batch_id))
        affected_days_df = (
            counts_df.filter(F.col(BATCH_COLUMN) == batch_id)
            .select("dt_refe")
            .distinct()
        )
        silver_table.replace_days(
            affected_days_df,
            _totals_from_counts(join_days(counts_df, affected_days_df, "semi")),
        )

    return runner.start(edits, apply_edits)


def _open_journals(silver: Table) -> tuple[Journal, Journal]:
    view_name = silver.sibling("current_trips").name
    versions_journal = Journal(
        silver.sibling("trip_versions"),
        _LATEST_VERSIONS_SQL,
        view_name,
        _CURRENT_TRIPS_SQL,
    )
    return versions_journal, Journal(silver.sibling("counts"), _NET_COUNTS_SQL)


def _build_signed_changes(versions_df: DataFrame, batch_id: int) -> DataFrame:
    """Return the trip versions that a batch adds (``sign`` 1) and retracts (``sign`` -1)."""
    incoming_df = versions_df.filter(F.col(BATCH_COLUMN) == batch_id)
    history_df = versions_df.filter(F.col(BATCH_COLUMN) < batch_id)
    previous_df = get_latest_edits(
        history_df.join(incoming_df.select("trip_id"), "trip_id", "semi")
    )
    version = F.struct(*_VERSION_COLUMNS)
    new_df = incoming_df.select("trip_id", version.alias("new"))
    old_df = previous_df.select("trip_id", version.alias("old"))
    signed_versions = F.array(
        F.struct("new.*", F.lit(1).alias("sign")),
        F.struct("old.*", F.lit(-1).alias("sign")),
    )
    return (
        new_df.join(old_df, "trip_id", "left")
        .filter(F.isnull("old") | (F.col("new") > F.col("old")))
        .select(F.inline(signed_versions))
        .filter(F.col("edit_kind") != DELETE)
    )


def _net_counts(changes_df: DataFrame, labels: Labels) -> DataFrame:
    """Return the net change in each count metric per day and distance."""
    count_exprs = (
        sum_or_zero(F.when(condition, F.col("sign"))).alias(name)
        for name, condition in count_metric_conditions(labels).items()
    )
    partition = F.coalesce(
        period_start_epoch_day(F.col("dt_refe"), _COUNTS_PARTITION_PERIOD), F.lit(0)
    )
    return (
        clean(changes_df)
        .groupBy("dt_refe", "distancia")
        .agg(*count_exprs)
        .withColumn(PARTITION_COLUMN, partition)
    )


def _totals_from_counts(counts_df: DataFrame) -> DataFrame:
    """Aggregate count deltas into daily totals. A day with all trips retracted has a count of 0."""
    trip_count = F.col("qt_corr")
    distance = F.when(trip_count > 0, F.col("distancia"))
    distance_totals_df = (
        counts_df.groupBy("dt_refe", "distancia")
        .agg(*(F.sum(name).alias(name) for name in COUNT_METRICS))
        .withColumns(
            {
                "vl_max_dist": distance,
                "vl_min_dist": distance,
                "distance_sum": distance * trip_count,
                "distance_count": F.when(distance.isNotNull(), trip_count),
            }
        )
    )
    return distance_totals_df.groupBy("dt_refe").agg(*merged_totals())


def stream_edits_to_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed silver from the current trips, replay the edit feed into it and return the result."""
    workspace = Workspace(spark, "stream_edits")
    silver = workspace.table("daily_trips")
    runner = Runner(workspace.path("progress"))
    seed_trips(load(spark, data_dir, "trips_raw"), silver)
    with replay(spark, data_dir, "trip_edits") as edits:
        start_corrections(edits, silver, runner).awaitTermination()
    return silver.read()
