"""Incremental merges and backfills that update only the affected days in silver."""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.operators.joins import join_days
from tripledger.operators.lineage import checkpoint
from tripledger.plans.silver import REBUILT_THROUGH, Silver
from tripledger.schema import Labels
from tripledger.sources.catalog import Table
from tripledger.sources.datasets import load
from tripledger.sources.workspace import Workspace

# Feed name under which silver tracks merged batch IDs. Each stream uses its own feed name.
MERGES = "merges"


def merge_batch(
    raw: DataFrame, batch_id: int, silver: Table, labels: Labels | None = None
) -> None:
    """Merge raw trips not yet counted in silver, without rereading earlier trips.

    Committed batches are skipped, so an interrupted batch is safe to retry.
    """
    writer = Silver(silver, labels)
    if writer.claim(MERGES, batch_id):
        writer.add(writer.totals_of(raw))


def merge_loads(
    bronze: DataFrame,
    start_date: date | None,
    end_date: date | None,
    batch_id: int,
    silver: Table,
    labels: Labels | None = None,
) -> None:
    """Like `merge_batch`, for a load date range that may overlap an earlier refresh or backfill.

    On overlap, the days affected by the batch are rebuilt to avoid double counting.
    """
    writer = Silver(silver, labels)
    if not writer.claim(MERGES, batch_id):
        return
    batch_totals = checkpoint(
        writer.totals_of(filter_by_load_date(bronze, start_date, end_date))
    )
    days = batch_totals.select("dt_refe")
    watermarks = writer.stored_totals(batch_totals).withColumnRenamed(
        REBUILT_THROUGH, "loaded_at"
    )
    if join_days(
        filter_by_load_date(watermarks, start_date or date.min, None), days, "semi"
    ).isEmpty():
        writer.add(batch_totals)
    else:
        _rebuild_days(bronze, writer, days)


def filter_by_load_date(
    raw: DataFrame, start_date: date | None, end_date: date | None
) -> DataFrame:
    """Return rows loaded in ``[start_date, end_date)``. Pass None to leave either end unbounded."""
    if start_date is not None:
        raw = raw.filter(
            F.col("loaded_at") >= F.lit(start_date.isoformat()).cast("timestamp_ntz")
        )
    if end_date is not None:
        raw = raw.filter(
            F.col("loaded_at") < F.lit(end_date.isoformat()).cast("timestamp_ntz")
        )
    return raw


def backfill(
    raw: DataFrame,
    silver: Table,
    first_day: date,
    last_day: date,
    labels: Labels | None = None,
) -> None:
    """Rebuild an inclusive date range, preserving other days and the null-date row."""
    if first_day > last_day:
        raise ValueError(
            f"The first day, {first_day}, is after the last day, {last_day}."
        )
    bounds = (F.lit(day.isoformat()).cast("date") for day in (first_day, last_day))
    days = raw.sparkSession.range(1).select(
        F.explode(F.sequence(*bounds)).alias("dt_refe")
    )
    _rebuild_days(
        raw.filter(_start_date_pushdown_filter(first_day, last_day)),
        Silver(silver, labels),
        days,
    )


def backfill_days(
    raw: DataFrame, silver: Table, days: DataFrame, labels: Labels | None = None
) -> None:
    """Rebuild silver for the ``dt_refe`` values in ``days``, which may include null."""
    _rebuild_days(raw, Silver(silver, labels), days.select("dt_refe").distinct())


def _rebuild_days(raw: DataFrame, writer: Silver, days: DataFrame) -> None:
    writer.replace_days(days, join_days(writer.totals_of(raw), days, "semi"))


def _start_date_pushdown_filter(first_day: date, last_day: date) -> Column:
    """Build a pushdown predicate on the ``MM-dd`` prefix of the raw start time."""
    after_lower_bound = F.col("data_inicio") >= f"{first_day:%m-%d}"
    before_upper_bound = F.col("data_inicio") < f"{last_day:%m-%d}~"
    if first_day.year == last_day.year:
        return after_lower_bound & before_upper_bound
    if first_day.year + 1 == last_day.year:
        return after_lower_bound | before_upper_bound
    return F.lit(True)


def merge_new_trips_into_summary(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[date] = (date(2025, 6, 1), date(2025, 7, 1)),
) -> DataFrame:
    """Build silver in batches split by load date and report how later batches changed each day.

    ``change_kind`` is ``kept`` for days found only in the first batch, ``inserted`` for days
    absent from it, and ``updated`` for the rest.
    """
    raw = load(spark, data_dir, "trips_raw")
    silver = Workspace(spark, "merge").table("daily_trips")
    first_batch, *later_batches = (
        filter_by_load_date(raw, *bounds) for bounds in pairwise([None, *cutoffs, None])
    )
    merge_batch(first_batch, 0, silver)
    initial_counts = checkpoint(
        silver.read().select("dt_refe", F.col("qt_corr").alias("old_trips"))
    )
    for batch_id, batch in enumerate(later_batches, start=1):
        merge_batch(batch, batch_id, silver)

    kind = F.when(F.isnull("old_trips"), "inserted")
    kind = kind.when(F.col("old_trips") == F.col("qt_corr"), "kept").otherwise(
        "updated"
    )
    days = join_days(silver.read(), initial_counts, "left")
    return days.withColumn("change_kind", kind).drop("old_trips")
