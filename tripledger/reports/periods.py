"""Summary metrics by calendar period and by hour of the week."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.functions.times import weekday_number
from tripledger.operators.cleaning import clean, clean_with_times, filter_not_null
from tripledger.operators.summary import merged_totals, to_metrics, totals
from tripledger.schema import COUNT_METRICS
from tripledger.sources.datasets import load

_PERIOD_KINDS = ["week", "month", "quarter", "year"]
_PERIOD_KEYS = ("period_kind", "period_start")
_SLOT_KEYS = ["weekday_no", "start_hour"]


def compute_period_metrics(raw: DataFrame) -> DataFrame:
    """Compute metrics per week, month, quarter and year, plus an ``all`` row.

    The ``all`` row includes undated trips. Trips are pre-aggregated to exact daily totals, so only
    daily rows are exploded per period.
    """
    daily_totals = clean(raw).groupBy("dt_refe").agg(*totals())
    period_totals = (
        filter_not_null(daily_totals, "dt_refe")
        .withColumn("period_kind", F.explode(F.lit(_PERIOD_KINDS)))
        .withColumn("period_start", F.expr("trunc(dt_refe, period_kind)"))
        .groupBy(*_PERIOD_KEYS)
        .agg(*merged_totals())
    )
    all_time = daily_totals.agg(*merged_totals()).withColumn(
        "period_kind", F.lit("all")
    )
    return to_metrics(
        period_totals.unionByName(all_time, allowMissingColumns=True), *_PERIOD_KEYS
    )


def compute_hour_of_week_metrics(raw: DataFrame) -> DataFrame:
    """Compute metrics and active days for each of the week's 168 hours, by trip start time."""
    day = F.to_date("started_at").alias("day")
    hour = F.hour("started_at").alias("start_hour")
    active_slots = (
        filter_not_null(clean_with_times(raw), "started_at")
        .groupBy(day, hour)
        .agg(*totals())
        .groupBy(weekday_number(F.col("day")).alias("weekday_no"), "start_hour")
        .agg(*merged_totals(), F.count("*").alias("active_days"))
    )
    all_slots = raw.sparkSession.range(1, 8, numPartitions=1).select(
        F.col("id").cast("int").alias("weekday_no"),
        F.explode(F.sequence(F.lit(0), F.lit(23))).alias("start_hour"),
    )
    slots = all_slots.join(active_slots, _SLOT_KEYS, "left").fillna(
        0, [*COUNT_METRICS, "active_days"]
    )
    return to_metrics(slots, *_SLOT_KEYS, extra=("active_days",))


def summary_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report summary metrics for every calendar period and for all time."""
    return compute_period_metrics(load(spark, data_dir, "trips_raw"))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report business, personal and meeting trips by weekday and start hour."""
    return compute_hour_of_week_metrics(load(spark, data_dir, "trips_raw"))
