"""Trip duration, speed and concurrency reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripledger.functions.times import minutes_between
from tripledger.operators.cleaning import (
    clean_with_times,
    get_valid_duration_trips,
    filter_not_null,
)
from tripledger.operators.lineage import checkpoint
from tripledger.operators.ordered import scan_all, sum_before
from tripledger.sources.datasets import load


def compute_daily_durations(raw: DataFrame) -> DataFrame:
    """Compute daily travel minutes and average speed over trips with a positive duration."""
    start = F.col("started_at")
    end = F.col("ended_at")
    minutes = F.col("minutes")
    has_valid_speed = minutes.isNotNull() & (F.col("distancia") > 0)
    total_km = F.sum(F.when(has_valid_speed, F.col("distancia"))).cast("double")
    return (
        filter_not_null(clean_with_times(raw), "started_at")
        .withColumn("minutes", F.when(end > start, minutes_between(start, end)))
        .groupBy(F.to_date(start).alias("dt_refe"))
        .agg(
            F.count("*").alias("trips"),
            F.count(minutes).alias("timed_trips"),
            F.count_if(F.to_date(end) > F.to_date(start)).alias("overnight_trips"),
            F.sum(minutes).alias("total_minutes"),
            F.max(minutes).alias("max_minutes"),
            (60 * total_km / F.sum(F.when(has_valid_speed, minutes))).alias(
                "avg_speed"
            ),
        )
    )


def compute_peak_concurrency(raw: DataFrame) -> DataFrame:
    """Compute each day's peak concurrency at trip start times, and when it first occurs.

    Starts and ends are netted per minute and accumulated within each day. Trips carried over from
    earlier days add a constant offset to the whole day, so they are added after finding the peak.
    """
    events = get_valid_duration_trips(raw).select(
        F.posexplode(F.array("ended_at", "started_at")).alias("is_start", "minute")
    )
    per_minute = (
        events.groupBy("minute")
        .agg(
            F.sum("is_start").alias("starts"),
            F.sum(2 * F.col("is_start") - 1).alias("change"),
        )
        .withColumn("dt_refe", F.to_date("minute"))
        .withColumn(
            "level",
            F.sum("change").over(Window.partitionBy("dt_refe").orderBy("minute")),
        )
    )
    peak_sort_key = F.struct((-F.col("level")).alias("minus_level"), "minute")
    daily_peaks = per_minute.groupBy("dt_refe").agg(
        F.sum("starts").alias("started_trips"),
        F.sum("change").alias("change"),
        F.min(F.when(F.col("starts") > 0, peak_sort_key)).alias("peak"),
    )
    return (
        scan_all(
            checkpoint(daily_peaks), ["dt_refe"], left_over=sum_before(F.col("change"))
        )
        .filter(F.col("started_trips") > 0)
        .select(
            "dt_refe",
            "started_trips",
            (F.col("left_over") - F.col("peak.minus_level")).alias("peak_trips"),
            F.col("peak.minute").alias("peak_at"),
        )
    )


def daily_duration_and_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report travel time and average speed in km/h, to complement the daily summary."""
    return compute_daily_durations(load(spark, data_dir, "trips_raw"))


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's peak number of concurrent trips, which is the required fleet size."""
    return compute_peak_concurrency(load(spark, data_dir, "trips_raw"))
