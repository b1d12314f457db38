"""Daily trip counts as a gap-filled time series, with zeros for dates without trips.

To avoid an unpartitioned window, each daily count is exploded onto the few later dates whose
lookback includes it. This also generates the missing dates, without filling the years between a
trip with an outlier timestamp and the rest of the data.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripledger.operators.cleaning import clean, filter_not_null
from tripledger.operators.lineage import measure
from tripledger.operators.summary import sum_or_zero
from tripledger.schema import TOTAL_DISTANCE_TYPE
from tripledger.sources.datasets import load

_BASELINE_LAGS = [7, 14, 21, 28]


def _daily_counts(raw_df: DataFrame) -> DataFrame:
    trips_by_day = clean(raw_df).groupBy(F.col("dt_refe").alias("day"))
    return filter_not_null(
        trips_by_day.agg(F.count("*").alias("n"), F.sum("distancia").alias("km")), "day"
    )


def _sum_at_lag(days: int, value: str = "n") -> Column:
    return sum_or_zero(F.when(F.col("lag") == days, F.col(value)))


def compute_daily_trend(raw_df: DataFrame) -> DataFrame:
    """Compute the 7-day average, week-over-week change and year-to-date distance per date.

    The result covers every date of each month that has trips.
    """
    month_start_offset = 1 - F.dayofmonth("day")
    month_end_offset = F.datediff(F.last_day("day"), "day")
    lag = F.col("lag")
    daily_df = (
        _daily_counts(raw_df)
        .withColumn(
            "lag",
            F.explode(
                F.sequence(month_start_offset, F.greatest(month_end_offset, F.lit(7)))
            ),
        )
        .groupBy(F.date_add("day", lag).alias("dt_refe"))
        .agg(
            _sum_at_lag(0).alias("trips"),
            _sum_at_lag(0, "km").cast(TOTAL_DISTANCE_TYPE).alias("total_distance"),
            (sum_or_zero(F.when(lag.between(0, 6), F.col("n"))) / 7).alias(
                "trips_7d_avg"
            ),
            (_sum_at_lag(0) - _sum_at_lag(7)).alias("week_change"),
            F.bool_or(lag <= month_end_offset).alias("month_has_trips"),
        )
    )
    ytd_window = Window.partitionBy(F.year("dt_refe")).orderBy("dt_refe")
    return (
        daily_df.filter("month_has_trips")
        .drop("month_has_trips")
        .withColumn(
            "distance_ytd",
            F.sum("total_distance").over(ytd_window).cast(TOTAL_DISTANCE_TYPE),
        )
    )


def detect_volume_anomalies(
    raw_df: DataFrame, min_baseline: int = 5, factor: int = 2
) -> DataFrame:
    """Return dates whose trip count deviates from the baseline by a ratio above ``factor``.

    The baseline is the median count for the same weekday over the previous four weeks.
    """
    daily_counts = measure(_daily_counts(raw_df).drop("km"), last=F.max("day"))
    prior_counts = F.sort_array(F.array(*map(_sum_at_lag, _BASELINE_LAGS)))
    median = (prior_counts[1] + prior_counts[2]).cast("decimal(20,0)") / 2
    daily_df = (
        daily_counts.rows.withColumn("lag", F.explode(F.lit([0, *_BASELINE_LAGS])))
        .groupBy(F.date_add("day", "lag").alias("dt_refe"))
        .agg(
            _sum_at_lag(0).alias("trips"),
            median.cast("decimal(20,1)").alias("baseline"),
        )
    )

    trips = F.col("trips")
    baseline = F.col("baseline")
    anomaly_type = (
        F.when(trips == 0, "missing")
        .when(trips > baseline * factor, "high")
        .when(trips * factor < baseline, "low")
    )
    eligible_df = daily_df.filter(
        (F.col("dt_refe") <= daily_counts.figures["last"]) & (baseline >= min_baseline)
    )
    return eligible_df.withColumn("finding", anomaly_type).filter(
        F.isnotnull("finding")
    )


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw trips and return the gap-filled daily series for charting."""
    return compute_daily_trend(load(spark, data_dir, "trips_raw"))


def unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dates whose trip volume suggests a missing, partial or duplicate load."""
    return detect_volume_anomalies(load(spark, data_dir, "trips_raw"))
