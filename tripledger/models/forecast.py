"""Daily departure forecasts for frequently used places.

Most places have too few trips to model individually, so the forecast is top-down: the network total
is forecast per weekday from recent weeks, then allocated by each place's share over a much longer
history. A place's weekday share is shrunk towards its overall share.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripledger.functions.text import is_non_empty
from tripledger.models.holdout import Predictions
from tripledger.operators.cleaning import clean, filter_not_null
from tripledger.operators.joins import join_days
from tripledger.operators.lineage import checkpoint
from tripledger.sources.datasets import load
from tripledger.sources.workspace import Workspace

_LEVEL_HALF_LIFE_DAYS = 21
_SHARE_HALF_LIFE_DAYS = 180
# Prior strength: a place's own seasonality gets 50% weight at this many expected trips on a weekday.
_PATTERN_PRIOR_TRIPS = 10
# Daily trip totals are capped at this multiple of the month's median daily total.
_PEAK_FACTOR = 2


def forecast_departures(
    raw: DataFrame, first_day: date, horizon_days: int = 28, min_history: int = 100
) -> Predictions:
    """Forecast daily departures per frequent place from earlier trips, alongside the actuals."""
    daily_counts = checkpoint(
        filter_not_null(
            clean(raw.filter(is_non_empty(F.col("local_inicio")))), "dt_refe"
        )
        .groupBy("local_inicio", "dt_refe")
        .agg(F.count("*").alias("trips"))
    )
    history = _dampen_peaks(
        daily_counts.filter(F.col("dt_refe") < first_day)
    ).withColumns(
        {
            "age": F.datediff(F.lit(first_day), "dt_refe"),
            "weekday": F.weekday("dt_refe"),
        }
    )
    offset = F.pmod(F.col("weekday") - first_day.weekday(), F.lit(7)) + 7 * F.col(
        "week"
    )
    forecasts = (
        _weekday_forecasts(history, min_history)
        .withColumn("week", F.explode(F.sequence(F.lit(0), F.lit(horizon_days // 7))))
        .filter(offset < horizon_days)
        .withColumn("dt_refe", F.date_add(F.lit(first_day), offset))
    )
    actuals = daily_counts.filter(F.col("dt_refe") >= first_day)
    comparison = forecasts.join(actuals, ["local_inicio", "dt_refe"], "left").select(
        "local_inicio",
        "dt_refe",
        F.coalesce("trips", F.lit(0)).alias("actual_trips"),
        "forecast_trips",
        "last_week_trips",
    )
    comparison = checkpoint(comparison)
    return Predictions(comparison.drop("last_week_trips"), _forecast_errors(comparison))


def _dampen_peaks(history: DataFrame) -> DataFrame:
    """Add capped counts as ``usual_trips`` so one event or duplicate load cannot skew forecasts."""
    daily_totals = history.groupBy("dt_refe").agg(F.sum("trips").alias("total"))
    cap = _PEAK_FACTOR * F.median("total").over(
        Window.partitionBy(F.trunc("dt_refe", "month"))
    )
    weights = daily_totals.select(
        "dt_refe", F.least(cap / F.col("total"), F.lit(1.0)).alias("weight")
    )
    weighted = join_days(history, weights, "inner")
    return weighted.withColumn("usual_trips", F.col("trips") * F.col("weight"))


def _decay_weight(half_life_days: int) -> Column:
    return F.pow(0.5, F.col("age") / half_life_days)


def _weekday_forecasts(history: DataFrame, min_history: int) -> DataFrame:
    """Return one forecast per weekday for each place with at least ``min_history`` trips."""
    trips = F.col("trips")
    capped_trips = F.col("usual_trips")
    level_weight = _decay_weight(_LEVEL_HALF_LIFE_DAYS)
    share_weight = _decay_weight(_SHARE_HALF_LIFE_DAYS)
    # One row per weekday. Days with no trips are absent, so an outage does not lower the level.
    network_stats = (
        history.groupBy("weekday", "age")
        .agg(F.sum(capped_trips).alias("usual_trips"))
        .groupBy("weekday")
        .agg(
            F.try_divide(F.sum(capped_trips * level_weight), F.sum(level_weight)).alias(
                "level"
            ),
            F.sum(capped_trips * share_weight).alias("network_volume"),
        )
    )
    place_stats = history.groupBy("local_inicio", "weekday").agg(
        F.sum(capped_trips * share_weight).alias("volume"),
        F.sum(F.when(F.col("age") <= 7, trips)).alias("last_week_trips"),
    )
    place_weekdays = (
        history.groupBy("local_inicio")
        .agg(F.sum(trips).alias("trips"))
        .filter(trips >= min_history)
        .select(
            "local_inicio", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("weekday")
        )
        .join(place_stats, ["local_inicio", "weekday"], "left")
        .join(F.broadcast(network_stats), "weekday", "left")
        .fillna(0)
    )

    place_window = Window.partitionBy("local_inicio")
    share = F.try_divide(
        F.sum("volume").over(place_window), F.sum("network_volume").over(place_window)
    )
    expected = share * F.col("network_volume")
    seasonality = (F.col("volume") + _PATTERN_PRIOR_TRIPS) / (
        expected + _PATTERN_PRIOR_TRIPS
    )
    forecast = F.coalesce(F.col("level") * share * seasonality, F.lit(0.0)).alias(
        "forecast_trips"
    )
    return place_weekdays.select("local_inicio", "weekday", forecast, "last_week_trips")


def _forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Sum the squared errors of the forecast and of the seasonal naive and zero baselines."""
    actual = F.col("actual_trips")
    return forecasts.agg(
        F.sum((actual - F.col("forecast_trips")) ** 2).alias("squared_error"),
        F.sum((actual - F.col("last_week_trips")) ** 2).alias(
            "last_week_squared_error"
        ),
        F.sum(actual**2).alias("zero_squared_error"),
    )


def forecast_place_departures(
    spark: SparkSession, data_dir: str, first_day: date = date(2025, 6, 1)
) -> DataFrame:
    """Forecast four weeks of departures and report errors for the model and two naive baselines."""
    forecasts = forecast_departures(load(spark, data_dir, "trips_raw"), first_day)
    return forecasts.reported_to(Workspace(spark, "forecast").table("forecast_errors"))
