"""Trip distance estimation for imputing missing or unparseable distances."""

import statistics
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.functions.times import minutes_between
from tripledger.models.holdout import DEFAULT_CUTOFF, Predictions, add_train_test_flags
from tripledger.operators.cleaning import clean_with_times, has_route
from tripledger.operators.joins import lookup
from tripledger.operators.lineage import spool
from tripledger.operators.quantiles import median_distances
from tripledger.schema import ROUTE_COLUMNS
from tripledger.sources.datasets import load
from tripledger.sources.workspace import Workspace

# Speed varies far more than route length, so the duration-based estimate is weighted as a fraction
# of one training trip.
_DURATION_WEIGHT = 0.2
_MEDIAN_ACCURACY = 1000


def estimate_distances(raw: DataFrame, cutoff: date) -> Predictions:
    """Estimate each trip's distance from its route's median distance and its duration.

    The two estimates are averaged on a log scale, with the route weighted by its training trip
    count. Trips with neither fall back to the global median. Medians are robust to data entry
    errors that inflate a distance tenfold.
    """
    trips = spool(add_train_test_flags(_build_features(raw), cutoff))
    training = trips.filter(F.col("trains") & (F.col("distancia") > 0))
    global_median = F.lit(training.agg(_median(F.col("distancia"))).first()[0]).cast(
        "double"
    )
    route_medians = median_distances(training.filter(has_route()), ROUTE_COLUMNS)

    route_log_km = F.log("median")
    duration_log_km = F.log(_median_speed_by_hour(training) * F.col("minutes"))
    route_weight = F.col("trips") / (F.col("trips") + _DURATION_WEIGHT)
    weighted_log_km = route_weight * route_log_km + (1 - route_weight) * duration_log_km
    estimate = F.coalesce(
        F.exp(F.coalesce(weighted_log_km, route_log_km, duration_log_km)), global_median
    )
    estimates = lookup(trips, route_medians, ROUTE_COLUMNS).select(
        "trip_id",
        "dt_refe",
        F.col("distancia").alias("distance"),
        "held_out",
        estimate.alias("estimated_distance"),
    )
    return Predictions(estimates, _compute_holdout_errors(estimates, global_median))


def _build_features(raw: DataFrame) -> DataFrame:
    start = F.col("started_at")
    end = F.col("ended_at")
    return clean_with_times(raw).select(
        "trip_id",
        F.to_date(start).alias("dt_refe"),
        "distancia",
        *ROUTE_COLUMNS,
        F.hour(start).alias("hour"),
        F.when(end > start, minutes_between(start, end)).alias("minutes"),
    )


def _median(value: Column) -> Column:
    return F.percentile_approx(value.cast("double"), 0.5, _MEDIAN_ACCURACY)


def _median_speed_by_hour(training: DataFrame) -> Column:
    """Return the median km per minute for a trip's hour, defaulting to the median across hours."""
    km_per_minute = F.col("distancia").cast("double") / F.col("minutes")
    hourly_medians = training.groupBy("hour").agg(_median(km_per_minute))
    speeds = {hour: speed for hour, speed in hourly_medians.collect() if speed}
    default_speed = statistics.median(speeds.values()) if speeds else None
    hourly_speeds = F.lit([speeds.get(hour, default_speed) for hour in range(24)])
    return F.get(hourly_speeds.cast("array<double>"), "hour")


def _compute_holdout_errors(estimates: DataFrame, global_median: Column) -> DataFrame:
    """Compute the holdout median absolute error of the model and a training-median baseline."""
    distance = F.col("distance")
    return estimates.filter(F.col("held_out") & (distance > 0)).agg(
        F.count("*").alias("held_out_trips"),
        _median(F.abs(distance - F.col("estimated_distance"))).alias("median_error"),
        _median(F.abs(distance - global_median)).alias("baseline_median_error"),
    )


def estimate_trip_distance(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Train on trips before the cutoff, estimate all distances, and report the holdout error."""
    metrics_table = Workspace(spark, "distances").table("distance_errors")
    return estimate_distances(load(spark, data_dir, "trips_raw"), cutoff).reported_to(
        metrics_table
    )
