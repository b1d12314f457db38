"""Detect trips that parse correctly but are implausible: overlaps and distance outliers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripledger.functions.times import minutes_between
from tripledger.operators.cleaning import (
    clean,
    has_route,
    get_valid_duration_trips,
    filter_not_null,
)
from tripledger.operators.joins import lookup
from tripledger.operators.ordered import OrderedGroups, max_before
from tripledger.operators.quantiles import (
    add_cumulative_counts,
    distance_histogram,
    lower_median,
)
from tripledger.schema import ROUTE_COLUMNS
from tripledger.sources.datasets import load


def find_overlapping_trips(raw: DataFrame) -> DataFrame:
    """Return trips that start before an earlier trip by the same rider has ended.

    Comparing each trip with the running maximum end time, ``busy_until``, avoids a self-join.
    """
    rider_trips = raw.filter(F.isnotnull("rider_id"))
    records = get_valid_duration_trips(rider_trips).select(
        "rider_id", "trip_id", "started_at", "ended_at"
    )
    sort_columns = ["started_at", "ended_at", "trip_id"]
    rider_groups = OrderedGroups.of(
        records, "rider_id", sort_columns, counted=rider_trips
    )
    overlap = minutes_between(F.col("started_at"), F.least("ended_at", "busy_until"))
    return (
        rider_groups.scan(busy_until=max_before(F.col("ended_at")))
        .rows()
        .filter(F.col("started_at") < F.col("busy_until"))
        .withColumn("overlap_minutes", overlap)
    )


def find_distance_outliers(
    raw: DataFrame,
    min_trips: int = 5,
    min_deviation_km: int = 1,
    mad_multiplier: int = 5,
) -> DataFrame:
    """Return trips whose distance is an outlier for their route.

    Uses the median and the median absolute deviation (MAD), which, unlike the mean and standard
    deviation, are robust to outliers. Both are computed exactly from a histogram of distinct
    distances, so only the few outlier distances are joined back to the trips.
    """
    routed_trips = clean(raw.filter(has_route())).select(
        "trip_id", *ROUTE_COLUMNS, "distancia"
    )
    trips = filter_not_null(routed_trips, "distancia")
    route_window = Window.partitionBy(*ROUTE_COLUMNS)
    deviation = F.col("gap")
    deviations = (
        add_cumulative_counts(distance_histogram(trips, ROUTE_COLUMNS), ROUTE_COLUMNS)
        .filter(F.col("population") >= min_trips)
        .withColumn("route_median", lower_median().over(route_window))
        .withColumn("gap", F.abs(F.col("distancia") - F.col("route_median")))
    )
    outlier_distances = (
        add_cumulative_counts(deviations, ROUTE_COLUMNS, "gap")
        .withColumn("route_spread", lower_median("gap").over(route_window))
        .filter(
            (deviation > min_deviation_km)
            & (deviation > mad_multiplier * F.col("route_spread"))
        )
        .withColumnRenamed("population", "route_trips")
        .select(
            *ROUTE_COLUMNS, "distancia", "route_trips", "route_median", "route_spread"
        )
    )
    outlier_trips = lookup(
        trips, outlier_distances, [*ROUTE_COLUMNS, "distancia"], "inner"
    )
    return outlier_trips.withColumnRenamed("distancia", "distance")


def overlapping_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report overlapping trips per rider, which suggest duplicate entries or shared accounts."""
    return find_overlapping_trips(load(spark, data_dir, "trips_raw"))


def route_distance_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-route distance outliers, which distort the daily maximum, minimum and mean."""
    return find_distance_outliers(load(spark, data_dir, "trips_raw"))
