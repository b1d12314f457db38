"""Detect duplicate trips entered under different IDs, which would be reimbursed twice."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.functions.numbers import trip_distance
from tripledger.functions.times import trip_time
from tripledger.operators.cleaning import has_route, filter_not_null
from tripledger.operators.joins import lookup
from tripledger.operators.lineage import spool
from tripledger.operators.versions import latest_versions
from tripledger.schema import ROUTE_COLUMNS
from tripledger.sources.datasets import load

_DEDUP_KEYS = ("rider_id", "started_at", *ROUTE_COLUMNS)


def find_duplicate_trips(raw: DataFrame) -> DataFrame:
    """Return trips with the same rider, start time and route as a lower-ID trip (``first_trip_id``).

    Only the latest record of each trip is compared, so superseded versions are not reported.
    """
    latest = latest_versions(raw, also=["rider_id"]).filter(
        F.isnotnull("rider_id") & has_route()
    )
    parsed = latest.withColumn("started_at", trip_time(F.col("data_inicio"))).select(
        "trip_id", *_DEDUP_KEYS, trip_distance(F.col("distancia")).alias("distance")
    )
    trips = spool(filter_not_null(parsed, "started_at"))
    duplicate_groups = (
        trips.groupBy(*_DEDUP_KEYS)
        .agg(F.min("trip_id").alias("first_trip_id"), F.count("*").alias("entries"))
        .filter(F.col("entries") > 1)
    )
    return lookup(
        trips,
        duplicate_groups,
        _DEDUP_KEYS,
        "inner",
        F.col("trip_id") > F.col("first_trip_id"),
    )


def double_entered_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate trip entries, excluding the first occurrence of each."""
    return find_duplicate_trips(load(spark, data_dir, "trips_raw"))
