"""Approximate reports that use bounded-size sketches instead of retaining every value."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.operators.cleaning import clean, has_route, filter_not_null
from tripledger.operators.lineage import measure
from tripledger.operators.summary import sum_or_zero
from tripledger.schema import ROUTE_COLUMNS
from tripledger.sources.datasets import load
from tripledger.sources.workspace import Workspace

# 2^14 registers: at most 16 kB per sketch, for a standard error of 0.8%.
_REGISTER_BITS = 14
_SKETCH_COLUMNS = ("riders", "routes")
# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Hash buckets per possible frequent route. At most one in this many can reach the threshold.
_BUCKETS_PER_FREQUENT_ROUTE = 64


def build_daily_sketches(raw: DataFrame) -> DataFrame:
    """Build daily trip counts and HyperLogLog sketches of riders and routes."""
    route_hash = F.when(has_route(), F.xxhash64(*ROUTE_COLUMNS))
    return (
        filter_not_null(clean(raw), "dt_refe")
        .groupBy("dt_refe")
        .agg(
            F.count("*").alias("trips"),
            F.hll_sketch_agg("rider_id", _REGISTER_BITS).alias("riders"),
            F.hll_sketch_agg(route_hash, _REGISTER_BITS).alias("routes"),
        )
    )


def estimate_active_counts(sketches: DataFrame) -> DataFrame:
    """Estimate daily, monthly and all-time distinct riders and routes from the daily sketches."""
    merge_exprs = [
        sum_or_zero("trips").alias("trips"),
        *(F.hll_union_agg(name).alias(name) for name in _SKETCH_COLUMNS),
    ]
    rollups = {
        "day": sketches,
        "month": sketches.groupBy(F.trunc("dt_refe", "month").alias("dt_refe")).agg(
            *merge_exprs
        ),
        "all": sketches.agg(*merge_exprs).withColumn(
            "dt_refe", F.lit(None).cast("date")
        ),
    }
    daily, monthly, all_time = (
        df.select(
            F.lit(period_kind).alias("period_kind"),
            F.col("dt_refe").alias("period_start"),
            "trips",
            *(F.hll_sketch_estimate(name).alias(name) for name in _SKETCH_COLUMNS),
        )
        for period_kind, df in rollups.items()
    )
    return daily.union(monthly).union(all_time)


def estimate_distance_quantiles(raw: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 distance per origin, with a rank error of at most 0.1%."""
    quantiles = F.percentile_approx(
        "distancia", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        filter_not_null(clean(raw), "distancia")
        .groupBy("local_inicio")
        .agg(
            F.count("*").alias("measured_trips"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def find_frequent_routes(raw: DataFrame, one_in: int = 1000) -> DataFrame:
    """Find routes with at least ``1 / one_in`` of the routed trips, without counting every route.

    The first pass counts trips in a fixed number of hash buckets. A route can only reach the
    threshold if its bucket does, and at most ``one_in`` buckets can. The second pass counts only
    the routes in those buckets, so the returned counts are exact.
    """
    bucket = F.pmod(
        F.xxhash64(*ROUTE_COLUMNS), F.lit(_BUCKETS_PER_FREQUENT_ROUTE * one_in)
    )
    trips = raw.filter(has_route()).select(*ROUTE_COLUMNS, bucket.alias("bucket"))
    bucket_counts = measure(
        trips.groupBy("bucket").count(), routed=sum_or_zero("count")
    )
    routed_count = F.lit(bucket_counts.figures["routed"]).cast("bigint")
    is_frequent = F.col("count") * one_in >= routed_count
    return (
        trips.join(
            F.broadcast(bucket_counts.rows.filter(is_frequent)), "bucket", "semi"
        )
        .groupBy(*ROUTE_COLUMNS)
        .count()
        .filter(is_frequent)
        .select(
            *ROUTE_COLUMNS,
            F.col("count").alias("estimated_trips"),
            routed_count.alias("routed_trips"),
        )
    )


def approx_active_riders_and_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per day, and estimate active riders and routes from the stored sketches."""
    sketch_table = Workspace(spark, "sketches").table("daily_sketches")
    sketch_table.overwrite(build_daily_sketches(load(spark, data_dir, "trips_raw")))
    return estimate_active_counts(sketch_table.read())


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the approximate median and tail percentiles of distance for each origin."""
    return estimate_distance_quantiles(load(spark, data_dir, "trips_raw"))


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the routes that account for at least 0.1% of trips with a route."""
    return find_frequent_routes(load(spark, data_dir, "trips_raw"))
