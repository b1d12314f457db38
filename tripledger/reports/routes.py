"""Traffic per route and per place. Place names are used as recorded, without normalization."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripledger.functions.text import is_non_empty
from tripledger.operators.cleaning import clean, has_route, filter_not_null
from tripledger.operators.joins import lookup
from tripledger.operators.lineage import checkpoint
from tripledger.operators.summary import merged_totals, sum_or_zero, to_metrics, totals
from tripledger.schema import ROUTE_COLUMNS
from tripledger.sources.datasets import load


def compute_route_metrics(raw: DataFrame) -> DataFrame:
    """Compute summary metrics, active days and reverse-direction trip counts per route."""
    # A day-of-month bitmask counts distinct days with far fewer groups than grouping by day.
    monthly_totals = (
        clean(raw.filter(has_route()))
        .groupBy(*ROUTE_COLUMNS, F.trunc("dt_refe", "month"))
        .agg(
            *totals(),
            F.bit_or(F.expr("shiftleft(1L, dayofmonth(dt_refe))")).alias("day_bits"),
        )
    )
    active_days = sum_or_zero(F.bit_count("day_bits")).alias("active_days")
    routes = monthly_totals.groupBy(*ROUTE_COLUMNS).agg(*merged_totals(), active_days)
    # Each window partition contains only a route and its reverse.
    two_way_trips = F.sum("qt_corr").over(
        Window.partitionBy(F.least(*ROUTE_COLUMNS), F.greatest(*ROUTE_COLUMNS))
    )
    is_loop = F.col("local_inicio") == F.col("local_fim")
    return_trips = F.when(is_loop, F.col("qt_corr")).otherwise(
        two_way_trips - F.col("qt_corr")
    )
    routes = routes.withColumn("return_trips", return_trips)
    return to_metrics(routes, *ROUTE_COLUMNS, extra=("active_days", "return_trips"))


def find_busiest_routes(raw: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's busiest routes with their previous-month rank among all routes."""
    monthly_totals = checkpoint(
        filter_not_null(clean(raw.filter(has_route())), "dt_refe")
        .groupBy(F.trunc("dt_refe", "month").alias("month_start"), *ROUTE_COLUMNS)
        .agg(F.count("*").alias("trips"), F.sum("distancia").alias("total_distance"))
    )
    # Spark applies the rank limit in each task before the shuffle.
    rank_window = Window.partitionBy("month_start").orderBy(
        F.desc("trips"), *ROUTE_COLUMNS
    )
    ranked = monthly_totals.withColumn("route_rank", F.row_number().over(rank_window))
    top_routes = checkpoint(ranked.filter(F.col("route_rank") <= top_n))
    return top_routes.join(
        _previous_ranks(top_routes, monthly_totals),
        ["month_start", *ROUTE_COLUMNS],
        "left",
    ).select(
        "month_start",
        "route_rank",
        *ROUTE_COLUMNS,
        "trips",
        "total_distance",
        "previous_rank",
    )


def _previous_ranks(top_routes: DataFrame, monthly_totals: DataFrame) -> DataFrame:
    """Compute previous-month ranks without sorting, by counting routes at or above each route."""
    prev_month_keys = top_routes.select(
        F.add_months("month_start", -1).alias("month_start"), *ROUTE_COLUMNS
    )
    target_counts = monthly_totals.join(
        prev_month_keys, ["month_start", *ROUTE_COLUMNS], "semi"
    ).select(
        "month_start",
        *(F.col(name).alias(f"own_{name}") for name in ("trips", *ROUTE_COLUMNS)),
    )
    target_route = [F.col(f"own_{name}").alias(name) for name in ROUTE_COLUMNS]
    trip_diff = F.col("trips") - F.col("own_trips")
    ranks_at_or_above = (trip_diff > 0) | (
        (trip_diff == 0) & (F.struct(*ROUTE_COLUMNS) <= F.struct(*target_route))
    )
    return (
        lookup(
            monthly_totals, target_counts, ["month_start"], "inner", ranks_at_or_above
        )
        .groupBy(F.add_months("month_start", 1).alias("month_start"), *target_route)
        .agg(F.count("*").cast("int").alias("previous_rank"))
    )


def compute_place_flows(raw: DataFrame) -> DataFrame:
    """Count departures and arrivals per place and day, with a running total of net arrivals."""
    endpoints = filter_not_null(clean(raw), "dt_refe").select(
        "dt_refe", F.posexplode(F.array(*ROUTE_COLUMNS)).alias("is_arrival", "place")
    )
    is_arrival = F.col("is_arrival")
    cumulative_window = Window.partitionBy("place").orderBy("dt_refe")
    return (
        endpoints.filter(is_non_empty(F.col("place")))
        .groupBy("place", "dt_refe")
        .agg(
            F.sum(1 - is_arrival).alias("departures"),
            F.sum(is_arrival).alias("arrivals"),
        )
        .withColumn("net_arrivals", F.col("arrivals") - F.col("departures"))
        .withColumn("running_net", F.sum("net_arrivals").over(cumulative_window))
    )


def route_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report summary metrics per route."""
    return compute_route_metrics(load(spark, data_dir, "trips_raw"))


def top_routes_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten busiest routes of each month and their previous-month ranks."""
    return find_busiest_routes(load(spark, data_dir, "trips_raw"))


def place_daily_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily arrivals, departures and net flow per place."""
    return compute_place_flows(load(spark, data_dir, "trips_raw"))
