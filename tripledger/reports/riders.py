"""Rider reports: monthly statements, journeys and cohort retention."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripledger.functions.text import is_non_empty
from tripledger.functions.times import minutes_between
from tripledger.operators.cleaning import (
    clean,
    get_valid_duration_trips,
    filter_not_null,
)
from tripledger.operators.ordered import OrderedGroups, previous_row, sum_before
from tripledger.operators.summary import sum_or_zero
from tripledger.schema import BUSINESS, PERSONAL, ROUTE_COLUMNS, TOTAL_DISTANCE_TYPE
from tripledger.sources.datasets import load

_LEG_ORDER = ("started_at", "ended_at", "trip_id", *ROUTE_COLUMNS)


def build_monthly_statements(raw: DataFrame) -> DataFrame:
    """Summarize business and personal distance per rider and month.

    ``unexplained_trips`` counts business trips with no purpose.
    """
    is_business = F.col("categoria") == BUSINESS
    is_personal = F.col("categoria") == PERSONAL
    by_purpose = (
        filter_not_null(clean(raw.filter(F.isnotnull("rider_id"))), "dt_refe")
        .groupBy(
            "rider_id", F.trunc("dt_refe", "month").alias("month_start"), "proposito"
        )
        .agg(
            F.count("*").alias("n"),
            F.count_if(is_business).alias("business_trips"),
            F.sum(F.when(is_business, F.col("distancia"))).alias("business_km"),
            F.sum(F.when(is_personal, F.col("distancia"))).alias("personal_km"),
            # A day-of-month bitmask counts distinct days without an extra shuffle.
            F.bit_or(F.expr("shiftleft(1L, dayofmonth(dt_refe))")).alias("day_bits"),
        )
    )
    has_purpose = is_non_empty(F.col("proposito"))
    most_frequent = F.min(F.when(has_purpose, F.struct(-F.col("n"), "proposito")))
    monthly_totals = by_purpose.groupBy("rider_id", "month_start").agg(
        F.sum("n").alias("trips"),
        F.bit_count(F.bit_or("day_bits")).cast("bigint").alias("active_days"),
        sum_or_zero("business_km").cast(TOTAL_DISTANCE_TYPE).alias("business_distance"),
        sum_or_zero("personal_km").cast(TOTAL_DISTANCE_TYPE).alias("personal_distance"),
        sum_or_zero(F.when(~has_purpose, F.col("business_trips"))).alias(
            "unexplained_trips"
        ),
        most_frequent["proposito"].alias("main_purpose"),
    )
    ytd_window = Window.partitionBy("rider_id", F.year("month_start")).orderBy(
        "month_start"
    )
    return monthly_totals.withColumn(
        "business_distance_ytd",
        F.sum("business_distance").over(ytd_window).cast(TOTAL_DISTANCE_TYPE),
    )


def build_journeys(raw: DataFrame, max_stop_minutes: int = 120) -> DataFrame:
    """Sessionize each rider's trips into journeys.

    A leg continues a journey if it starts where the previous leg ended, within
    ``max_stop_minutes``.
    """
    rider_trips = raw.filter(F.isnotnull("rider_id"))
    records = get_valid_duration_trips(rider_trips).select(
        "rider_id", *_LEG_ORDER, "distancia"
    )
    stop_minutes = minutes_between(F.col("before.ended_at"), F.col("started_at"))
    is_connected = _is_same_place(F.col("before.local_fim"), F.col("local_inicio"))
    is_new_journey = (~(is_connected & stop_minutes.between(0, max_stop_minutes))).cast(
        "int"
    )
    return (
        OrderedGroups.of(
            records,
            "rider_id",
            _LEG_ORDER,
            merge_ties=_deduplicate_legs,
            counted=rider_trips,
        )
        .scan(before=previous_row("ended_at", "local_fim"))
        .scan(begun=sum_before(is_new_journey))
        .rows(
            lambda legs: _aggregate_journeys(
                legs.withColumn("journey_no", F.col("begun") + is_new_journey)
            )
        )
    )


def _deduplicate_legs(records: DataFrame) -> DataFrame:
    return records.groupBy("rider_id", *_LEG_ORDER).agg(
        F.max("distancia").alias("distance")
    )


def _aggregate_journeys(legs: DataFrame) -> DataFrame:
    # Start times strictly increase within a journey, so min_by and max_by have no ties.
    origin = F.min_by("local_inicio", "started_at")
    destination = F.max_by("local_fim", "started_at")
    return legs.groupBy("rider_id", "journey_no").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.count("*").alias("legs"),
        F.sum("distance").alias("total_distance"),
        _is_same_place(origin, destination).alias("round_trip"),
    )


def _is_same_place(left: Column, right: Column) -> Column:
    return is_non_empty(left) & left.eqNullSafe(right)


def compute_cohort_retention(raw: DataFrame) -> DataFrame:
    """Compute monthly retention for rider cohorts, defined by the month of their first trip.

    Months in which a cohort has no active riders are omitted.
    """
    first_month = F.min("month").over(Window.partitionBy("rider_id"))
    months_later = (
        F.months_between("month", "first_month").cast("int").alias("months_later")
    )
    cohorts = (
        filter_not_null(clean(raw.filter(F.isnotnull("rider_id"))), "dt_refe")
        .groupBy("rider_id", F.trunc("dt_refe", "month").alias("month"))
        .count()
        .withColumn("first_month", first_month)
        .groupBy("first_month", months_later)
        .agg(F.count("*").alias("active_riders"), F.sum("count").alias("trips"))
    )
    # All riders in a cohort are active in its first month, so the maximum is the cohort size.
    cohort_size = F.max("active_riders").over(Window.partitionBy("first_month"))
    return cohorts.select(
        "first_month",
        "months_later",
        cohort_size.alias("cohort_riders"),
        "active_riders",
        "trips",
        (F.col("active_riders") / cohort_size).alias("active_share"),
    )


def rider_monthly_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rider's monthly travel statement."""
    return build_monthly_statements(load(spark, data_dir, "trips_raw"))


def rider_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report journeys with stops of up to two hours, flagging round trips."""
    return build_journeys(load(spark, data_dir, "trips_raw"))


def rider_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cohort retention, showing whether trip growth comes from new or returning riders."""
    return compute_cohort_retention(load(spark, data_dir, "trips_raw"))
