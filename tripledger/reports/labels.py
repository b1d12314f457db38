"""Trip breakdowns by every category and purpose, beyond the three labels counted in silver."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripledger.operators.cleaning import clean, filter_not_null
from tripledger.operators.lineage import checkpoint
from tripledger.schema import TOTAL_DISTANCE_TYPE
from tripledger.sources.datasets import load

# Indexed by the grouping id of a cube over (categoria, proposito).
_GROUPINGS = ["both", "categoria", "proposito", "none"]


def build_label_cube(raw: DataFrame) -> DataFrame:
    """Aggregate trips, distinct riders and distance by category and purpose.

    Includes subtotals and a grand total.
    """
    # Pre-aggregate by rider so that the cube's 4x row expansion applies to fewer rows.
    per_rider = (
        clean(raw)
        .groupBy("categoria", "proposito", "rider_id")
        .agg(F.count("*").alias("trips"), F.sum("distancia").alias("km"))
    )
    # Add a zero-count row so that the grand total is reported even for empty input.
    placeholder = raw.sparkSession.range(1, numPartitions=1).select(
        F.lit(0).alias("trips")
    )
    cube = (
        per_rider.unionByName(placeholder, allowMissingColumns=True)
        .cube("categoria", "proposito")
        .agg(
            F.get(F.lit(_GROUPINGS), F.grouping_id().cast("int")).alias("grouped_by"),
            F.sum("trips").alias("trips"),
            F.count_distinct("rider_id").alias("riders"),
            F.sum("km").cast(TOTAL_DISTANCE_TYPE).alias("total_distance"),
        )
        .filter((F.col("trips") > 0) | (F.col("grouped_by") == "none"))
    )
    share = F.try_divide("trips", raw.agg(F.count("*")).scalar()).alias("trip_share")
    return cube.select(
        "grouped_by",
        "categoria",
        "proposito",
        "trips",
        "riders",
        "total_distance",
        share,
    )


def compute_purpose_shares(raw: DataFrame) -> DataFrame:
    """Compute each non-null purpose's monthly share of trips, compared with the previous month."""
    counts = checkpoint(
        filter_not_null(clean(raw.filter(F.isnotnull("proposito"))), "dt_refe")
        .groupBy(F.trunc("dt_refe", "month").alias("month_start"), "proposito")
        .agg(F.count("*").alias("trips"))
    )
    # Both tables have one row per month, so they are small enough to broadcast.
    monthly_totals = counts.groupBy("month_start").agg(F.sum("trips").alias("declared"))
    prev_month_totals = monthly_totals.select(
        F.add_months("month_start", 1).alias("month_start"),
        F.col("declared").alias("declared_before"),
    )

    month_index = 12 * F.year("month_start") + F.month("month_start")
    prev_month_window = (
        Window.partitionBy("proposito").orderBy(month_index).rangeBetween(-1, -1)
    )
    return (
        counts.withColumn(
            "trips_before", F.coalesce(F.sum("trips").over(prev_month_window), F.lit(0))
        )
        .join(F.broadcast(monthly_totals), "month_start")
        .join(F.broadcast(prev_month_totals), "month_start", "left")
        .select(
            *counts.columns,
            (F.col("trips") / F.col("declared")).alias("purpose_share"),
            (F.col("trips_before") / F.col("declared_before")).alias("previous_share"),
            (F.col("trips") - F.col("trips_before")).alias("trip_change"),
        )
    )


def category_purpose_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the breakdown of all trips by category and purpose."""
    return build_label_cube(load(spark, data_dir, "trips_raw"))


def monthly_purpose_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down silver's meeting and non-meeting counts by purpose and month."""
    return compute_purpose_shares(load(spark, data_dir, "trips_raw"))
