"""Daily distance distributions and longest trips."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripledger.operators.cleaning import clean, filter_not_null
from tripledger.operators.joins import join_days
from tripledger.operators.quantiles import (
    add_cumulative_counts,
    distance_histogram,
    interpolated_percentile,
)
from tripledger.sources.datasets import load


def compute_distance_distribution(
    raw: DataFrame, percents: tuple[int, ...] = (25, 50, 75, 95)
) -> DataFrame:
    """Compute exact percentiles and sample standard deviation of parseable distances per day."""
    distance = F.col("distancia")
    frequency = F.col("frequency")
    daily_total = F.sum(distance * frequency).over(Window.partitionBy("dt_refe"))
    # n * (x - mean) is exact in decimal arithmetic, which avoids catastrophic cancellation.
    scaled_deviation = (distance * F.col("population") - daily_total).cast("double")
    histogram = add_cumulative_counts(
        distance_histogram(clean(raw), ["dt_refe"]), ["dt_refe"]
    ).withColumn("deviation", F.try_divide(scaled_deviation, "population"))
    trip_count = F.sum(frequency)
    sum_of_squares = F.sum(frequency * F.col("deviation") ** 2)
    return histogram.groupBy("dt_refe").agg(
        trip_count.alias("measured_trips"),
        *(
            interpolated_percentile(percent).alias(f"p{percent}")
            for percent in percents
        ),
        F.when(trip_count > 1, F.sqrt(sum_of_squares / (trip_count - 1))).alias(
            "distance_sd"
        ),
    )


def find_longest_trips(raw: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each day's longest distinct trips and their share of the day's total distance.

    Spark applies the rank limit in each task before the shuffle, avoiding a full sort of each day.
    """
    trips = (
        filter_not_null(clean(raw), "distancia")
        .groupBy("dt_refe", "trip_id")
        .agg(F.max("distancia").alias("distance"))
    )
    rank_window = Window.partitionBy("dt_refe").orderBy(F.desc("distance"), "trip_id")
    ranked = trips.withColumn("trip_rank", F.row_number().over(rank_window))
    daily_totals = trips.groupBy("dt_refe").agg(F.sum("distance").alias("day_distance"))
    share = F.try_divide(F.col("distance").cast("double"), "day_distance")
    return join_days(
        ranked.filter(F.col("trip_rank") <= top_n), daily_totals, "left"
    ).select("dt_refe", "trip_rank", "trip_id", "distance", share.alias("share_of_day"))


def daily_distance_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the quartiles, 95th percentile and standard deviation of each day's distances."""
    return compute_distance_distribution(load(spark, data_dir, "trips_raw"))


def longest_trips_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the three longest trips of each day."""
    return find_longest_trips(load(spark, data_dir, "trips_raw"))
