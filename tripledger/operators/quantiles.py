"""Exact distance quantiles, computed from histograms instead of individual trips.

Distances have one decimal place, so their cardinality per group is low regardless of trip count:
10,000 values per 1,000 km of range. Counts are partially aggregated before the shuffle, and the
windows over them can spill to disk, whereas Spark's exact ``percentile`` keeps them in memory.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripledger.functions.numbers import integer_divide


def distance_histogram(trips: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count trips per group and distance, as ``frequency``."""
    return trips.groupBy(*keys, "distancia").agg(
        F.count("distancia").alias("frequency")
    )


def add_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value_column: str = "distancia"
) -> DataFrame:
    """Add each group's cumulative trip count (``at_or_below``) and total count (``population``)."""
    cumulative_window = Window.partitionBy(*keys).orderBy(value_column)
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram.withColumns(
        {
            "at_or_below": F.sum("frequency").over(cumulative_window),
            "population": F.sum("frequency").over(group_window),
        }
    )


def lower_median(value_column: str = "distancia") -> Column:
    """Aggregate a cumulative histogram to its lower median, the value at rank ceil(n / 2)."""
    return F.min(
        F.when(2 * F.col("at_or_below") >= F.col("population"), F.col(value_column))
    )


def interpolated_percentile(percent: int, value_column: str = "distancia") -> Column:
    """Aggregate a cumulative histogram to a percentile, using linear interpolation."""
    lower_index = integer_divide((F.col("population") - 1) * percent, 100)
    lower = F.min(F.when(F.col("at_or_below") > lower_index, F.col(value_column)))
    upper = F.min(F.when(F.col("at_or_below") > lower_index + 1, F.col(value_column)))
    weight_pct = ((F.max("population") - 1) * percent % 100).cast("int")
    return (lower + (F.coalesce(upper, lower) - lower) * weight_pct / 100).cast(
        "double"
    )


def median_distances(trips: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's count of ``trips`` with a distance and their exact ``median`` distance."""
    histogram = add_cumulative_counts(distance_histogram(trips, keys), keys)
    return histogram.groupBy(*keys).agg(
        F.sum("frequency").alias("trips"), lower_median().alias("median")
    )
