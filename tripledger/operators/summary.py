"""Compute the eight summary metrics for any grouping.

Aggregation has two stages. *Totals* are partial aggregates that store the distance sum and count
instead of the mean, so they can be merged exactly across days, uploads or batches. *Metrics* are
the final, published values.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tripledger.functions.numbers import finite_or_null, mean_distance
from tripledger.schema import COUNT_METRICS, METRICS, TOTAL_DISTANCE_TYPE, Labels


def count_metric_conditions(labels: Labels = Labels()) -> dict[str, Column]:
    """Map each count metric to the predicate a trip must satisfy to be counted.

    Labels must match exactly. A null purpose is excluded from both purpose counts; an empty string
    is treated as a regular purpose.
    """
    category = F.col("categoria")
    purpose = F.col("proposito")
    return {
        "qt_corr": F.lit(True),
        "qt_corr_neg": category == labels.business,
        "qt_corr_pes": category == labels.personal,
        "qt_corr_reuni": purpose == labels.meeting,
        "qt_corr_nao_reuni": purpose != labels.meeting,
    }


def totals(labels: Labels = Labels()) -> list[Column]:
    """Return the aggregate expressions that compute totals from cleaned trips."""
    return [
        *(
            F.count_if(condition).alias(name)
            for name, condition in count_metric_conditions(labels).items()
        ),
        F.max("distancia").alias("vl_max_dist"),
        F.min("distancia").alias("vl_min_dist"),
        F.sum("distancia").alias("distance_sum"),
        F.count("distancia").alias("distance_count"),
    ]


def merged_totals() -> list[Column]:
    """Return the expressions that roll totals up to a coarser grain. Counts default to 0."""
    return [
        *(sum_or_zero(name).alias(name) for name in COUNT_METRICS),
        F.max("vl_max_dist").alias("vl_max_dist"),
        F.min("vl_min_dist").alias("vl_min_dist"),
        F.sum("distance_sum").cast(TOTAL_DISTANCE_TYPE).alias("distance_sum"),
        sum_or_zero("distance_count").alias("distance_count"),
    ]


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))


def to_metrics(
    group_totals: DataFrame, *keys: str, extra: tuple[str, ...] = ()
) -> DataFrame:
    """Finalize totals, returning the keys, the eight metrics and any extra columns in that order."""
    total = F.col("distance_sum")
    count = F.col("distance_count")
    if _is_floating(group_totals, "distance_sum"):
        distance_metrics = {
            "vl_max_dist": F.round("vl_max_dist", 1),
            "vl_min_dist": F.round("vl_min_dist", 1),
            "vl_avg_dist": F.round(F.try_divide(total, count), 1),
        }
    else:
        distance_metrics = {"vl_avg_dist": mean_distance(total, count)}
    return group_totals.withColumns(distance_metrics).select(*keys, *METRICS, *extra)


def summarize_days(trips: DataFrame, labels: Labels = Labels()) -> DataFrame:
    """Return one row of metrics per ``dt_refe``; trips with a null date form their own group.

    The date column may be of any type. Distances are either the output of `clean` or floating-point
    numbers, in which case NaN and infinite values are ignored. Partial aggregation sends one row
    per task and day into the only shuffle, so high-volume days cause no skew.
    """
    if _is_floating(trips, "distancia"):
        trips = trips.withColumn("distancia", finite_or_null(F.col("distancia")))
    return to_metrics(trips.groupBy("dt_refe").agg(*totals(labels)), "dt_refe")


def diff_summaries(daily_df: DataFrame, sides: tuple[str, str]) -> DataFrame:
    """Return the metrics that differ between two summaries, with a ``<side>_value`` column for each.

    ``daily_df`` holds both summaries, identified by ``side``. A day missing from one side has null
    values for that side.
    """
    metric_columns = [F.col(name).cast("decimal(20,1)").alias(name) for name in METRICS]
    long_df = daily_df.unpivot(["dt_refe", "side"], metric_columns, "metric", "value")
    side_values = {
        f"{side}_value": F.when(F.col("side") == side, F.col("value")) for side in sides
    }
    comparison_df = long_df.groupBy("dt_refe", "metric").agg(
        *(F.max(value).alias(name) for name, value in side_values.items())
    )
    return comparison_df.filter(~F.equal_null(*side_values))


def _is_floating(df: DataFrame, column: str) -> bool:
    return isinstance(df.select(column).schema[0].dataType, (DoubleType, FloatType))
