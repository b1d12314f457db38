"""Profile the raw columns and find label variants that the summary does not count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.functions.text import match_label
from tripledger.functions.times import trip_date
from tripledger.operators.summary import sum_or_zero
from tripledger.schema import BUSINESS, MEETING, PERSONAL, TRIP_COLUMNS
from tripledger.sources.datasets import load

_COUNTED_LABELS = {"categoria": (BUSINESS, PERSONAL), "proposito": (MEETING,)}


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return null, blank, padded and distinct counts and the mode for each string column."""
    unpivoted = df.unpivot([], list(columns), "column_name", "value").withColumn(
        "n", F.lit(1)
    )
    # Add a zero-count row per column so that every column is reported even for empty input.
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(columns))).alias("column_name"), F.lit(0).alias("n")
    )
    value_counts = (
        unpivoted.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name", "value")
        .agg(F.sum("n").alias("n"))
    )

    value, n = F.col("value"), F.col("n")
    is_blank = F.trim(value) == ""
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-n).alias("minus_n"), value))
    )
    return value_counts.groupBy("column_name").agg(
        F.sum(n).alias("total_rows"),
        sum_or_zero(F.when(value.isNull(), n)).alias("null_rows"),
        sum_or_zero(F.when(is_blank, n)).alias("blank_rows"),
        sum_or_zero(F.when(~is_blank & (F.trim(value) != value), n)).alias(
            "padded_rows"
        ),
        F.count(value).alias("distinct_values"),
        F.max(F.length(value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        F.coalesce(-most_frequent["minus_n"], F.lit(0)).alias("top_rows"),
    )


def find_label_variants(raw: DataFrame) -> DataFrame:
    """Find variants of counted labels that differ only in case, accents, spacing or punctuation."""
    spelling = F.col("spelling")
    is_exact = F.lit(False)
    canonical_label = F.lit(None)
    for column, labels in _COUNTED_LABELS.items():
        in_column = F.col("column_name") == column
        is_exact |= in_column & spelling.isin(*labels)
        canonical_label = F.when(in_column, match_label(spelling, labels)).otherwise(
            canonical_label
        )

    trimmed = [F.trim(column).alias(column) for column in _COUNTED_LABELS]
    return (
        raw.unpivot("data_inicio", trimmed, "column_name", "spelling")
        .filter(~is_exact)
        .withColumn("meant_label", canonical_label)
        .filter(F.isnotnull("meant_label"))
        .groupBy("column_name", "spelling", "meant_label")
        .agg(
            F.count("*").alias("trips"),
            F.count_distinct(trip_date(F.col("data_inicio"))).alias("days_affected"),
        )
    )


def profile_trip_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the six raw trip columns to check the quality of a load before it is used."""
    return profile_columns(load(spark, data_dir, "trips_raw"), TRIP_COLUMNS)


def miscounted_label_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report label variants that silver misses, with the number of trips and days affected."""
    return find_label_variants(load(spark, data_dir, "trips_raw"))
