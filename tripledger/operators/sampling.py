"""Stratified random sampling with exact sample sizes, without sorting entire groups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripledger.functions.numbers import integer_divide
from tripledger.operators.joins import lookup

_CELL_BITS = 16


def sample_one_in(
    df: DataFrame, group_key: str, id_column: str, one_in: int, seed: int
) -> DataFrame:
    """Sample exactly ``ceil(population / one_in)`` rows from each group of ``population`` rows.

    Rows with the lowest seeded hashes of the unique ``id_column`` are selected, so row order does
    not matter. Hashes are counted in 65,536 buckets to find the cutoff bucket in which each group
    reaches its sample size. Rows beyond the cutoff are never shuffled. ``df`` is read twice.
    """
    hashed_df = df.withColumn("_lot", F.xxhash64(F.lit(seed), id_column)).withColumn(
        "_cell", F.shiftright("_lot", 64 - _CELL_BITS)
    )
    group_window = Window.partitionBy(group_key)
    population = F.sum("count").over(group_window)
    preceding_count = F.sum("count").over(group_window.orderBy("_cell")) - F.col(
        "count"
    )
    remaining_quota = integer_divide(population + one_in - 1, one_in) - preceding_count
    cutoffs = (
        hashed_df.groupBy(group_key, "_cell")
        .count()
        .withColumns({"population": population, "_needed": remaining_quota})
        .filter(F.col("_needed").between(1, F.col("count")))
        .select(group_key, "population", "_needed", F.col("_cell").alias("_last_cell"))
    )

    bucket = F.col("_cell")
    cutoff_bucket = F.col("_last_cell")
    rank = F.row_number().over(
        Window.partitionBy(group_key, "_cell").orderBy("_lot", id_column)
    )
    return (
        lookup(hashed_df, cutoffs, [group_key], "inner", bucket <= cutoff_bucket)
        .withColumn("_place", rank)
        .filter((bucket < cutoff_bucket) | (F.col("_place") <= F.col("_needed")))
        .select(*df.columns, "population")
    )
