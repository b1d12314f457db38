"""Validate each office's daily rows against the summary invariants."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.functions.numbers import finite_or_null
from tripledger.schema import COUNT_METRICS, DISTANCE_METRICS, METRICS
from tripledger.sources.datasets import load


def _violation_conditions() -> dict[str, Column]:
    trip_count = F.col("qt_corr")
    max_dist = F.col("vl_max_dist")
    min_dist = F.col("vl_min_dist")
    avg_dist = F.col("vl_avg_dist")
    return {
        "incomplete_rows": reduce(operator.or_, map(F.isnull, ("dt_refe", *METRICS))),
        "negative_rows": reduce(operator.or_, (F.col(name) < 0 for name in METRICS)),
        "category_excess_rows": F.col("qt_corr_neg") + F.col("qt_corr_pes")
        > trip_count,
        "purpose_excess_rows": F.col("qt_corr_reuni") + F.col("qt_corr_nao_reuni")
        > trip_count,
        "distance_order_rows": (min_dist > avg_dist)
        | (min_dist > max_dist)
        | (avg_dist > max_dist),
    }


def audit_offices(office_days: DataFrame) -> DataFrame:
    """Count violations of each rule and duplicate dates per office; offices with none pass."""
    # Widen the counts so that adding two extreme values cannot overflow.
    metrics = office_days.withColumns(
        {name: F.col(name).cast("decimal(20,0)") for name in COUNT_METRICS}
        | {name: finite_or_null(F.col(name)) for name in DISTANCE_METRICS}
    )
    counts = {
        name: F.count_if(condition)
        for name, condition in _violation_conditions().items()
    }
    counts["repeated_day_rows"] = F.count("dt_refe") - F.count_distinct("dt_refe")
    offices = metrics.groupBy("office_id").agg(
        F.count("*").alias("total_rows"),
        *(count.alias(name) for name, count in counts.items())
    )
    return offices.withColumn("passed", F.greatest(*counts) == 0)


def audit_daily_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each office's daily totals for internal consistency."""
    return audit_offices(load(spark, data_dir, "legacy_days"))
