"""Legacy daily totals submitted by offices before trip-level records were stored."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tripledger.functions.numbers import mean_distance
from tripledger.operators.cleaning import clean, filter_not_null
from tripledger.operators.conform import conform_leniently
from tripledger.operators.summary import summarize_days
from tripledger.operators.versions import greatest_per_key
from tripledger.schema import COUNT_METRICS, METRICS, SILVER_SCHEMA
from tripledger.sources.catalog import Table
from tripledger.sources.datasets import load
from tripledger.sources.workspace import Workspace

OFFICE_DAYS_SCHEMA = StructType(
    [
        StructField(
            "office_id", LongType(), metadata={"comment": "Office that sent the row."}
        ),
        *SILVER_SCHEMA,
        StructField(
            "lost_values",
            IntegerType(),
            metadata={"comment": "Values that did not fit."},
        ),
    ]
)


def publish_office_days(legacy: DataFrame, target: Table) -> None:
    """Overwrite the target with the office rows cast to the silver schema."""
    target.create(OFFICE_DAYS_SCHEMA)
    target.overwrite(conform_leniently(legacy).select(*OFFICE_DAYS_SCHEMA.fieldNames()))


def consolidate(
    legacy: DataFrame, trip_metrics: DataFrame, history: Table, rejected: Table
) -> None:
    """Write a combined daily history from office rows and the daily metrics of recorded trips.

    Office rows that are incomplete or report no trips go to ``rejected`` with their original
    values. The rest are deduplicated by office and day, keeping the row with the greatest metrics.
    """
    typed = conform_leniently(legacy.withColumn("as_sent", F.struct("*")))
    typed = typed.withColumn("reason", _rejection_reason())
    rejected.overwrite(
        typed.filter(F.isnotnull("reason")).select("as_sent.*", "reason")
    )

    office_days = greatest_per_key(
        typed.filter(F.isnull("reason")), ["office_id", "dt_refe"], METRICS
    )
    sources = office_days.drop("office_id").unionByName(
        filter_not_null(trip_metrics, "dt_refe")
    )
    history.overwrite(_aggregate_by_day(sources))


def _rejection_reason() -> Column:
    is_incomplete = reduce(operator.or_, map(F.isnull, SILVER_SCHEMA.fieldNames()))
    return F.when(is_incomplete, "incomplete").when(F.col("qt_corr") < 1, "no_trips")


def _aggregate_by_day(sources: DataFrame) -> DataFrame:
    """Aggregate by day. Sources only provide rounded means, so these are weighted by trip count."""
    mean = F.col("vl_avg_dist")
    trip_count = F.col("qt_corr")
    weighted_mean = mean_distance(
        F.sum(mean * trip_count), F.sum(F.when(mean.isNotNull(), trip_count))
    )
    daily_metrics = sources.groupBy("dt_refe").agg(
        F.count("*").alias("source_rows"),
        *(F.sum(name).alias(name) for name in COUNT_METRICS),
        F.max("vl_max_dist").alias("vl_max_dist"),
        F.min("vl_min_dist").alias("vl_min_dist"),
        weighted_mean.alias("vl_avg_dist"),
    )
    return daily_metrics.select("dt_refe", "source_rows", *METRICS)


def conform_daily_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the office rows cast to the silver schema."""
    target = Workspace(spark, "office_days").table("office_days")
    publish_office_days(load(spark, data_dir, "legacy_days"), target)
    return target.read()


def consolidate_summary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a daily history combining office totals and recorded trips."""
    history = Workspace(spark, "history").table("daily_history")
    legacy = load(spark, data_dir, "legacy_days")
    raw = load(spark, data_dir, "trips_raw")
    consolidate(
        legacy, summarize_days(clean(raw)), history, history.sibling("rejected")
    )
    return history.read()
