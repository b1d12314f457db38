"""Completeness, validity and timeliness checks for uploads to bronze."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.operators.cleaning import clean, clean_and_flag
from tripledger.operators.summary import sum_or_zero
from tripledger.sources.datasets import load

# A trip is on time if it is loaded at most this many days after its start date.
_GRACE_DAYS = 3


def reconcile(uploads: DataFrame, raw: DataFrame) -> DataFrame:
    """Compare declared and loaded row counts per upload, including unregistered uploads."""
    loaded = raw.groupBy("upload_id").agg(
        F.count("*").alias("loaded_rows"),
        F.count_distinct("trip_id").alias("loaded_trips"),
    )
    registry = uploads.select(
        "upload_id", "channel", "declared_rows", F.lit(True).alias("listed")
    )
    joined = registry.join(loaded, "upload_id", "full").fillna(
        0, ["loaded_rows", "loaded_trips"]
    )

    row_count_diff = F.col("loaded_rows") - F.col("declared_rows")
    status = (
        F.when(F.isnull("listed"), "unregistered")
        .when(F.isnull("declared_rows"), "undeclared")
        .when(row_count_diff == 0, "complete")
        .when(F.col("loaded_rows") == 0, "not_loaded")
        .when(row_count_diff < 0, "short")
        .otherwise("excess")
    )
    return joined.withColumns({"row_gap": row_count_diff, "status": status}).drop(
        "listed"
    )


def summarize_late_arrivals(raw: DataFrame, grace_days: int = _GRACE_DAYS) -> DataFrame:
    """For each load date, count rows by arrival lag and the trip dates affected by late data."""
    counts = (
        clean(raw).groupBy(F.to_date("loaded_at").alias("load_date"), "dt_refe").count()
    )
    lag = F.datediff("load_date", "dt_refe")

    def count_rows_where(condition: Column) -> Column:
        return sum_or_zero(F.when(condition, F.col("count")))

    return counts.groupBy("load_date").agg(
        F.sum("count").alias("loaded_rows"),
        count_rows_where(lag.isNull()).alias("undated_rows"),
        count_rows_where(lag < 0).alias("future_rows"),
        count_rows_where(lag.between(0, grace_days)).alias("on_time_rows"),
        count_rows_where(lag > grace_days).alias("late_rows"),
        F.count_if(lag > grace_days).alias("days_reopened"),
        F.max(lag).alias("max_lag_days"),
    )


def summarize_channel_quality(
    uploads: DataFrame, raw: DataFrame, grace_days: int = _GRACE_DAYS
) -> DataFrame:
    """Count loaded uploads and their malformed and late rows by channel and month received.

    Unregistered uploads have a null channel and month.
    """
    is_late = F.datediff(F.to_date("loaded_at"), "dt_refe") > grace_days
    row_counts = {
        "loaded_rows": F.count("*"),
        "malformed_rows": F.count_if("malformed"),
        "late_rows": F.count_if(is_late),
    }
    return (
        clean_and_flag(raw)
        .groupBy("upload_id")
        .agg(*(count.alias(name) for name, count in row_counts.items()))
        .join(uploads, "upload_id", "left")
        .groupBy(
            "channel", F.trunc(F.to_date("received_at"), "month").alias("month_start")
        )
        .agg(
            F.count("*").alias("uploads"),
            F.count_if(F.col("malformed_rows") > 0).alias("malformed_uploads"),
            *(F.sum(name).alias(name) for name in row_counts),
        )
        .withColumn("malformed_share", F.col("malformed_rows") / F.col("loaded_rows"))
    )


def reconcile_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the upload registry against bronze."""
    return reconcile(
        load(spark, data_dir, "uploads"), load(spark, data_dir, "trips_raw")
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival lag, which indicates how long published daily metrics may still change."""
    return summarize_late_arrivals(load(spark, data_dir, "trips_raw"))


def upload_channel_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly trends in malformed and late rows for each upload channel."""
    return summarize_channel_quality(
        load(spark, data_dir, "uploads"), load(spark, data_dir, "trips_raw")
    )
