"""Export cleaned trips partitioned by month, so date-range queries need not scan bronze."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.operators.cleaning import clean
from tripledger.sources.catalog import Table
from tripledger.sources.datasets import load
from tripledger.sources.workspace import Workspace


def export_by_month(raw: DataFrame, target: Table) -> None:
    """Overwrite the target with cleaned trips, partitioned as ``trip_month=yyyy-MM``.

    Trips without a start date go to ``trip_month=unknown``.
    """
    month = F.coalesce(F.col("dt_refe").cast("string").substr(1, 7), F.lit("unknown"))
    # Rebalancing splits a large month over many tasks and leaves a small one in a single file.
    trips = clean(raw).withColumn("trip_month", month).hint("rebalance", "trip_month")
    # Sort by day to enable data skipping within each file for date filters.
    target.overwrite(trips.sortWithinPartitions("trip_month", "dt_refe"), "trip_month")


def build_manifest(exported: DataFrame) -> DataFrame:
    """Compute statistics for each monthly partition from the exported files."""
    partition_stats = exported.groupBy("trip_month").agg(
        F.count("*").alias("trips"),
        F.count_distinct("trip_id").alias("distinct_trips"),
        F.min("dt_refe").alias("first_day"),
        F.max("dt_refe").alias("last_day"),
        F.sum("distancia").alias("total_distance"),
    )
    # Count files separately: a second distinct count would double the shuffled rows.
    file_counts = (
        exported.select("trip_month", "_metadata.file_name")
        .groupBy("trip_month")
        .agg(F.count_distinct("file_name").cast("int").alias("data_files"))
    )
    return partition_stats.join(file_counts, "trip_month")


def export_trips_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned trips by month and return the manifest."""
    target = Workspace(spark, "export").table("trips_by_month")
    export_by_month(load(spark, data_dir, "trips_raw"), target)
    return build_manifest(target.read())
