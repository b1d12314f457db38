"""Individual stages of the daily refresh, for inspecting intermediate results."""

from pyspark.sql import DataFrame, SparkSession

from tripledger.operators.cleaning import clean
from tripledger.operators.summary import summarize_days
from tripledger.plans.refresh import read_bronze, build_silver_rows
from tripledger.schema import TRIP_COLUMNS, WIDE_SILVER_SCHEMA
from tripledger.sources.datasets import load
from tripledger.sources.workspace import Workspace


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the six raw trip columns by name through the catalog."""
    return read_bronze(Workspace(spark, "read").bronze(data_dir))


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean every raw trip: pad the hour, trim labels, cast the distance and derive the date."""
    return clean(load(spark, data_dir, "trips_raw").select("trip_id", *TRIP_COLUMNS))


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows a refresh would publish, with 64-bit counts, without writing anything."""
    return build_silver_rows(load(spark, data_dir, "trips_raw"), WIDE_SILVER_SCHEMA)


def summarize_typed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily metrics for the typed feed, using its labels and dates as provided."""
    return summarize_days(load(spark, data_dir, "typed_trips"))
