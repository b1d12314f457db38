"""Split bronze into valid trips and quarantined rows with rejection reasons."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.functions.numbers import trip_distance
from tripledger.functions.text import concat_matching_names
from tripledger.functions.times import trip_time
from tripledger.operators.cleaning import clean, add_pushdown_barrier
from tripledger.schema import BUSINESS, PERSONAL
from tripledger.sources.catalog import Table
from tripledger.sources.datasets import load
from tripledger.sources.workspace import Workspace


def with_rejection_reasons(raw: DataFrame) -> DataFrame:
    """Add a ``reasons`` column of comma-separated failed checks, empty for valid rows."""
    start_text = F.col("data_inicio")
    distance_text = F.col("distancia")
    start = F.col("_start")
    distance = F.col("_distance")
    category = F.trim("categoria")
    reasons = concat_matching_names(
        {
            "start_missing": start_text.isNull(),
            "start_unreadable": start_text.isNotNull() & start.isNull(),
            "start_in_future": start > F.col("loaded_at"),
            "distance_missing": distance_text.isNull(),
            "distance_unreadable": distance_text.isNotNull() & distance.isNull(),
            "distance_not_positive": distance <= 0,
            "category_unknown": category.isNull() | ~category.isin(BUSINESS, PERSONAL),
        }
    )
    parsed = raw.withColumns(
        {"_start": trip_time(start_text), "_distance": trip_distance(distance_text)}
    )
    return add_pushdown_barrier(
        parsed.select(*raw.columns, reasons.alias("reasons")), "reasons"
    )


def quarantine_invalid_rows(
    raw: DataFrame, valid_table: Table, quarantine_table: Table
) -> None:
    """Quarantine invalid raw rows and write the rest, cleaned, to ``valid_table``. No shuffle."""
    validated = with_rejection_reasons(raw)
    is_valid = F.col("reasons") == ""
    quarantine_table.overwrite(validated.filter(~is_valid))
    valid_table.overwrite(clean(validated.filter(is_valid).drop("reasons")))


def quarantine_bad_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the raw trips and return the quarantined rows with their rejection reasons."""
    workspace = Workspace(spark, "quarantine")
    valid_table = workspace.table("sound_trips")
    quarantine_table = workspace.table("quarantined_trips")
    quarantine_invalid_rows(
        load(spark, data_dir, "trips_raw"), valid_table, quarantine_table
    )
    return quarantine_table.read().select(
        "trip_id", "upload_id", "data_inicio", "categoria", "distancia", "reasons"
    )
