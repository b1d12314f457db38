"""Recover start times and distances in formats that standard cleaning cannot parse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.functions.numbers import lenient_trip_distance, trip_distance
from tripledger.functions.text import match_label
from tripledger.functions.times import lenient_trip_time, trip_date
from tripledger.operators.cleaning import is_malformed
from tripledger.operators.conform import conform
from tripledger.operators.summary import summarize_days
from tripledger.operators.versions import (
    apply_edits,
    get_latest_edits,
    get_latest_raw_trips,
)
from tripledger.schema import BUSINESS, MEETING, PERSONAL, WIDE_SILVER_SCHEMA
from tripledger.sources.datasets import load


def repair_malformed_rows(raw: DataFrame) -> DataFrame:
    """Reparse malformed rows leniently. ``repaired`` is true if all non-null inputs now parse."""
    reparsed = raw.filter(is_malformed()).select(
        "trip_id",
        "data_inicio",
        "distancia",
        lenient_trip_time(F.col("data_inicio")).alias("started_at"),
        lenient_trip_distance(F.col("distancia")).alias("distance"),
    )
    start_ok = F.isnull("data_inicio") | F.isnotnull("started_at")
    distance_ok = F.isnull("distancia") | F.isnotnull("distance")
    return reparsed.withColumn("repaired", start_ok & distance_ok)


def clean_leniently(raw: DataFrame) -> DataFrame:
    """Clean trips for aggregation, parsing fallback formats and normalizing the counted labels."""
    start = F.col("data_inicio")
    distance = F.col("distancia")
    return raw.withColumns(
        {
            "categoria": match_label(F.col("categoria"), [BUSINESS, PERSONAL]),
            "proposito": F.coalesce(
                match_label(F.col("proposito"), [MEETING]), "proposito"
            ),
            "distancia": F.coalesce(
                trip_distance(distance), lenient_trip_distance(distance)
            ),
            "dt_refe": F.coalesce(
                trip_date(start), F.to_date(lenient_trip_time(start))
            ),
        }
    )


def build_corrected_summary(raw: DataFrame, edits: DataFrame) -> DataFrame:
    """Build the daily summary after deduplicating trips, applying edits and repairing values.

    Counts are 64-bit.
    """
    trips = clean_leniently(
        apply_edits(get_latest_raw_trips(raw), get_latest_edits(edits))
    )
    return conform(summarize_days(trips), WIDE_SILVER_SCHEMA)


def repair_unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a start time and distance for every raw trip where either fails to parse."""
    return repair_malformed_rows(load(spark, data_dir, "trips_raw"))


def corrected_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily summary corrected for duplicates, stale records and malformed values."""
    raw = load(spark, data_dir, "trips_raw")
    edits = load(spark, data_dir, "trip_edits")
    return build_corrected_summary(raw, edits)
