"""Fuzzy-match rider-entered place names against the known places."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.functions.text import normalize_place_name
from tripledger.operators.fuzzy import find_nearest_names
from tripledger.operators.lineage import spool
from tripledger.schema import ROUTE_COLUMNS
from tripledger.sources.datasets import load


def match_spellings(raw: DataFrame, places: DataFrame, max_edits: int = 2) -> DataFrame:
    """Return each place spelling with its count and closest match within ``max_edits``, if any.

    Covers both origins and destinations. Matching ignores case and leading or trailing spaces.
    Ties are broken by the smallest ``place_id``.
    """
    spellings = spool(
        raw.select(F.explode(F.array(*ROUTE_COLUMNS)).alias("spelling"))
        .filter(F.isnotnull("spelling"))
        .groupBy("spelling")
        .agg(F.count("*").alias("uses"))
        .withColumn("text", normalize_place_name("spelling"))
    )
    known_names = places.select(normalize_place_name("place_name"), "place_id").toDF(
        "name", "name_id"
    )
    matches = find_nearest_names(
        spellings.filter(F.col("text") != ""), known_names, max_edits
    )
    return spellings.join(matches, "text", "left").select(
        "spelling",
        "uses",
        F.col("name_id").alias("place_id"),
        F.col("edits").alias("edit_distance"),
    )


def match_place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match every place spelling in bronze, allowing an edit distance of up to two."""
    return match_spellings(
        load(spark, data_dir, "trips_raw"), load(spark, data_dir, "places")
    )
