"""Deduplicate trip records and apply edits to get the current version of each trip.

Deduplication takes the maximum of a struct rather than the first row of a window. The maximum is
partially aggregated before the shuffle, so even a trip uploaded or edited a billion times shuffles
only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripledger.operators.skew import HotKeys
from tripledger.schema import TRIP_COLUMNS

# The edit kind that deletes a trip. Every other kind upserts the full record.
DELETE = "delete"
EDIT_ORDER = ("edited_at", "edit_id")
LOAD_ORDER = ("loaded_at", "upload_id")


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **extra_aggregates: Column
) -> DataFrame:
    """Return the greatest row per key by ``order`` (nulls lowest), plus any extra aggregates."""
    aggregates = (aggregate.alias(name) for name, aggregate in extra_aggregates.items())
    grouped = df.groupBy(*keys).agg(F.max(F.struct(*order)).alias("_kept"), *aggregates)
    return grouped.select(*keys, "_kept.*", *extra_aggregates)


def latest_versions(raw_trips: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Return each trip's most recently loaded raw record and its number of ``copies`` in bronze.

    Ties are broken by the later upload and then by the greater values, so the result does not
    depend on row order. The columns in ``also`` are taken from the same record.
    """
    order = (*LOAD_ORDER, *TRIP_COLUMNS, *also)
    latest = greatest_per_key(raw_trips, ["trip_id"], order, copies=F.count("*"))
    return latest.select(
        "trip_id", "upload_id", "loaded_at", *TRIP_COLUMNS, *also, "copies"
    )


def repartition_by_id_range(raw_trips: DataFrame) -> DataFrame:
    """Range-partition raw records by ``trip_id`` for `get_latest_raw_trips`.

    Deduplication then needs no further shuffle. Trips with too many records for one task are
    reduced to their latest record first.
    """
    records = raw_trips.select("trip_id", *LOAD_ORDER, *TRIP_COLUMNS)
    if hot_keys := HotKeys.of(records, ["trip_id"]):
        deduplicated = latest_versions(records.filter(hot_keys.is_hot())).drop("copies")
        records = records.filter(~hot_keys.is_hot()).unionByName(deduplicated)
    return records.repartitionByRange("trip_id")


def get_latest_edits(edits: DataFrame) -> DataFrame:
    """Return the latest edit for each trip, breaking ties by the highest edit id."""
    return greatest_per_key(
        edits, ["trip_id"], (*EDIT_ORDER, "edit_kind", *TRIP_COLUMNS)
    )


def get_latest_raw_trips(raw_trips: DataFrame) -> DataFrame:
    """Return the latest raw record for each trip before any edits, with a null ``last_edit_id``."""
    null_edit_id = F.lit(None).cast("bigint").alias("last_edit_id")
    return latest_versions(raw_trips).select("trip_id", *TRIP_COLUMNS, null_edit_id)


def apply_edits(
    current_trips: DataFrame, latest_edits: DataFrame, in_id_order: bool = False
) -> DataFrame:
    """Apply the upserts and deletes from `get_latest_edits` to the current trips.

    With ``in_id_order``, the result is range-partitioned by id. A join would hash-partition it, so
    trips are instead matched to edits in a window, which can reuse the range shuffle.
    """
    output_columns = ("trip_id", *TRIP_COLUMNS, F.col("edit_id").alias("last_edit_id"))
    is_upsert = F.col("edit_kind") != DELETE
    if not in_id_order:
        unchanged_trips = current_trips.join(
            latest_edits.select("trip_id"), "trip_id", "anti"
        )
        return unchanged_trips.unionByName(
            latest_edits.filter(is_upsert).select(*output_columns)
        )

    # Only edit rows set `_stays`. An existing trip is retained unless an edit matches it; a null
    # trip_id never matches.
    changes = latest_edits.select(
        *output_columns, F.coalesce(is_upsert, F.lit(False)).alias("_stays")
    )
    edit_count = F.count("_stays").over(Window.partitionBy("trip_id"))
    is_unchanged = (edit_count == 0) | F.isnull("trip_id")
    return (
        current_trips.unionByName(changes, allowMissingColumns=True)
        .repartitionByRange("trip_id")
        .withColumn("_stays", F.coalesce("_stays", is_unchanged))
        .filter("_stays")
        .drop("_stays")
    )
