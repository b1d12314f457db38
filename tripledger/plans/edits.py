"""Current trip state, edit history, and restatements of published metrics."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripledger.functions.text import concat_matching_names
from tripledger.operators.cleaning import clean
from tripledger.operators.ordered import (
    OrderedGroups,
    next_row,
    previous_row,
    sum_before,
)
from tripledger.operators.summary import (
    diff_summaries,
    merged_totals,
    to_metrics,
    totals,
)
from tripledger.operators.versions import (
    DELETE,
    EDIT_ORDER,
    apply_edits,
    repartition_by_id_range,
    get_latest_edits,
    latest_versions,
    get_latest_raw_trips,
)
from tripledger.schema import TRIP_COLUMNS
from tripledger.session import settings, get_shuffle_partitions
from tripledger.sources.catalog import PARTITION_COLUMN, Table
from tripledger.sources.datasets import TRIP_FIELDS, load
from tripledger.sources.id_ranges import IdRanges
from tripledger.sources.revisions import (
    parts_of,
    rewrite_partitions,
    create_or_replace_table,
)
from tripledger.sources.workspace import Workspace

_CURRENT_TRIPS_SCHEMA = (
    f"trip_id BIGINT, {TRIP_FIELDS}, last_edit_id BIGINT, {PARTITION_COLUMN} INT"
)
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)


def initialize_current_trips(raw: DataFrame, target: Table) -> None:
    """Rebuild the current trips table from bronze, range-partitioned by ``trip_id``."""
    ranges = IdRanges.fitted_to(raw)
    target.create_in_parts(StructType.fromDDL(_CURRENT_TRIPS_SCHEMA))
    IdRanges.forget(target)
    with _double_shuffle_partitions(raw.sparkSession):
        create_or_replace_table(
            target, ranges.place(get_latest_raw_trips(repartition_by_id_range(raw)))
        )
    ranges.record(target)


def merge_edits(edits: DataFrame, target: Table) -> None:
    """Idempotently merge an edit feed into the current trips table.

    Only partitions containing an edited trip are read and rewritten. A trip's latest edit in the
    feed always overrides the stored row, so feeds must be merged in chronological order.
    """
    target.create_in_parts(StructType.fromDDL(_CURRENT_TRIPS_SCHEMA))
    ranges = IdRanges.of(target)
    if ranges is None:
        if not target.read().isEmpty():
            raise ValueError(
                f"{target.name} was not written to its end. Start it anew."
            )
        ranges = IdRanges()
        ranges.record(target)

    def apply_latest_edits(existing: DataFrame) -> DataFrame:
        return ranges.place(
            apply_edits(
                existing.drop(PARTITION_COLUMN),
                get_latest_edits(edits),
                in_id_order=True,
            )
        )

    with _double_shuffle_partitions(target.spark):
        rewrite_partitions(target, apply_latest_edits, parts_of(ranges.place(edits)))


def _double_shuffle_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily double the initial shuffle partition count; AQE still coalesces small partitions.

    Range partitions are more skewed than hash partitions. This keeps the largest at the usual size.
    """
    return settings(
        spark, {_INITIAL_PARTITIONS_SETTING: str(2 * get_shuffle_partitions(spark))}
    )


def build_edit_history(edits: DataFrame) -> DataFrame:
    """Return each edit as a numbered trip version with its validity period and changed columns."""
    edit_records = edits.select("trip_id", *EDIT_ORDER, "edit_kind", *TRIP_COLUMNS)
    versions = OrderedGroups.of(edit_records, "trip_id", EDIT_ORDER).scan(
        earlier=sum_before(F.lit(1)),
        previous=previous_row(*TRIP_COLUMNS),
        following=next_row("edited_at"),
    )
    changed_columns = concat_matching_names(
        {
            name: ~F.col(name).eqNullSafe(F.col("previous")[name])
            for name in TRIP_COLUMNS
        }
    )
    return versions.rows().select(
        "edit_id",
        "trip_id",
        (F.col("earlier") + 1).cast("int").alias("version_no"),
        F.col("edited_at").alias("valid_from"),
        F.col("following.edited_at").alias("valid_to"),
        (F.col("edit_kind") == DELETE).alias("is_deleted"),
        *TRIP_COLUMNS,
        F.when(F.col("earlier") > 0, changed_columns).alias("changed_columns"),
    )


def compute_restatements(raw: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the daily metrics changed by the edits, with their old and new values."""
    shared_totals = (
        clean(_records_before_and_after(raw, edits))
        .groupBy("dt_refe", "counts_before", "counts_after")
        .agg(*totals())
    )
    sides = F.array(
        F.when(F.col("counts_before"), "old"), F.when(F.col("counts_after"), "new")
    )
    side_totals = (
        shared_totals.withColumn("side", F.explode(F.array_compact(sides)))
        .groupBy("dt_refe", "side")
        .agg(*merged_totals())
    )
    return diff_summaries(to_metrics(side_totals, "dt_refe", "side"), ("old", "new"))


def _records_before_and_after(raw: DataFrame, edits: DataFrame) -> DataFrame:
    """Return records flagged as pre-edit or post-edit. Unedited trips appear once with both flags."""
    record = F.struct(*TRIP_COLUMNS)
    loaded = latest_versions(raw).select("trip_id", record.alias("loaded"))
    edited = get_latest_edits(edits).select(
        "trip_id", "edit_kind", record.alias("edited")
    )
    was_loaded = F.isnotnull("loaded")
    was_edited = F.isnotnull("edit_kind")

    def flag_record(source: str, before: Column, after: Column) -> Column:
        return F.struct(
            f"{source}.*", before.alias("counts_before"), after.alias("counts_after")
        )

    flagged_records = F.array(
        flag_record("loaded", was_loaded, was_loaded & ~was_edited),
        flag_record(
            "edited", F.lit(False), was_edited & (F.col("edit_kind") != DELETE)
        ),
    )
    records = loaded.join(edited, "trip_id", "full").select(F.inline(flagged_records))
    return records.filter(F.col("counts_before") | F.col("counts_after"))


def latest_trip_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the latest record per trip, deduplicating repeated uploads."""
    target = Workspace(spark, "latest").table("latest_trips")
    target.overwrite(latest_versions(load(spark, data_dir, "trips_raw")))
    return target.read()


def apply_trip_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current trips table, merge the edit feed into it and return the result."""
    target = Workspace(spark, "edits").table("current_trips")
    initialize_current_trips(load(spark, data_dir, "trips_raw"), target)
    merge_edits(load(spark, data_dir, "trip_edits"), target)
    return target.read().drop(PARTITION_COLUMN)


def trip_edit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the audit history of the edited trips."""
    history = Workspace(spark, "edit_history").table("trip_history")
    history.overwrite(build_edit_history(load(spark, data_dir, "trip_edits")))
    return history.read()


def summary_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver metrics that must be restated once the edit feed is applied."""
    return compute_restatements(
        load(spark, data_dir, "trips_raw"), load(spark, data_dir, "trip_edits")
    )
