"""Crash-safe rewrites of table partitions with rows derived from those same partitions.

An overwrite destroys its own input, so the new rows are first staged and recorded as a pending
revision in the table metadata. The marker is cleared only after the rows are committed. Any job
that finds a pending revision must commit it before doing anything else.

Rows are written without repartitioning, producing one file per task and table partition. Callers
should co-locate each partition's rows in a shuffle they already need.
"""

import json
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.sources.catalog import PARTITION_COLUMN, Table
from tripledger.sources.scratch import ScratchFolder

_PENDING_REVISION_KEY = "pending_revision"


def rewrite_partitions(
    table: Table,
    transform: Callable[[DataFrame], DataFrame],
    partition_ids: Collection[int],
) -> None:
    """Rewrite the given partitions with ``transform``. No other partition is read or written."""
    commit_pending_revision(table)
    staging_dir = ScratchFolder(table.spark, "revision")
    revised_df = transform(
        table.read().filter(F.col(PARTITION_COLUMN).isin(list(partition_ids)))
    )
    staged_partition_ids = parts_of(staging_dir.fill(revised_df))

    revision = {
        "folder": staging_dir.path,
        "emptied": sorted(set(partition_ids) - set(staged_partition_ids)),
    }
    table.set_note(_PENDING_REVISION_KEY, json.dumps(revision))
    commit_pending_revision(table)
    staging_dir.discard()


def commit_pending_revision(table: Table) -> None:
    """Commit the staged rows of a pending revision, if there is one."""
    revision_json = table.note(_PENDING_REVISION_KEY)
    if not revision_json:
        return
    revision = json.loads(revision_json)
    spark = table.spark
    staged_df = spark.read.schema(spark.table(table.name).schema).parquet(
        revision["folder"]
    )
    table.overwrite_parts(staged_df, revision["emptied"])
    table.clear_note(_PENDING_REVISION_KEY)


def create_or_replace_table(table: Table, df: DataFrame) -> None:
    """Create or fully replace a table for `rewrite_partitions`, discarding any pending revision."""
    table.create_in_parts(df.schema)
    table.clear_note(_PENDING_REVISION_KEY)
    table.overwrite_parts(
        df, (partition[PARTITION_COLUMN] for partition in table.partitions())
    )


def parts_of(df: DataFrame) -> list[int]:
    """Collect distinct partition IDs. Their count is bounded by the calendar or table layout."""
    return df.agg(F.collect_set(PARTITION_COLUMN)).first()[0]
