"""Tests for catalog tables, recovery of interrupted revisions, and scratch storage."""

import os
from dataclasses import replace
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import (
    unregister_tables,
    create_df,
    local_path,
    collect_sorted_rows,
    stopped_while_writing,
)
from tripledger.operators.lineage import checkpoint, spool
from tripledger.session import settings, shared_folder
from tripledger.sources.catalog import PARTITION_COLUMN, Table
from tripledger.sources.revisions import (
    commit_pending_revision,
    rewrite_partitions,
    create_or_replace_table,
)
from tripledger.sources.scratch import tidy_up
from tripledger.sources.workspace import Workspace


@pytest.fixture(params=["under_a_root", "placed_by_the_catalog"])
def table(workspace, request) -> Table:
    table = workspace.table("numbers")
    return table if request.param == "under_a_root" else replace(table, root=None)


def overwrite_single_partition(table: Table, *ids: int) -> None:
    create_or_replace_table(
        table,
        create_df(
            table.spark, f"id INT, {PARTITION_COLUMN} INT", [(n, 0) for n in ids]
        ),
    )


def read_ids(table: Table) -> list[int]:
    return [n for n, _ in collect_sorted_rows(table.read())]


def plus_one(rows: DataFrame) -> DataFrame:
    return rows.withColumn("id", F.col("id") + 1)


@pytest.mark.parametrize("name", ["trips", "a.b; DROP TABLE c", "a.b.c.d", "../a.b"])
def test_rejects_invalid_or_unqualified_table_names(spark, name):
    with pytest.raises(ValueError, match="database.table"):
        Table(spark, name)


def test_overwrite_matches_columns_by_name_and_rejects_missing_columns(spark, table):
    table.overwrite(create_df(spark, "a INT, b INT", [(1, 2)]))
    table.overwrite(create_df(spark, "b INT, a INT", [(4, 3)]))
    with pytest.raises(ValueError, match=r"lack the columns \['b'\]"):
        table.overwrite(create_df(spark, "a INT", [(5,)]))
    assert collect_sorted_rows(table.read()) == [(3, 4)]


def test_write_batch_replaces_only_its_partition_in_dynamic_overwrite_mode(
    spark, table
):
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        for batch_id, row_count in [(-1, 1), (0, 3), (1, 3), (0, 2), (1, 0)]:
            table.write_batch(spark.range(row_count), batch_id)
    assert collect_sorted_rows(table.read()) == [(0, -1), (0, 0), (1, 0)]


def test_attach_supports_partitioned_data(spark, workspace):
    data_dir = workspace.path("files")
    table = workspace.table("numbers")
    spark.range(4).withColumn("odd", F.col("id") % 2).write.partitionBy("odd").parquet(
        data_dir
    )
    table.attach(data_dir)
    assert table.read().count() == 4


def test_relative_paths_resolve_against_working_directory(spark, workspace, tmp_path):
    root = os.path.relpath(tmp_path / "it's here")
    table = replace(workspace.table("numbers"), root=root)
    external_table = workspace.table("attached")
    table.overwrite(spark.range(2))
    external_table.attach(table.folder)
    assert (
        spark.read.parquet(table.folder).count() == external_table.read().count() == 2
    )


def test_existing_batch_partitions_are_recovered_after_restart(spark, workspace):
    table = workspace.table("numbers")
    table.write_batch(spark.range(1), 0)
    unregister_tables(table)
    table.write_batch(spark.range(1), 1)
    assert collect_sorted_rows(table.read()) == [(0, 0), (0, 1)]


@pytest.mark.parametrize("partition", ["", "batch_id=0"])
def test_orphaned_task_output_is_not_committed(spark, workspace, partition):
    table = workspace.table("numbers")
    spark.range(5).write.parquet(
        f"{table.folder}/_temporary/0/task_1_0001_m_000000/{partition}"
    )
    if partition:
        table.write_batch(spark.range(1), 0)
    else:
        table.append(spark.range(1))
    assert table.read().count() == 1


def test_interrupted_revision_is_committed_exactly_once(table):
    overwrite_single_partition(table, 0, 1, 2)
    with stopped_while_writing(table):
        rewrite_partitions(table, plus_one, [0])
    assert table.read().count() == 1

    for _ in range(2):
        commit_pending_revision(table)
        assert read_ids(table) == [1, 2, 3]


def test_metadata_is_stored_in_table_directory_and_not_read_as_data(spark, workspace):
    table = workspace.table("numbers")
    table.overwrite(spark.range(3))
    table.set_note("seeded", "yes")
    assert [path.name for path in local_path(table.folder).parent.iterdir()] == [
        "numbers"
    ]
    assert (table.note("seeded"), table.read().count()) == ("yes", 3)


def test_replacing_table_supersedes_interrupted_revision(table):
    overwrite_single_partition(table, 0, 1, 2)
    with stopped_while_writing(table):
        rewrite_partitions(table, plus_one, [0])
    overwrite_single_partition(table, 10)
    rewrite_partitions(table, plus_one, [0])
    assert read_ids(table) == [11]


def test_rewrite_can_empty_a_partition_and_preserves_other_partition_files(
    spark, table
):
    create_or_replace_table(
        table,
        create_df(spark, f"id INT, {PARTITION_COLUMN} INT", [(1, 1), (2, 2), (3, 3)]),
    )
    untouched_files = {
        path for path in table.read().inputFiles() if f"{PARTITION_COLUMN}=1" in path
    }
    rewrite_partitions(
        table, lambda df: df.withColumn(PARTITION_COLUMN, F.lit(3)), [2, 3]
    )
    assert collect_sorted_rows(table.read()) == [(1, 1), (2, 3), (3, 3)]
    assert untouched_files and untouched_files <= set(table.read().inputFiles())


def test_cleanup_removes_checkpoints(spark):
    shared_dir = local_path(shared_folder(spark))
    existing_checkpoints = set(shared_dir.rglob("rdd-*"))
    with tidy_up():
        checkpoint(spark.range(2))
        assert set(shared_dir.rglob("rdd-*")) - existing_checkpoints
    assert not set(shared_dir.rglob("rdd-*")) - existing_checkpoints


def test_cleanup_removes_workspaces_and_preserves_input(spark, awkward_dir):
    with tidy_up():
        workspace = Workspace(spark, "test")
        bronze_copy = workspace.table("copy")
        bronze_copy.overwrite(workspace.bronze(awkward_dir).read())
        assert local_path(bronze_copy.folder).exists()
    assert not local_path(bronze_copy.root).exists()
    assert not spark.catalog.databaseExists(bronze_copy.database)
    assert Path(awkward_dir, "trips_raw.parquet").exists()


def test_failed_run_preserves_scratch_directories(spark):
    with pytest.raises(KeyboardInterrupt), tidy_up():
        materialized_df = spool(spark.range(2))
        raise KeyboardInterrupt
    assert materialized_df.count() == 2


def test_cleanup_preserves_staged_rows_of_interrupted_revision(table):
    overwrite_single_partition(table, 0, 1, 2)
    with tidy_up(), stopped_while_writing(table):
        rewrite_partitions(table, plus_one, [0])
    commit_pending_revision(table)
    assert read_ids(table) == [1, 2, 3]


def session_stub(master: str, checkpoint_dir: str | None) -> mock.Mock:
    session = mock.Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_shared_folder_uses_configured_checkpoint_dir():
    assert shared_folder(session_stub("yarn", "hdfs:///shared/")) == "hdfs:///shared"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session_stub(master, None))
