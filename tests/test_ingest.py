"""Tests for ingesting text files and uploaded lines. The malformed lines are synthetic."""

from dataclasses import replace
from itertools import product
from unittest.mock import patch

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from tests.support import (
    assert_results_equal,
    unregister_tables,
    create_df,
    local_path,
    collect_sorted_rows,
    stopped_while_writing,
)
from tripledger.plans.ingest import load_files, load_lines
from tripledger.schema import TRIP_COLUMNS
from tripledger.session import settings
from tripledger.sources.scratch import ScratchFolder
from tripledger.sources.text_files import TextLayout, read_text_files, write_text_files

TWO_COLUMN_SCHEMA = "place STRING, distance STRING"
EDGE_CASE_ROWS = [(None, None), ("", None), ("Sul", "1"), ("Sul", "1")]


@pytest.fixture
def odd_upload(spark, workspace) -> str:
    upload_dir = workspace.path("upload")
    write_text_files(
        create_df(spark, TWO_COLUMN_SCHEMA, EDGE_CASE_ROWS).repartitionByRange(
            2, "place"
        ),
        upload_dir,
    )
    return upload_dir


def test_text_file_round_trip_preserves_values(spark, awkward_trips, workspace):
    bronze = workspace.table("trips", layer="bronze")
    upload_dir = workspace.path("upload")
    bronze.overwrite(spark.range(5))
    write_text_files(awkward_trips.repartition(3), upload_dir)
    for _ in range(2):
        load_files(upload_dir, bronze)
        assert_results_equal(bronze.read(), awkward_trips)


def test_text_file_round_trip_preserves_special_characters(spark, workspace):
    characters = [
        "",
        "a",
        " ",
        '"',
        ";",
        "\\",
        "\n",
        "\r",
        "\0",
        "#",
        "\ufeff",
        "\uffff",
    ]
    texts = {"".join(chars) for chars in product(characters, repeat=4)}
    source_df = create_df(
        spark, TWO_COLUMN_SCHEMA, [(text, text) for text in [None, *texts]]
    )
    bronze = workspace.table("trips")
    upload_dir = workspace.path("upload")
    write_text_files(source_df, upload_dir)
    load_files(upload_dir, bronze, TextLayout(TWO_COLUMN_SCHEMA))
    assert_results_equal(bronze.read(), source_df)


def test_large_partition_is_read_by_multiple_tasks(spark, workspace):
    source_df = spark.range(600_000, numPartitions=1).select(
        F.lit("Sul\n2").alias("place"), F.col("id").cast("string").alias("distance")
    )
    upload_dir = workspace.path("upload")
    write_text_files(source_df, upload_dir)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        loaded_df = read_text_files(spark, upload_dir, TextLayout(TWO_COLUMN_SCHEMA))
        partition_counts_df = (
            loaded_df.groupBy(F.spark_partition_id(), "place")
            .count()
            .select("place", "count")
        )
        assert collect_sorted_rows(partition_counts_df) == [
            ("Sul\n2", count) for count in (100_000, 250_000, 250_000)
        ]


@pytest.mark.parametrize("breaks_in_values", [True, False])
def test_load_files_handles_crlf_line_endings(workspace, tmp_path, breaks_in_values):
    (tmp_path / "trips.csv").write_bytes(
        '\ufeffPLACE;DISTANCE\r\n"Sul; 2";007\r\n"";\r\n'.encode()
    )
    bronze = workspace.table("trips")
    load_files(
        str(tmp_path), bronze, TextLayout(TWO_COLUMN_SCHEMA, "\r\n", breaks_in_values)
    )
    assert collect_sorted_rows(bronze.read()) == [("", None), ("Sul; 2", "007")]


@pytest.mark.parametrize(
    "content", ["distance;place\n1;Sul\n", "place;distance\nSul;1;extra\n"]
)
def test_malformed_file_leaves_bronze_unchanged(spark, workspace, tmp_path, content):
    (tmp_path / "trips.csv").write_text(content)
    bronze = workspace.table("trips")
    bronze.overwrite(spark.range(1))
    with pytest.raises(Py4JJavaError, match="trips.csv"):
        load_files(str(tmp_path), bronze, TextLayout(TWO_COLUMN_SCHEMA))
    assert collect_sorted_rows(bronze.read()) == [(0,)]


@pytest.mark.parametrize("root", ["it's 100% here", None])
def test_staged_files_are_moved_to_bronze_without_rewrite(
    spark, workspace, odd_upload, tmp_path, root
):
    def get_file_names(df) -> set[str]:
        return {
            url.rpartition("/")[2]
            for (url,) in df.select(F.input_file_name()).collect()
        }

    def fill_and_record_files(folder, df, original_fill=ScratchFolder.fill):
        staged_files.update(get_file_names(staged_df := original_fill(folder, df)))
        return staged_df

    bronze = replace(workspace.table("trips"), root=root and str(tmp_path / root))
    staged_files = set()
    bronze.overwrite(spark.range(5))
    with (
        patch(
            "tripledger.sources.scratch.shared_folder",
            return_value=f"{tmp_path}/a b%20c+d",
        ),
        patch.object(ScratchFolder, "fill", fill_and_record_files),
    ):
        load_files(odd_upload, bronze, TextLayout(TWO_COLUMN_SCHEMA))
    assert collect_sorted_rows(spark.table(bronze.name)) == EDGE_CASE_ROWS
    assert get_file_names(bronze.read()) == staged_files


def test_load_files_updates_catalog_size_statistics(spark, workspace, odd_upload):
    bronze = workspace.table("trips")
    with settings(spark, {"spark.sql.statistics.size.autoUpdate.enabled": "true"}):
        load_files(odd_upload, bronze, TextLayout(TWO_COLUMN_SCHEMA))
    size_bytes = sum(
        file.stat().st_size for file in local_path(bronze.folder).glob("*.parquet")
    )
    assert bronze.details()["Statistics"].startswith(f"{size_bytes} bytes")


def test_load_files_uses_table_storage_format(spark, workspace, odd_upload):
    bronze = replace(workspace.table("trips"), storage_format="orc")
    load_files(odd_upload, bronze, TextLayout(TWO_COLUMN_SCHEMA))
    assert collect_sorted_rows(spark.read.orc(bronze.folder)) == EDGE_CASE_ROWS


def test_load_files_falls_back_to_copy_but_raises_on_partial_move(
    workspace, odd_upload
):
    bronze = workspace.table("trips")
    with patch("tripledger.sources.files.move_into", side_effect=[True, False, False]):
        with pytest.raises(OSError, match="Load the files again"):
            load_files(odd_upload, bronze, TextLayout(TWO_COLUMN_SCHEMA))
        load_files(odd_upload, bronze, TextLayout(TWO_COLUMN_SCHEMA))
    assert collect_sorted_rows(bronze.read()) == EDGE_CASE_ROWS


def test_header_only_upload_truncates_bronze(workspace, odd_upload, tmp_path):
    (tmp_path / "trips.csv").write_text("place;distance\n")
    bronze = workspace.table("trips")
    for upload_dir in (odd_upload, str(tmp_path)):
        load_files(upload_dir, bronze, TextLayout(TWO_COLUMN_SCHEMA))
    assert (bronze.read().columns, collect_sorted_rows(bronze.read())) == (
        ["place", "distance"],
        [],
    )


@pytest.mark.parametrize("stopped_at", ["trips", "broken"])
def test_load_lines_is_idempotent_after_interrupted_write(spark, workspace, stopped_at):
    raw_lines = [
        ";".join(TRIP_COLUMNS),
        "a;b;c;d;e;f",
        "a;b;c;d;e;f",
        "cut;short",
        'stray"quote',
    ]

    def create_upload_lines_df(*file_ids: int):
        lines = [
            (file_id, *line)
            for file_id in file_ids
            for line in enumerate(raw_lines, start=1)
        ]
        return create_df(spark, "upload_lines", lines)

    bronze = workspace.table("trips")
    quarantine = workspace.table("broken")
    load_lines(create_upload_lines_df(2), bronze, quarantine)
    with stopped_while_writing(workspace.table(stopped_at)):
        load_lines(create_upload_lines_df(1), bronze, quarantine)
    unregister_tables(bronze)
    load_lines(create_upload_lines_df(1, 2), bronze, quarantine)

    assert collect_sorted_rows(bronze.read()) == [
        (file_id, line_no, *"abcdef") for file_id in (1, 2) for line_no in (2, 3)
    ]
    malformed_lines = [(4, "bad_width", "cut;short"), (5, "bad_quotes", 'stray"quote')]
    assert collect_sorted_rows(quarantine.read()) == [
        (file_id, *line) for file_id in (1, 2) for line in malformed_lines
    ]
