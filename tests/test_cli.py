"""End-to-end CLI tests, from file ingestion to verification of the daily table."""

import subprocess
import sys
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import assert_results_equal, unregister_tables, run_sql
from tripledger.cli import main
from tripledger.crosscheck import load_statement
from tripledger.jobs import JOBS
from tripledger.sources.catalog import PARTITION_COLUMN, Table
from tripledger.sources.datasets import dataset_path
from tripledger.sources.text_files import write_text_files


@pytest.fixture
def cli(spark, tmp_path) -> Iterator[Callable[..., int]]:
    """Yield a CLI runner that simulates a new process by unregistering tables but keeping files."""

    def run_command(*args: str) -> int:
        for database in filter(spark.catalog.databaseExists, ("bronze", "silver")):
            unregister_tables(Table(spark, f"{database}.any"))
        return main([*args, "--root", str(tmp_path / "tables")])

    yield run_command
    for database in ("bronze", "silver"):
        spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")


@pytest.fixture
def source(awkward_dir) -> tuple[str, str]:
    return "--source-path", dataset_path(awkward_dir, "trips_raw")


@pytest.fixture
def expect(spark, awkward_dir) -> Callable[[str, str], None]:
    return lambda table_name, query_name: assert_results_equal(
        Table(spark, table_name).read().drop(PARTITION_COLUMN),
        run_sql(load_statement(query_name), awkward_dir),
    )


def test_load_refresh_and_describe(cli, expect, awkward_trips, tmp_path, capsys):
    write_text_files(awkward_trips, str(tmp_path / "upload"))
    assert cli("load-files", str(tmp_path / "upload")) == 0
    assert cli("refresh") == 0
    expect("silver.daily_trips", "refresh_daily_summary")
    assert cli("refresh", "--refuse-uploads") == 0
    expect("silver.daily_trips", "refresh_from_valid_uploads")
    assert cli("describe") == 0
    assert "Trips in the business category." in capsys.readouterr().out


def test_verify_fails_until_missing_data_is_loaded(cli, source):
    assert cli("merge", "1", "--loaded-before", "2025-01-01", *source) == 0
    assert cli("verify", *source) == 1
    assert cli("backfill", "2024-12-01", "2024-12-31", *source) == 0
    assert cli("merge", "2", "--loaded-from", "2025-01-01", *source) == 0
    assert cli("verify", *source) == 0


def test_apply_edits_updates_current_trips(cli, expect, source, awkward_dir):
    assert cli("current-trips", *source) == 0
    assert cli("apply-edits", dataset_path(awkward_dir, "trip_edits")) == 0
    expect("silver.current_trips", "apply_trip_edits")


def test_quarantine_tables_are_named_after_target(
    spark, cli, source, awkward_dir, awkward_trips
):
    assert cli("quarantine", *source) == 0
    row_counts = (
        spark.table(f"silver.sound_trips{suffix}").count()
        for suffix in ("", "_quarantine")
    )
    assert sum(row_counts) == awkward_trips.count()
    assert cli("load-lines", dataset_path(awkward_dir, "upload_lines")) == 0
    assert not spark.table("bronze.uploaded_trips_quarantine").isEmpty()


def test_export_prints_manifest(cli, source, capsys):
    assert cli("export", *source) == 0
    assert "unknown" in capsys.readouterr().out


def test_stream_stops_after_processing_available_data(
    cli, expect, awkward_trips, tmp_path
):
    landing_dir = str(tmp_path / "landing")
    checkpoint_dir = str(tmp_path / "progress")
    awkward_trips.write.parquet(landing_dir)
    assert (
        cli("stream", "summary", landing_dir, checkpoint_dir, "--target", "silver.live")
        == 0
    )
    expect("silver.live", "stream_daily_summary")


def test_job_result_persists_after_workspace_cleanup(spark, cli, expect, awkward_dir):
    databases_before = {
        database.name for database in spark.catalog.listDatabases("*latest*")
    }
    assert (
        cli("run", "latest_trip_versions", awkward_dir, "--target", "silver.latest")
        == 0
    )
    expect("silver.latest", "latest_trip_versions")
    assert {
        database.name for database in spark.catalog.listDatabases("*latest*")
    } == databases_before


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_refresh_runs_in_subprocess(awkward_dir, source, tmp_path, monkeypatch):
    monkeypatch.setenv("PYTHONPATH", str(Path(__file__).parents[1]))
    monkeypatch.setenv(
        "PYSPARK_SUBMIT_ARGS", "--conf spark.ui.enabled=false pyspark-shell"
    )
    command = [sys.executable, "-m", "tripledger", "refresh", *source]
    subprocess.run(command, cwd=tmp_path, check=True, timeout=300)
    table_dir = tmp_path / "spark-warehouse" / "silver" / "daily_trips"
    published = pq.read_table(table_dir / (table_dir / "_edition").read_text() / "rows")
    assert (
        published.num_rows
        == run_sql(load_statement("daily_summary"), awkward_dir).num_rows
    )
