"""Tests for the full refresh and other jobs that overwrite entire tables."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, PySparkException

from tests.support import (
    assert_results_equal,
    unregister_tables,
    create_df,
    local_path,
    create_raw_trips_df,
    collect_sorted_rows,
    fetch_sql_rows,
    stopped_while_publishing,
    make_trip,
)
from tripledger.operators.cleaning import clean
from tripledger.plans.export import export_by_month, export_trips_by_month
from tripledger.plans.legacy import consolidate, publish_office_days
from tripledger.plans.refresh import (
    describe,
    describe_silver_table,
    describe_storage,
    refresh,
    refresh_valid_uploads,
    build_silver_rows,
)
from tripledger.quality.quarantine import quarantine_invalid_rows
from tripledger.schema import SILVER_SCHEMA, WIDE_SILVER_SCHEMA
from tripledger.sources.catalog import Table

EXPECTED_COLUMN_DESCRIPTIONS = [
    (position, field.name, field.dataType.simpleString(), field.metadata["comment"])
    for position, field in enumerate(SILVER_SCHEMA, start=1)
]


@pytest.fixture
def bronze(workspace) -> Table:
    return workspace.table("trips", layer="bronze")


def test_repeated_refresh_preserves_column_names_types_and_comments(spark, awkward_dir):
    day_count = len(fetch_sql_rows("$daily_summary", awkward_dir))
    expected = [(*column, 1, day_count) for column in EXPECTED_COLUMN_DESCRIPTIONS]
    assert collect_sorted_rows(describe_silver_table(spark, awkward_dir)) == expected


def test_refresh_ignores_column_order_and_case_and_honors_storage_format(
    spark, bronze, silver
):
    raw_df = create_raw_trips_df(spark, make_trip())
    bronze.overwrite(
        raw_df.select(
            *(raw_df[name].alias(name.upper()) for name in reversed(raw_df.columns))
        )
    )
    silver = replace(silver, storage_format="orc")
    refresh(bronze, silver)
    assert_results_equal(silver.read(), build_silver_rows(raw_df))
    assert all(path.endswith(".orc") for path in silver.read().inputFiles())
    assert [
        row[:4] for row in collect_sorted_rows(describe(silver))
    ] == EXPECTED_COLUMN_DESCRIPTIONS


def test_refresh_fails_on_missing_column_unused_by_metrics(spark, bronze, silver):
    bronze.overwrite(create_raw_trips_df(spark, make_trip()).drop("local_fim"))
    with pytest.raises(AnalysisException, match="local_fim"):
        refresh(bronze, silver)
    assert not silver.exists()


def test_refresh_rejects_same_source_and_target(bronze):
    with pytest.raises(ValueError, match="both source and target"):
        refresh(bronze, bronze)


def test_empty_bronze_truncates_silver(spark, bronze, silver):
    for trips in ([make_trip()], []):
        bronze.overwrite(create_raw_trips_df(spark, *trips))
        refresh(bronze, silver)
        assert silver.read().count() == len(trips)


def test_strict_refresh_accepts_nulls_but_fails_on_unparseable_values(
    spark, bronze, silver
):
    bronze.overwrite(
        create_raw_trips_df(
            spark, make_trip(), make_trip(data_inicio=None, distancia=None)
        )
    )
    refresh(bronze, silver, strict=True)
    published_rows = collect_sorted_rows(silver.read())
    for column in ("data_inicio", "distancia"):
        bronze.overwrite(
            create_raw_trips_df(spark, make_trip(), make_trip(**{column: "12,5"}))
        )
        with pytest.raises(PySparkException, match=f"Unreadable {column}: 12,5"):
            refresh(bronze, silver, strict=True)
        assert collect_sorted_rows(silver.read()) == published_rows


def test_interrupted_refresh_recovers_after_restart(awkward_trips, bronze, silver):
    bronze.overwrite(awkward_trips)
    with stopped_while_publishing(silver):
        refresh(bronze, silver)
    unregister_tables(silver)
    refresh(bronze, silver)
    assert_results_equal(silver.read(), build_silver_rows(awkward_trips))


def test_interrupted_refresh_preserves_existing_rows_and_column_comments(
    spark, bronze, silver
):
    bronze.overwrite(create_raw_trips_df(spark, make_trip()))
    refresh(bronze, silver)
    bronze.append(create_raw_trips_df(spark, make_trip(), make_trip(data_inicio=None)))
    with stopped_while_publishing(silver):
        refresh(bronze, silver)
    assert_results_equal(
        silver.read(), build_silver_rows(create_raw_trips_df(spark, make_trip()))
    )
    assert all(column.description for column in spark.catalog.listColumns(silver.name))


def test_silver_data_is_stored_at_catalog_location(spark, bronze, silver):
    bronze.overwrite(
        create_raw_trips_df(
            spark, make_trip(), make_trip(), make_trip(data_inicio=None)
        )
    )
    for _ in range(2):
        refresh(bronze, silver)
    storage = describe_storage(silver).first()
    assert (storage.provider, storage.column_count, storage.stored_rows) == (
        "parquet",
        9,
        2,
    )
    assert storage.location in storage.description


def test_refresh_preserves_existing_bigint_count_type(spark, bronze, silver):
    bronze.overwrite(create_raw_trips_df(spark, make_trip()))
    silver.create(WIDE_SILVER_SCHEMA)
    refresh(bronze, silver)
    assert dict(silver.read().dtypes)["qt_corr"] == "bigint"


def test_rejected_uploads_are_reported_with_malformed_row_counts(spark, bronze, silver):
    invalid_upload = [
        make_trip(upload_id=2),
        *[make_trip(upload_id=2, distancia="", data_inicio="")] * 2,
    ]
    bronze.overwrite(
        create_raw_trips_df(
            spark, make_trip(), make_trip(distancia=None), *invalid_upload
        )
    )
    rejected = silver.sibling("refused")
    refresh_valid_uploads(bronze, silver, rejected)
    assert collect_sorted_rows(rejected.read()) == [(2, 3, 2)]
    assert silver.read().first().qt_corr == 2


def test_each_trip_is_either_valid_or_quarantined(spark, workspace):
    invalid_trip = make_trip(
        trip_id=2, data_inicio="05-06-2030 9:15", distancia="0.04", categoria=" Outro"
    )
    valid = workspace.table("sound")
    quarantine = workspace.table("quarantine")
    quarantine_invalid_rows(
        create_raw_trips_df(spark, make_trip(), make_trip(), invalid_trip),
        valid,
        quarantine,
    )
    assert_results_equal(
        valid.read(), clean(create_raw_trips_df(spark, make_trip(), make_trip()))
    )
    reasons = "start_in_future,distance_not_positive,category_unknown"
    assert collect_sorted_rows(quarantine.read()) == [(*invalid_trip.values(), reasons)]


def test_export_overwrites_entire_table_and_partitions_by_month(
    spark, awkward_trips, workspace
):
    target = workspace.table("by_month")
    export_by_month(awkward_trips, target)
    assert_results_equal(target.read().drop("trip_month"), clean(awkward_trips))
    march_dates = pq.read_table(local_path(target.folder) / "trip_month=2024-03")[
        "dt_refe"
    ].to_pylist()
    assert march_dates == sorted(march_dates)

    export_by_month(
        create_raw_trips_df(spark, make_trip(), make_trip(data_inicio=None)), target
    )
    partition_dirs = {
        path.name for path in local_path(target.folder).glob("trip_month=*")
    }
    assert partition_dirs == {"trip_month=2024-05", "trip_month=unknown"}
    assert target.read().count() == 2


def test_export_manifest(spark, awkward_dir):
    expected_sql = """
        SELECT coalesce(strftime(dt_refe, '%Y-%m'), 'unknown'), count(*), count(DISTINCT trip_id),
            min(dt_refe), max(dt_refe), sum(distance), 1
        FROM ($cleaned_trips) GROUP BY 1
    """
    assert collect_sorted_rows(
        export_trips_by_month(spark, awkward_dir)
    ) == fetch_sql_rows(expected_sql, awkward_dir)


def test_office_load_is_idempotent_and_rejected_rows_keep_raw_values(spark, workspace):
    valid_row = (1, "2023-10-01", 4, 1, 1, 9.0, 1.0, 5.0, 1, 1)
    invalid_date_row = (2, "total", *valid_row[2:])
    zero_trips_row = (3, "2023-10-01", 0, *valid_row[3:])
    legacy_df = create_df(
        spark, "legacy_days", [valid_row, invalid_date_row, zero_trips_row]
    )
    typed, history, rejected = map(workspace.table, ("typed", "history", "rejected"))
    for _ in range(2):
        publish_office_days(legacy_df.select(*reversed(legacy_df.columns)), typed)
        consolidate(
            legacy_df,
            build_silver_rows(create_raw_trips_df(spark, make_trip())),
            history,
            rejected,
        )
    assert collect_sorted_rows(typed.read().select("office_id", "lost_values")) == [
        (1, 0),
        (2, 1),
        (3, 0),
    ]
    assert collect_sorted_rows(rejected.read()) == [
        (*invalid_date_row, "incomplete"),
        (*zero_trips_row, "no_trips"),
    ]
    assert collect_sorted_rows(history.read().select("qt_corr")) == [(1,), (4,)]
