"""Tests for initializing the current trips table and merging edits, each shuffling trips once."""

from collections import Counter
from datetime import datetime
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import (
    assert_results_equal,
    make_edit,
    create_df,
    create_raw_trips_df,
    collect_sorted_rows,
    make_trip,
)
from tripledger.operators.versions import (
    apply_edits,
    repartition_by_id_range,
    get_latest_edits,
    get_latest_raw_trips,
)
from tripledger.plans.edits import merge_edits, initialize_current_trips
from tripledger.sources.catalog import Table
from tripledger.sources.scratch import ScratchFolder

pytestmark = pytest.mark.usefixtures("as_if_large")


def spy_on(cls: type, method_name: str):
    return patch.object(
        cls, method_name, autospec=True, side_effect=getattr(cls, method_name)
    )


def test_initial_load_and_merge_each_shuffle_trips_once(spark, workspace, capsys):
    def count_exchanges(df: DataFrame) -> int:
        df.explain()
        return capsys.readouterr().out.count("Exchange")

    table = workspace.table("current_trips")
    with spy_on(Table, "overwrite_parts") as overwrite_spy:
        initialize_current_trips(
            create_raw_trips_df(spark, *(make_trip(trip_id=n) for n in range(80))),
            table,
        )
    with spy_on(ScratchFolder, "fill") as fill_spy:
        merge_edits(create_df(spark, "trip_edits", [make_edit(1, 42, hour=9)]), table)
    assert count_exchanges(overwrite_spy.call_args.args[1]) == 1
    # The extra exchange comes from selecting the latest edit per trip.
    assert count_exchanges(fill_spy.call_args.args[1]) == 2


def test_files_per_partition_are_bounded_for_unsorted_input(spark, workspace):
    def get_max_files_per_partition() -> int:
        return max(
            Counter(path.split("/")[-2] for path in table.read().inputFiles()).values()
        )

    table = workspace.table("current_trips")
    trip_ids = [n * 37 % 800 for n in range(800)]
    initialize_current_trips(
        create_raw_trips_df(spark, *(make_trip(trip_id=n) for n in trip_ids)), table
    )
    assert get_max_files_per_partition() <= 4
    merge_edits(
        create_df(
            spark, "trip_edits", [make_edit(n, n, hour=9) for n in trip_ids[::3]]
        ),
        table,
    )
    assert get_max_files_per_partition() <= 4
    assert table.read().count() == 800


def test_skewed_trip_id_is_deduplicated_before_repartitioning(spark):
    resent_trips = (
        make_trip(trip_id=7, upload_id=n, distancia=str(n)) for n in range(400)
    )
    raw_df = create_raw_trips_df(
        spark, *resent_trips, *(make_trip(trip_id=n) for n in range(400))
    )
    repartitioned_df = repartition_by_id_range(raw_df)
    assert collect_sorted_rows(
        repartitioned_df.filter("trip_id = 7").select("distancia")
    ) == [("399",)]
    assert_results_equal(
        get_latest_raw_trips(repartitioned_df), get_latest_raw_trips(raw_df)
    )


def test_repartition_handles_null_ids_null_load_times_and_duplicates(spark):
    edge_case_trips = [
        *(make_trip(trip_id=None, upload_id=n) for n in range(20)),
        make_trip(trip_id=1, loaded_at=None, distancia="undated"),
        make_trip(trip_id=2, loaded_at=datetime(2024, 6, 1), distancia=None),
        *(make_trip(trip_id=n) for n in (-(2**63), 1, 2, 2**63 - 1)),
    ]
    raw_df = create_raw_trips_df(spark, *edge_case_trips, *edge_case_trips)
    assert_results_equal(
        get_latest_raw_trips(repartition_by_id_range(raw_df)),
        get_latest_raw_trips(raw_df),
    )
    assert repartition_by_id_range(create_raw_trips_df(spark)).isEmpty()


@pytest.mark.parametrize("in_id_order", [False, True])
def test_apply_edits_handles_null_ids_null_kinds_and_duplicates(spark, in_id_order):
    current_df = get_latest_raw_trips(
        create_raw_trips_df(spark, *(make_trip(trip_id=n) for n in (None, 1, 2, 3, 4)))
    )
    edits = [
        make_edit(11, None, hour=9),
        make_edit(12, 2, hour=9, kind=None),
        make_edit(13, 3, hour=9, kind="delete"),
        make_edit(None, 4, hour=9, distancia=None),
        make_edit(15, 5, hour=9, kind="Delete"),
        make_edit(16, 6, hour=9, kind="delete"),
    ]
    latest_edits_df = get_latest_edits(create_df(spark, "trip_edits", edits * 2))
    merged_df = apply_edits(current_df.union(current_df), latest_edits_df, in_id_order)
    assert merged_df.columns == current_df.columns
    assert collect_sorted_rows(
        merged_df.select("trip_id", "last_edit_id", "distancia")
    ) == [
        *[(None, None, "10")] * 2,
        (None, 11, "10"),
        *[(1, None, "10")] * 2,
        (4, None, None),
        (5, 15, "10"),
    ]
