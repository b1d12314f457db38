"""Tests for incremental jobs: batch merges, backfills and edit merges."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import (
    assert_results_equal,
    make_edit,
    unregister_tables,
    create_df,
    create_raw_trips_df,
    collect_sorted_rows,
    stopped_while_publishing,
    stopped_while_writing,
    make_trip,
)
from tripledger.plans.edits import merge_edits, initialize_current_trips
from tripledger.plans.incremental import MERGES, backfill, merge_batch
from tripledger.plans.payouts import close_months
from tripledger.plans.refresh import publish, build_silver_rows
from tripledger.plans.silver import Silver
from tripledger.quality.drift import detect_drift
from tripledger.schema import Labels

OLD_TRIPS = [
    *(make_trip(distancia=distance) for distance in ("0.1", "0.2")),
    make_trip(data_inicio="01-01-2024 0:00"),
    make_trip(data_inicio=None),
]
NEW_TRIPS = [
    make_trip(distancia="0.1"),
    make_trip(data_inicio="01-02-2024 0:00"),
    make_trip(data_inicio=""),
]


@pytest.mark.parametrize("in_force", [False, True])
def test_merge_batch_is_idempotent_after_interrupted_publish(spark, silver, in_force):
    merge_batch(create_raw_trips_df(spark, *OLD_TRIPS), 1, silver)
    new_batch_df = create_raw_trips_df(spark, *NEW_TRIPS)
    with stopped_while_publishing(silver, in_force):
        merge_batch(new_batch_df, 2, silver)
    unregister_tables(silver)
    merge_batch(new_batch_df, 2, silver)
    merge_batch(new_batch_df, 2, silver)
    assert_results_equal(
        silver.read(),
        build_silver_rows(create_raw_trips_df(spark, *OLD_TRIPS, *NEW_TRIPS)),
    )
    assert Silver(silver).batches(MERGES) == [range(1, 3)]


def test_refresh_merge_and_backfill_preserve_trips_and_labels(spark, silver):
    trips = [
        make_trip(categoria="Business", distancia=km) for km in ("1", "2", "3", "6")
    ]
    publish(
        create_raw_trips_df(spark, trips[0]), silver, labels=Labels(business="Business")
    )
    merge_batch(create_raw_trips_df(spark, trips[1]), 1, silver)
    backfill(
        create_raw_trips_df(spark, *trips[:3]),
        silver,
        date(2024, 5, 6),
        date(2024, 5, 6),
    )
    merge_batch(create_raw_trips_df(spark, trips[3]), 2, silver)
    assert collect_sorted_rows(
        silver.read().select("qt_corr", "qt_corr_neg", "vl_avg_dist")
    ) == [(4, 4, 3)]
    with pytest.raises(ValueError, match="cannot go on to count"):
        merge_batch(create_raw_trips_df(spark, make_trip()), 3, silver, Labels())


def test_merge_batch_rejects_table_without_exact_totals(spark, silver):
    silver.overwrite(build_silver_rows(create_raw_trips_df(spark, *OLD_TRIPS)))
    with pytest.raises(ValueError, match="totals are unknown"):
        merge_batch(create_raw_trips_df(spark, *NEW_TRIPS), 1, silver)


@pytest.mark.parametrize(
    ("first_day", "last_day"),
    [
        (date(2024, 12, 31), date(2024, 12, 31)),
        (date(2024, 12, 31), date(2025, 1, 2)),
        (date(2023, 12, 31), date(2025, 1, 1)),
    ],
)
def test_backfill_rebuilds_only_requested_date_range(
    spark, silver, first_day, last_day
):
    days = [
        date(2023, 12, 31),
        date(2024, 1, 1),
        date(2024, 12, 30),
        date(2024, 12, 31),
    ]
    removed_day = date(2025, 1, 1)
    added_day = date(2025, 1, 2)

    def create_trips_for_dates(*dates: date):
        dated_trips = (make_trip(data_inicio=f"{day:%m-%d-%Y} 23:59") for day in dates)
        return create_raw_trips_df(spark, make_trip(data_inicio=None), *dated_trips)

    publish(create_trips_for_dates(*days, removed_day), silver)
    raw_df = create_trips_for_dates(*days, added_day).union(
        create_trips_for_dates(*days, added_day)
    )
    with stopped_while_publishing(silver):
        backfill(raw_df, silver, first_day, last_day)
    unregister_tables(silver)
    backfill(raw_df, silver, first_day, last_day)

    unchanged = {
        day: 1 for day in (*days, removed_day) if not first_day <= day <= last_day
    }
    rebuilt = {day: 2 for day in (*days, added_day) if first_day <= day <= last_day}
    assert (
        dict(collect_sorted_rows(silver.read().select("dt_refe", "qt_corr")))
        == {None: 1} | unchanged | rebuilt
    )


def test_backfill_rejects_reversed_date_range(spark, silver):
    with pytest.raises(ValueError, match="after the last day"):
        backfill(create_raw_trips_df(spark), silver, date(2025, 1, 2), date(2025, 1, 1))


def test_detect_drift_reports_stale_metrics(spark):
    published_df = build_silver_rows(create_raw_trips_df(spark, make_trip()))
    assert detect_drift(create_raw_trips_df(spark, make_trip()), published_df).isEmpty()
    late_trip = make_trip(categoria=None, proposito=None, distancia=None)
    expected = [(date(2024, 5, 6), "qt_corr", Decimal(1), Decimal(2))]
    assert (
        collect_sorted_rows(
            detect_drift(
                create_raw_trips_df(spark, make_trip(), late_trip), published_df
            )
        )
        == expected
    )


def test_merge_edits_is_idempotent_after_interrupted_write(spark, workspace):
    current_trips = workspace.table("current_trips")
    initialize_current_trips(
        create_raw_trips_df(spark, *(make_trip(trip_id=n) for n in (1, 2, 3, 4))),
        current_trips,
    )
    change_feed = [
        make_edit(11, 2, hour=9, distancia=None),
        make_edit(12, 2, hour=8, distancia="too early"),
        make_edit(13, 3, hour=9, kind="delete"),
        make_edit(14, 4, hour=9, kind="delete"),
        make_edit(15, 4, hour=9, distancia="back"),
        make_edit(16, 5, hour=9, kind="insert", distancia="new"),
        make_edit(17, 6, hour=9, kind="delete"),
    ]
    edits_df = create_df(spark, "trip_edits", change_feed * 2)
    with stopped_while_writing(current_trips):
        merge_edits(edits_df, current_trips)
    unregister_tables(current_trips)
    for _ in range(2):
        merge_edits(edits_df, current_trips)
        merged_rows = collect_sorted_rows(
            current_trips.read().select("trip_id", "distancia", "last_edit_id")
        )
        assert merged_rows == [
            (1, "10", None),
            (2, None, 11),
            (4, "back", 15),
            (5, "new", 16),
        ]


def test_single_edit_rewrites_only_one_file(spark, workspace):
    current_trips = workspace.table("current_trips")
    initialize_current_trips(
        create_raw_trips_df(spark, *(make_trip(trip_id=n) for n in range(80))),
        current_trips,
    )
    original_files = set(current_trips.read().inputFiles())
    merge_edits(
        create_df(spark, "trip_edits", [make_edit(1, 42, hour=9, kind="delete")]),
        current_trips,
    )
    assert (
        len(original_files) >= 8
        and len(original_files - set(current_trips.read().inputFiles())) == 1
    )
    assert current_trips.read().count() == 79


def test_close_months_is_idempotent_after_interrupted_write(spark, workspace):
    ledger = workspace.table("payouts")
    raw_df = create_raw_trips_df(spark, make_trip())
    edits_df = create_df(spark, "trip_edits", [make_edit(1, 1, hour=9, distancia="4")])
    rates_df = create_df(
        spark, "mileage_rates", [(1, "Negocio", date(2024, 1, 1), Decimal("0.5"))]
    )
    close_months(raw_df, edits_df, rates_df, ledger, through=date(2024, 5, 31))
    with stopped_while_writing(ledger):
        close_months(raw_df, edits_df, rates_df, ledger)
    unregister_tables(ledger)
    for _ in range(2):
        close_months(raw_df, edits_df, rates_df, ledger)
        payouts = collect_sorted_rows(
            ledger.read().select("month_start", "payout", "owed_to_date")
        )
        assert payouts == [(date(2024, 5, 1), 5, 5), (date(2024, 6, 1), -3, 2)]
