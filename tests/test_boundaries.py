"""Boundary condition tests for reports, using inputs small enough to verify by hand."""

from collections.abc import Callable
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import make_edit, collect_sorted_rows, make_trip, write_tables
from tripledger.jobs import JOBS

HALF_UNIT_RATES = [(1, "Negocio", date(2024, 1, 1), Decimal("0.5"))]


@pytest.fixture
def run(spark, tmp_path) -> Callable[..., list[tuple]]:
    def run_job(
        job_name: str, columns: str, trips: list[dict], **tables: list
    ) -> list[tuple]:
        data_dir = write_tables(tmp_path, trips_raw=trips, **tables)
        return collect_sorted_rows(
            JOBS[job_name](spark, data_dir).select(*columns.split())
        )

    return run_job


def between(start: str, end: str, **changes) -> dict:
    return make_trip(
        data_inicio=f"05-06-2024 {start}", data_fim=f"05-06-2024 {end}", **changes
    )


def make_trip_on(day: date, **changes) -> dict:
    return make_trip(data_inicio=f"{day:%m-%d-%Y} 9:00", **changes)


def test_new_journey_starts_only_when_gap_exceeds_120_minutes(run):
    return_leg = between("11:00", "12:00", local_inicio="Porto", local_fim="Centro")
    legs = [between("8:00", "9:00"), return_leg, between("14:01", "15:00")]
    assert run("rider_journeys", "journey_no legs round_trip", legs) == [
        (1, 2, True),
        (2, 1, False),
    ]


def test_rate_applies_from_effective_date_and_highest_id_breaks_ties(run):
    rates = [
        (rate_id, "Negocio", date(2024, 5, 6), Decimal(rate))
        for rate_id, rate in [(1, "9"), (2, "0.125")]
    ]
    trips = [
        make_trip(distancia="1"),
        make_trip_on(date(2024, 5, 5), trip_id=2),
        make_trip(trip_id=3, distancia="0"),
    ]
    amounts = run(
        "mileage_reimbursement", "trip_id rate_id amount", trips, mileage_rates=rates
    )
    assert amounts == [(1, 2, Decimal("0.13")), (2, None, None)]


def test_peak_concurrency_treats_end_time_as_exclusive(run):
    trips = [
        between("8:00", "9:00"),
        between("9:00", "10:00"),
        between("9:59", "11:00"),
    ]
    peaks = run("peak_concurrent_trips", "started_trips peak_trips peak_at", trips)
    assert peaks == [(3, 2, datetime(2024, 5, 6, 9, 59))]


def test_previous_route_rank_can_be_outside_top_ten(run):
    april_trips = [
        make_trip_on(date(2024, 4, 30), local_fim=destination)
        for destination in "ABCDEFGHIJKL"
    ]
    trips = [*april_trips, make_trip(local_fim="L")]
    ranks = run(
        "top_routes_per_month", "month_start route_rank local_fim previous_rank", trips
    )
    assert ranks[9:] == [
        (date(2024, 4, 1), 10, "J", None),
        (date(2024, 5, 1), 1, "L", 12),
    ]


@pytest.mark.parametrize(
    ("count", "findings"), [(12, []), (13, ["high"]), (3, []), (2, ["low"])]
)
def test_exactly_twice_or_half_the_baseline_is_not_flagged(run, count, findings):
    baseline_trips = [make_trip_on(date(2024, 5, day)) for day in (1, 8, 15, 22)] * 6
    actual = run(
        "unusual_days",
        "finding",
        baseline_trips + [make_trip_on(date(2024, 5, 29))] * count,
    )
    assert [finding for (finding,) in actual] == findings


def test_ytd_distance_resets_while_rolling_window_spans_year_boundary(run):
    trips = [make_trip_on(date(2024, 12, 26))] * 6 + [make_trip_on(date(2025, 1, 1))]
    days = run("daily_trend", "dt_refe trips_7d_avg week_change distance_ytd", trips)
    assert len(days) == 62
    assert days[31:33] == [
        (date(2025, 1, 1), 1, 1, 10),
        (date(2025, 1, 2), 1 / 7, -6, 10),
    ]


def test_outlier_requires_deviation_over_one_km_and_five_trips_on_route(run):
    busy_route_trips = [
        make_trip(distancia=km) for km in ("10", "10", "10", "11", "11.1")
    ]
    sparse_route_trips = [
        make_trip(local_fim="Serra", distancia=km) for km in ("10", "10", "10", "99")
    ]
    assert run(
        "route_distance_outliers", "distance", busy_route_trips + sparse_route_trips
    ) == [(Decimal("11.1"),)]


def test_edits_with_same_timestamp_are_versioned_in_id_order(run):
    edits = [
        make_edit(2, 1, hour=9, proposito=None, distancia="3"),
        make_edit(1, 1, hour=9),
    ] * 2
    history = run(
        "trip_edit_history", "version_no valid_to changed_columns", [], trip_edits=edits
    )
    assert history == [
        (1, datetime(2024, 6, 1, 9), None),
        (2, None, "proposito,distancia"),
    ]


def test_edit_after_month_close_posts_correction_in_edit_month(run):
    tables = {
        "trip_edits": [make_edit(1, 1, hour=9, distancia="4")],
        "mileage_rates": HALF_UNIT_RATES,
    }
    columns = "month_start new_amount correction payout owed_to_date"
    payouts = run(
        "settle_monthly_payouts", columns, [make_trip(), make_trip()], **tables
    )
    assert payouts == [(date(2024, 5, 1), 5, 0, 5, 5), (date(2024, 6, 1), 0, -3, -3, 2)]
