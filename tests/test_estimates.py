"""Tests that estimates and samples match exact results within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tests.support import collect_sorted_rows, fetch_sql_rows
from tripledger.reports.estimates import (
    approx_active_riders_and_routes,
    approx_distance_quantiles,
)
from tripledger.reports.expenses import (
    sample_trips_for_audit,
    business_trip_audit_sample,
)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_rider_and_route_counts_are_within_tolerance(spark, data_dir):
    exact_sql = """
        SELECT kind, CASE kind WHEN 'day' THEN dt_refe WHEN 'month' THEN month_start END, count(*),
            count(DISTINCT rider_id), count(DISTINCT (local_inicio, local_fim)) FILTER (routed)
        FROM (SELECT *, unnest(['day', 'month', 'all']) AS kind FROM ($cleaned_trips))
        WHERE dt_refe IS NOT NULL
        GROUP BY 1, 2
    """
    estimates = collect_sorted_rows(approx_active_riders_and_routes(spark, data_dir))
    for approx_row, exact_row in zip(
        estimates, fetch_sql_rows(exact_sql, data_dir), strict=True
    ):
        assert approx_row[:3] == exact_row[:3]
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.03)


def test_empty_input_returns_zero_grand_totals(spark, empty_dir):
    assert collect_sorted_rows(approx_active_riders_and_routes(spark, empty_dir)) == [
        ("all", None, 0, 0, 0)
    ]


def test_approx_distance_quantiles_are_within_rank_error(spark, data_dir):
    exact_sql = """
        SELECT local_inicio, list(distance ORDER BY distance)
        FROM ($cleaned_trips) WHERE distance IS NOT NULL GROUP BY local_inicio
    """
    distances = dict(fetch_sql_rows(exact_sql, data_dir))
    estimates = collect_sorted_rows(approx_distance_quantiles(spark, data_dir))
    assert [row[:2] for row in estimates] == [
        (origin, len(km)) for origin, km in distances.items()
    ]
    for origin, n_trips, *quantiles in estimates:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in distances[origin]
            assert (
                bisect_left(distances[origin], value) / n_trips <= probability + 0.002
            )
            assert (
                bisect_right(distances[origin], value) / n_trips >= probability - 0.002
            )


def test_audit_sample_is_stratified_by_month_and_unbiased(spark, data_dir):
    eligible_sql = """
        SELECT trip_id, CAST(date_trunc('month', dt_refe) AS DATE) AS month,
            count(*) OVER (PARTITION BY month), dt_refe, purpose, distance,
            cume_dist() OVER (PARTITION BY month ORDER BY trip_id) <= 0.5
        FROM (SELECT trip_id, $cleaned_values FROM ($latest_trip_versions))
        WHERE category = 'Negocio' AND dt_refe IS NOT NULL
    """
    in_lower_half = {
        row[:-1]: row[-1] for row in fetch_sql_rows(eligible_sql, data_dir)
    }
    sampled_rows = collect_sorted_rows(business_trip_audit_sample(spark, data_dir))
    quotas = {month: math.ceil(n_trips / 50) for _, month, n_trips, *_ in in_lower_half}
    assert (
        Counter(row[1] for row in set(sampled_rows))
        == Counter(row[1] for row in sampled_rows)
        == quotas
    )
    n_lower_half = sum(in_lower_half[row] for row in sampled_rows)
    assert abs(n_lower_half - len(sampled_rows) / 2) <= 2 * math.sqrt(len(sampled_rows))


def test_audit_sample_depends_on_seed_not_row_order(awkward_trips):
    sampled_rows = collect_sorted_rows(
        sample_trips_for_audit(awkward_trips, seed=1, one_in=4)
    )
    assert (
        collect_sorted_rows(
            sample_trips_for_audit(awkward_trips.repartition(5), seed=1, one_in=4)
        )
        == sampled_rows
    )
    assert (
        collect_sorted_rows(sample_trips_for_audit(awkward_trips, seed=2, one_in=4))
        != sampled_rows
    )
