"""Tests for physical plan properties that only affect performance at scale."""

import re
from collections.abc import Callable
from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import create_raw_trips_df, make_trip
from tripledger.jobs import JOBS
from tripledger.models import suspicion
from tripledger.operators.joins import BROADCAST_SETTING, KeyedRows
from tripledger.plans.incremental import filter_by_load_date
from tripledger.plans.refresh import build_silver_rows
from tripledger.session import settings


@pytest.fixture
def plan_of(capsys) -> Callable[[DataFrame], str]:
    def capture_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def count_operators(plan: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


def test_summary_prunes_columns_and_aggregates_before_shuffle(awkward_trips, plan_of):
    plan = plan_of(build_silver_rows(awkward_trips))
    assert (
        "struct<data_inicio:string,categoria:string,proposito:string,distancia:string>"
        in plan
    )
    assert count_operators(plan, "Scan") == count_operators(plan, "Exchange") == 1
    assert count_operators(plan, "HashAggregate") == 2


def test_load_date_filter_is_pushed_down(awkward_trips, plan_of):
    plan = plan_of(
        build_silver_rows(
            filter_by_load_date(awkward_trips, date(2025, 6, 1), date(2025, 7, 1))
        )
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(loaded_at.*LessThan\(loaded_at", plan
    )


def test_filter_on_parsed_column_does_not_repeat_parsing(spark, awkward_dir, plan_of):
    plan = plan_of(JOBS["weekday_hour_profile"](spark, awkward_dir))
    assert plan.count("RLIKE(data_inicio") == 1


def test_window_group_limit_is_applied_before_shuffle(spark, awkward_dir, plan_of):
    plan = plan_of(JOBS["longest_trips_per_day"](spark, awkward_dir))
    assert "row_number(), 3, Partial" in plan


@pytest.mark.parametrize("name", ["overlapping_trips", "rider_journeys"])
def test_rider_jobs_shuffle_once_without_skew(spark, awkward_dir, plan_of, name):
    assert count_operators(plan_of(JOBS[name](spark, awkward_dir)), "Exchange") == 1


def test_scoring_avoids_sort_merge_joins_and_deduplicates_only_resent_records(
    spark, plan_of
):
    trips = [
        make_trip(trip_id=n, rider_id=n % 7, local_fim=f"Porto {n % 5}")
        for n in range(60)
    ]
    with (
        settings(
            spark,
            {BROADCAST_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"},
        ),
        patch.object(suspicion, "spool", wraps=suspicion.spool) as spool_spy,
        patch.object(
            suspicion, "latest_versions", wraps=suspicion.latest_versions
        ) as latest_versions_spy,
    ):
        assert (
            suspicion.rank_suspicious_trips(
                create_raw_trips_df(spark, *trips, *trips[:3])
            ).count()
            == 60
        )
        plans = [plan_of(call.args[0]) for call in spool_spy.call_args_list]
    assert sum(count_operators(plan, "SortMergeJoin") for plan in plans) == 0
    # A Sort downstream of a Window can starve the Window of execution memory.
    assert (
        max(
            count_operators(plan, "Sort")
            for plan in plans
            if count_operators(plan, "Window")
        )
        == 1
    )
    assert latest_versions_spy.call_args.args[0].count() == 6


@pytest.mark.usefixtures("as_if_large")
def test_iterative_join_does_not_reshuffle_edges(spark, plan_of):
    edges = KeyedRows(
        spark.range(100).select(F.least("id", F.lit(50)).alias("node")), "node"
    )
    joined_df = edges.join(spark.range(100).toDF("node"), small=False)
    assert count_operators(plan_of(joined_df), "Exchange") == 1
    assert joined_df.count() == 100
