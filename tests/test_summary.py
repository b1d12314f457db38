"""Tests for cleaning, the eight daily metrics and the silver schema, using hand-computed results."""

import math
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import (
    assert_results_equal,
    fast_settings,
    create_df,
    sort_rows,
    create_raw_trips_df,
    collect_sorted_rows,
    make_trip,
)
from tripledger.operators.cleaning import clean, clean_and_flag, is_malformed
from tripledger.operators.conform import conform, conform_leniently
from tripledger.operators.summary import summarize_days
from tripledger.plans.refresh import build_silver_rows
from tripledger.schema import SILVER_SCHEMA, TRIP_COLUMNS, WIDE_SILVER_SCHEMA, Labels

MAY_27 = date(2025, 5, 27)
MAY_28 = date(2025, 5, 28)
PADDED_LABELS = {"categoria": " Negocio ", "proposito": " Reunião "}
TRIPS = [
    make_trip(data_inicio="05-27-2025 8:30", distancia="12.5", **PADDED_LABELS),
    make_trip(
        data_inicio="05-27-2025 9:45",
        categoria="Pessoal",
        proposito="Lazer",
        distancia="7.2",
    ),
    make_trip(data_inicio="05-28-2025 10:00", distancia="15"),
]


def to_decimals(*values: str) -> tuple[Decimal, ...]:
    return tuple(map(Decimal, values))


def test_cleaning_pads_hours_trims_labels_casts_distance_and_derives_date(spark):
    cleaned_df = clean(create_raw_trips_df(spark, *TRIPS[:2]).select(*TRIP_COLUMNS))
    assert cleaned_df.columns == [*TRIP_COLUMNS, "dt_refe"]
    assert collect_sorted_rows(cleaned_df) == [
        (
            "05-27-2025 08:30",
            "Negocio",
            "Centro",
            "Porto",
            "Reunião",
            *to_decimals("12.5"),
            MAY_27,
        ),
        (
            "05-27-2025 09:45",
            "Pessoal",
            "Centro",
            "Porto",
            "Lazer",
            *to_decimals("7.2"),
            MAY_27,
        ),
    ]


def test_cleaning_is_idempotent(awkward_trips):
    assert_results_equal(clean(clean(awkward_trips)), clean(awkward_trips))


def test_malformed_flag_matches_is_malformed(awkward_trips):
    flagged_df = clean_and_flag(awkward_trips.withColumn("expected", is_malformed()))
    assert set(collect_sorted_rows(flagged_df.select("malformed", "expected"))) == {
        (False, False),
        (True, True),
    }


def test_raw_trips_aggregate_to_one_row_per_day(spark):
    assert collect_sorted_rows(
        build_silver_rows(create_raw_trips_df(spark, *TRIPS))
    ) == [
        (MAY_27, 2, 1, 1, *to_decimals("12.5", "7.2", "9.9"), 1, 1),
        (MAY_28, 1, 1, 0, *to_decimals("15.0", "15.0", "15.0"), 1, 0),
    ]


def test_summary_preserves_input_types_and_ignores_non_finite_distances(spark):
    trips = [
        make_trip(dt_refe="2025-05-27", distancia=12.5),
        make_trip(
            dt_refe="2025-05-27", distancia=7.2, categoria="Pessoal", proposito="Lazer"
        ),
        *(
            make_trip(dt_refe="2025-05-28", distancia=value)
            for value in (15.0, math.nan, math.inf)
        ),
    ]
    assert collect_sorted_rows(
        summarize_days(create_df(spark, "typed_trips", trips))
    ) == [
        ("2025-05-27", 2, 1, 1, 12.5, 7.2, 9.9, 1, 1),
        ("2025-05-28", 3, 3, 0, 15.0, 15.0, 15.0, 3, 0),
    ]


def test_labels_match_exactly_and_blank_purpose_counts_as_non_meeting(spark):
    # Synthetic misspellings created for this test.
    label_variants = [
        ("Negócio", None),
        ("\tNegocio", "  "),
        ("pessoal", "Reunião"),
        (None, "x"),
    ]
    trips = (
        make_trip(categoria=category, proposito=purpose)
        for category, purpose in label_variants
    )
    summary = build_silver_rows(create_raw_trips_df(spark, *trips)).first()
    assert (summary.qt_corr, summary.qt_corr_neg, summary.qt_corr_pes) == (4, 0, 0)
    assert (summary.qt_corr_reuni, summary.qt_corr_nao_reuni) == (0, 3)


def test_summary_supports_custom_labels(spark):
    trips_df = clean(
        create_raw_trips_df(
            spark, make_trip(), make_trip(categoria="Work", proposito="Meeting")
        )
    )
    summary = summarize_days(trips_df, Labels("Work", "Negocio", "Meeting")).first()
    assert (summary.qt_corr_neg, summary.qt_corr_pes, summary.qt_corr_reuni) == (
        1,
        1,
        1,
    )


@pytest.mark.usefixtures("either_sql_mode")
def test_trips_with_unparseable_values_are_counted(spark):
    trips = make_trip(data_inicio=None, distancia="12,5"), make_trip(
        data_inicio="", distancia=None
    )
    expected = [(None, 2, 2, 0, None, None, None, 2, 0)]
    assert (
        collect_sorted_rows(build_silver_rows(create_raw_trips_df(spark, *trips)))
        == expected
    )


def test_mean_matches_spark_decimal_avg(spark):
    distance = F.when(F.col("id") < 49_999, "0.1").otherwise("0.0")
    columns = {name: F.lit(make_trip()[name]) for name in TRIP_COLUMNS} | {
        "distancia": distance
    }
    raw_df = spark.range(100_000).withColumns(columns)
    spark_avg = clean(raw_df).agg(F.round(F.avg("distancia"), 1)).first()[0]
    assert build_silver_rows(raw_df).first().vl_avg_dist == spark_avg == Decimal("0.1")


def test_summary_is_order_independent_and_satisfies_invariants(awkward_trips):
    summary_df = build_silver_rows(awkward_trips)
    assert_results_equal(
        build_silver_rows(awkward_trips.repartition(7).sortWithinPartitions(F.rand(1))),
        summary_df,
    )
    rows = summary_df.collect()
    assert sum(row.qt_corr for row in rows) == awkward_trips.count()
    for row in rows:
        assert row.qt_corr_neg + row.qt_corr_pes <= row.qt_corr
        assert row.qt_corr_reuni + row.qt_corr_nao_reuni <= row.qt_corr
        assert (
            row.vl_avg_dist is None
            or row.vl_min_dist <= row.vl_avg_dist <= row.vl_max_dist
        )


def reference_metrics(trips: list[tuple]) -> tuple:
    def round_half_up(value: Decimal, scale: int) -> Decimal:
        return value.quantize(Decimal(10) ** -scale, ROUND_HALF_UP)

    _, categories, purposes, distances = zip(*trips, strict=True)
    non_null_distances = [
        round_half_up(distance, 1) for distance in distances if distance is not None
    ]
    mean = (
        round_half_up(
            round_half_up(sum(non_null_distances) / len(non_null_distances), 5), 1
        )
        if non_null_distances
        else None
    )
    meeting_count = purposes.count("Reunião")
    return (
        *(len(trips), categories.count("Negocio"), categories.count("Pessoal")),
        *(
            max(non_null_distances, default=None),
            min(non_null_distances, default=None),
            mean,
        ),
        *(meeting_count, len(trips) - meeting_count - purposes.count(None)),
    )


@fast_settings
@given(
    trips=st.lists(
        st.tuples(
            st.sampled_from([None, MAY_27, MAY_28]),
            st.sampled_from([None, "Negocio", "Pessoal", "Outro"]),
            st.sampled_from([None, "", "Reunião", "Lazer"]),
            st.none() | st.decimals(-999_999_999, 999_999_999, places=2),
        ),
        min_size=20,
    )
)
def test_summary_matches_reference_implementation(spark, trips):
    records = [
        make_trip(
            data_inicio=day and f"{day:%m-%d-%Y} 7:05",
            categoria=category,
            proposito=purpose,
            distancia=None if distance is None else str(distance),
        )
        for day, category, purpose, distance in trips
    ]
    trips_by_day = {
        day: [trip for trip in trips if trip[0] == day] for day, *_ in trips
    }
    expected = sort_rows(
        (day, *reference_metrics(daily_trips))
        for day, daily_trips in trips_by_day.items()
    )
    assert (
        collect_sorted_rows(build_silver_rows(create_raw_trips_df(spark, *records)))
        == expected
    )


def test_conform_casts_legacy_rows_to_silver_schema(spark):
    conformed_df = conform(
        create_df(
            spark, "legacy_days", [(1, "2025-05-27", 2, 1, 1, 12.5, 3.05, 9.9, 1, 1)]
        )
    )
    assert conformed_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in SILVER_SCHEMA
    ]
    assert collect_sorted_rows(conformed_df) == [
        (MAY_27, 2, 1, 1, *to_decimals("12.5", "3.1", "9.9"), 1, 1)
    ]


@pytest.mark.usefixtures("either_sql_mode")
def test_count_exceeding_int32_does_not_silently_overflow(spark):
    legacy_df = create_df(
        spark,
        "legacy_days",
        [(1, "2025-05-27", 3 * 10**9, 1, 1, 1.0, 1.0, 1.0, 1, None)],
    )
    with pytest.raises(PySparkException, match="qt_corr does not fit int: 3000000000"):
        conform(legacy_df).collect()
    assert collect_sorted_rows(
        conform_leniently(legacy_df).select("qt_corr", "lost_values")
    ) == [(None, 1)]
    assert conform(legacy_df, WIDE_SILVER_SCHEMA).first().qt_corr == 3 * 10**9
