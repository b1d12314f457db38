"""Tests that the models outperform their baselines on the holdout set without data leakage."""

import math
import statistics
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import (
    assert_results_equal,
    create_df,
    create_raw_trips_df,
    collect_sorted_rows,
    fetch_sql_rows,
    make_trip,
)
from tripledger.functions.times import trip_date
from tripledger.models.business import score_business
from tripledger.models.distance import estimate_distances
from tripledger.models.forecast import forecast_departures
from tripledger.models.habits import group_riders_by_habit, cluster_riders
from tripledger.models.holdout import DEFAULT_CUTOFF as CUTOFF
from tripledger.models.purpose import predict_purposes
from tripledger.models.suspicion import rank_suspicious_trips
from tripledger.operators.joins import BROADCAST_SETTING
from tripledger.operators.skew import HOT_ROWS_SETTING
from tripledger.session import settings
from tripledger.sources.datasets import load

JUNE = date(2025, 6, 1)


@pytest.fixture(scope="module")
def raw(spark, sample_dir) -> DataFrame:
    return load(spark, sample_dir, "trips_raw")


@pytest.fixture(scope="module")
def places(spark, sample_dir) -> DataFrame:
    return load(spark, sample_dir, "places")


def overwrite_from_date(
    start_date: date, raw_df: DataFrame, column: str, value: str
) -> DataFrame:
    is_on_or_after = trip_date(F.col("data_inicio")) >= start_date
    return raw_df.withColumn(
        column, F.when(is_on_or_after, value).otherwise(F.col(column))
    )


def split_train_holdout(df: DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    pdf = df.toArrow().to_pandas()
    return pdf[pdf.dt_refe.notna() & ~pdf.held_out], pdf[pdf.held_out]


def test_purpose_model_beats_majority_class_baseline(raw, places):
    predictions_df, metrics_df = predict_purposes(raw, places, CUTOFF)
    train_pdf, holdout_pdf = split_train_holdout(predictions_df)
    label_shares = train_pdf.proposito[train_pdf.proposito != ""].value_counts(
        normalize=True
    )
    frequent_labels = label_shares.index[label_shares >= 0.01]
    eval_pdf = holdout_pdf[holdout_pdf.proposito.isin(frequent_labels)]
    accuracy = (eval_pdf.proposito == eval_pdf.predicted_purpose).mean()
    baseline_accuracy = (eval_pdf.proposito == frequent_labels[0]).mean()
    assert accuracy >= baseline_accuracy + 0.3
    assert metrics_df.first() == pytest.approx(
        (len(eval_pdf), accuracy, baseline_accuracy)
    )
    assert (
        predictions_df.where(F.col("predicted_purpose").isin(*frequent_labels)).count()
        == raw.count()
    )


def test_business_trips_score_above_personal_trips(raw, places):
    predictions_df, metrics_df = score_business(raw, places, CUTOFF)
    holdout_pdf = split_train_holdout(predictions_df)[1]
    business_scores, personal_scores = (
        holdout_pdf.business_probability[holdout_pdf.categoria == label].to_numpy()
        for label in ("Negocio", "Pessoal")
    )
    roc_auc = (np.sign(business_scores[:, None] - personal_scores).mean() + 1) / 2
    assert roc_auc >= 0.85
    assert metrics_df.first() == pytest.approx(
        (len(business_scores) + len(personal_scores), roc_auc)
    )
    assert (
        predictions_df.where(F.col("business_probability").between(0, 1)).count()
        == raw.count()
    )


def test_distance_model_beats_median_baseline(raw):
    predictions_df, metrics_df = estimate_distances(raw, CUTOFF)
    train_pdf, holdout_pdf = split_train_holdout(
        predictions_df.where(F.col("distance") > 0)
    )
    actual = holdout_pdf.distance.astype(float)
    model_error = (actual - holdout_pdf.estimated_distance).abs().median()
    baseline_error = (actual - train_pdf.distance.astype(float).median()).abs().median()
    assert model_error <= 0.7 * baseline_error
    assert metrics_df.first() == pytest.approx(
        (len(actual), model_error, baseline_error), rel=0.05
    )
    assert (
        predictions_df.where(F.col("estimated_distance").between(1e-9, 1e18)).count()
        == raw.count()
    )


@pytest.mark.parametrize(
    ("model", "label", "value"),
    [
        (predict_purposes, "proposito", "Compras"),
        (score_business, "categoria", "Pessoal"),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, awkward_dir, model, label, value
):
    raw_df = load(spark, awkward_dir, "trips_raw")
    places_df = load(spark, awkward_dir, "places")
    perturbed_df = model(
        overwrite_from_date(CUTOFF, raw_df, label, value), places_df, CUTOFF
    ).rows
    assert_results_equal(
        perturbed_df.drop(label), model(raw_df, places_df, CUTOFF).rows.drop(label)
    )


@pytest.mark.usefixtures("as_if_large")
def test_holdout_distances_do_not_leak_into_estimates(awkward_trips):
    estimates_df = estimate_distances(awkward_trips, CUTOFF).rows.drop("distance")
    perturbed_result = estimate_distances(
        overwrite_from_date(CUTOFF, awkward_trips, "distancia", "77"), CUTOFF
    )
    assert_results_equal(perturbed_result.rows.drop("distance"), estimates_df)
    assert all(0 < row[-1] < math.inf for row in collect_sorted_rows(estimates_df))


def test_models_learn_synthetic_pattern_despite_noisy_rows(spark):
    places_df = create_df(
        spark, "places", [(1, "Porto", "office", None), (2, "Praia", "leisure", None)]
    )
    leisure_fields = dict(
        local_fim="Praia", categoria="Pessoal", proposito="Lazer", distancia="40"
    )
    null_fields = dict.fromkeys(
        ("categoria", "local_inicio", "local_fim", "proposito", "data_fim")
    )
    noisy_trips = [
        make_trip(distancia="100"),
        make_trip(distancia="-1", **null_fields),
        make_trip(data_inicio="ontem"),
    ]
    holdout_times = {"data_inicio": "05-06-2025 9:15", "data_fim": None}
    holdout_trips = [
        make_trip(trip_id=2, **holdout_times),
        make_trip(trip_id=3, **holdout_times, **leisure_fields),
    ]
    raw_df = create_raw_trips_df(
        spark,
        *[make_trip(), make_trip(**leisure_fields)] * 20,
        *noisy_trips,
        *holdout_trips,
    )

    def collect_holdout_predictions(result) -> list:
        return [row[-1] for row in collect_sorted_rows(result.rows.where("held_out"))]

    assert collect_holdout_predictions(predict_purposes(raw_df, places_df, CUTOFF)) == [
        "Reunião",
        "Lazer",
    ]
    assert collect_holdout_predictions(
        score_business(raw_df, places_df, CUTOFF)
    ) == pytest.approx([1, 0], abs=0.05)
    assert collect_holdout_predictions(
        estimate_distances(raw_df, CUTOFF)
    ) == pytest.approx([10, 40])


def test_unseen_route_distance_is_estimated_from_duration(spark):
    unseen_route_trip = make_trip(
        local_fim="Serra", data_inicio="05-06-2025 14:00", data_fim="05-06-2025 15:30"
    )
    estimates_df = estimate_distances(
        create_raw_trips_df(spark, make_trip(), unseen_route_trip), CUTOFF
    ).rows
    assert estimates_df.where("held_out").first().estimated_distance == pytest.approx(
        30
    )


def test_models_handle_single_class_or_empty_training_set(spark):
    empty_places_df = create_df(spark, "places", [])
    holdout_trip = make_trip(data_inicio="05-06-2025 9:15")
    single_class_df = create_raw_trips_df(spark, make_trip(), holdout_trip)
    holdout_only_df = create_raw_trips_df(spark, holdout_trip)

    def collect_predictions(result) -> list:
        return [row[-1] for row in collect_sorted_rows(result.rows)]

    assert (
        collect_predictions(predict_purposes(single_class_df, empty_places_df, CUTOFF))
        == ["Reunião"] * 2
    )
    assert collect_predictions(
        predict_purposes(holdout_only_df, empty_places_df, CUTOFF)
    ) == [None]
    assert collect_predictions(
        score_business(holdout_only_df, empty_places_df, CUTOFF)
    ) == [0.5]
    assert collect_predictions(estimate_distances(holdout_only_df, CUTOFF)) == [None]


def test_business_score_equals_base_rate_for_identical_features(spark):
    raw_df = create_raw_trips_df(
        spark, make_trip(), make_trip(), make_trip(), make_trip(categoria="Pessoal")
    )
    scores_df = score_business(raw_df, create_df(spark, "places", []), CUTOFF).rows
    assert [row[-1] for row in collect_sorted_rows(scores_df)] == pytest.approx(
        [0.75] * 4, abs=0.01
    )


def test_forecast_beats_seasonal_naive_and_zero_baselines(raw, sample_dir):
    departures_sql = (
        "SELECT local_inicio, dt_refe FROM ($cleaned_trips) WHERE local_inicio <> ''"
    )
    daily_counts = Counter(
        fetch_sql_rows(f"{departures_sql} AND dt_refe IS NOT NULL", sample_dir)
    )
    history_counts = Counter(
        place for place, day in daily_counts.elements() if day < JUNE
    )
    eligible_places = sorted(
        place for place, trip_count in history_counts.items() if trip_count >= 100
    )
    forecast_keys = [
        (place, offset) for place in eligible_places for offset in range(28)
    ]
    actual = np.array(
        [
            daily_counts[place, JUNE + timedelta(offset)]
            for place, offset in forecast_keys
        ]
    )
    seasonal_naive = [
        daily_counts[place, JUNE + timedelta(offset % 7 - 7)]
        for place, offset in forecast_keys
    ]

    forecasts_df, metrics_df = forecast_departures(raw, JUNE)
    rows = collect_sorted_rows(forecasts_df)
    assert [row[:2] for row in rows] == [
        (place, JUNE + timedelta(offset)) for place, offset in forecast_keys
    ]
    assert [row[2] for row in rows] == actual.tolist()
    squared_errors = [
        ((actual - predicted) ** 2).sum()
        for predicted in ([row[3] for row in rows], seasonal_naive, 0)
    ]
    assert squared_errors[0] < min(squared_errors[1:])
    assert metrics_df.first() == pytest.approx(squared_errors)


def test_forecast_preserves_weekly_seasonality_despite_spike_and_outage(spark):
    def get_typical_count(day: date) -> int:
        return 10 if day.weekday() < 5 else 2

    daily_counts = {
        day: get_typical_count(day)
        for day in (JUNE - timedelta(days_ago) for days_ago in range(1, 90))
    }
    daily_counts |= {date(2025, 5, 20): 1000, date(2025, 5, 28): 0}
    trips = (
        make_trip(data_inicio=f"{day:%m-%d-%Y} 9:00")
        for day in Counter(daily_counts).elements()
    )
    forecasts = collect_sorted_rows(
        forecast_departures(create_raw_trips_df(spark, *trips), JUNE).rows
    )
    expected = [get_typical_count(JUNE + timedelta(offset)) for offset in range(28)]
    assert [row[-1] for row in forecasts] == pytest.approx(expected, rel=0.2)


def test_future_trips_do_not_leak_into_forecast(awkward_trips):
    forecast_dfs = [
        forecast_departures(raw_df, JUNE, min_history=5).rows.drop("actual_trips")
        for raw_df in (
            awkward_trips,
            overwrite_from_date(JUNE, awkward_trips, "local_inicio", "Porto"),
        )
    ]
    assert_results_equal(*forecast_dfs)
    assert all(0 <= row[-1] < math.inf for row in collect_sorted_rows(forecast_dfs[0]))


def test_rider_clusters_are_compact_and_converged(spark, sample_dir):
    profiles_sql = """
        SELECT rider_id, count(*) AS n, count(*) FILTER (category = 'Negocio') / n,
            count(*) FILTER (isodow(dt_refe) >= 6) / n,
            count(*) FILTER (hour(started_at) BETWEEN 6 AND 9) / n,
            count(*) FILTER (hour(started_at) NOT BETWEEN 6 AND 18) / n
        FROM ($cleaned_trips) WHERE rider_id IS NOT NULL AND dt_refe IS NOT NULL GROUP BY rider_id
    """
    riders = collect_sorted_rows(group_riders_by_habit(spark, sample_dir))
    assert [row[:-1] for row in riders] == fetch_sql_rows(profiles_sql, sample_dir)

    features = np.array(riders)[:, 2:6]
    cluster_ids = np.array(riders)[:, 6].astype(int)
    centroids = np.array(
        [features[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == cluster_ids).mean() >= 0.99
    assert ((features - centroids[cluster_ids]) ** 2).sum() <= 0.4 * features.var(
        axis=0
    ).sum() * len(features)


@pytest.mark.parametrize("hours", [(9,), (9, 12), (9, 12, 23)])
def test_one_cluster_per_profile_when_fewer_than_k_profiles(spark, hours):
    start_by_rider = {
        10 * hour + offset: f"05-06-2024 {hour}:00"
        for hour in hours
        for offset in (0, 1)
    }
    trips = [
        make_trip(rider_id=rider_id, data_inicio=start)
        for rider_id, start in start_by_rider.items()
    ]
    raw_df = create_raw_trips_df(
        spark,
        *trips,
        trips[0],
        make_trip(rider_id=None),
        make_trip(rider_id=3, data_inicio=""),
    )
    cluster_by_rider = dict(
        collect_sorted_rows(cluster_riders(raw_df).select("rider_id", "habit_group"))
    )
    assert cluster_by_rider.keys() == start_by_rider.keys() and len(
        set(cluster_by_rider.values())
    ) == len(hours)
    assert all(
        cluster_by_rider[10 * hour] == cluster_by_rider[10 * hour + 1] for hour in hours
    )


def test_injected_anomalies_rank_first_with_expected_reasons(spark):
    normal_trips = [
        make_trip(trip_id=n, rider_id=n % 3, distancia=str(9 + n % 4))
        for n in range(180)
    ]
    anomalies = [
        make_trip(trip_id=901, distancia="100"),
        make_trip(trip_id=902, data_inicio="05-06-2024 3:00"),
        make_trip(trip_id=903, local_fim="Praia"),
        make_trip(trip_id=904, distancia="100", categoria="Pessoal", rider_id=0),
        make_trip(
            trip_id=905, rider_id=None, data_inicio=None, local_fim=None, distancia="-1"
        ),
    ]
    ranked_df = rank_suspicious_trips(
        create_raw_trips_df(spark, *normal_trips, *anomalies, *anomalies)
    )
    ranked_trips = ranked_df.orderBy("suspicion_rank").toArrow().to_pylist()
    reasons = {row["trip_id"]: row["main_reason"] for row in ranked_trips[:3]}
    assert reasons == {901: "detour", 902: "hour", 903: "route"}
    assert sorted(row["trip_id"] for row in ranked_trips) == [
        *range(180),
        901,
        902,
        903,
        905,
    ]

    scores = [row["suspicion_score"] for row in ranked_trips]
    assert scores == sorted(scores, reverse=True) and scores[2] > 5 * statistics.median(
        scores
    )
    assert [row["suspicion_rank"] for row in ranked_trips] == [
        scores.index(s) + 1 for s in scores
    ]


@pytest.mark.parametrize("rider", [99, None])
@pytest.mark.parametrize("place", ["porto", "Porto ", "Nowhere"])
def test_extreme_distance_ranks_first_without_history(spark, rider, place):
    normal_trips = [
        make_trip(trip_id=n, rider_id=n % 3, distancia=str(9 + n % 4))
        for n in range(60)
    ]
    outlier_trip = make_trip(
        trip_id=901, rider_id=rider, local_fim=place, distancia="5000"
    )
    ranked_df = rank_suspicious_trips(
        create_raw_trips_df(spark, *normal_trips, outlier_trip)
    )
    assert collect_sorted_rows(
        ranked_df.where("suspicion_rank = 1").select("trip_id")
    ) == [(901,)]


def test_scores_are_unaffected_by_skew_handling_and_superseded_records(spark):
    trips = [
        make_trip(
            trip_id=n or None,
            rider_id=[1, 1, n % 23, None, 1][n % 5],
            local_fim=[
                "Porto",
                " porto",
                f"Sul {n % 11}",
                "PORTO",
                None,
                f"Vila {n}",
                "",
            ][n % 7],
            data_inicio=f"05-06-2024 {n % 25}:15",
            distancia=str(n % 19 - 2) if n % 13 else None,
        )
        for n in range(400)
    ]
    superseded_trips = [
        row | {"upload_id": 0, "rider_id": 2, "distancia": "900"} for row in trips[::4]
    ]
    expected = rank_suspicious_trips(create_raw_trips_df(spark, *trips)).toArrow()
    with settings(spark, {BROADCAST_SETTING: "-1", HOT_ROWS_SETTING: "0"}):
        assert_results_equal(
            rank_suspicious_trips(
                create_raw_trips_df(spark, *superseded_trips, *trips)
            ),
            expected,
        )


def test_rejected_claims_rank_above_confirmed_claims(spark, sample_dir, raw):
    audited_df = load(spark, sample_dir, "audited_trips").withColumn(
        "trip_id", -1 - F.col("trip_id")
    )
    ranked_df = rank_suspicious_trips(
        raw.unionByName(audited_df.drop("verdict"), allowMissingColumns=True)
    )
    labeled_df = ranked_df.join(
        audited_df.select("trip_id", "verdict").dropna(), "trip_id"
    )
    claims_pdf = labeled_df.select("suspicion_score", "verdict").toArrow().to_pandas()

    is_rejected = claims_pdf["verdict"] == "rejected"
    is_top_decile = claims_pdf["suspicion_score"] >= claims_pdf[
        "suspicion_score"
    ].quantile(0.9)
    assert is_rejected[is_top_decile].mean() >= 2 * is_rejected.mean()


def test_similar_profiles_converge_to_four_clusters(spark):
    raw_df = spark.range(200_000).withColumns(
        {name: F.lit(value) for name, value in make_trip().items()}
        | {
            "rider_id": F.expr("id div 1000"),
            "categoria": F.expr(
                "if(id % 1000 <= 500 + id div 10000, 'Negocio', 'Pessoal')"
            ),
        }
    )
    shares, cluster_ids = np.array(
        collect_sorted_rows(
            cluster_riders(raw_df).select("business_share", "habit_group")
        )
    ).T
    assert set(cluster_ids) == {0, 1, 2, 3}
    centroids = np.array(
        [shares[cluster_ids == cluster_id].mean() for cluster_id in range(4)]
    )
    distances = abs(shares[:, None] - centroids)
    assert (
        distances[range(200), cluster_ids.astype(int)] <= distances.min(axis=1) + 1e-12
    ).mean() >= 0.95
