"""Predict business trip probability to impute missing categories and flag likely mislabelled ones."""

from datetime import date

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.models.classifier import (
    CONTEXT_FEATURES,
    count_cases,
    predict_label_probabilities,
    known_label_or_empty,
    get_frequent_purposes,
    with_context_features,
)
from tripledger.models.holdout import DEFAULT_CUTOFF, Predictions
from tripledger.operators.joins import lookup
from tripledger.operators.lineage import measure
from tripledger.operators.summary import sum_or_zero
from tripledger.schema import BUSINESS, PERSONAL
from tripledger.sources.datasets import load
from tripledger.sources.workspace import Workspace

_FEATURES = (*CONTEXT_FEATURES, "usual_purpose")


def score_business(
    raw_trips: DataFrame, places: DataFrame, cutoff: date
) -> Predictions:
    """Score each trip's probability of being a business trip from its purpose, places and time."""
    trips = with_context_features(raw_trips, places, cutoff)
    cases = count_cases(trips)
    purpose = known_label_or_empty("proposito", get_frequent_purposes(cases)).alias(
        "usual_purpose"
    )

    category = F.col("category")
    true_label = (
        F.when(category == BUSINESS, 1.0).when(category == PERSONAL, 0.0).alias("truth")
    )
    cases = cases.select(
        "*", purpose, true_label, F.when(F.col("trains"), true_label).alias("label")
    )
    # Default to 0.5 when there are too few classes to train a model.
    probability = F.coalesce(F.get("probabilities", 1), F.lit(0.5)).alias(
        "business_probability"
    )
    scores = measure(
        predict_label_probabilities(cases, _FEATURES).select(*_FEATURES, probability)
    )

    trip_features = trips.select(
        "trip_id", "dt_refe", "categoria", "held_out", *CONTEXT_FEATURES, purpose
    )
    return Predictions(
        lookup(trip_features, scores, _FEATURES).drop(*_FEATURES),
        _compute_auc(lookup(cases, scores, _FEATURES)),
    )


def _compute_auc(cases: DataFrame) -> DataFrame:
    """Compute ROC AUC on the holdout set. The AUC is null unless both classes are present."""
    test_cases = cases.filter(F.col("held_out") & F.isnotnull("truth"))
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="business_probability",
        labelCol="truth",
        weightCol="count",
        numBins=0,
    )
    has_both_classes = F.min("truth") < F.max("truth")
    return test_cases.agg(
        sum_or_zero("count").alias("held_out_trips"),
        F.when(has_both_classes, evaluator.evaluate(test_cases)).alias(
            "area_under_roc"
        ),
    )


def predict_business_trips(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Train on trips before the cutoff, score all trips, and report the holdout ROC AUC."""
    raw_trips = load(spark, data_dir, "trips_raw")
    places = load(spark, data_dir, "places")
    report = Workspace(spark, "business").table("business_ranking_quality")
    return score_business(raw_trips, places, cutoff).reported_to(report)
