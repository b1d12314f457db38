"""Purpose prediction for the many trips with no declared purpose."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.models.classifier import (
    CONTEXT_FEATURES,
    count_cases,
    predict_label_probabilities,
    get_frequent_purposes,
    with_context_features,
)
from tripledger.models.holdout import DEFAULT_CUTOFF, Predictions
from tripledger.operators.joins import lookup
from tripledger.operators.lineage import measure
from tripledger.operators.summary import sum_or_zero
from tripledger.sources.datasets import load
from tripledger.sources.workspace import Workspace

_FEATURES = (*CONTEXT_FEATURES, "category")


def predict_purposes(raw: DataFrame, places: DataFrame, cutoff: date) -> Predictions:
    """Classify each trip as one of the frequent purposes using its category, places and time."""
    trips = with_context_features(raw, places, cutoff)
    case_counts = count_cases(trips)
    purposes = get_frequent_purposes(case_counts)

    classes = F.lit(purposes).cast("array<string>")
    position = F.array_position(classes, F.col("proposito"))
    labelled = case_counts.withColumn(
        "label", F.when(F.col("trains") & (position > 0), position - 1)
    )
    argmax = F.array_position("probabilities", F.array_max("probabilities")).cast("int")
    predicted_purpose = F.get(classes, F.coalesce(argmax - 1, F.lit(0))).alias(
        "predicted_purpose"
    )
    predictions = measure(
        predict_label_probabilities(labelled, _FEATURES).select(
            *_FEATURES, predicted_purpose
        )
    )

    trip_features = trips.select(
        "trip_id", "dt_refe", "proposito", "held_out", *_FEATURES
    )
    return Predictions(
        lookup(trip_features, predictions, _FEATURES).drop(*_FEATURES),
        _evaluate_accuracy(lookup(case_counts, predictions, _FEATURES), purposes),
    )


def _evaluate_accuracy(case_counts: DataFrame, purposes: list[str]) -> DataFrame:
    """Compute model and majority-class accuracy on held-out trips with a frequent purpose."""
    purpose = F.col("proposito")

    def accuracy(is_correct: Column) -> Column:
        return sum_or_zero(F.when(is_correct, F.col("count"))) / F.sum("count")

    return case_counts.filter(F.col("held_out") & purpose.isin(purposes)).agg(
        sum_or_zero("count").alias("held_out_trips"),
        accuracy(purpose == F.col("predicted_purpose")).alias("accuracy"),
        accuracy(purpose.isin(purposes[:1])).alias("baseline_accuracy"),
    )


def predict_trip_purpose(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Train on trips before the cutoff, predict all purposes, and report the holdout accuracy."""
    raw = load(spark, data_dir, "trips_raw")
    places = load(spark, data_dir, "places")
    metrics_table = Workspace(spark, "purposes").table("purpose_accuracy")
    return predict_purposes(raw, places, cutoff).reported_to(metrics_table)
