"""Logistic regression on trip context features, shared by the classification models.

All features are low-cardinality categoricals, so any number of trips aggregates to a small table
of *cases*: distinct combinations with their counts. Training, scoring and evaluation all run on that
table. The trips are scanned twice: once to count the cases, and once to join the scores back.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.functions.text import is_non_empty
from tripledger.functions.times import is_weekend
from tripledger.models.holdout import add_train_test_flags
from tripledger.operators.cleaning import clean_with_times, add_pushdown_barrier
from tripledger.operators.joins import lookup_each
from tripledger.operators.lineage import checkpoint, measure
from tripledger.schema import BUSINESS, PERSONAL

CONTEXT_FEATURES = ("start_kind", "end_kind", "start_hour", "on_weekend")

# A purpose is frequent if it covers at least 1 in N training trips that have a purpose, which bounds
# the cardinality.
_PURPOSE_RARITY = 100
_REGULARIZATION = 0.003
_TOLERANCE = 1e-3


def known_label_or_empty(label_col: str, known_labels: Sequence[str]) -> Column:
    """Convert a label column to a feature, replacing unknown values with an empty string."""
    return F.when(F.col(label_col).isin(*known_labels), F.col(label_col)).otherwise("")


def with_context_features(
    raw_trips: DataFrame, places: DataFrame, cutoff: date
) -> DataFrame:
    """Clean trips and add train/test flags, ``category``, and non-null place and time features."""
    kind = F.min_by("place_kind", "place_id").alias("kind")
    place_kinds = measure(places.groupBy("place_name").agg(kind))
    start_date = F.to_date("started_at")
    trips = add_pushdown_barrier(clean_with_times(raw_trips), "started_at").withColumns(
        {
            "dt_refe": start_date,
            "category": known_label_or_empty("categoria", [BUSINESS, PERSONAL]),
            "start_hour": F.hour("started_at"),
            "on_weekend": is_weekend(start_date),
        }
    )
    enriched = lookup_each(
        add_train_test_flags(trips, cutoff),
        (place_kinds.renamed("local_inicio", "start_kind"), ["local_inicio"]),
        (place_kinds.renamed("local_fim", "end_kind"), ["local_fim"]),
    )
    return enriched.fillna(
        {"start_kind": "", "end_kind": "", "start_hour": -1, "on_weekend": False}
    )


def count_cases(trips: DataFrame) -> DataFrame:
    """Count trips per combination of context features, labels and train/test flags."""
    group_cols = (*CONTEXT_FEATURES, "category", "proposito", "trains", "held_out")
    return checkpoint(trips.groupBy(*group_cols).count())


def get_frequent_purposes(cases: DataFrame) -> list[str]:
    """Return the purposes that meet the minimum frequency in the training set, most frequent first."""
    train_cases = cases.filter(F.col("trains") & is_non_empty(F.col("proposito")))
    purpose_counts = train_cases.groupBy("proposito").agg(F.sum("count").alias("trips"))
    is_frequent = (
        F.col("trips") * _PURPOSE_RARITY >= train_cases.agg(F.sum("count")).scalar()
    )
    frequent = purpose_counts.filter(is_frequent).collect()
    return [
        row.proposito
        for row in sorted(frequent, key=lambda row: (-row.trips, row.proposito))
    ]


def predict_label_probabilities(cases: DataFrame, features: Sequence[str]) -> DataFrame:
    """Train on cases with a non-null ``label`` (0, 1, ...) and score all feature combinations.

    ``probabilities`` has one entry per label. It is empty if there are fewer than two distinct
    labels, since no model can be trained.
    """
    combinations = cases.select(*features).distinct()
    labelled = cases.filter(F.isnotnull("label")).groupBy("label", *features)
    examples = measure(
        labelled.agg(F.sum("count").alias("n")), labels=F.count_distinct("label")
    )
    if examples.figures["labels"] < 2:
        return combinations.withColumn("probabilities", F.array().cast("array<double>"))

    feature_tokens = F.array(
        *(F.concat_ws("=", F.lit(name), name) for name in features)
    )
    one_hot = CountVectorizer(inputCol="traits", outputCol="features")
    regression = LogisticRegression(
        weightCol="n", regParam=_REGULARIZATION, tol=_TOLERANCE
    )
    model = Pipeline(stages=[one_hot, regression]).fit(
        examples.rows.withColumn("traits", feature_tokens)
    )
    scored = model.transform(combinations.withColumn("traits", feature_tokens))
    return scored.select(
        *features, vector_to_array("probability").alias("probabilities")
    )
