"""Rider clustering by travel habits."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.functions.times import is_weekend
from tripledger.operators.cleaning import clean_with_times, filter_not_null
from tripledger.operators.lineage import checkpoint, measure
from tripledger.schema import BUSINESS
from tripledger.sources.datasets import load

_SHARE_COLUMNS = ["business_share", "weekend_share", "morning_share", "night_share"]
# K-means converges once no centroid moves by this fraction of the profiles' standard deviation.
_CONVERGENCE_TOLERANCE = 1e-3


def build_rider_profiles(raw: DataFrame) -> DataFrame:
    """Return each rider's dated trip count and business, weekend, morning and night shares."""
    hour = F.hour("started_at")
    conditions = (
        F.col("categoria") == BUSINESS,
        is_weekend(F.to_date("started_at")),
        hour.between(6, 9),
        ~hour.between(6, 18),
    )
    shares = (
        (F.count_if(condition) / F.count("*")).alias(name)
        for name, condition in zip(_SHARE_COLUMNS, conditions, strict=True)
    )
    trips = filter_not_null(
        clean_with_times(raw.filter(F.isnotnull("rider_id"))), "started_at"
    )
    return trips.groupBy("rider_id").agg(F.count("*").alias("trips"), *shares)


def cluster_riders(
    raw: DataFrame, num_clusters: int = 4, num_runs: int = 3
) -> DataFrame:
    """Assign each rider profile a k-means ``habit_group``, weighting all riders equally.

    K-means is fitted on the distinct profiles, weighted by rider count. It can converge to a poor
    local optimum, so the lowest-cost model of several runs is used.
    """
    profiles = checkpoint(build_rider_profiles(raw))
    distinct_profiles = measure(
        profiles.groupBy(*_SHARE_COLUMNS).agg(F.count("*").alias("riders")),
        variance=sum(map(_weighted_variance, _SHARE_COLUMNS)),
    )
    if distinct_profiles.count == 0:
        return profiles.withColumn("habit_group", F.lit(0))

    vectorize = VectorAssembler(
        inputCols=_SHARE_COLUMNS, outputCol="features"
    ).transform
    # The default solver fails if there are fewer distinct points than clusters.
    k_means = KMeans(
        k=num_clusters,
        maxIter=100,
        solver="row",
        weightCol="riders",
        predictionCol="habit_group",
    ).setTol(
        _CONVERGENCE_TOLERANCE
        * math.sqrt(max(distinct_profiles.figures["variance"], 0))
    )
    models = (
        k_means.setSeed(seed).fit(vectorize(distinct_profiles.rows))
        for seed in range(num_runs)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(vectorize(profiles)).drop("features")


def _weighted_variance(share: str) -> Column:
    mean, mean_square = (
        F.sum(F.col(share) ** n * F.col("riders")) / F.sum("riders") for n in (1, 2)
    )
    return mean_square - mean**2


def group_riders_by_habit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster riders into four groups, such as commuters and weekend travellers."""
    return cluster_riders(load(spark, data_dir, "trips_raw"))
