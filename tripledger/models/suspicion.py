"""Anomaly ranking of business trips by deviation from the rider's habits.

Baselines are leave-one-out, so a trip cannot mask its own anomaly. The score is the sum of four
components, each roughly a negative log-likelihood ratio:

- ``route``: the route is rare for a rider who usually takes only a few routes.
- ``hour``: the rider rarely starts in this part of the day.
- ``distance``: the trip is long for the rider.
- ``detour``: the trip is long for its route, across all riders.

Distance scores are one-sided, since only long distances suggest an inflated claim. Baselines for
riders and routes with few other trips are shrunk towards the global distribution, so a new account
or place cannot evade detection. Place names are matched ignoring case and surrounding spaces.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripledger.functions.numbers import integer_divide
from tripledger.functions.text import normalize_place_name
from tripledger.functions.times import trip_time
from tripledger.operators.cleaning import clean, has_route
from tripledger.operators.joins import lookup, split_by_bitmap, with_totals
from tripledger.operators.lineage import spool
from tripledger.operators.ordered import scan_all, sum_before
from tripledger.operators.quantiles import add_cumulative_counts
from tripledger.operators.skew import HotKeys
from tripledger.operators.versions import latest_versions
from tripledger.schema import BUSINESS, ROUTE_COLUMNS, TRIP_COLUMNS
from tripledger.sources.datasets import load

_DAY_PARTS = 6
_SCORE_SCALE = 1000
# Standard deviations of log distance: the minimum for a rider and the typical value for a route.
_RIDER_SPREAD = 0.3
_ROUTE_SPREAD = 0.15
# Weight of the global prior, as a pseudo-count of trips, in the rider and route baselines.
_RIDER_PRIOR = 3
_ROUTE_PRIOR = 0.25
_ROUTE_KEYS = ("origin", "destination")
# Maximum number of 64-bit words in the bitmap of duplicate trip ids. Bounds the broadcast size.
_BITMAP_WORDS = 1 << 20


def rank_suspicious_trips(raw: DataFrame) -> DataFrame:
    """Return one row per business trip with its component scores, total, main reason and rank.

    Ranks start at 1 and ties share a rank. Rider and route cardinality grows with the trip count,
    so instead of joining their statistics, trips are shuffled once by route and once by rider.
    """
    trips = spool(_get_latest_trips(raw))
    enriched = _with_rider_stats(_with_route_stats(trips))
    global_sums = [
        F.lit(value or 0)
        for value in trips.agg(*_log_distance_aggregates().values()).first()
    ]
    return _rank_by_score(spool(_score_trips(enriched, global_sums)))


def _get_latest_trips(raw: DataFrame) -> DataFrame:
    """Return the latest record for each trip, sorting only the potential duplicates."""
    duplicate_ids = spool(
        raw.groupBy("trip_id").count().filter(F.col("count") > 1).drop("count")
    )
    potential_duplicates, unique_trips = split_by_bitmap(
        raw, duplicate_ids, "trip_id", _BITMAP_WORDS
    )
    columns = ("trip_id", "rider_id", *TRIP_COLUMNS)
    deduplicated = latest_versions(potential_duplicates, also=["rider_id"])
    latest = unique_trips.select(*columns).unionByName(deduplicated.select(*columns))
    trips = clean(latest.withColumn("started_at", trip_time(F.col("data_inicio"))))
    return trips.select(
        "trip_id",
        "rider_id",
        "started_at",
        *ROUTE_COLUMNS,
        "distancia",
        (F.col("categoria") == BUSINESS).alias("is_business"),
        F.monotonically_increasing_id().alias("serial"),
    )


def _log_distance_aggregates() -> dict[str, Column]:
    """Return aggregate expressions for the count, sum and sum of squares of log distance."""
    return {
        f"log_sum_{power}": F.sum(F.log("distancia") ** power) for power in range(3)
    }


def _with_route_stats(trips: DataFrame) -> DataFrame:
    """Add each route's id, count of trips with a positive distance, and median distance.

    The id is the minimum ``serial`` of the route's trips, so it is unique per route. The median is
    computed as if one long trip were excluded.
    """
    route_keys = {
        name: normalize_place_name(place)
        for name, place in zip(_ROUTE_KEYS, ROUTE_COLUMNS, strict=True)
    }
    derived = route_keys | {"frequency": F.when(F.col("distancia") > 0, 1)}
    in_upper_half = 2 * F.col("at_or_below") >= F.col("population") - 1
    aggregates = {
        "route_id": F.min("serial"),
        "route_trips": F.sum("frequency"),
        "median": F.min(F.when(in_upper_half, F.col("distancia"))),
    }
    routed = trips.filter(has_route()).withColumns(derived)
    hot_keys = HotKeys.of(routed, _ROUTE_KEYS)

    # Shuffle a hash instead of the normalized names; rows are still grouped by name.
    keys = ("way_hash", *_ROUTE_KEYS)
    hashed = (
        routed.filter(~hot_keys.is_hot())
        .withColumn("way_hash", F.hash(*_ROUTE_KEYS))
        .drop(*derived)
    )
    cold_trips = add_cumulative_counts(
        hashed.repartition("way_hash").withColumns(derived), keys
    )
    route_window = Window.partitionBy(*keys)
    result = cold_trips.select(
        *trips.columns,
        *(agg.over(route_window).alias(name) for name, agg in aggregates.items()),
    )
    if hot_keys:
        hot_trips = routed.filter(hot_keys.is_hot())
        histogram = hot_trips.groupBy(*_ROUTE_KEYS, "distancia").agg(
            F.sum("frequency").alias("frequency"), F.min("serial").alias("serial")
        )
        by_route = add_cumulative_counts(histogram, _ROUTE_KEYS).groupBy(*_ROUTE_KEYS)
        route_stats = by_route.agg(
            *(agg.alias(name) for name, agg in aggregates.items())
        )
        result = result.unionByName(
            lookup(hot_trips, route_stats, _ROUTE_KEYS).drop(*derived)
        )
    return result.unionByName(trips.filter(~has_route()), allowMissingColumns=True)


def _with_rider_stats(trips: DataFrame) -> DataFrame:
    """Return business trips with rider statistics. Other trips carry only the aggregate inputs."""
    claim = F.struct("trip_id", "started_at", *ROUTE_COLUMNS, "route_trips", "median")
    projected = trips.select(
        "rider_id",
        "route_id",
        "distancia",
        integer_divide(F.hour("started_at"), 24 // _DAY_PARTS)
        .cast("int")
        .alias("day_part"),
        F.when(F.col("is_business"), claim).alias("claim"),
    )
    rider_aggregates = {
        "routed": F.count("route_id"),
        # Counts distinct routes: 1 / times_taken sums to one per route.
        "routes": F.sum(1 / F.col("times_taken")),
        "timed": F.count("day_part"),
        **{
            f"in_{part}": F.count_if(F.col("day_part") == part)
            for part in range(_DAY_PARTS)
        },
        **_log_distance_aggregates(),
    }
    enriched = with_totals(
        spool(projected),
        (["rider_id", "route_id"], {"times_taken": F.count("*")}),
        (["rider_id"], rider_aggregates),
    )
    claims = enriched.filter(F.isnotnull("claim")).select("*", "claim.*").drop("claim")
    return claims.withColumns(
        {"routes": F.rint("routes"), "log_km": F.log("distancia")}
    )


def _rarity_score(alike: Column, trips: Column, choices: Column | int) -> Column:
    """Score a value's rarity relative to uniform. The trip itself provides add-one smoothing."""
    return F.log((trips - 1 + choices) / choices / alike)


def _excess_score(deviation: Column, scale: Column | float) -> Column:
    """Score a positive deviation under Student's t (df=4), so no single component dominates."""
    return F.when(deviation > 0, 2.5 * F.log1p((deviation / scale) ** 2 / 4))


def _with_distance_baselines(
    enriched: DataFrame, global_sums: list[Column]
) -> DataFrame:
    """Add the leave-one-out mean and variance of log distance, globally and per rider."""
    trip_terms = [F.col("log_km") ** power for power in range(3)]
    count, total, sum_squares = (
        global_sum - term
        for global_sum, term in zip(global_sums, trip_terms, strict=True)
    )
    mean = F.try_divide(total, count)
    mean_square = F.try_divide(sum_squares, count)

    count, total, sum_squares = (
        F.coalesce(F.col(f"log_sum_{power}") - trip_terms[power], F.lit(0))
        + _RIDER_PRIOR * prior
        for power, prior in enumerate((1, mean, mean_square))
    )
    return enriched.withColumns(
        {
            "mean": mean,
            "variance": F.greatest(mean_square - mean**2, F.lit(_RIDER_SPREAD**2)),
            "rider_mean": total / count,
            "rider_variance": sum_squares / count - (total / count) ** 2,
        }
    )


def _score_trips(enriched: DataFrame, global_sums: list[Column]) -> DataFrame:
    enriched = _with_distance_baselines(enriched, global_sums)
    log_km = F.col("log_km")
    rider_stddev = F.sqrt(F.greatest("rider_variance", F.lit(_RIDER_SPREAD**2)))
    shrinkage = _ROUTE_PRIOR / (
        F.coalesce(F.col("route_trips") - 1, F.lit(0)) + _ROUTE_PRIOR
    )
    route_baseline = shrinkage * F.col("mean") + (1 - shrinkage) * F.coalesce(
        F.log("median"), F.lit(0)
    )
    route_stddev = F.sqrt(_ROUTE_SPREAD**2 + shrinkage**2 * F.col("variance"))
    day_part_count = F.get(
        F.array(*(f"in_{part}" for part in range(_DAY_PARTS))), "day_part"
    )
    components = {
        "route": _rarity_score(F.col("times_taken"), F.col("routed"), F.col("routes")),
        "hour": _rarity_score(day_part_count, F.col("timed"), _DAY_PARTS),
        "distance": _excess_score(log_km - F.col("rider_mean"), rider_stddev),
        "detour": _excess_score(log_km - route_baseline, route_stddev),
    }
    # Quantize to integer thousandths to keep score cardinality low and sums exact.
    quantized = {
        f"{name}_surprise": F.floor(F.greatest(component, F.lit(0.0)) * _SCORE_SCALE)
        for name, component in components.items()
    }
    score = sum(map(F.col, quantized))
    reasons = (
        F.struct(F.col(f"{name}_surprise").alias("size"), F.lit(name).alias("reason"))
        for name in components
    )
    return enriched.withColumns(quantized).select(
        "trip_id",
        "rider_id",
        "started_at",
        *ROUTE_COLUMNS,
        F.col("distancia").alias("distance"),
        *((F.col(name) / _SCORE_SCALE).alias(name) for name in quantized),
        (score / _SCORE_SCALE).alias("suspicion_score"),
        F.when(score > 0, F.greatest(*reasons)["reason"]).alias("main_reason"),
    )


def _rank_by_score(scored: DataFrame) -> DataFrame:
    """Compute ranks from the counts per score to avoid a global sort of the trips."""
    score = F.col("suspicion_score")
    score_counts = scored.groupBy(score).count().withColumn("descending", -score)
    ranks = scan_all(
        score_counts, ["descending"], ahead=sum_before(F.col("count"))
    ).select(score, (F.col("ahead") + 1).alias("suspicion_rank"))
    return lookup(scored, ranks, ["suspicion_score"]).select(
        "suspicion_rank", *scored.columns
    )


def score_suspicious_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all business trips by anomaly score to prioritize manual review."""
    return rank_suspicious_trips(load(spark, data_dir, "trips_raw"))
