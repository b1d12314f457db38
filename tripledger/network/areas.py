"""Trip rollups over the place hierarchy, from sites to provinces.

Trips are joined to places by exact name. Duplicate names resolve to the smallest id.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.functions.text import concat_matching_names
from tripledger.operators.cleaning import clean
from tripledger.operators.joins import lookup_each
from tripledger.operators.lineage import measure
from tripledger.operators.summary import sum_or_zero, to_metrics, totals
from tripledger.schema import ROUTE_COLUMNS, TOTAL_DISTANCE_TYPE
from tripledger.sources.datasets import load
from tripledger.sources.scratch import IterationCleaner


def build_area_closure(places: DataFrame) -> DataFrame:
    """Build the closure table of the place hierarchy.

    Each ``place_id`` is paired with itself and each ancestor as ``area_id``, with the hop count in
    ``steps``. Pairs are unique even in a cycle. Each iteration doubles the depth covered, so depth
    d takes log2(d) iterations.
    """
    valid_parent_ids = places.select(F.col("place_id").alias("parent_id"))
    self_pairs = places.select(
        "place_id", F.col("place_id").alias("area_id"), F.lit(0).alias("steps")
    )
    parent_pairs = places.join(valid_parent_ids, "parent_id", "semi").select(
        "place_id", "parent_id", F.lit(1)
    )
    closure = self_pairs.union(parent_pairs)
    depth = 1
    cleaner = IterationCleaner()
    while True:
        frontier = closure.filter(F.col("steps") == depth).toDF(
            "place_id", "via", "steps_to_via"
        )
        extended_paths = frontier.join(
            closure.toDF("via", "area_id", "steps"), "via"
        ).select("place_id", "area_id", F.col("steps") + depth)
        paths_by_pair = closure.union(extended_paths).groupBy("place_id", "area_id")
        with cleaner.next():
            state = measure(
                paths_by_pair.agg(F.min("steps").alias("steps")), tallest=F.max("steps")
            )
        closure, depth = state.rows, 2 * depth
        if state.figures["tallest"] != depth:
            return closure


def _deduplicate_by_name(places: DataFrame) -> DataFrame:
    return places.groupBy("place_name").agg(F.min("place_id").alias("place_id"))


def compute_area_totals(raw: DataFrame, places: DataFrame) -> DataFrame:
    """Aggregate departures per listed place, both directly and including its descendants."""
    place_totals = (
        clean(raw)
        .groupBy(F.col("local_inicio").alias("place_name"))
        .agg(F.count("*").alias("trips"), F.sum("distancia").alias("km"))
        .join(_deduplicate_by_name(places), "place_name")
    )
    closure = build_area_closure(places)
    ancestor_counts = closure.groupBy("place_id").agg(
        (F.count("*") - 1).cast("int").alias("ancestors")
    )
    is_self_pair = F.col("place_id") == F.col("area_id")
    area_totals = (
        closure.join(place_totals, "place_id", "left")
        .groupBy("area_id")
        .agg(
            sum_or_zero(F.when(is_self_pair, F.col("trips"))).alias("own_trips"),
            sum_or_zero("trips").alias("area_trips"),
            sum_or_zero("km").cast(TOTAL_DISTANCE_TYPE).alias("area_distance"),
        )
        .withColumnRenamed("area_id", "place_id")
    )
    place_names = places.select("place_id", "place_name")
    return place_names.join(ancestor_counts, "place_id").join(area_totals, "place_id")


def compute_area_flows(
    raw: DataFrame, places: DataFrame, kind: str = "town"
) -> DataFrame:
    """Compute summary metrics for trips within and between areas of the given kind.

    Each place maps to its nearest enclosing area of that kind. Unmatched trip endpoints are null.
    """
    areas = places.filter(F.col("place_kind") == kind).select("place_id", "place_name")
    nearest = F.min(F.struct("steps", "area_id", "area")).alias("nearest")
    area_lookup = measure(
        _deduplicate_by_name(places)
        .join(build_area_closure(places), "place_id")
        .join(areas.toDF("area_id", "area"), "area_id")
        .groupBy("place_name")
        .agg(nearest)
        .select("place_name", "nearest.area_id", "nearest.area")
    )
    origin = ("origin_id", "origin")
    destination = ("destination_id", "destination")
    enriched = lookup_each(
        clean(raw).select(*ROUTE_COLUMNS, "categoria", "proposito", "distancia"),
        (area_lookup.renamed("local_inicio", *origin), ["local_inicio"]),
        (area_lookup.renamed("local_fim", *destination), ["local_fim"]),
    )
    return to_metrics(
        enriched.groupBy(*origin, *destination).agg(*totals()), *origin, *destination
    )


def find_invalid_places(raw: DataFrame, places: DataFrame) -> DataFrame:
    """Return place records that would distort a rollup, and how often trips use their names."""
    canonical_ids = _deduplicate_by_name(places).toDF("place_name", "name_owner")
    parents = places.select("place_id", F.lit(True)).toDF("parent_id", "parent_listed")
    # A place is in a cycle if it is an ancestor of its own parent.
    parent_ancestors = build_area_closure(places).toDF(
        "parent_id", "place_id", "steps_back"
    )
    violations = concat_matching_names(
        {
            "name_taken": F.col("place_id") != F.col("name_owner"),
            "kind_missing": F.isnull("place_kind"),
            "parent_unlisted": F.isnotnull("parent_id") & F.isnull("parent_listed"),
            "inside_itself": F.isnotnull("steps_back"),
        }
    )
    name_counts = (
        raw.select(F.explode(F.array(*ROUTE_COLUMNS)).alias("place_name"))
        .groupBy("place_name")
        .count()
    )
    return (
        places.join(canonical_ids, "place_name")
        .join(parents, "parent_id", "left")
        .join(parent_ancestors, ["parent_id", "place_id"], "left")
        .select("place_id", "place_name", violations.alias("faults"))
        .filter(F.col("faults") != "")
        .join(name_counts, "place_name", "left")
        .select(
            "place_id", "place_name", "faults", F.zeroifnull("count").alias("name_uses")
        )
    )


def area_trip_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip counts and total distance for every site, district, town and province."""
    return compute_area_totals(
        load(spark, data_dir, "trips_raw"), load(spark, data_dir, "places")
    )


def town_to_town_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize travel within and between towns, for which single routes are too granular."""
    return compute_area_flows(
        load(spark, data_dir, "trips_raw"), load(spark, data_dir, "places")
    )


def place_list_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid place records and how many trips each one affects."""
    return find_invalid_places(
        load(spark, data_dir, "trips_raw"), load(spark, data_dir, "places")
    )
