"""Connected components of the route graph: places linked by trips, directly or indirectly."""

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.functions.text import is_non_empty
from tripledger.operators.cleaning import has_route
from tripledger.operators.joins import lookup, lookup_each
from tripledger.operators.lineage import Measured, checkpoint, measure, spool
from tripledger.schema import ROUTE_COLUMNS
from tripledger.sources.datasets import load
from tripledger.sources.scratch import IterationCleaner

_EDGE_COLUMNS = ("one", "other")
_LEADER_COLUMNS = ("one_leader", "other_leader")


def label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its connected ``component``, given a two-column edge list.

    Uses local contraction (Łącki, Mirrokni and Włodarczyk, 2018). Each node merges into the node
    with the lowest hash within two hops, then the contracted graph is rehashed with a new seed. A
    star contracts in one iteration, and even a chain of n nodes needs only O(log n) iterations.
    """
    labels = nodes.withColumn("component", F.col("node"))
    remaining = measure(_to_undirected_edges(edges))
    seeds, cleaner = count(), IterationCleaner()
    while remaining.count:
        with cleaner.next():
            seed = next(seeds)
            one_hop_leaders = _select_min_hash_candidates(
                remaining.rows, _EDGE_COLUMNS, seed
            )
            leaders = _select_min_hash_candidates(
                _with_leaders(remaining.rows, one_hop_leaders), _LEADER_COLUMNS, seed
            )
            contracted = _with_leaders(remaining.rows, leaders).select(*_LEADER_COLUMNS)
            remaining = measure(_to_undirected_edges(contracted))

            merged = lookup(
                labels, leaders.renamed("component", "leader"), ["component"]
            )
            merged = merged.withColumn("component", F.coalesce("leader", "component"))
            labels = checkpoint(merged.drop("leader"))
    return labels


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    src, dst = map(F.col, edges.columns)
    normalized = edges.filter(src != dst).select(
        F.least(src, dst), F.greatest(src, dst)
    )
    return normalized.toDF(*_EDGE_COLUMNS).distinct()


def _select_min_hash_candidates(
    edges: DataFrame, candidate_columns: tuple[str, str], seed: int
) -> Measured:
    """Select the candidate with the lowest hash across each node's incident edges."""
    hashed_candidates = (
        F.struct(
            F.xxhash64(F.lit(seed), name).alias("lot"), F.col(name).alias("holder")
        )
        for name in candidate_columns
    )
    by_node = edges.withColumn("node", F.explode(F.array(*_EDGE_COLUMNS))).groupBy(
        "node"
    )
    return measure(
        by_node.agg(F.min(F.least(*hashed_candidates))["holder"].alias("leader"))
    )


def _with_leaders(edges: DataFrame, leaders: Measured) -> DataFrame:
    column_pairs = zip(_EDGE_COLUMNS, _LEADER_COLUMNS, strict=True)
    return lookup_each(
        edges, *((leaders.renamed(key, leader), [key]) for key, leader in column_pairs)
    )


def find_place_networks(raw: DataFrame) -> DataFrame:
    """Return each place with its network, labelled by minimum place name, and the network size."""
    route_counts = spool(raw.groupBy(*ROUTE_COLUMNS).count())
    places = (
        route_counts.select(
            "count", F.posexplode(F.array(*ROUTE_COLUMNS)).alias("is_arrival", "node")
        )
        .filter(is_non_empty(F.col("node")))
        .groupBy("node")
        .agg(F.sum((1 - F.col("is_arrival")) * F.col("count")).alias("departures"))
    )
    labels = label_components(
        places, route_counts.filter(has_route()).select(*ROUTE_COLUMNS)
    )
    component_stats = labels.groupBy("component").agg(
        F.min("node").alias("network"),
        F.count("*").alias("network_places"),
        F.sum("departures").alias("network_trips"),
    )
    return lookup(labels, component_stats, ["component"], "inner").select(
        F.col("node").alias("place"), "network", "network_places", "network_trips"
    )


def place_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group places into connected networks, such as the towns of an isolated island."""
    return find_place_networks(load(spark, data_dir, "trips_raw"))
