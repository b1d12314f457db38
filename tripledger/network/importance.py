"""Place centrality in the route graph, measured by weighted PageRank.

Up to a normalization factor, the scores solve ``x = 1 + Mx``, where M is the damped transition
matrix. The factor also accounts for teleportation from dangling nodes, so no iteration needs a
global sum.

Most places are one-off addresses, and their number grows with the trip count. However, a place with
no incoming edges has x = 1, and one with no outgoing edges affects no other. The iteration therefore
covers only *inner* nodes, which have both.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.operators.cleaning import has_route
from tripledger.operators.fixed_point import solve_fixed_point
from tripledger.operators.joins import lookup, lookup_each
from tripledger.operators.lineage import Measured, measure, spool
from tripledger.schema import ROUTE_COLUMNS
from tripledger.sources.datasets import load


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-7
) -> DataFrame:
    """Compute a weighted PageRank ``score`` per ``node`` to a relative tolerance. Scores sum to 1."""
    if not 0 <= damping < 1:
        raise ValueError(f"The damping must be at least 0 and below 1, not {damping}.")
    nodes = _build_nodes(edges)
    transitions = spool(_build_transitions(edges, nodes, damping))

    is_inner = F.isnotnull("id")
    edges_to_inner = transitions.filter(F.isnotnull("target_id"))
    source_contributions = edges_to_inner.filter(~is_inner).select("target_id", "share")
    base_scores = _sum_contributions_plus_one(
        nodes.rows.filter(is_inner).select("id"), source_contributions
    )
    # Scale the tolerance because a residual propagates 1 / (1 - damping) times on average.
    inner_scores = solve_fixed_point(
        edges_to_inner.filter(is_inner), base_scores, tolerance * (1 - damping)
    )

    contribution = F.col("share") * F.coalesce("value", F.lit(1.0))
    contributions = lookup(transitions, inner_scores, ["id"]).select(
        "target", contribution
    )
    scores = measure(
        _sum_contributions_plus_one(nodes.rows.select("node"), contributions),
        total=F.sum("value"),
    )
    return scores.rows.select(
        "node", (F.col("value") / scores.figures["total"]).alias("score")
    )


def _build_nodes(edges: DataFrame) -> Measured:
    """Return each node with its total outgoing weight. Inner nodes also get an ``id``."""
    sources = edges.select(
        F.col("source").alias("node"), "weight", F.lit(False).alias("entered")
    )
    endpoints = sources.union(edges.select("target", F.lit(0), F.lit(True)))
    nodes = endpoints.groupBy("node").agg(
        F.sum("weight").alias("outflow"), F.bool_or("entered").alias("entered")
    )
    node_id = F.when(
        F.col("entered") & (F.col("outflow") > 0), F.monotonically_increasing_id()
    )
    return measure(nodes.select("node", "outflow", node_id.alias("id")))


def _build_transitions(edges: DataFrame, nodes: Measured, damping: float) -> DataFrame:
    """Compute each edge's damped transition probability as ``share``."""
    indexed_edges = lookup_each(
        edges,
        (nodes.renamed("source", "outflow", "id"), ["source"]),
        (nodes.renamed("target", "target_outflow", "target_id"), ["target"]),
    )
    share = damping * F.col("weight") / F.col("outflow")
    return indexed_edges.select("id", "target", "target_id", share.alias("share"))


def _sum_contributions_plus_one(keys: DataFrame, contributions: DataFrame) -> DataFrame:
    """Compute each key's ``value`` as 1 plus the sum of its incoming contributions."""
    terms = keys.withColumn("value", F.lit(1.0)).union(contributions)
    return terms.groupBy(*keys.columns).agg(F.sum("value").alias("value"))


def compute_place_importance(raw: DataFrame) -> DataFrame:
    """Return each place's arrival count and PageRank, with routes weighted by trip count."""
    edges = spool(
        raw.filter(has_route())
        .groupBy(*ROUTE_COLUMNS)
        .count()
        .toDF("source", "target", "weight")
    )
    arrivals = edges.groupBy(F.col("target").alias("node")).agg(
        F.sum("weight").alias("arrivals")
    )
    scored = pagerank(edges).join(arrivals, "node", "left").fillna(0, ["arrivals"])
    return scored.withColumnRenamed("node", "place")


def place_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score places by PageRank, giving more weight to arrivals from central places."""
    return compute_place_importance(load(spark, data_dir, "trips_raw"))
