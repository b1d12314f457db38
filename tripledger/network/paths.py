"""Shortest known paths from the busiest place, used as a baseline for claimed distances."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.operators.cleaning import clean, has_route, filter_not_null
from tripledger.operators.joins import KeyedRows, fits_broadcast, lookup
from tripledger.operators.lineage import measure, spool
from tripledger.operators.quantiles import median_distances
from tripledger.schema import ROUTE_COLUMNS, TOTAL_DISTANCE_TYPE
from tripledger.sources.datasets import load
from tripledger.sources.scratch import IterationCleaner


def shortest_paths(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its shortest ``distance`` and hop count, ``legs``.

    Edges must have a positive ``length``. Uses Bellman-Ford, expanding only the nodes that improved
    in the previous iteration. Sink nodes, such as the many one-off addresses, are excluded from the
    iterations and added at the end.
    """
    edges = edges.select(F.col("source").alias("node"), "target", "length")
    non_sink_nodes = edges.select(F.col("node").alias("target")).distinct()
    outgoing = KeyedRows(
        spool(lookup(edges, non_sink_nodes, ["target"], "semi")), "node"
    )
    paths = origins.select(
        "node",
        F.lit(0).cast(TOTAL_DISTANCE_TYPE).alias("distance"),
        F.lit(0).alias("legs"),
        F.lit(True).alias("improved"),
    )
    cleaner = IterationCleaner()
    while True:
        with cleaner.next():
            state = measure(paths, improved=F.count_if("improved"))
        if not state.figures["improved"]:
            return _relax_edges(
                state.rows, lookup(edges, state, ["node"], "inner")
            ).drop("improved")
        frontier_edges = outgoing.join(
            state.rows.filter("improved"), fits_broadcast(state)
        )
        paths = _relax_edges(state.rows, frontier_edges)


def _relax_edges(paths: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the shortest of each node's current path and its candidates via the given edges."""
    distance = (F.col("distance") + F.col("length")).cast(TOTAL_DISTANCE_TYPE)
    candidates = edges.select("target", distance, F.col("legs") + 1, F.lit(True))
    # False sorts first, so a candidate that ties with the current path is not an improvement.
    all_paths = paths.withColumn("improved", F.lit(False)).union(candidates)
    best = F.min(F.struct("distance", "legs", "improved")).alias("best")
    return all_paths.groupBy("node").agg(best).select("node", "best.*")


def compute_hub_distances(raw: DataFrame) -> DataFrame:
    """Compute shortest paths from the most frequent origin, weighting routes by median distance."""
    trips = filter_not_null(clean(raw.filter(has_route())), "distancia").filter(
        F.col("distancia") > 0
    )
    edges = spool(
        median_distances(trips, ROUTE_COLUMNS).toDF(
            "source", "target", "trips", "length"
        )
    )
    departures = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("trips").alias("trips")
    )
    hub = measure(
        departures.orderBy(F.desc("trips"), "node").limit(1), name=F.min("node")
    )
    return shortest_paths(edges, hub.rows).select(
        F.col("node").alias("place"),
        F.lit(hub.figures["name"]).cast("string").alias("hub"),
        F.col("distance").alias("shortest_distance"),
        "legs",
    )


def shortest_distances_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest distance from the most frequent origin to every reachable place."""
    return compute_hub_distances(load(spark, data_dir, "trips_raw"))
