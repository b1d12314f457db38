"""Connected components of a document graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.llm.steps import IntermediateStore
from tripledger.network.components import label_components
from tripledger.operators.joins import salted_join
from tripledger.sources.scratch import tidy_up


def find_connected_components(
    edges_df: DataFrame, intermediates: IntermediateStore
) -> DataFrame:
    """Label each ``doc_id`` in the (``one``, ``other``) edges with its component's minimum ID."""
    endpoints_df = edges_df.select("one", "other")
    nodes_df = endpoints_df.select(
        F.explode(F.array("one", "other")).alias("node")
    ).distinct()
    with tidy_up():
        members_df = label_components(nodes_df, endpoints_df)
        min_ids_df = members_df.groupBy("component").agg(F.min("node").alias("least"))
        labeled_df = salted_join(members_df, min_ids_df, ["component"]).select(
            "node", "least"
        )
        return intermediates.store(labeled_df.toDF("doc_id", "component"))
