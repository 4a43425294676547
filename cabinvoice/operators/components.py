"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations grows logarithmically with path length, and adjacency lists are never materialized.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, least, when

from cabinvoice.operators.joins import LookupTable
from cabinvoice.session import checkpoint, checkpoint_with_metrics


def connected_components(edges_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return (node, component) for each non-isolated node. A component's ID is its minimum node."""
    current_edges_df = _normalize_edges(edges_df, src_col, dst_col)
    while True:
        symmetric_edges_df = current_edges_df.toDF("node", "neighbour").union(
            current_edges_df.select("low", "high")
        )
        nodes_df, metrics = checkpoint_with_metrics(
            symmetric_edges_df.groupBy("node").agg(
                least(F.min("neighbour"), "node").alias("least"),
                count("*").alias("degree"),
            ),
            # At convergence each component is a star: any node with a smaller neighbour is a leaf.
            unsettled=count_if((col("least") < col("node")) & (col("degree") > 1)),
        )
        if not metrics["unsettled"]:
            return nodes_df.select("node", col("least").alias("component"))
        current_edges_df = _small_star(_large_star(current_edges_df, nodes_df))


def _normalize_edges(edges_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    endpoints = greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias(
        "low"
    )
    return checkpoint(
        edges_df.filter(col(src_col) != col(dst_col)).select(*endpoints).distinct()
    )


def _large_star(edges_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_lookup = LookupTable(nodes_df.select(col("node").alias("low"), "least"), "low")
    return _normalize_edges(min_lookup.attach(edges_df, "inner"), "high", "least")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_lookup = LookupTable(
        edges_df.groupBy("high").agg(F.min("low").alias("least")), "high"
    )
    member = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return _normalize_edges(
        min_lookup.attach(edges_df, "inner").withColumn("member", member),
        "member",
        "least",
    )
