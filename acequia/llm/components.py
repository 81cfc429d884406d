"""Connected components of a graph, computed with join-based hooking and pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acequia.llm.spread import salted_join
from acequia.sources.storage import materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Return `node` and `root`, the smallest node in its component, for every non-root node with an edge.

    `pairs_df` is an edge list with two non-null integer columns. In each iteration, a node's edge to its smallest
    neighbour is redirected to that neighbour's smallest, and its other edges are reassigned to that neighbour.
    The edge count never grows, long chains halve in length, and the joins are salted to handle skew, so a
    component may contain any fraction of the nodes. Each iteration is materialized to shared storage.
    """
    oriented_df = pairs_df.select(
        F.greatest(*pairs_df.columns).alias("node"),
        F.least(*pairs_df.columns).alias("root"),
    )
    edges_df = oriented_df.filter(F.col("node") != F.col("root"))
    while not _is_star_forest(edges_df):
        edges_df = materialize(_hook_and_jump(edges_df), "components")
    return edges_df


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check in a single aggregation whether every node has one outgoing edge, to a root that has none."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("node", "root")).alias("is_root", "end")
    )
    role_counts_df = endpoints_df.groupBy("end").agg(
        (F.count_if(F.col("is_root") == 0) + F.max("is_root")).alias("roles")
    )
    return role_counts_df.filter(F.col("roles") > 1).isEmpty()


def _hook_and_jump(edges_df: DataFrame) -> DataFrame:
    node = F.col("node")
    root = F.col("root")
    parent = F.col("parent")
    parents_df = edges_df.groupBy("node").agg(F.min("root").alias("parent"))
    joined_df = salted_join(edges_df, parents_df, ["node"], "root")
    joined_df = salted_join(
        joined_df, parents_df.toDF("root", "beyond"), ["root"], "node", "left"
    )
    dst = F.coalesce("beyond", "root")
    src = F.when(root == parent, node).otherwise(parent)
    new_edges_df = joined_df.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    return new_edges_df.filter(node != root).distinct()
