"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The iteration
count is logarithmic in the path length, the edge count never grows, and a node's neighbours
are only ever aggregated to their minimum, so high-degree nodes are not a bottleneck.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from martsmith.operators.joins import skew_join
from martsmith.workspace import IterationCheckpointer


def find_component_roots(input_edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``input_edges`` has two columns, the endpoints of an undirected edge.
    """
    edges = input_edges.select(
        greatest(*input_edges.columns).alias("node"),
        least(*input_edges.columns).alias("parent"),
    )
    checkpointer = IterationCheckpointer()
    edges = checkpointer.store(edges.filter("node != parent").distinct())
    while not _is_forest_of_stars(edges):
        edges = checkpointer.store(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("parent", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its parent to that parent's smallest parent, if it has one."""
    min_parents = edges.groupBy(col("node").alias("parent")).agg(
        F.min("parent").alias("least")
    )
    joined_df = skew_join(edges, min_parents, "parent", "left")
    return joined_df.select("node", coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node, and all its other parents, to its smallest parent."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("least"))
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    joined_df = skew_join(edges, min_parents, "node")
    return joined_df.select(
        child.alias("node"), col("least").alias("parent")
    ).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.unpivot([], ["node", "parent"], "role", "id")
    degrees = endpoints.groupBy("id").agg(
        count("*").alias("edges"), bool_or(col("role") == "node").alias("has_parent")
    )
    return degrees.filter("has_parent AND edges > 1").isEmpty()
