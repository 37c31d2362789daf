"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A chain of n
nodes converges in about log n iterations, and the edge count never grows. The edges of a
high-degree node stay distributed across all partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, least, struct, when

from netlapse.operators.joins import with_group_aggregates
from netlapse.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, component)` pairs, using each component's smallest node as its id.

    The smallest node itself is omitted. Edges must be distinct `(low, high)` pairs with
    `low < high`.
    """
    edges = materialize(edges)
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.select(col("high").alias("node"), col("low").alias("component"))


def symmetrise_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions as `(node, neighbour)`."""
    directed_edges = [
        struct(col(node).alias("node"), col(neighbour).alias("neighbour"))
        for node, neighbour in (("low", "high"), ("high", "low"))
    ]
    return edges.select(inline(array(*directed_edges)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    return (
        with_group_aggregates(
            symmetrise_edges(edges), ["node"], "neighbour", least=F.min("neighbour")
        )
        .where(col("neighbour") > col("node"))
        .select(least("node", "least").alias("low"), col("neighbour").alias("high"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    relinked_node = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return (
        with_group_aggregates(edges, ["high"], "low", least=F.min("low"))
        .select(col("least").alias("low"), relinked_node.alias("high"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    return (
        symmetrise_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("neighbour").alias("least"))
        .where((col("least") < col("node")) & (col("degree") > 1))
        .isEmpty()
    )
