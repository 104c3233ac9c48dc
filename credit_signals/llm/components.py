"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The edge count never grows, and the number of iterations is logarithmic even for a long chain. No task holds a node's
adjacency list: only the minimum neighbour is aggregated, and for hot nodes it is joined back with a broadcast.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, when

from credit_signals.llm.joins import join_lookup_table
from credit_signals.sources.workspace import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Root nodes have no output row.

    ``input_edges`` has two columns of the same type. Edges are undirected; duplicates, self-loops and edges with a
    null endpoint are ignored.
    """
    pairs = input_edges.toDF("a", "b").filter(col("a") != col("b"))
    edges = materialize(
        pairs.select(
            greatest("a", "b").alias("node"), least("a", "b").alias("other")
        ).distinct()
    )
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges.withColumnRenamed("other", "root")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("least"), count("*").alias("degree"))
    )
    return nodes.filter((col("least") < col("node")) & (col("degree") > 1)).isEmpty()


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        least(F.min("other"), col("node")).alias("least")
    )
    return join_lookup_table(edges, min_neighbours, "node")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        col("other") > col("node")
    )
    return materialize(
        larger_neighbours.select(
            col("other").alias("node"), col("least").alias("other")
        )
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    source_node = when(col("other") == col("least"), col("node")).otherwise(
        col("other")
    )
    new_edges = _with_min_neighbour(edges).select(
        source_node.alias("node"), col("least").alias("other")
    )
    return materialize(new_edges.distinct())
