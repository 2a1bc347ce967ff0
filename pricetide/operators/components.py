"""Connected components by alternating large-star and small-star steps.

Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of steps
grows with the logarithm of a component's size rather than with its diameter. No step collects a
node's neighbours, as only their minimum is needed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, least

from pricetide.session import checkpoint_to_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of the ``a``-``b`` edges to its ``root``, the smallest node in its component."""
    current_edges = checkpoint_to_parquet(_canonicalise_edges(edges))
    while not _is_star_forest(current_edges):
        current_edges = checkpoint_to_parquet(_small_star(_large_star(current_edges)))
    return current_edges.toDF("node", "root")


def _canonicalise_edges(edges: DataFrame) -> DataFrame:
    """Orient each edge from its larger node ``a`` to its smaller node ``b``, dropping self-loops and duplicates."""
    return (
        edges.filter("a != b")
        .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
        .distinct()
    )


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, a, b, b, a) AS (a, b)")


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    # Checkpointing the minima makes this a plain shuffle join, so AQE can split a high-degree node's skewed partition.
    return edges.join(
        checkpoint_to_parquet(
            edges.groupBy("a").agg(F.min(least("a", "b")).alias("least"))
        ),
        "a",
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        _with_min_neighbour(_symmetrise_edges(edges))
        .filter("b > a")
        .selectExpr("b AS a", "least AS b")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return _canonicalise_edges(
        _with_min_neighbour(edges).selectExpr("stack(2, a, least, b, least) AS (a, b)")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node is either a root or connected only to its root."""
    nodes = (
        _symmetrise_edges(edges)
        .groupBy("a")
        .agg(count("*").alias("degree"), F.min("b").alias("least"))
    )
    return nodes.filter("least < a AND degree > 1").isEmpty()
