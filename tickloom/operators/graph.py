"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations grows with the logarithm of a component's size, not with its diameter.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.session import materialize


def find_component_roots(
    links: DataFrame, group_keys: Sequence[str], node_cols: Sequence[str]
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``node_cols`` names the two endpoint columns. Each ``group_keys`` group is a separate graph.
    """
    node, root = F.col("node"), F.col("root")
    edges = links.select(
        *group_keys,
        F.greatest(*node_cols).alias("node"),
        F.least(*node_cols).alias("root")
    )
    edges = materialize(edges.filter(node != root).distinct())
    while not _is_star_forest(edges, group_keys):
        symmetric_edges = edges.union(edges.select(*group_keys, root, node))
        large_star_edges = materialize(
            _with_min_neighbour(symmetric_edges, group_keys)
            .filter(root > node)
            .select(*group_keys, root.alias("node"), F.col("smallest").alias("root"))
        )
        edges = materialize(
            _with_min_neighbour(large_star_edges, group_keys)
            .select(*group_keys, F.explode(F.array(node, root)), "smallest")
            .toDF(*edges.columns)
            .filter(node != root)
            .distinct()
        )
    return edges


def _with_min_neighbour(edges: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Add ``smallest`` to each edge: the minimum of its node and that node's out-neighbours.

    The minima are materialized before the join so Spark can split partitions skewed by
    high-degree nodes.
    """
    join_keys = [*group_keys, "node"]
    minima = edges.groupBy(*join_keys).agg(
        F.least("node", F.min("root")).alias("smallest")
    )
    return edges.join(materialize(minima), join_keys)


def _is_star_forest(edges: DataFrame, group_keys: Sequence[str]) -> bool:
    """Return whether every node that points to a root has no other edge."""
    return (
        edges.unpivot(list(group_keys), ["node", "root"], "role", "name")
        .groupBy(*group_keys, "name")
        .agg(
            F.count("*").alias("edges"),
            F.bool_or(F.col("role") == "node").alias("points"),
        )
        .filter(F.col("points") & (F.col("edges") > 1))
        .isEmpty()
    )
