"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014).

Each step is a min aggregation with map-side combine followed by an equi-join, so no task collects a
node's adjacency list, regardless of its degree. The iteration count is logarithmic in the longest path.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.llm.documents import prepare_join_side


def connected_components(
    pairs_df: DataFrame, materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Map each `node` in the two-column edge list `pairs_df` to `root`, the smallest node in its component.

    Nodes that are their own root are omitted. `materialize` writes the edges after each iteration to
    truncate their lineage.
    """
    filtered_df = pairs_df.toDF("one", "other").filter("one != other")
    edges_df = materialize(
        filtered_df.selectExpr(
            "greatest(one, other) AS node", "least(one, other) AS root"
        ).distinct()
    )
    # Neither step increases the edge count, so the initial count is an upper bound.
    max_edges = edges_df.count()
    while not _is_star_forest(edges_df):
        edges_df = materialize(
            _small_star(_large_star(edges_df, max_edges), max_edges).distinct()
        )
    return edges_df


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check that every node points to at most one root and no root has an outgoing edge."""
    roles_df = edges_df.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (id, points, is_root)"
    )
    return (
        roles_df.groupBy("id")
        .agg((F.sum("points") + F.max("is_root")).alias("roles"))
        .filter("roles > 1")
        .isEmpty()
    )


def _find_min_neighbours(edges_df: DataFrame, join_key: str) -> DataFrame:
    return edges_df.groupBy(F.col("node").alias(join_key)).agg(
        F.min("root").alias("lowest")
    )


def _large_star(edges_df: DataFrame, max_edges: int) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour, or to the node itself if it is smaller."""
    joined_df = edges_df.join(
        prepare_join_side(_find_min_neighbours(edges_df, "root"), max_edges),
        "root",
        "left",
    )
    return joined_df.selectExpr("node", "coalesce(lowest, root) AS root")


def _small_star(edges_df: DataFrame, max_edges: int) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    joined_df = edges_df.join(
        prepare_join_side(_find_min_neighbours(edges_df, "node"), max_edges), "node"
    )
    return joined_df.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    )
