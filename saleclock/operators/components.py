"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the longest path length, the edge count never grows, and a node's
adjacency list is never collected in one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, struct

from saleclock.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge table to its `root`, the minimum node in its component.

    Root nodes have no row in the result.
    """
    endpoint_cols = edges.columns
    edges = edges.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    )
    edges = materialize(edges.where("high <> low").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def min_partner_per_key(pairs: DataFrame, key_col: str, partner_col: str) -> DataFrame:
    """Return each key's minimum partner as `lowest`, for joining back to rows with skewed keys.

    The join key comes from the aggregate result rather than the grouping column, which forces the
    join to shuffle this side too. Adaptive query execution needs that shuffle in order to split a
    skewed partition on the other side.
    """
    min_pairs = pairs.groupBy(key_col).agg(
        F.min(struct(partner_col, key_col)).alias("pair")
    )
    return min_pairs.select(
        f"pair.{key_col}", col(f"pair.{partner_col}").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour."""
    targets = min_partner_per_key(edges, "high", "low").withColumnRenamed("high", "low")
    return edges.join(targets, "low", "left").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    joined = edges.join(min_partner_per_key(edges, "high", "low"), "high")
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        expr("any(is_high) AND count(*) > 1 AS unsettled")
    )
    return nodes.where("unsettled").isEmpty()
