"""Connected components of a distributed graph.

Implements the alternating large-star/small-star algorithm from Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). No step increases the edge count, and long paths are
halved in each iteration.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, greatest, least

from creditloom.operators.keys import LookupTable
from creditloom.runtime import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to the minimum ID in its ``component``.

    The node with that minimum ID is omitted from the result.
    """
    endpoint_cols = edges.columns
    edges = edges.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    )
    steps = cycle((_large_star, _small_star))
    while True:
        edges = materialize(edges.where("high != low").distinct())
        nodes = _compute_node_stats(edges)
        if nodes.frame.where("n_lower > 1 OR n_lower = 1 AND n_edges > 1").count() == 0:
            return edges.toDF("node", "component")
        edges = next(steps)(edges, nodes)


def _compute_node_stats(edges: DataFrame) -> LookupTable:
    """Compute each node's degree, lower-ID neighbour count and minimum ID, including its own."""
    endpoints_df = edges.select(explode(array("high", "low")).alias("node"), "low")
    agg_exprs = (
        "count(1) AS n_edges",
        "count_if(low < node) AS n_lower",
        "min(low) AS least",
    )
    return LookupTable(
        endpoints_df.groupBy("node").agg(*map(expr, agg_exprs)), ["node"]
    )


def _large_star(edges: DataFrame, nodes: LookupTable) -> DataFrame:
    """Reconnect each node's higher-ID neighbours to the minimum ID in its neighbourhood."""
    return nodes.attach(edges.toDF("high", "node")).selectExpr("high", "least AS low")


def _small_star(edges: DataFrame, nodes: LookupTable) -> DataFrame:
    """Connect each node and its other lower-ID neighbours to its minimum-ID neighbour."""
    neighbours_df = nodes.attach(edges.toDF("node", "low"))
    return neighbours_df.selectExpr(
        "if(low = least, node, low) AS high", "least AS low"
    )
