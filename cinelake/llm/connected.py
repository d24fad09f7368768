"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from cinelake.sources.storage import materialize


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` rows for undirected ``(node, other)`` edges.

    The root is the smallest node in each component and has no row of its own. Each iteration
    reconnects nodes to smaller ones without increasing the edge count, until every component is a
    star. A chain of ``n`` edges takes about ``log2(n)`` iterations.
    """
    oriented = input_edges.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS root"
    )
    edges = materialize(oriented.filter("node != root").distinct())
    while True:
        adjacency = edges.selectExpr(
            "stack(2, node, root, root, node) AS (hub, neighbor)"
        )
        min_neighbors = materialize(
            adjacency.groupBy("hub").agg(
                expr("least(min(neighbor), hub) AS lowest"),
                expr("min(neighbor) < hub AND count(*) > 1 AS unsettled"),
            )
        )
        if min_neighbors.filter("unsettled").isEmpty():
            return edges
        large_star = edges.join(min_neighbors, col("root") == col("hub")).select(
            "node", "lowest"
        )
        small_star = large_star.withColumn(
            "root", F.min("lowest").over(Window.partitionBy("node"))
        )
        next_edges = small_star.selectExpr(
            "if(lowest = root, node, lowest) AS node", "root"
        )
        edges = materialize(next_edges.distinct())
