"""Connected components by alternating small-star and large-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least

from reelrank.operators.skew import lookup_join
from reelrank.session import stage


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node, root`` for every non-root node in the two-column edge list ``links``.

    ``root`` is the smallest id in the component. Each step is a min aggregation and a join, so the edges of a
    high-degree node are never collected in one task. Each iteration is staged to the shared directory.
    """
    endpoint_cols = links.columns
    edges = links.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    )
    edges = stage(edges.filter("high != low").distinct())
    while not _is_star_forest(edges):
        edges = stage(_large_star(_small_star(edges)))
    return edges.toDF("node", "root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to its smallest neighbour."""
    joined = lookup_join(edges, _min_neighbours(edges), "high")
    return joined.selectExpr(
        "if(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup_join(
        edges, _min_neighbours(edges).withColumnRenamed("high", "low"), "low", "left"
    )
    return joined.selectExpr("high", "coalesce(smallest, low) AS low").distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    node_flags = endpoints.groupBy("node").agg(
        expr("bool_or(is_high) AND count(*) > 1").alias("tangled")
    )
    return node_flags.filter("tangled").count() == 0
