"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.frames import add_optimizer_barrier
from starloom.session import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum id in its component.

    ``input_edges`` has two id columns. The number of iterations is logarithmic in component size.
    No iteration collects a node's neighbours in one place, and each is materialized, so losing an
    executor recomputes at most one iteration.
    """
    id_columns = input_edges.columns
    edges = input_edges.select(
        F.greatest(*id_columns).alias("node"), F.least(*id_columns).alias("root")
    )
    while True:
        edges = materialize(edges.filter("node != root").distinct())
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one root and no root has a root of its own."""
    endpoints = edges.selectExpr(
        "inline(array(struct(node AS id, 1 AS roots), struct(root AS id, 0 AS roots)))"
    )
    degrees = endpoints.groupBy("id").agg(
        F.sum("roots").alias("roots"), F.count("*").alias("edges")
    )
    return degrees.filter("roots > 0 AND edges > 1").count() == 0


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return add_optimizer_barrier(
        edges.groupBy("node").agg(F.min("root").alias("lowest")), ["node"]
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_roots = _min_root_per_node(edges).withColumnRenamed("node", "root")
    return edges.join(min_roots, "root", "left").select(
        "node", F.coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = edges.join(_min_root_per_node(edges), "node")
    return joined.selectExpr("if(root = lowest, node, root) AS node", "lowest AS root")
