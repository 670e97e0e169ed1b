"""Connected components of an undirected graph, as DataFrame iterations.

Alternating large-star and small-star steps (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014) shrink every component into a
star around its smallest vertex in O(log^2 n) rounds.  Each round is a few
grouped aggregations and equi-joins, with hub vertices handled by partial
aggregation and adaptive skew-join splitting; no pair of non-adjacent
vertices is ever formed.  The edges of every round are written to the shared
folder, so the plan does not grow and a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pooltrace.session import work_path


def _canonical(edges: DataFrame, a: str, b: str) -> DataFrame:
    return (
        edges.select(F.least(a, b).alias("u"), F.greatest(a, b).alias("v"))
        .filter(F.col("u") != F.col("v"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("u").alias("x"), F.col("v").alias("y")).unionByName(
        edges.select(F.col("v").alias("x"), F.col("u").alias("y"))
    )
    smallest = both.groupBy("x").agg(F.least(F.min("y"), F.col("x")).alias("m"))
    linked = both.filter(F.col("y") > F.col("x")).join(smallest, "x")
    return _canonical(linked, "y", "m")


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy(F.col("v").alias("x")).agg(F.min("u").alias("m"))
    linked = edges.join(smallest, edges["v"] == smallest["x"]).select(
        F.col("u").alias("a"), F.col("m").alias("b")
    )
    centres = smallest.select(F.col("x").alias("a"), F.col("m").alias("b"))
    return _canonical(linked.unionByName(centres), "a", "b")


def _written(edges: DataFrame, path: str) -> tuple[DataFrame, tuple]:
    """Store a set of edges; returns it with its count and an order-free hash sum."""
    edges.write.parquet(path)
    stored = edges.sparkSession.read.schema(edges.schema).parquet(path)
    digest = F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
    return stored, tuple(stored.agg(F.count(F.lit(1)), digest).first())


def component_labels(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``vertex, component_id`` for every vertex linked to a smaller one.

    ``component_id`` is the smallest vertex of the component; that vertex
    itself, self-loops and null ends have no row.
    """
    path = work_path(edges.sparkSession, "components")
    current, mark = _written(_canonical(edges, src, dst), f"{path}/0")
    step = 0
    while mark[0]:
        step += 1
        current, following = _written(_small_star(_large_star(current)), f"{path}/{step}")
        if following == mark:
            break
        mark = following
    return current.select(F.col("v").alias("vertex"), F.col("u").alias("component_id"))


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``vertex, component_id, component_size`` for every vertex touching an edge.

    ``component_id`` is the smallest vertex of the component.  Repeated edges
    change nothing and a self-loop alone makes a component of one.
    """
    vertices = (
        edges.select(F.col(src).alias("vertex"))
        .unionByName(edges.select(F.col(dst).alias("vertex")))
        .distinct()
    )
    labelled = vertices.join(component_labels(edges, src, dst), "vertex", "left").select(
        "vertex", F.coalesce("component_id", "vertex").alias("component_id")
    )
    sizes = labelled.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labelled.join(sizes, "component_id").select("vertex", "component_id", "component_size")
