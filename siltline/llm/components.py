"""Distributed connected components for graphs that need not fit on one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltline.session import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its component's smallest node, the ``root``.

    Roots and isolated nodes are omitted. Large-star and small-star steps alternate until the graph
    is a star forest, which takes only a few iterations even for long chains. Each step is a
    per-node minimum and a join, so no task has to hold all edges of a high-degree node. Every
    iteration is written to shared storage, so losing an executor costs at most one iteration.
    """
    a, b = (pairs[name] for name in pairs.columns)
    directed = (
        pairs.where(a != b).select(F.greatest(a, b), F.least(a, b)).toDF("node", "root")
    )
    edges = materialize(directed.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    new_root = F.coalesce("least", "root").alias("root")
    return edges.join(min_neighbours, "root", "left").select("node", new_root)


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    new_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = edges.join(_min_neighbours(edges), "node")
    return joined.select(
        new_node.alias("node"), F.col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_upper", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.count("*").alias("links"), F.max("is_upper").alias("is_upper")
    )
    return degrees.where((F.col("is_upper") == 1) & (F.col("links") > 1)).count() == 0
