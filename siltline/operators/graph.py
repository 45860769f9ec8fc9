"""Iterative graph traversal. Each iteration is materialized to shared storage before the next."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from siltline.session import materialize


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Resolve each ``node`` to its terminal node, ``end``, by following its single ``successor``.

    A node is terminal if it has no row, or if its successor is null or itself. ``hops`` is the
    path length. Both ``end`` and ``hops`` are null for nodes that lead into a cycle.

    Uses pointer jumping: each iteration doubles the distance covered, so a chain of a million
    edges takes twenty. Once an iteration resolves no new nodes, only cycles remain.
    """
    node = F.col("node")
    successor = F.col("successor")
    is_terminal = successor.isNull() | (successor == node)
    state = edges.select(
        node,
        F.coalesce(successor, node).alias("end"),
        F.when(is_terminal, 0).otherwise(1).cast("long").alias("hops"),
        is_terminal.alias("done"),
    )
    pending_count, previous_count = -1, None
    while pending_count not in (0, previous_count):
        previous_count = pending_count
        next_hop_df = state.toDF("end", "next_end", "next_hops", "next_done")
        joined_df = state.where(~F.col("done")).join(next_hop_df, "end", "left")
        updated_df = joined_df.select(
            node,
            F.coalesce("next_end", "end"),
            F.col("hops") + F.coalesce("next_hops", F.lit(0)),
            F.coalesce("next_done", F.lit(True)),
        )
        state, pending_count = _materialize_and_count(
            state.where("done").union(updated_df), ~F.col("done")
        )
    done = F.col("done")
    return state.select(
        node,
        F.when(done, F.col("end")).alias("end"),
        F.when(done, F.col("hops")).alias("hops"),
    )


def shortest_distances(origins: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the shortest ``distance`` from each ``origin`` to every other reachable ``node``.

    ``edges`` are directed from ``node`` to ``successor``. The breadth-first search expands only
    newly visited nodes, so it terminates on cyclic graphs.
    """
    edges = materialize(edges.select("node", "successor").distinct())
    start_nodes = origins.select(
        "origin", F.col("origin").alias("node"), F.lit(0).alias("distance")
    )
    visited = frontier = materialize(start_nodes.distinct())
    while True:
        neighbors = frontier.join(edges, "node").select(
            "origin",
            F.col("successor").alias("node"),
            (F.col("distance") + 1).alias("distance"),
        )
        unvisited = neighbors.distinct().join(visited, ["origin", "node"], "left_anti")
        frontier, frontier_size = _materialize_and_count(unvisited, F.lit(True))
        if not frontier_size:
            return visited.where(F.col("distance") > 0)
        visited = visited.union(frontier)


def _materialize_and_count(df: DataFrame, condition: Column) -> tuple[DataFrame, int]:
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, F.count_if(condition).alias("rows"))
    )
    return materialized_df, observation.get["rows"]
