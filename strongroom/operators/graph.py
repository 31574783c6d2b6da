"""Graph algorithms for links that relate a hub to itself, such as same-as links and hierarchies.

Each algorithm runs to convergence and shortens paths geometrically, so even very long chains need few
iterations. Every iteration is checkpointed to shared storage, so losing an executor costs at most one iteration.
No step collects all of a node's neighbours in one partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from strongroom.operators.joins import lookup_join, many_to_many_join
from strongroom.operators.rows import union_all
from strongroom.sources.scratch import Checkpoint, materialize

# Prune converged components once the fraction of edges still changing falls below this threshold.
_WORTH_SETTING_ASIDE = 0.25


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Root nodes are omitted.

    ``edges`` is a two-column undirected edge list. Implements the alternating large-star and small-star
    algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    """
    src, dst = map(col, edges.columns)
    oriented_df = edges.where(src != dst).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    state = Checkpoint(oriented_df.distinct(), moved=count("*"), edges=count("*"))
    converged_dfs = []
    metrics = {"moved": count_if("moved"), "edges": count("*")}
    while state.measures["moved"]:
        active_df = state.rows
        if state.measures["moved"] < _WORTH_SETTING_ASIDE * state.measures["edges"]:
            # A star is a complete component if no changed edge touches its root. Most converge in 1-2 iterations.
            changed_nodes_df = (
                state.rows.where("moved")
                .select(explode(array("node", "root")).alias("root"))
                .distinct()
            )
            converged_dfs.append(
                lookup_join(state.rows, changed_nodes_df, ["root"], "left_anti")
            )
            active_df = materialize(
                lookup_join(state.rows, changed_nodes_df, ["root"], "left_semi")
            )
        state = Checkpoint(_small_star(materialize(_large_star(active_df))), **metrics)
    return union_all([*converged_dfs, state.rows]).select("node", "root")


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    return lookup_join(
        edges, _min_root_per_node(edges).toDF("root", "lowest"), ["root"]
    ).select(
        "node",
        coalesce("lowest", "root").alias("root"),
        col("lowest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's edge to its minimum neighbour, and link its other smaller neighbours to that minimum."""
    needs_relink = col("root") != col("lowest")
    return (
        lookup_join(edges, _min_root_per_node(edges), ["node"])
        .groupBy(
            when(needs_relink, col("root")).otherwise(col("node")).alias("node"),
            col("lowest").alias("root"),
        )
        .agg(bool_or(needs_relink | col("moved")).alias("moved"))
    )


def chain_ends(pointers: DataFrame) -> DataFrame:
    """Resolve each ``node`` to the ``end`` of its chain by following ``next`` pointers and counting ``hops``.

    ``pointers`` has two columns: a node and its only successor. ``end`` and ``hops`` are null if the chain
    enters a cycle. Uses pointer jumping, which doubles the distance covered on each iteration.
    """
    is_done = col("done")
    metrics = {"finished": count_if(is_done), "pending": count_if(~is_done)}
    initial_df = pointers.toDF("node", "next").withColumns(
        {"end": col("next"), "hops": lit(1), "done": lit(False)}
    )
    state = Checkpoint(
        initial_df.withColumn("hops", col("hops").cast("long")), **metrics
    )
    resolved_dfs = []
    while state.measures["pending"]:
        nodes_df = union_all([*resolved_dfs, state.rows])
        successors_df = nodes_df.select(
            col("node").alias("end"), struct("end", "hops", "done").alias("ahead")
        )
        advanced_df = lookup_join(
            state.rows.where(~is_done), successors_df, ["end"]
        ).select(
            "node",
            "next",
            coalesce("ahead.end", "end").alias("end"),
            (col("hops") + zeroifnull("ahead.hops")).alias("hops"),
            coalesce("ahead.done", lit(True)).alias("done"),
        )
        resolved_dfs.append(state.rows.where(is_done))
        state = Checkpoint(advanced_df, **metrics)
        # Distances to a chain end are contiguous, so if an iteration resolves no nodes, the rest all lead to cycles.
        if not state.measures["finished"]:
            break
    result_cols = {name: when(is_done, col(name)) for name in ("end", "hops")}
    return union_all([*resolved_dfs, state.rows]).withColumns(result_cols).drop("done")


def ancestors(steps: DataFrame) -> DataFrame:
    """Compute the transitive closure as ``node``, ``ancestor`` and minimum ``depth``, excluding self-pairs.

    ``steps`` has two columns: a node and one of its parents. Given all paths up to length n, each iteration
    extends those of length exactly n by every known path, doubling the depth covered.
    """
    is_not_self = col("node") != col("ancestor")
    max_depth = zeroifnull(F.max("depth"))
    parents_df = (
        steps.toDF("node", "ancestor")
        .where(is_not_self)
        .distinct()
        .withColumn("depth", lit(1))
    )
    state = Checkpoint(parents_df, deepest=max_depth)
    covered_depth = 1
    while state.measures["deepest"] == covered_depth:
        frontier_df = state.rows.where(col("depth") == covered_depth).select(
            "node", col("ancestor").alias("via")
        )
        extended_df = many_to_many_join(
            frontier_df, state.rows.withColumnRenamed("node", "via"), ["via"]
        ).select("node", "ancestor", (col("depth") + covered_depth).alias("depth"))
        paths_df = state.rows.unionByName(extended_df.where(is_not_self))
        shortest_paths_df = paths_df.groupBy("node", "ancestor").agg(
            F.min("depth").alias("depth")
        )
        prev_state = state
        state = Checkpoint(shortest_paths_df, deepest=max_depth)
        covered_depth = 2 * covered_depth
        prev_state.release()
    return state.rows
