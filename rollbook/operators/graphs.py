"""Graph algorithms: connected components and breadth-first search."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.equijoin import equijoin
from rollbook.plans import pin, staged

_CHECKPOINT_INTERVAL = 4
_MAX_TABLES_APART = 32


def connected_groups(edges_df: DataFrame) -> DataFrame:
    """Map each non-root `node` to `root`, the minimum node in its connected component.

    `edges_df` has the columns `source` and `target`. Edges are treated as undirected.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014). Each iteration roughly halves the length of a path, and a node's
    neighbours are only aggregated or joined, never collected into an array.
    """
    links_df = staged(
        edges_df.filter("source != target")
        .selectExpr("greatest(source, target) AS node", "least(source, target) AS root")
        .distinct()
    )
    while not _has_converged(links_df):
        links_df = staged(_small_star(_large_star(links_df)))
    return links_df


def shortest_depths(nodes_df: DataFrame) -> DataFrame:
    """Return the shortest distance `depth` from any start node to each `node`, or null if unreachable.

    `nodes_df` has one row per `node`, with a `targets` array and an `is_start` flag. Reachable nodes
    that have no input row are also returned, with `listed` set to false.
    """
    state_df = nodes_df.selectExpr(
        "node", "targets", "if(is_start, 0, null) AS depth", "true AS listed"
    )
    visited_dfs = []
    while True:
        for _ in range(_CHECKPOINT_INTERVAL):
            state_df = _expand_frontier(state_df)
        state_df = pin(state_df)
        if state_df.filter("depth IS NOT NULL AND targets IS NOT NULL").isEmpty():
            break
        # Remove already expanded nodes from the state so that each iteration processes fewer rows.
        visited_dfs.append(state_df.filter("targets IS NULL"))
        state_df = state_df.filter("targets IS NOT NULL")
        if len(visited_dfs) > _MAX_TABLES_APART:
            visited_dfs = [pin(_merge_by_node(_union_all(visited_dfs)))]
    return _merge_by_node(_union_all([*visited_dfs, state_df])).drop("targets")


def _expand_frontier(state_df: DataFrame) -> DataFrame:
    frontier_targets = F.when(F.isnotnull("depth"), F.array_compact("targets"))
    visits = F.coalesce(
        F.array_prepend(frontier_targets, F.col("node")), F.array("node")
    )
    # Clear the frontier's `targets` before exploding, or each array would be copied once per element.
    pending_targets = F.when(F.isnull("depth"), F.col("targets"))
    expanded_df = (
        state_df.withColumns({"visits": visits, "targets": pending_targets})
        .select(
            "targets",
            "depth",
            "listed",
            F.posexplode_outer("visits").alias("place", "node"),
        )
        .selectExpr(
            "node",
            "targets",
            "depth + least(place, 1) AS depth",
            "listed AND place = 0 AS listed",
        )
    )
    return _merge_by_node(expanded_df)


def _merge_by_node(rows: DataFrame) -> DataFrame:
    return rows.groupBy("node").agg(
        F.max("targets").alias("targets"),
        F.min("depth").alias("depth"),
        F.max("listed").alias("listed"),
    )


def _union_all(tables: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.union(b), tables)


def _get_min_neighbours(links_df: DataFrame) -> DataFrame:
    return links_df.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(links_df: DataFrame) -> DataFrame:
    """Link each node to the minimum neighbour of its current root."""
    joined_df = equijoin(
        links_df, _get_min_neighbours(links_df), "root", "node", "left"
    )
    return joined_df.selectExpr("node", "coalesce(lowest, root) AS root").distinct()


def _small_star(links_df: DataFrame) -> DataFrame:
    """Link each node and all its smaller neighbours to its minimum neighbour."""
    joined_df = equijoin(links_df, _get_min_neighbours(links_df), "node")
    return joined_df.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _has_converged(links_df: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints_df = links_df.unpivot([], ["node", "root"], "role", "id")
    has_extra_edges = F.bool_or(F.col("role") == "node") & (F.count("*") > 1)
    return (
        endpoints_df.groupBy("id")
        .agg(has_extra_edges.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
