"""Shortest paths through layered lattices using the auction algorithm.

Based on Bertsekas, "An Auction Algorithm for Shortest Paths" (1991). Every node has a price that never
exceeds an outgoing arc's cost plus the price of its target; when the two are equal, the arc is tight. The
algorithm maintains a single path from the origin. Each iteration either extends the path along a tight
arc, or raises the last node's price until it has one and contracts the path. When the path reaches the
destination, the prices are dual optimal and the shortest paths are exactly those made of tight arcs.

Lattices of any length are split into runs of a few layers. The shortest routes across each run become the
arcs of one layer in a smaller lattice, which is solved recursively.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.arrays import list_sums, sizes_to_offsets, concat_ranges
from rollbook.llm.batches import ddl_to_arrow_schema
from rollbook.llm.stages import stored
from rollbook.operators import join_inner

_ROUTES = "array<struct<source int, target int, cost long, choices array<int>>>"
_RUN_CACHE_SIZE = 2**12

# An arc is (source state, target state, cost). A route adds the index of the chosen arc in each layer.
Arc = tuple[int, int, int]
Route = tuple[int, int, int, list[int]]


def find_shortest_paths(layers: DataFrame, run_layers: int = 32) -> DataFrame:
    """Return the zero-based arc index (`choice`) on the shortest path for each `lattice` and `place`.

    `layers` has one row per layer: its `lattice`, its zero-based `place`, the lattice `size` in layers,
    and `arcs` with a `source` state, a `target` state and a non-negative integer `cost`. Paths start and
    end in state 0. Ties go to the path with the lexicographically smallest choices. A lattice with no
    path produces no rows.
    """
    if run_layers < 2:
        raise ValueError("a run has at least two layers")
    routes_type = ddl_to_arrow_schema(f"routes {_ROUTES}").types[0]

    def solve(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        find_routes_cached = lru_cache(_RUN_CACHE_SIZE)(_find_best_routes)
        for batch in batches:
            runs, sizes = batch.flatten()
            routes = [
                find_routes_cached(run, size == 1)
                for run, size in zip(_serialize_runs(runs), sizes.to_pylist())
            ]
            yield pa.array(routes, routes_type)

    run_index = F.expr(f"place DIV {run_layers}")
    n_runs = F.expr(f"(size - 1) DIV {run_layers} + 1")
    runs = layers.groupBy(
        "lattice", run_index.alias("place"), n_runs.alias("size")
    ).agg(
        F.sort_array(F.collect_list(F.struct(layers["place"], "arcs")))["arcs"].alias(
            "arcs"
        )
    )
    solved_runs = stored(
        runs.withColumn("arcs", F.arrow_udf(solve, _ROUTES)(F.struct("arcs", "size")))
    )
    run_choices = solved_runs.filter("size = 1").withColumn("choice", F.lit(0))
    partial_runs = solved_runs.filter("size > 1")
    if not partial_runs.isEmpty():
        outer_paths = find_shortest_paths(partial_runs, run_layers)
        run_choices = run_choices.unionByName(
            join_inner(partial_runs, outer_paths, ["lattice", "place"])
        )
    steps = run_choices.selectExpr(
        "lattice", "place", "posexplode(get(arcs, choice).choices) AS (step, choice)"
    )
    return steps.selectExpr(
        "lattice", f"place * {run_layers} + step AS place", "choice"
    )


def shortest_path_choices(
    kinds: Column, arcs_by_kind: Mapping[str, Sequence[Arc]]
) -> Column:
    """Return the `find_shortest_paths` choices for a lattice that fits in one array of layer `kinds`.

    Kind names must not contain commas. The result is null for a lattice with no path.
    """

    def find_choices(joined_kinds: str) -> list[int] | None:
        solver = AuctionSolver(
            [arcs_by_kind[kind] for kind in joined_kinds.split(",")], 0
        )
        return solver.trace(0) if solver.converge(0) < math.inf else None

    def solve(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        find_choices_cached = lru_cache(_RUN_CACHE_SIZE)(find_choices)
        for batch in batches:
            yield pa.array(
                [
                    find_choices_cached(joined_kinds)
                    for joined_kinds in batch.to_pylist()
                ],
                pa.list_(pa.int32()),
            )

    return F.arrow_udf(solve, "array<int>")(F.array_join(kinds, ","))


class AuctionSolver:
    """Maintains node prices for shortest paths to one `destination` state after a lattice's last layer."""

    def __init__(self, layers: Sequence[Sequence[Arc]], destination: int):
        states = range(
            1 + max([destination, *(max(arc[:2]) for arcs in layers for arc in arcs)])
        )
        self._leaving = [[[] for _ in states] for _ in layers]
        for outgoing, arcs in zip(self._leaving, layers):
            for choice, (source, target, cost) in enumerate(arcs):
                outgoing[source].append((choice, target, cost))
        # Initialize prices to a lower bound: every path pays at least the minimum arc cost of each layer.
        self.prices = [[0 if state == destination else math.inf for state in states]]
        lower_bound = 0
        for arcs in reversed(layers):
            lower_bound += min((cost for _, _, cost in arcs), default=0)
            self.prices.append([lower_bound] * len(states))
        self.prices.reverse()

    def converge(self, origin: int) -> float:
        """Run the auction from `origin` and return the shortest path cost, or infinity if there is no path."""
        path, prices = [origin], self.prices
        while len(path) < len(prices) and prices[0][origin] < math.inf:
            depth, state = len(path) - 1, path[-1]
            min_bid, best_target = math.inf, None
            for _, target, cost in self._leaving[depth][state]:
                if (bid := cost + prices[depth + 1][target]) < min_bid:
                    min_bid, best_target = bid, target
            if prices[depth][state] == min_bid:
                path.append(best_target)
            else:
                prices[depth][state] = min_bid
                del path[max(depth, 1) :]
        return prices[0][origin]

    def trace(self, origin: int) -> list[int]:
        """Return the index of the first tight arc in each layer. Prices must have converged for `origin`.

        No backtracking is needed: the auction always tries the first tight arc and raises dead-end prices.
        """
        choices, state = [], origin
        for outgoing, prices, next_prices in zip(
            self._leaving, self.prices, self.prices[1:]
        ):
            tight_arcs = [
                (i, target)
                for i, target, cost in outgoing[state]
                if prices[state] == cost + next_prices[target]
            ]
            choice, state = tight_arcs[0]
            choices.append(choice)
        return choices


def _serialize_runs(runs: pa.Array) -> Iterator[bytes]:
    """Serialize each run's arcs as (layer, source, target, cost) rows, giving a hashable cache key."""
    layers = runs.flatten()
    layers_per_run, arcs_per_layer = (
        pc.list_value_length(lists).to_numpy() for lists in (runs, layers)
    )
    fields = (
        layers.flatten().field(name).to_numpy() for name in ("source", "target", "cost")
    )
    arcs = np.column_stack(
        [concat_ranges(0, layers_per_run).repeat(arcs_per_layer), *fields]
    )
    offsets = sizes_to_offsets(list_sums(arcs_per_layer, layers_per_run)).tolist()
    return (arcs[start:end].tobytes() for start, end in zip(offsets, offsets[1:]))


def _find_best_routes(packed: bytes, is_whole: bool) -> list[Route]:
    """Return the shortest route across a run for each connected pair of states, sorted by arc choices."""
    arcs = np.frombuffer(packed, np.int64).reshape(-1, 4).tolist()
    layers = [[] for _ in range(arcs[-1][0] + 1)]
    for layer, *arc in arcs:
        layers[layer].append(arc)
    origins = {0} if is_whole else {source for source, _, _ in layers[0]}
    routes = []
    for destination in {0} if is_whole else {target for _, target, _ in layers[-1]}:
        solver = AuctionSolver(layers, destination)
        for origin in origins:
            if (cost := solver.converge(origin)) < math.inf:
                routes.append((origin, destination, cost, solver.trace(origin)))
    return sorted(routes, key=lambda route: route[3])
