"""Maximum-weight bipartite matching per group, solved within a task using shortest augmenting paths.

Identical rows arrive as one node (`kind`) with a row count (`copies`), making this a transportation problem.
Weights are computed one source at a time, so memory scales with the number of nodes rather than node pairs.

This module is serialized by value for the executors, so it must not import the rest of the package.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

FLOW_TYPE = pa.struct(
    {
        "old_kind": pa.binary(),
        "old_skip": pa.int64(),
        "new_kind": pa.binary(),
        "new_skip": pa.int64(),
        "copies": pa.int64(),
        "n_shared": pa.int32(),
    }
)


def solve_groups(groups: pa.Array) -> pa.Array:
    """Compute each group's flows. A flow pairs `copies` rows of two nodes, starting at their skip offsets."""
    return pa.array(
        [_compute_flows(nodes) for nodes in groups.to_pylist()], pa.list_(FLOW_TYPE)
    )


def solve_transport_problem(
    weight_func: Callable[[int], np.ndarray],
    supply: Sequence[int],
    demand: Sequence[int],
) -> list[Counter]:
    """Return each target's flow by source, maximizing total weight. Total supply must not exceed demand."""
    capacity = np.array(demand)
    potentials = np.zeros(len(demand), np.int64)
    flows = [Counter() for _ in demand]
    for source, remaining in enumerate(supply):
        while remaining:
            distances = potentials - weight_func(source)
            predecessors = np.full(len(capacity), source)
            parent_targets, is_settled = {source: None}, np.zeros(len(capacity), bool)
            # Break distance ties in favor of targets with spare capacity to end the search early.
            while not capacity[
                nearest := int(
                    np.where(
                        is_settled, np.inf, 2 * distances + (capacity == 0)
                    ).argmin()
                )
            ]:
                is_settled[nearest] = True
                for neighbor in [
                    neighbor
                    for neighbor in flows[nearest]
                    if neighbor not in parent_targets
                ]:
                    parent_targets[neighbor], costs = nearest, potentials - weight_func(
                        neighbor
                    )
                    new_distances = distances[nearest] + costs - costs[nearest]
                    predecessors[new_distances < distances], distances = (
                        neighbor,
                        np.minimum(new_distances, distances),
                    )
            potentials[is_settled] += distances[nearest] - distances[is_settled]

            path, target = [], nearest
            while target is not None:
                supplier = int(predecessors[target])
                path.append((supplier, parent_targets[supplier], target))
                target = parent_targets[supplier]
            amount = int(
                min(
                    remaining,
                    capacity[nearest],
                    *(flows[parent][supplier] for supplier, parent, _ in path[:-1]),
                )
            )
            for supplier, parent, target in path:
                flows[target][supplier] += amount
                if parent is not None:
                    flows[parent] -= {supplier: amount}
            remaining, capacity[nearest] = (
                remaining - amount,
                capacity[nearest] - amount,
            )
    return flows


def _compute_flows(nodes: list[dict]) -> list[tuple]:
    sides = (
        [node for node in nodes if node["is_new"] == is_new] for is_new in (False, True)
    )
    sources, targets = sorted(
        sides, key=lambda side: sum(node["copies"] for node in side)
    )
    inverted_index = defaultdict(list)
    for target_id, node in enumerate(targets):
        for feature in node["features"]:
            inverted_index[feature].append(target_id)
    inverted_index, empty = {
        feature: np.array(ids) for feature, ids in inverted_index.items()
    }, np.zeros(0, int)

    def count_shared_features(source: int) -> np.ndarray:
        target_ids = [
            inverted_index.get(feature, empty)
            for feature in sources[source]["features"]
        ]
        return np.bincount(np.concatenate([empty, *target_ids]), minlength=len(targets))

    flows = []
    row_counts = ([node["copies"] for node in side] for side in (sources, targets))
    for target, inflows in zip(
        targets, solve_transport_problem(count_shared_features, *row_counts)
    ):
        for source, n_pairs in sorted(inflows.items()):
            old, new = sorted(
                (sources[source], target), key=lambda node: node["is_new"]
            )
            n_shared = len(set(old["features"]) & set(new["features"]))
            flows.append(
                (old["kind"], old["skip"], new["kind"], new["skip"], n_pairs, n_shared)
            )
            old["skip"], new["skip"] = old["skip"] + n_pairs, new["skip"] + n_pairs
    return flows
