"""Non-recursive suffix array construction using Lyndon-prefix groups.

Based on Baier, "Linear-time Suffix Sorting - A New Approach for Suffix Array Construction" (2016). The
first phase groups suffixes by their longest Lyndon prefix, processing groups in descending order. The
second phase sorts the suffixes within each group, processing groups in ascending order.

The groups of a single text must be processed sequentially, so the work is vectorised across texts with
numpy: each step processes the next group of every text at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from rollbook.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
    sort_order,
)


class _Step(NamedTuple):
    """Finalised groups. A member's suffix is its Lyndon prefix, `repeats` more copies of it, then `rest`."""

    members: np.ndarray
    groups: np.ndarray
    repeats: np.ndarray
    rest: np.ndarray


def build_suffix_arrays(symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the suffix arrays of the texts concatenated in `symbols`, as one flat array of indices into it.

    Each text must end with a 0 sentinel and contain no other 0.
    """
    ranks = np.empty(len(symbols), np.int64)
    offsets = sizes_to_offsets(sizes)
    ranks[offsets[1:] - 1] = offsets[:-1]
    # `rest` is in a lower group and is smaller than the prefix, so suffixes with fewer repeats sort first.
    for members, groups, repeats, rest in reversed(
        list(_lyndon_groups(symbols, sizes))
    ):
        run_starts, counts = find_runs(groups)
        if len(run_starts) < len(members):
            members = members[sort_order(parent_indices(counts), repeats, ranks[rest])]
            groups = concat_ranges(groups[run_starts], counts)
        ranks[members] = groups
    suffix_arrays = np.empty_like(ranks)
    suffix_arrays[ranks] = np.arange(len(ranks))
    return suffix_arrays


class _SuffixGroups:
    """Ordered groups of suffixes, each identified by its start index in the suffix array.

    Member lists are written when a group is created and use lazy deletion: a suffix that moves to another
    group stays in the old list and is skipped on read, so moves need no search. Each move consumes a
    finalised suffix, so the lists need at most twice the length of the text.
    """

    def __init__(self, symbols: np.ndarray, sizes: np.ndarray):
        n_symbols = len(symbols)
        text_ids = parent_indices(sizes)
        self.of, self._end, self._ending_at = np.empty((3, n_symbols + 1), np.int64)
        self._list_start, self._list_size = np.empty((2, n_symbols), np.int64)
        self._lists = np.empty(2 * n_symbols, np.int64)
        self._listed = 0
        order = sort_order(text_ids, symbols)
        self._create(order, *find_runs(text_ids, symbols[order]))

    def below(self, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the groups that end at `ends`, and their members in text order."""
        groups = self._ending_at[ends]
        sizes = self._list_size[groups]
        candidates = self._lists[concat_ranges(self._list_start[groups], sizes)]
        return groups, candidates[self.of[candidates] == groups.repeat(sizes)]

    def promote(self, suffixes: np.ndarray, child_counts: np.ndarray) -> None:
        """Split suffixes into new groups at the end of their old ones, ordered by ascending `child_counts`."""
        order = sort_order(self.of[suffixes], child_counts)
        suffixes = suffixes[order]
        old_groups = self.of[suffixes]
        run_starts, n_moved = find_runs(old_groups)
        ends = self._end[old_groups[run_starts]] - n_moved
        is_nonempty = ends > old_groups[run_starts]
        self._close(old_groups[run_starts][is_nonempty], ends[is_nonempty])
        run_starts, sizes = find_runs(old_groups, child_counts[order])
        self._create(suffixes, concat_ranges(ends, n_moved)[run_starts], sizes)

    def _create(
        self, members: np.ndarray, groups: np.ndarray, sizes: np.ndarray
    ) -> None:
        self.of[members] = groups.repeat(sizes)
        self._close(groups, groups + sizes)
        self._list_start[groups], self._list_size[groups] = (
            self._listed + sizes_to_offsets(sizes)[:-1],
            sizes,
        )
        self._lists[self._listed : self._listed + len(members)] = members
        self._listed += len(members)

    def _close(self, groups: np.ndarray, ends: np.ndarray) -> None:
        self._end[groups], self._ending_at[ends] = ends, groups


def _lyndon_groups(symbols: np.ndarray, sizes: np.ndarray) -> Iterator[_Step]:
    """Finalise and yield the groups in descending order.

    Unprocessed suffixes form a doubly linked list. By the time a group is processed, all higher groups have
    been unlinked, so a member's left neighbour is its previous smaller suffix or a sibling from the same
    group, and its right neighbour is its next smaller suffix. The previous smaller suffix extends its
    prefix with those of the siblings, which moves it up within its group.
    """
    groups = _SuffixGroups(symbols, sizes)
    offsets = sizes_to_offsets(sizes)
    prev_links = np.arange(-1, len(symbols) - 1)
    next_links = np.arange(1, len(symbols) + 1)
    prev_links[offsets[:-1]] = offsets[1:] - 1
    upper_bounds = offsets[1:]
    lower_bounds = offsets[:-1] + 1
    while (is_active := upper_bounds > lower_bounds).any():
        lower_bounds = lower_bounds[is_active]
        upper_bounds, members = groups.below(upper_bounds[is_active])
        group_ids = groups.of[members]
        predecessors = prev_links[members]
        first_sibling = (groups.of[predecessors] != group_ids).nonzero()[0]
        last_sibling = np.append(first_sibling[1:], len(members)) - 1
        prev_smaller = predecessors[first_sibling]
        rest = next_links[members[last_sibling]]
        n_siblings = last_sibling - first_sibling + 1
        next_links[prev_smaller], prev_links[rest] = rest, prev_smaller
        yield _Step(
            members,
            group_ids,
            last_sibling.repeat(n_siblings) - np.arange(len(members)),
            rest.repeat(n_siblings),
        )
        groups.promote(prev_smaller, n_siblings)
