"""Merge intervals and remove them from batches of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rollbook.llm.arrays import list_sums, sizes_to_offsets
from rollbook.llm.words import to_binary_array


class Intervals(NamedTuple):
    """Half-open intervals of symbols, each within the text at index `row`."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def as_structs(self) -> pa.StructArray:
        """Return the `start` and `end` of each interval as an Arrow struct array."""
        return pa.StructArray.from_arrays([self.start, self.end], ["start", "end"])


def merge_intervals(intervals: Intervals) -> Intervals:
    """Merge overlapping or adjacent intervals within each text and return them in sorted order."""
    starts, ends = (
        np.sort(intervals.row.astype(np.int64) << 32 | bound)
        for bound in (intervals.start, intervals.end)
    )
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    return Intervals(starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF)


def remove_intervals(
    data: np.ndarray, offsets: np.ndarray, intervals: Intervals
) -> pa.Array:
    """Remove byte intervals from the texts delimited by `offsets`. Intervals must be sorted and disjoint."""
    bounds = (
        np.column_stack([intervals.start, intervals.end]) + offsets[intervals.row, None]
    )
    run_lengths = np.diff(bounds.ravel(), prepend=0, append=len(data))
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    n_removed = list_sums(
        intervals.end - intervals.start,
        np.bincount(intervals.row, minlength=len(offsets) - 1),
    )
    return to_binary_array(data[keep_mask], offsets - sizes_to_offsets(n_removed))
