"""Helpers for ragged arrays: many short lists stored contiguously in a flat NumPy array."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.add.accumulate(sizes, out=offsets[1:], dtype=np.int64)
    return offsets


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.arange(len(sizes)).repeat(sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + (starts - offsets[:-1]).repeat(sizes)


def list_sums(
    values: np.ndarray, sizes: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each list, using 0 for empty lists."""
    sums = np.zeros((len(sizes), *values.shape[1:]), dtype)
    is_nonempty = sizes > 0
    sums[is_nonempty] = np.add.reduceat(
        values, sizes_to_offsets(sizes)[:-1][is_nonempty], dtype=dtype
    )
    return sums


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal rows."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    for values in columns:
        is_boundary[1:-1] |= values[1:] != values[:-1]
    offsets = is_boundary.nonzero()[0]
    return offsets[:-1], offsets[1:] - offsets[:-1]


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    values = np.sort(values)
    starts, sizes = find_runs(values)
    return values[starts], sizes


def encode(values: np.ndarray | pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode values in order of first appearance, returning the indices and the dictionary."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def sort_order(*columns: np.ndarray) -> np.ndarray:
    """Return a stable argsort of non-negative integer columns, with the first as the primary sort key.

    Sorting values is several times faster than sorting indices, so each row is packed with its
    index into a single int64 when they fit.
    """
    num_rows = len(columns[0])
    bit_widths = [int(values.max(initial=0)).bit_length() for values in columns]
    shift = num_rows.bit_length()
    if sum(bit_widths) + shift > 63:
        return np.lexsort(columns[::-1])
    packed = np.arange(num_rows)
    for values, bit_width in zip(columns[::-1], bit_widths[::-1]):
        packed |= values.astype(np.int64, copy=False) << shift
        shift += bit_width
    packed.sort()
    return packed & ((1 << num_rows.bit_length()) - 1)


def find_sorted(keys: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in the sorted `keys`, or `len(keys)` if it is not found."""
    indices = np.searchsorted(keys, targets)
    if len(keys):
        indices[keys.take(indices, mode="clip") != targets] = len(keys)
    return indices


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Build an Arrow ListArray from flat values and list sizes."""
    return pa.ListArray.from_arrays(
        sizes_to_offsets(sizes).astype(np.int32), pa.array(values)
    )
