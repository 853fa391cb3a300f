"""Vectorized hashing of many short slices of a byte buffer."""

from __future__ import annotations

import numpy as np
import xxhash

from rollbook.llm.arrays import find_runs

# The five primes of the XXH64 specification.
PRIME_1 = np.uint64(0x9E3779B185EBCA87)
PRIME_2 = np.uint64(0xC2B2AE3D27D4EB4F)
PRIME_3 = np.uint64(0x165667B19E3779F9)
PRIME_4 = np.uint64(0x85EBCA77C2B2AE63)
PRIME_5 = np.uint64(0x27D4EB2F165667C5)

LOW_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)
_STRIPE_BYTES = 32
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the XXH64 avalanche step, a bijection in which each output bit depends on every input bit."""
    values = values ^ (values >> 33)
    values *= PRIME_2
    values ^= values >> 29
    values *= PRIME_3
    values ^= values >> 32
    return values


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    values = left * PRIME_1
    values ^= values >> 29
    values *= PRIME_2
    values += right
    return values


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` symbols, given the per-symbol hashes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = combine(hashes[:-step] ^ np.uint64(current_width), hashes[step:])
        current_width += step
    return hashes


def hash_slices(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each slice. Optimized for short slices such as words."""
    lanes = uint64_windows(data)
    hashes = (
        mix_bits(lanes[starts] & _BYTE_MASKS.take(sizes, mode="clip"))
        + sizes.astype(np.uint64) * PRIME_5
    )
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, _STRIPE_BYTES, 8):
        remaining_bytes = sizes[pending] - offset
        tail = lanes[starts[pending] + offset] & _BYTE_MASKS.take(
            remaining_bytes, mode="clip"
        )
        hashes[pending] = mix_bits(hashes[pending] ^ tail)
        pending = pending[remaining_bytes > 8]
    hashes[pending] = _xxh64_per_slice(data, starts[pending], sizes[pending], 0)
    return hashes


def xxh64_slices(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, seed: int
) -> np.ndarray:
    """Compute the standard XXH64 of each slice, vectorized over short slices of equal size."""
    lanes = uint64_windows(data)
    hashes = np.empty(len(starts), np.uint64)
    size_classes = np.minimum(sizes, _STRIPE_BYTES).astype(np.uint8)
    order = np.argsort(size_classes, kind="stable")
    for run_start, count in zip(*find_runs(size_classes[order])):
        indices = order[run_start : run_start + count]
        size = int(size_classes[indices[0]])
        if size < _STRIPE_BYTES:
            hashes[indices] = _short_xxh64(lanes, starts[indices], size, seed)
        else:
            hashes[indices] = _xxh64_per_slice(
                data, starts[indices], sizes[indices], seed
            )
    return hashes


def xxh64_longs(values: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Compute the standard XXH64 of 8-byte values. Spark's `xxhash64(a, b)` hashes `b` with `a`'s hash as seed."""
    return mix_bits(_mix_lane(seeds + PRIME_5 + np.uint64(8), values))


def _mix_lane(state: np.ndarray, lane: np.ndarray) -> np.ndarray:
    return (
        _rotate_left(state ^ _rotate_left(lane * PRIME_2, 31) * PRIME_1, 27) * PRIME_1
        + PRIME_4
    )


def _short_xxh64(
    lanes: np.ndarray, starts: np.ndarray, size: int, seed: int
) -> np.ndarray:
    state = np.full(len(starts), (seed + int(PRIME_5) + size) % 2**64, np.uint64)
    num_lanes, tail_bytes = divmod(size, 8)
    for lane_index in range(num_lanes):
        state = _mix_lane(state, lanes[starts + 8 * lane_index])
    tail = lanes[starts + 8 * num_lanes]
    if tail_bytes >= 4:
        state = (
            _rotate_left(state ^ (tail & 0xFFFFFFFF) * PRIME_1, 23) * PRIME_2 + PRIME_3
        )
        tail >>= 32
    for _ in range(tail_bytes % 4):
        state = _rotate_left(state ^ (tail & 0xFF) * PRIME_5, 11) * PRIME_1
        tail >>= 8
    return mix_bits(state)


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return (values << bits) | (values >> (64 - bits))


def _xxh64_per_slice(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, seed: int
) -> np.ndarray:
    view = memoryview(data)
    bounds = zip(starts.tolist(), (starts + sizes).tolist())
    return np.array(
        [xxhash.xxh64_intdigest(view[start:end], seed) for start, end in bounds],
        np.uint64,
    )
