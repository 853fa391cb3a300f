"""Select anchors in text so that identical windows always have identical anchors.

A window's anchor is its minimizer (Roberts et al., 2004): the smallest n-gram in the window under a
fixed pseudo-random ordering. Adjacent windows usually share a minimizer. A segment is the span of text
covered by the windows that share an anchor, and every window belongs to exactly one segment.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rollbook.llm.arrays import concat_ranges, find_runs
from rollbook.llm.hashing import PRIME_1, combine, mix_bits, uint64_windows
from rollbook.llm.words import Words, copy_slices, get_text_buffers


class SymbolSequence(ABC):
    """A batch of texts as one flat symbol sequence. `codes[i]` encodes the `step` symbols starting at `i`."""

    codes: np.ndarray
    step: int
    first: np.ndarray
    counts: np.ndarray

    @abstractmethod
    def cut(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return slices of the sequence as bytes. Slices are equal if and only if their symbols are."""


class ByteSymbols(SymbolSequence):
    """Texts represented as a sequence of UTF-8 bytes."""

    def __init__(self, texts: pa.Array, gram: int):
        self._data, offsets = get_text_buffers(texts)
        self.step = min(gram, 8)
        self.first = offsets[:-1]
        self.counts = np.diff(offsets)
        self.codes = uint64_windows(self._data)[:-1] & np.uint64(
            2 ** (8 * self.step) - 1
        )

    def cut(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        return copy_slices(self._data, starts, lengths)


class WordSymbols(SymbolSequence):
    """Texts represented as a sequence of words, ignoring differences in whitespace."""

    def __init__(self, texts: pa.Array, gram: int):
        self._words = words = Words(texts)
        self.codes = words.hashes()
        self.step = 1
        self.first = words.first
        self.counts = words.counts

    def cut(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        data, offsets = self._words.spaced
        return copy_slices(
            data, offsets[starts], offsets[starts + lengths] - offsets[starts] - 1
        )


@dataclass(frozen=True)
class WindowConfig:
    """Sliding window settings for duplicate detection.

    A window of `size` symbols is a duplicate if it occurs in an earlier document or, when `within`
    is set, earlier in the same document.
    """

    symbols: type[ByteSymbols] | type[WordSymbols]
    size: int
    gram: int
    within: bool

    def read(self, texts: pa.Array) -> SymbolSequence:
        """Convert the texts to a symbol sequence."""
        return self.symbols(texts, self.gram)

    def with_longer_anchors(self) -> WindowConfig | None:
        """Return a copy with half as many symbols outside the anchor, or None if at most one remains.

        At that point a segment extends at most one symbol on each side of its anchor, so the alphabet
        size bounds the number of distinct segments per anchor.
        """
        context_size = (self.size - self.gram) // 2
        return replace(self, gram=self.size - context_size) if context_size else None


class Segments(NamedTuple):
    """Segment positions in a symbol sequence. `key` is the hash of each segment's anchor n-gram."""

    start: np.ndarray
    length: np.ndarray
    anchor: np.ndarray
    key: np.ndarray


def find_segments(symbols: SymbolSequence, config: WindowConfig) -> Segments:
    """Group windows into segments by anchor, skipping windows that cross a document boundary."""
    num_windows = len(symbols.codes) - config.size + 1
    if num_windows <= 0:
        return Segments(*np.zeros((4, 0), np.int64))
    num_candidates = config.size - config.gram + 1
    center_offset = (config.gram - symbols.step) // 2
    # Pack the hash into the high 32 bits and the position into the low 32, so ties go to the leftmost n-gram.
    minimizers = (
        symbols.codes[center_offset : center_offset + num_windows + num_candidates - 1]
        * PRIME_1
    )
    minimizers &= np.uint64(0xFFFFFFFF00000000)
    minimizers |= np.arange(len(minimizers), dtype=np.uint64)
    covered = 1
    while covered < num_candidates:
        shift = min(covered, num_candidates - covered)
        minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])
        covered = covered + shift
    anchors = minimizers.astype(np.int32)

    tail_sizes = np.minimum(symbols.counts, config.size - 1)
    cross_boundary_starts = concat_ranges(
        symbols.first + symbols.counts - tail_sizes, tail_sizes
    )
    anchors[cross_boundary_starts[cross_boundary_starts < num_windows]] = -1
    starts, sizes = find_runs(anchors)
    is_valid = anchors[starts] >= 0
    starts, anchors = starts[is_valid], anchors[starts[is_valid]].astype(np.int64)
    keys = mix_bits(_hash_ngrams(symbols, anchors, config.gram)).view(np.int64)
    return Segments(starts, sizes[is_valid] + config.size - 1, anchors, keys)


def hash_segments(symbols: SymbolSequence, segments: Segments) -> np.ndarray:
    """Hash the full content of each segment."""
    hashes = segments.length.astype(np.uint64)
    last_positions = segments.start + segments.length - symbols.step
    for offset in range(0, segments.length.max(initial=0), symbols.step):
        hashes *= PRIME_1
        hashes ^= symbols.codes.take(
            np.minimum(segments.start + offset, last_positions)
        ) + (hashes >> 32)
    return hashes


def _hash_ngrams(
    symbols: SymbolSequence, positions: np.ndarray, gram: int
) -> np.ndarray:
    hashes = symbols.codes.take(positions)
    for offset in range(symbols.step, gram, symbols.step):
        hashes = combine(
            hashes, symbols.codes.take(positions + min(offset, gram - symbols.step))
        )
    return hashes
