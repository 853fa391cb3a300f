"""Vectorized word splitting for text columns, without creating a Python object per word."""

from __future__ import annotations

import unicodedata
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rollbook.llm.arrays import encode, sizes_to_offsets, concat_ranges
from rollbook.llm.hashing import uint64_windows, hash_slices

SPACE = 0x20

# Unicode character name prefixes for scripts written without spaces between words.
_UNSPACED_SCRIPTS = (
    "CJK",
    "HIRAGANA",
    "KATAKANA",
    "HALFWIDTH KATAKANA",
    "THAI",
    "LAO",
    "KHMER",
    "MYANMAR",
)


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def wrap_texts(texts: pa.Array, prefix: bytes, suffix: bytes) -> pa.Array:
    """Add a prefix and a suffix to each text. Nulls are treated as empty."""
    affixes = [pa.scalar(affix, pa.large_binary()) for affix in (prefix, suffix)]
    return pc.binary_join_element_wise(
        *affixes, texts.cast(pa.large_binary()).fill_null(b"")
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and its offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def copy_slices(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Copy possibly overlapping slices of a buffer into an Arrow binary array."""
    return to_binary_array(data[concat_ranges(starts, sizes)], sizes_to_offsets(sizes))


def is_continuation(data: np.ndarray) -> np.ndarray:
    """Return a mask of UTF-8 continuation bytes."""
    return data.view(np.int8) < -64


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Return the bytes with A-Z converted to lowercase."""
    return data + (data - ord("A") < 26) * np.uint8(32)


class Words:
    """Word boundaries for a batch of texts, split on spaces, tabs, line breaks and form feeds.

    With `punctuation=False`, anything other than a Unicode letter, mark or digit is also a separator.
    In that mode, `unspaced` treats each character of a script written without spaces as its own word.
    `starts` and `ends` are byte offsets into `data`, where a line feed is appended to each text.
    `counts` holds each text's word count, and `first` holds the index of its first word.
    """

    def __init__(
        self, texts: pa.Array, punctuation: bool = True, unspaced: bool = False
    ):
        self.data, self.text_offsets = get_text_buffers(wrap_texts(texts, b"", b"\n"))
        data, splits = self.data, ()
        if punctuation:
            self.in_word = (data != SPACE) & (data - 9 > 4)
        else:
            self.in_word = (
                ((data | 32) - ord("a") < 26) | (data - ord("0") < 10) | (data > 127)
            )
            positions, sizes, is_separator, is_unspaced = _classify_non_ascii_chars(
                data
            )
            self.in_word[
                concat_ranges(positions[is_separator], sizes[is_separator])
            ] = False
            if unspaced:
                splits = np.union1d(
                    positions[is_unspaced], positions[is_unspaced] + sizes[is_unspaced]
                )
                splits = splits[self.in_word[splits] & self.in_word[splits - 1]]
        boundaries = np.flatnonzero(np.diff(self.in_word, prepend=False))
        if len(splits):
            boundaries = np.sort(np.concatenate([boundaries, splits, splits]))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        offsets = np.searchsorted(self.starts, self.text_offsets)
        self.first = offsets[:-1]
        self.counts = np.diff(offsets)

    def hashes(self, ignore_case: bool = False) -> np.ndarray:
        """Return a 64-bit hash of each word; `ignore_case` applies only to A-Z."""
        data = lower_ascii(self.data) if ignore_case else self.data
        return hash_slices(data, self.starts, self.ends - self.starts)

    @cached_property
    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """The concatenated words, each followed by one space, and their offsets."""
        data = self.data.copy()
        keep_mask = self.in_word.copy()
        data[self.ends], keep_mask[self.ends] = SPACE, True
        return data[keep_mask], sizes_to_offsets(self.ends - self.starts + 1)


def _classify_non_ascii_chars(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return each non-ASCII character's byte offset, byte length, separator flag and unspaced-script flag."""
    positions = np.flatnonzero(data >= 0xC0)
    sizes = 2 + (data[positions] >= 0xE0).astype(np.int64) + (data[positions] >= 0xF0)
    indices, distinct = encode(
        uint64_windows(data)[positions].view(np.int64) & (1 << 8 * sizes) - 1
    )
    chars = [
        code.to_bytes(4, "little").decode(errors="replace")[0]
        for code in distinct.to_pylist()
    ]
    is_separator = np.array(
        [unicodedata.category(char)[0] not in "LMN" for char in chars], bool
    )
    is_unspaced = np.array(
        [unicodedata.name(char, "").startswith(_UNSPACED_SCRIPTS) for char in chars],
        bool,
    )
    return positions, sizes, is_separator[indices], is_unspaced[indices]
