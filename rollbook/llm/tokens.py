"""Token counting with a public byte-pair encoding (BPE) vocabulary.

Tokens never cross the boundary at a word's leading space, so a text's token count is the sum over its
words. Each task caches per-word token counts and tokenizes only the cache misses.
"""

from __future__ import annotations

import base64
import os
from functools import cached_property
from heapq import heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame

from rollbook.llm.arrays import list_sums, sizes_to_offsets, concat_ranges
from rollbook.llm.batches import Columns, with_kernel_columns
from rollbook.llm.hashing import hash_slices
from rollbook.llm.words import SPACE, get_text_buffers

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
MAX_VOCABULARY_BYTES = 64 * 2**20
# tiktoken is quadratic in the length of a split-pattern match, so longer matches use `_count_bpe_tokens`.
MAX_RUN_LENGTH = 2**14

# Pre-tokenization pattern for GPT-2-style byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Bytes that never start a whitespace character in UTF-8.
_IS_WORD_START_BYTE = ~np.isin(
    np.arange(256), [*range(SPACE + 1), 0xC2, 0xE1, 0xE2, 0xE3]
)
_WORD_CACHE_SIZE = 2**21


def count_tokens(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Add `n_tokens`, the token count of each full `text`; a null text has zero tokens.

    `vocabulary` is the path to a `.tiktoken` rank file and defaults to one in `TOKENIZER_DIR`. Special
    tokens are treated as plain text. The count matches the tokenizer's for any text or word length.
    """
    if not vocabulary and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"name a vocabulary, or set TOKENIZER_DIR to the folder of {DEFAULT_VOCABULARY}"
        )
    path = Path(
        vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    if path.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary")
    rank_file = docs.sparkSession.sparkContext.broadcast(path.read_bytes())
    return with_kernel_columns(docs, _TokenCounter(rank_file), "n_tokens long")


def read_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Parse the contents of a rank file into a mapping from token to rank (token id)."""
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, rank_file.splitlines())
    }


def build_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    """Build a tiktoken encoding from the given token ranks."""
    return tiktoken.Encoding(
        "corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _count_bpe_tokens(piece: bytes, ranks: dict[bytes, int]) -> int:
    """Count BPE tokens by repeatedly merging the lowest-ranked adjacent pair, leftmost first on ties."""
    n_tokens, heap = len(piece), []
    ends = [*range(1, n_tokens + 1), None]
    prev_starts = list(range(-1, n_tokens))

    def push_pair(start: int) -> None:
        if start >= 0 and (end := ends[ends[start]]) and piece[start:end] in ranks:
            heappush(heap, (ranks[piece[start:end]], start, end))

    for start in range(n_tokens):
        push_pair(start)
    while heap:
        _, start, end = heappop(heap)
        if (middle := ends[start]) and ends[middle] == end:
            ends[start], ends[middle], prev_starts[end], n_tokens = (
                end,
                None,
                start,
                n_tokens - 1,
            )
            push_pair(prev_starts[start])
            push_pair(start)
    return n_tokens


class _TokenCounter:
    def __init__(self, rank_file: Broadcast):
        self._rank_file = rank_file

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        return read_ranks(self._rank_file.value)

    @cached_property
    def _tokenizer(self) -> tuple[tiktoken.Encoding, np.ndarray]:
        """The encoding and the byte length of each token, indexed by token id."""
        ranks = self._ranks
        token_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        token_sizes[list(ranks.values())] = list(map(len, ranks))
        return build_encoding(ranks), token_sizes

    @cached_property
    def _memory(self) -> tuple[np.ndarray, np.ndarray]:
        return np.zeros(_WORD_CACHE_SIZE, np.int64), np.zeros(
            _WORD_CACHE_SIZE, np.int32
        )

    def __call__(self, texts: pa.Array) -> Columns:
        data, offsets = get_text_buffers(texts)
        is_separator = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == SPACE)
        is_separator[spaces] = _IS_WORD_START_BYTE[data[spaces + 1]]
        is_separator[offsets - 1] = False
        is_boundary = is_separator.copy()
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        starts = boundaries[:-1]
        sizes = np.diff(boundaries)

        cached_hashes, cached_counts = self._memory
        hashes = hash_slices(data, starts, sizes).view(np.int64)
        slots = hashes & (_WORD_CACHE_SIZE - 1)
        counts = cached_counts[slots]
        misses = np.flatnonzero(cached_hashes[slots] != hashes)
        _, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        starts = starts[misses[first_indices]]
        sizes = sizes[misses[first_indices]]
        counts[misses] = self._lengths(
            data, starts, sizes, is_separator[starts] & (sizes <= MAX_RUN_LENGTH)
        )[inverse]
        cached_hashes[slots[misses]], cached_counts[slots[misses]] = (
            hashes[misses],
            counts[misses],
        )
        return {
            "n_tokens": list_sums(counts, np.diff(np.searchsorted(boundaries, offsets)))
        }

    def _lengths(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        batchable: np.ndarray,
    ) -> np.ndarray:
        """Count tokens per word, encoding space-prefixed `batchable` words together and others separately."""
        counts = np.zeros(len(starts), np.int32)
        token_sizes = self._tokenizer[1]
        joined = (
            data[concat_ranges(starts[batchable], sizes[batchable])]
            .tobytes()
            .decode(errors="replace")
        )
        token_offsets = sizes_to_offsets(token_sizes[self._encode(joined)])
        counts[batchable] = np.diff(
            np.searchsorted(token_offsets, sizes_to_offsets(sizes[batchable]))
        )
        for i in np.flatnonzero(~batchable):
            text = (
                data[starts[i] : starts[i] + sizes[i]]
                .tobytes()
                .decode(errors="replace")
            )
            parts = (
                regex.findall(SPLIT_PATTERN, text)
                if len(text) > MAX_RUN_LENGTH
                else [text]
            )
            counts[i] = sum(map(self._length, parts))
        return counts

    def _length(self, part: str) -> int:
        if len(part) > MAX_RUN_LENGTH:
            return _count_bpe_tokens(part.encode(), self._ranks)
        return len(self._encode(part))

    def _encode(self, text: str) -> np.ndarray:
        return self._tokenizer[0].encode_to_numpy(text, disallowed_special=())
