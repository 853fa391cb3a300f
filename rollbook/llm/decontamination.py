"""Detect benchmark contamination in documents using SimHash over sliding windows.

Each benchmark item is fingerprinted over all windows of a size slightly below its length. Documents use the
same window sizes, with a stride small enough that at least one window falls inside any copy of the item.
A multi-index over four 16-bit blocks (Norouzi et al., "Fast Search in Hamming Space with Multi-Index
Hashing", 2012) returns every item window within the Hamming radius. Candidates are then verified with
weighted Jaccard similarity over word shingles. The corpus is only scanned; only matches are materialized.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache, reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.arrays import sizes_to_offsets, concat_ranges
from rollbook.llm.batches import Columns, with_kernel_columns, slice_texts
from rollbook.llm.hashing import LOW_BIT_OF_EACH_BYTE
from rollbook.llm.stages import stored, unused_column_name
from rollbook.llm.words import Words
from rollbook.plans import measured

# Window sizes in words, growing by a factor of about 1.4. Longer items are covered by multiple windows.
WINDOW_SIZES = (1, 2, 3, 4, 6, 8, 11, 16, 22, 32, 45, 64, 90, 127, 180, 255)
MATCH_SCHEMA = (
    "array<struct<item_id long, similarity double, first_word long, n_words long>>"
)

_BLOCKS, _BLOCK_VALUES = 4, 2**16
_PAIRS_PER_BATCH = 2**21
# Up to this many bytes of items, trade a 17x larger index for fewer probes per query.
_SMALL_INDEX_BYTES = 2**20
_ITEM_CACHE_SIZE = 2**10

Shingle = tuple[bytes, ...]
Passage = tuple[float, int, int]


@dataclass(frozen=True)
class MatchConfig:
    """Match criteria and the size in bytes of the benchmark shard that a task holds at a time."""

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 7
    index_bytes: int = 2**25


def find_contamination(
    docs: DataFrame, items: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add `matches` and `contaminated` columns to `docs`, given benchmark `items` with `item_id` and `text`.

    Text is lowercased and punctuation is treated as a word separator; in scripts without spaces each
    character is a word. Each match holds the `item_id`, `similarity` and position (`first_word`, `n_words`)
    of the most similar passage, with ties going to the earliest. Shingles are weighted by the byte length of
    their words, which down-weights short function words. An item shorter than a shingle is a single shingle.

    Null or empty texts, items with no words and an empty benchmark produce no matches. Duplicate items are
    counted once; duplicate documents are each reported. Existing columns with the output names are replaced.
    A benchmark larger than `config.index_bytes` is sharded, with one corpus scan per shard.
    """
    result_df = _with_matches(docs.drop("matches"), items, config, "matches")
    return result_df.withColumn("contaminated", F.size("matches") > 0)


def drop_contaminated(
    docs: DataFrame, items: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag, leaving other rows and all columns unchanged."""
    matches_col = unused_column_name(docs, "matches")
    return (
        _with_matches(docs, items, config, matches_col)
        .filter(F.size(matches_col) == 0)
        .drop(matches_col)
    )


class HammingIndex:
    """Multi-index hash table for finding all fingerprints within a Hamming radius of a query.

    A matching pair differs by at most `radius // 4` bits in one of the four blocks, so each fingerprint is
    indexed, per block, under every value within that distance. A `compact` index stores it once per block
    and probes those values at query time instead.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int, compact: bool = False):
        self._radius = radius
        values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
        masks = values[np.bitwise_count(values) <= radius // _BLOCKS]
        masks, self._probes = (masks[:1], masks) if compact else (masks, masks[:1])
        self._tables = []
        for block in _split_fingerprints(fingerprints):
            keys = (block[:, None] ^ masks).ravel()
            entries = (np.argsort(keys, kind="stable") // len(masks)).astype(np.int32)
            sizes = np.bincount(keys, minlength=_BLOCK_VALUES).astype(np.int32)
            self._tables.append(
                (
                    sizes_to_offsets(sizes).astype(np.int32),
                    sizes,
                    entries,
                    fingerprints[entries],
                )
            )
        max_bucket_size = max(
            int(sizes.max(initial=1)) for _, sizes, _, _ in self._tables
        )
        self._queries_at_once = max(1, _PAIRS_PER_BATCH // max_bucket_size)

    def search(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (query indices, fingerprint indices) for pairs within the radius. Pairs may be duplicated."""
        for batch_start in range(0, len(queries), self._queries_at_once):
            batch = queries[batch_start : batch_start + self._queries_at_once]
            probes = (
                (query_block ^ mask, table)
                for query_block, table in zip(_split_fingerprints(batch), self._tables)
                for mask in self._probes
            )
            for block, (offsets, sizes, entries, fingerprints) in probes:
                counts = sizes.take(block)
                query_indices = np.flatnonzero(counts > 0)
                counts = counts[query_indices]
                slots = concat_ranges(offsets.take(block[query_indices]), counts)
                query_indices = np.repeat(query_indices, counts)
                hits = np.flatnonzero(
                    np.bitwise_count(batch[query_indices] ^ fingerprints[slots])
                    <= self._radius
                )
                yield batch_start + query_indices[hits], entries[slots[hits]]


class WindowFingerprints:
    """Computes SimHash fingerprints of sliding windows over word hashes using per-bit prefix sums."""

    def __init__(self, hashes: np.ndarray):
        # Each sum packs eight counters. They overflow into each other, but a window's difference is exact.
        self._sums = np.zeros((8, len(hashes) + 1), np.uint64)
        for bit, sums in enumerate(self._sums):
            np.cumsum(hashes >> bit & LOW_BIT_OF_EACH_BYTE, out=sums[1:])

    def of_size(self, size: int, stride: int = 1) -> np.ndarray:
        """Return the fingerprint of each `size`-word window that starts at a multiple of `stride`."""
        majority_bias = LOW_BIT_OF_EACH_BYTE * np.uint64(127 - size // 2)
        fingerprints = np.zeros(len(self._sums[0, size::stride]), np.uint64)
        for bit, sums in enumerate(self._sums):
            votes = sums[size::stride] - sums[:-size:stride]
            votes += majority_bias
            votes &= LOW_BIT_OF_EACH_BYTE << 7
            fingerprints |= votes >> (7 - bit)
        return fingerprints


def _with_matches(
    docs: DataFrame, items: DataFrame, config: MatchConfig, name: str
) -> DataFrame:
    """Add matches as column `name`. Shards after the first use separate scans, so a task holds one index."""
    shards = _broadcast_item_shards(items, config.index_bytes)
    no_matches = F.array().cast(MATCH_SCHEMA)
    if (first_shard := next(shards, None)) is None:
        return docs.withColumn(name, no_matches)
    searched_df = with_kernel_columns(
        docs, _ShardSearcher(first_shard, config, name), f"{name} {MATCH_SCHEMA}"
    )
    matches = F.col(name)
    if not (shard_dfs := [_matched_texts(docs, shard, config) for shard in shards]):
        return searched_df.withColumn(name, F.sort_array(F.array_distinct(matches)))
    by_digest_df = (
        reduce(DataFrame.union, shard_dfs)
        .groupBy("digest")
        .agg(F.collect_set("match").alias("more"))
    )
    by_digest_df = measured(stored(by_digest_df))
    merged = F.sort_array(
        F.array_union(matches, F.coalesce(by_digest_df["more"], no_matches))
    )
    joined_df = searched_df.join(
        by_digest_df, _text_digest() == by_digest_df["digest"], "left"
    )
    return joined_df.withColumn(name, merged).drop(
        by_digest_df["digest"], by_digest_df["more"]
    )


def _matched_texts(docs: DataFrame, shard: Broadcast, config: MatchConfig) -> DataFrame:
    """Materialize each `match` for a shard, keyed by text `digest`, then destroy the shard's broadcast."""
    searched_df = with_kernel_columns(
        docs.select("text"),
        _ShardSearcher(shard, config, "matches"),
        f"matches {MATCH_SCHEMA}",
    )
    matched_df = stored(
        searched_df.select("text", F.explode("matches").alias("match")).select(
            _text_digest(), "match"
        )
    )
    shard.destroy()
    return matched_df


def _text_digest() -> Column:
    return F.sha2(F.col("text").cast("string"), 256).alias("digest")


def _broadcast_item_shards(items: DataFrame, shard_bytes: int) -> Iterator[Broadcast]:
    items = items.selectExpr(
        "bigint(item_id) AS item_id", "make_valid_utf8(string(text)) AS text"
    )
    items = items.filter("text != ''").distinct()
    num_shards = math.ceil(
        (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / shard_bytes
    )
    for shard_id in range(num_shards):
        shard = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), num_shards) == shard_id
        ).toArrow()
        if len(shard):
            yield items.sparkSession.sparkContext.broadcast(shard)


def _stride(size: int) -> int:
    return max(1, size // 4)


def _split_fingerprints(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T


def _tokenize(texts: pa.Array) -> Words:
    return Words(pc.utf8_lower(texts), punctuation=False, unspaced=True)


def _build_shingles(words: Words, start: int, end: int, width: int) -> list[Shingle]:
    view = memoryview(words.data)
    bounds = zip(words.starts[start:end].tolist(), words.ends[start:end].tolist())
    tokens = [bytes(view[byte_start:byte_end]) for byte_start, byte_end in bounds]
    return list(zip(*(tokens[offset:] for offset in range(width))))


def _shingle_weights(words: Words, start: int, end: int, width: int) -> np.ndarray:
    """Return the total byte length of each shingle's words, over the word range [`start`, `end`)."""
    prefix_sums = sizes_to_offsets(words.ends[start:end] - words.starts[start:end])
    return prefix_sums[width:] - prefix_sums[:-width]


def _merge_intervals(intervals: Iterable[tuple[int, int]]) -> list[list[int]]:
    """Merge overlapping or adjacent intervals. Both starts and ends must be in ascending order."""
    merged = []
    for low, high in intervals:
        if merged and low <= merged[-1][1]:
            merged[-1][1] = high
        else:
            merged.append([low, high])
    return merged


def _find_surplus_starts(hits: Sequence[Shingle], max_counts: Counter) -> np.ndarray:
    """For each hit, return the latest start of a run ending there in which its shingle exceeds `max_counts`, or -1."""
    positions = defaultdict(list)
    surplus_starts = np.full(len(hits), -1)
    for i, shingle in enumerate(hits):
        if len(positions[shingle]) >= max_counts[shingle]:
            surplus_starts[i] = positions[shingle][-max_counts[shingle]]
        positions[shingle].append(i)
    return surplus_starts


class _ShardSearcher:
    """Matches batches of texts against one benchmark shard, building its indexes lazily."""

    def __init__(self, shard: Broadcast, config: MatchConfig, name: str):
        self._shard = shard
        self._matching = config
        self._name = name

    @cached_property
    def _items(self) -> pa.Array:
        return self._shard.value["text"].combine_chunks()

    @cached_property
    def _indexes(self) -> list[tuple[int, HammingIndex, np.ndarray, np.ndarray]]:
        """Each window size in use, with its Hamming index and every entry's item index and word offset."""
        # A window must fit at any stride alignment, even if the item's first and last words are altered.
        min_lengths = [size + _stride(size) + 1 for size in WINDOW_SIZES[1:]]
        entries = defaultdict(list)
        for rows in slice_texts(self._items):
            items = _tokenize(self._items[rows])
            sizes = np.take(
                WINDOW_SIZES, np.searchsorted(min_lengths, items.counts, "right")
            )
            # The shortest items require an exact match.
            sizes = np.maximum(sizes, np.minimum(items.counts, 4))
            simhash = WindowFingerprints(items.hashes())
            for size in np.unique(sizes[items.counts > 0]).tolist():
                selected = np.flatnonzero(sizes == size)
                window_counts = items.counts[selected] - size + 1
                item_indices = np.repeat(selected, window_counts)
                offsets = concat_ranges(0, window_counts)
                fingerprints = simhash.of_size(size)[
                    items.first[item_indices] + offsets
                ]
                entries[size].append((fingerprints, rows.start + item_indices, offsets))
        radius = self._matching.radius
        compact = self._items.nbytes > _SMALL_INDEX_BYTES
        indexes = []
        for size in sorted(entries):
            fingerprints, item_indices, offsets = map(
                np.concatenate, zip(*entries.pop(size))
            )
            indexes.append(
                (
                    size,
                    HammingIndex(fingerprints, radius, compact),
                    item_indices,
                    offsets,
                )
            )
        return indexes

    @cached_property
    def _shingled(self) -> Callable[[int], tuple[int, int, Counter, int]]:
        """A cached function returning an item's word count, shingle width, shingle counts and total weight."""

        @lru_cache(_ITEM_CACHE_SIZE)
        def get_item_shingles(item_index: int) -> tuple[int, int, Counter, int]:
            words = _tokenize(self._items[item_index : item_index + 1])
            shape = len(words.starts), min(
                self._matching.shingle_words, len(words.starts)
            )
            return (
                *shape,
                Counter(_build_shingles(words, 0, *shape)),
                int(_shingle_weights(words, 0, *shape).sum()),
            )

        return get_item_shingles

    def __call__(self, texts: pa.Array) -> Columns:
        words = _tokenize(texts)
        matches = [[] for _ in range(len(texts))]
        item_ids = self._shard.value["item_id"]
        for (row, item_index), candidates in groupby(
            sorted(self._candidates(words)), lambda candidate: candidate[:2]
        ):
            if passage := self._best_passage(
                words, row, item_index, [start for _, _, start in candidates]
            ):
                matches[row].append((item_ids[item_index].as_py(), *passage))
        return {self._name: matches}

    def _candidates(self, words: Words) -> set[tuple[int, int, int]]:
        """Return candidate matches as (row index, item index, estimated start word) tuples."""
        simhash = WindowFingerprints(words.hashes())
        candidates = set()
        for size, index, item_indices, offsets in self._indexes:
            for windows, entries in index.search(simhash.of_size(size, _stride(size))):
                starts = windows * _stride(size)
                rows = np.searchsorted(words.first, starts + size // 2, "right") - 1
                candidates.update(
                    zip(
                        rows.tolist(),
                        item_indices[entries].tolist(),
                        (starts - offsets[entries]).tolist(),
                    )
                )
        return candidates

    def _best_passage(
        self, words: Words, row: int, item_index: int, starts: Sequence[int]
    ) -> Passage | None:
        """Return the passage near the sorted `starts` most similar to the item, or None if below the threshold.

        A passage starts and ends on a hit (a shingle that also occurs in the item). Every run of hits is
        scored, except those whose overlap is too small or total weight too large to reach the threshold.
        """
        length, width, shingle_counts, item_weight = self._shingled(item_index)
        doc_start = int(words.first[row])
        margin = length // 4
        doc_end = doc_start + int(words.counts[row])
        threshold = self._matching.min_similarity
        best = (0.0, 0, 0)
        intervals = (
            (max(doc_start, start - margin), min(doc_end, start + length + margin))
            for start in starts
        )
        for low, high in _merge_intervals(intervals):
            shingles = _build_shingles(words, low, high, width)
            if not (
                positions := [
                    pos
                    for pos, shingle in enumerate(shingles)
                    if shingle in shingle_counts
                ]
            ):
                continue
            surplus_starts = _find_surplus_starts(
                [shingles[pos] for pos in positions], shingle_counts
            )
            prefix_sums = sizes_to_offsets(_shingle_weights(words, low, high, width))
            start_sums = prefix_sums[:-1][positions]
            end_sums = prefix_sums[1:][positions]
            weights = end_sums - start_sums
            run_ends = np.searchsorted(
                end_sums * threshold, start_sums * threshold + item_weight + 1
            )
            hit_sums = sizes_to_offsets(weights)
            for hit in np.flatnonzero(
                (hit_sums[run_ends] - hit_sums[:-1]) / item_weight >= threshold
            ).tolist():
                run = slice(hit, run_ends[hit])
                intersection = np.cumsum(weights[run] * (surplus_starts[run] < hit))
                similarities = intersection / (
                    item_weight + end_sums[run] - start_sums[hit] - intersection
                )
                if similarities[best_offset := similarities.argmax()] > best[0]:
                    match_start = low + positions[hit]
                    match_end = low + positions[hit + best_offset] + width
                    best = (
                        float(similarities[best_offset]),
                        match_start - doc_start,
                        match_end - match_start,
                    )
                if best[0] == 1:
                    break
            if best[0] == 1:
                break
        return best if best[0] and best[0] >= threshold else None
