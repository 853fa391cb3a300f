"""Deduplicate byte substrings across documents using suffix arrays.

Segments that share an anchor (see `pieces`) are concatenated into one text, whose suffix array is built by
Lyndon-prefix grouping (see `lyndon`). Suffixes that start with the same window are adjacent in the array.
An anchor with too many distinct segments is split using longer anchors, with one suffix array per subgroup.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.anchors import ByteSymbols, WindowConfig
from rollbook.llm.arrays import (
    encode,
    to_list_array,
    list_sums,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
)
from rollbook.llm.batches import Columns, slice_by_size
from rollbook.llm.blocks import partition_into_blocks
from rollbook.llm.hashing import combine, uint64_windows
from rollbook.llm.lyndon import build_suffix_arrays
from rollbook.llm.pieces import (
    SPAN_SCHEMA,
    resegment,
    deduplicate_segments,
    remove_spans,
    to_document_spans,
    search_anchors,
    route_spans_to_blocks,
)
from rollbook.llm.spans import Intervals, merge_intervals, remove_intervals
from rollbook.llm.stages import stored
from rollbook.llm.words import copy_slices, wrap_texts, get_text_buffers
from rollbook.plans import measured

_SYMBOLS_PER_BATCH = 2**20
_RESULT_SCHEMA = "kept binary, n_bytes long, n_removed long, removed array<struct<start long, end long>>"


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 50,
    max_variants: int = 2**14,
    group_size: int = 64,
) -> DataFrame:
    """Remove from each `text` every substring of `min_bytes` UTF-8 bytes that occurs under a smaller `doc_id`.

    Each output row has `doc_id`, the `kept` bytes (removal may split a multi-byte character), `n_bytes`,
    `n_removed` and the maximal `removed` spans, end exclusive. Matches are computed on the original input and
    never cross document boundaries; repeats within a single document are kept. A null text is treated as
    empty. Rows with a null id are excluded from matching and keep all their bytes. Rows that share an id,
    including duplicate rows, are not deduplicated against each other and each get their own result. Other
    columns are ignored.

    `max_variants` limits the segments per anchor sent to a task. `group_size` limits the segments per suffix
    array as long as their anchor can still be extended. Neither affects the result.
    """
    if min_bytes < 1:
        raise ValueError("a repeat has at least one byte")
    windows = WindowConfig(
        ByteSymbols, min_bytes, gram=max(1, 4 * min_bytes // 7), within=False
    )
    docs = docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        "string(text) AS text",
        "xxhash64(string(text)) AS text_key",
    )
    blocks = partition_into_blocks(docs)
    duplicates = _find_exact_duplicate_spans(docs, min_bytes)
    join_keys = ["doc_id", "text_key"]
    originals = partition_into_blocks(
        docs.join(measured(duplicates.select(join_keys)), join_keys, "left_anti"),
        blocks.count,
    )
    spans = search_anchors(
        originals, windows, partial(_search_batch, group_size), max_variants
    )
    return remove_spans(
        blocks,
        spans.union(route_spans_to_blocks(duplicates, blocks.count)),
        _rewrite_texts,
        _RESULT_SCHEMA,
    )


def _find_exact_duplicate_spans(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Return a full-text span for each exact duplicate of an earlier document. These add no new windows."""
    digests = docs.selectExpr(
        "doc_id",
        "text_key",
        "octet_length(text) AS length",
        "unhex(sha2(text, 256)) AS digest",
    )
    digests = stored(digests.filter(F.col("length") >= min_bytes))
    digest_stats = digests.groupBy("digest").agg(
        F.min("doc_id").alias("earliest"), F.count("*").alias("n")
    )
    duplicates = digests.join(
        stored(digest_stats.filter("n > 1")).hint("merge"), "digest"
    ).filter("doc_id > earliest")
    return stored(
        duplicates.withColumn("starts", F.array(F.lit(0))).select(SPAN_SCHEMA.names)
    )


def _search_batch(
    group_size: int, windows: WindowConfig, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    groups, sizes = [], []
    while True:
        segments, duplicates = deduplicate_segments(batch, within=False)
        yield duplicates.select(SPAN_SCHEMA.names)
        segments = segments.filter(_may_match(segments, windows))
        keys = segments["key"].to_numpy()
        next_windows = windows.with_longer_anchors()
        order = np.argsort(keys)
        run_starts, counts = find_runs(keys[order])
        oversized = (counts > group_size) & (next_windows is not None)
        ready = segments.take(
            order[concat_ranges(run_starts[~oversized], counts[~oversized])]
        )
        groups.append(ready.append_column("gram", pa.repeat(windows.gram, len(ready))))
        sizes.append(counts[~oversized])
        if not oversized.any():
            break
        batch = resegment(
            segments.take(
                order[concat_ranges(run_starts[oversized], counts[oversized])]
            ),
            next_windows,
        )
        windows = next_windows
    yield from _find_repeats_in_groups(
        pa.concat_batches(groups), np.concatenate(sizes), windows.size
    )


def _may_match(segments: pa.RecordBatch, windows: WindowConfig) -> np.ndarray:
    """Flag segments whose anchor and the bytes on one side of it match a segment from another document.

    At least half of a window's non-anchor bytes lie on one side, so unflagged segments cannot share a window.
    """
    (data, offsets), context_bytes = (
        get_text_buffers(segments["content"]),
        (windows.size - windows.gram + 1) // 2,
    )
    uint64_view = uint64_windows(data)
    anchors = offsets[:-1] + segments["lead"].to_numpy()
    doc_ids = segments["doc_id"].to_numpy()
    is_candidate = np.zeros(len(segments), bool)
    for starts in (anchors - context_bytes, anchors + windows.gram):
        rows = np.flatnonzero(
            (starts >= offsets[:-1]) & (starts + context_bytes <= offsets[1:])
        )
        hashes = segments["key"].to_numpy()[rows].view(np.uint64)
        for chunk in _leading_bytes(uint64_view, starts[rows], context_bytes):
            hashes = combine(hashes, chunk)
        order = np.argsort(hashes)
        rows, (run_starts, counts) = rows[order], find_runs(hashes[order])
        is_shared = np.minimum.reduceat(
            doc_ids[rows], run_starts
        ) < np.maximum.reduceat(doc_ids[rows], run_starts)
        is_candidate[rows[is_shared.repeat(counts)]] = True
    return is_candidate


def _leading_bytes(
    uint64_view: np.ndarray, starts: np.ndarray, n_bytes: int
) -> list[np.ndarray]:
    return [
        uint64_view[starts + offset] << 8 * max(0, offset + 8 - n_bytes)
        for offset in range(0, n_bytes, 8)
    ]


def _find_repeats_in_groups(
    segments: pa.RecordBatch, counts: np.ndarray, width: int
) -> Iterator[pa.RecordBatch]:
    """Yield repeated spans, batching groups of similar size so that they share suffix sorting passes."""
    group_starts = sizes_to_offsets(counts)[:-1]
    sizes = list_sums(segments["length"].to_numpy(), counts)
    order = np.argsort(sizes, kind="stable")
    for batch_slice in slice_by_size(sizes[order], _SYMBOLS_PER_BATCH, len(order)):
        batch = segments.take(
            concat_ranges(group_starts[order[batch_slice]], counts[order[batch_slice]])
        )
        yield to_document_spans(
            batch, _find_repeated_windows(batch, counts[order[batch_slice]], width)
        )


def _find_repeated_windows(
    segments: pa.RecordBatch, group_sizes: np.ndarray, width: int
) -> Intervals:
    """Return the intervals covered by windows that also occur in an earlier document within the same group."""
    data, offsets = get_text_buffers(wrap_texts(segments["content"], b"", b"\0"))
    symbols = data.astype(np.int32) + 2
    text_offsets = offsets[sizes_to_offsets(group_sizes)]
    symbols[offsets[1:] - 1], symbols[text_offsets[1:] - 1] = 1, 0
    # Every window contains its segment's whole anchor, so encode the anchor as one symbol to halve the text.
    anchors = offsets[:-1] + segments["lead"].to_numpy()
    anchor_lengths = segments["gram"].to_numpy()
    symbols[anchors] = 258 + encode(copy_slices(data, anchors, anchor_lengths))[0]
    positions = np.delete(
        np.arange(len(data)), concat_ranges(anchors + 1, anchor_lengths - 1)
    )
    suffixes = positions[
        build_suffix_arrays(
            symbols[positions], np.diff(np.searchsorted(positions, text_offsets))
        )
    ]

    rows = parent_indices(np.diff(offsets))[suffixes]
    has_full_window = suffixes + width < offsets[rows + 1]
    suffixes = suffixes[has_full_window]
    rows = rows[has_full_window]
    run_starts, counts = find_runs(
        *_leading_bytes(uint64_windows(data), suffixes, width)
    )
    doc_ids = segments["doc_id"].to_numpy()[rows]
    is_duplicate = doc_ids > np.minimum.reduceat(doc_ids, run_starts).repeat(counts)
    starts = suffixes[is_duplicate] - offsets[rows[is_duplicate]]
    return merge_intervals(Intervals(rows[is_duplicate], starts, starts + width))


def _rewrite_texts(texts: pa.Array, marks: Intervals) -> Columns:
    data, offsets = get_text_buffers(texts)
    marks = merge_intervals(marks)
    span_counts = np.bincount(marks.row, minlength=len(texts))
    return {
        "kept": remove_intervals(data, offsets, marks),
        "n_bytes": np.diff(offsets),
        "n_removed": list_sums(marks.end - marks.start, span_counts),
        "removed": to_list_array(marks.as_structs(), span_counts),
    }
