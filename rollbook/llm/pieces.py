"""Shuffle corpus segments that may share a window, and route duplicate spans back to their documents.

Both exact substring deduplicators index only segments whose anchor occurs more than once (see `anchors`);
no other window can be a duplicate. Hashes only partition segments, so a collision never changes a result.

A segment table has one row per document and distinct `content`, with its `starts` offsets in the document,
its `length` and the `lead` before its anchor (all in symbols), and the anchor's `key`. Identical segments
are deduplicated before every shuffle, since all but the earliest are full duplicates. Those rows stay in
the table with null content, as confirmed duplicate spans.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import replace
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rollbook.llm.anchors import (
    Segments,
    SymbolSequence,
    WindowConfig,
    find_segments,
    hash_segments,
)
from rollbook.llm.arrays import (
    encode,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    find_runs,
    sort_order,
    count_values,
)
from rollbook.llm.batches import (
    Columns,
    ddl_to_arrow_schema,
    coalesce_batches,
    to_record_batch,
    slice_texts,
    rebatch_by_key,
)
from rollbook.llm.blocks import (
    Blocks,
    get_block_ids,
    range_buckets_numpy,
    flatten_column,
    partition_into_blocks,
)
from rollbook.llm.exchange import MESSAGE_SCHEMA, Exchange, repartition_groups
from rollbook.llm.spans import Intervals
from rollbook.llm.stages import stored

# An anchor with more distinct segments than this is a hot key; its segments are re-split at longer anchors.
MAX_VARIANTS = 256
# Segments overlap, so they are several times larger than the source text. They are therefore shuffled in
# passes, each of which frees its disk space before the next begins.
SEARCH_PASSES = 2

_DOCUMENT_FIELDS = [("doc_id", pa.int64()), ("text_key", pa.int64())]
_SPAN_FIELDS = [("starts", pa.list_(pa.int32())), ("length", pa.int32())]
SPAN_SCHEMA = pa.schema(_DOCUMENT_FIELDS + _SPAN_FIELDS)
SEGMENT_SCHEMA = pa.schema(
    [
        *SPAN_SCHEMA,
        ("lead", pa.int32()),
        ("key", pa.int64()),
        ("hot", pa.bool_()),
        ("content", pa.binary()),
    ]
)
_REQUEST_SCHEMA = pa.schema(
    {"key": pa.int64(), "variants": pa.int16(), "block": pa.int32()}
)
_RESPONSE_SCHEMA = pa.schema({"key": pa.int64(), "hot": pa.bool_()})
# Messages are bucketed (`shelf`) by search pass; these buckets hold hot segments and confirmed duplicates.
_HOT, _SETTLED = -1, -2
_BUCKETED_MESSAGE_SCHEMA = MESSAGE_SCHEMA.append(pa.field("shelf", pa.int32()))
_SEGMENTS_PER_BATCH = 2**15

SearchFunction = Callable[[WindowConfig, pa.RecordBatch], Iterable[pa.RecordBatch]]
DeduplicatedBatches = Iterable[tuple[pa.RecordBatch, pa.RecordBatch]]


class Candidates(NamedTuple):
    """Segments to index (`pieces`) and messages with the spans of confirmed duplicates (`settled`)."""

    pieces: DataFrame
    settled: DataFrame


def find_candidate_segments(
    blocks: Blocks, config: WindowConfig, max_variants: int = MAX_VARIANTS
) -> Candidates:
    """Return segments in which identical windows share a `key`, with at most `max_variants` contents per key."""

    def build_segments(text_blocks: Blocks, config: WindowConfig) -> DataFrame:
        def emit(_: int, deduplicated: DeduplicatedBatches) -> pa.Table:
            return pa.Table.from_batches(
                [batch for pair in deduplicated for batch in pair], SEGMENT_SCHEMA
            )

        return stored(
            _segment_at_shared_anchors(
                text_blocks, config, max_variants, emit, SEGMENT_SCHEMA
            )
        )

    segments = build_segments(_with_zero_starts(blocks), config)
    # Search the hot segments again, as short texts in which each window is its own anchor.
    variants, duplicates = _deduplicate_hot_segments(segments.where("hot"))
    segments = segments.where("NOT hot").union(
        build_segments(variants, replace(config, gram=config.size))
    )
    duplicate_spans = (
        segments.where("content IS NULL").select(SPAN_SCHEMA.names).union(duplicates)
    )
    return Candidates(
        segments.where("content IS NOT NULL"),
        route_spans_to_blocks(duplicate_spans, blocks.count),
    )


def search_groups(
    blocks: Blocks,
    segments: DataFrame,
    group_col: str,
    search: SearchFunction,
    config: WindowConfig,
    rows: int,
) -> DataFrame:
    """Run `search` on batches of about `rows` segments, keeping groups intact, and return span messages."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, group_col, rows):
            yield from search(config, batch)

    def run_pass(pass_index: int) -> DataFrame:
        subset = segments.where(F.pmod(group_col, F.lit(SEARCH_PASSES)) == pass_index)
        subset = repartition_groups(
            subset, group_col, blocks.count
        ).sortWithinPartitions(group_col)
        return stored(route_spans_to_blocks(subset, blocks.count, search_partition))

    return reduce(lambda a, b: a.union(b), map(run_pass, range(SEARCH_PASSES)))


def search_anchors(
    blocks: Blocks, config: WindowConfig, search: SearchFunction, max_variants: int
) -> DataFrame:
    """Run `search` on the segments in each anchor key range and return span messages.

    Segments are also shuffled as messages. If an anchor is too hot for one task, its segments are deduplicated
    by content and re-split at longer anchors, until none is hot or the anchors reach their maximum length.
    """
    text_blocks = _with_zero_starts(blocks)
    results = []
    while True:
        spans, hot_segments = _run_search_pass(
            text_blocks, blocks.count, config, search, max_variants
        )
        results += spans
        if hot_segments.isEmpty():
            return reduce(lambda a, b: a.union(b), results)
        (text_blocks, duplicates), config = (
            _deduplicate_hot_segments(stored(hot_segments)),
            config.with_longer_anchors(),
        )
        results.append(route_spans_to_blocks(duplicates, blocks.count))


def resegment(segments: pa.RecordBatch, config: WindowConfig) -> pa.RecordBatch:
    """Split segments into subsegments at the anchors defined by `config`."""
    symbols = config.read(segments["content"])
    subsegments = find_segments(symbols, config)
    return pa.concat_batches(
        list(
            _build_segment_batches(
                segments, symbols, subsegments, np.zeros(len(subsegments.key), bool)
            )
        )
    )


def to_document_spans(segments: pa.RecordBatch, intervals: Intervals) -> pa.RecordBatch:
    """Convert segment-relative intervals to document spans, for every occurrence of the segment."""
    selected = segments.select(SPAN_SCHEMA.names).take(intervals.row)
    sizes = pc.list_value_length(selected["starts"]).to_numpy()
    starts = (
        flatten_column(selected, "starts") + np.repeat(intervals.start, sizes)
    ).astype(np.int32)
    return _replace_columns(
        selected,
        starts=to_list_array(starts, sizes),
        length=intervals.end - intervals.start,
    )


def route_spans_to_blocks(
    rows: DataFrame,
    num_blocks: int,
    find_spans: Callable[..., Iterable[pa.RecordBatch]] = lambda spans: spans,
) -> DataFrame:
    """Apply `find_spans` to the rows and pack the spans into messages addressed to their documents' blocks."""
    span_exchange = Exchange(SPAN_SCHEMA, num_blocks)

    def route_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sender = TaskContext.get().partitionId()
        for spans in coalesce_batches(find_spans(batches), 4 * _SEGMENTS_PER_BATCH):
            yield from span_exchange.send(
                spans, get_block_ids(spans, num_blocks), sender
            ).to_batches()

    return rows.mapInArrow(route_partition, from_arrow_schema(MESSAGE_SCHEMA))


def remove_spans(
    blocks: Blocks,
    spans: DataFrame,
    rewrite: Callable[[pa.Array, Intervals], Columns],
    schema: str,
) -> DataFrame:
    """Apply `rewrite` to each document's text and spans, returning `doc_id` and the `schema` columns.

    `spans` must be packed into messages, as returned by the search functions.
    """
    schema = f"doc_id long, {schema}"
    output_schema = ddl_to_arrow_schema(schema)
    span_exchange = Exchange(SPAN_SCHEMA, blocks.count)

    def rewrite_block(docs: pa.Table, messages: pa.Table) -> pa.Table:
        texts = docs["text"].combine_chunks()
        doc_ids = docs["doc_id"].combine_chunks()
        intervals = _intervals_by_row(docs, pa.table(span_exchange.receive(messages)))
        batches = []
        for rows in slice_texts(texts):
            in_batch = slice(*np.searchsorted(intervals.row, [rows.start, rows.stop]))
            columns = rewrite(
                texts[rows],
                Intervals(
                    intervals.row[in_batch] - rows.start,
                    intervals.start[in_batch],
                    intervals.end[in_batch],
                ),
            )
            batches.append(
                to_record_batch({"doc_id": doc_ids[rows], **columns}, output_schema)
            )
        return pa.Table.from_batches(batches, output_schema)

    by_block = blocks.docs.groupBy("block").cogroup(span_exchange.route(spans))
    return by_block.applyInArrow(rewrite_block, schema)


def _with_zero_starts(blocks: Blocks) -> Blocks:
    return Blocks(blocks.docs.withColumn("starts", F.array(F.lit(0))), blocks.count)


def _deduplicate_hot_segments(hot_segments: DataFrame) -> tuple[Blocks, DataFrame]:
    """Return the earliest segments for each content as text blocks, and the spans of all later duplicates."""
    earliest = stored(
        hot_segments.groupBy("content").agg(F.min("doc_id").alias("earliest"))
    )
    joined = stored(hot_segments.join(earliest.hint("merge"), "content"))
    variants = joined.where("doc_id = earliest").selectExpr(
        "doc_id", "text_key", "starts", "content AS text"
    )
    return partition_into_blocks(variants), joined.where("doc_id > earliest").select(
        SPAN_SCHEMA.names
    )


def _run_search_pass(
    text_blocks: Blocks,
    num_blocks: int,
    config: WindowConfig,
    search: SearchFunction,
    max_variants: int,
) -> tuple[list[DataFrame], DataFrame]:
    """Return messages with the duplicate spans found, and the hot segments that were skipped."""
    segment_exchange = Exchange(SEGMENT_SCHEMA, text_blocks.count)
    span_exchange = Exchange(SPAN_SCHEMA, num_blocks)

    def send_spans(spans: pa.RecordBatch, sender: int) -> pa.Table:
        return span_exchange.send(
            spans.select(SPAN_SCHEMA.names), get_block_ids(spans, num_blocks), sender
        )

    def assign_buckets(block_id: int, deduplicated: DeduplicatedBatches) -> pa.Table:
        tables = [_BUCKETED_MESSAGE_SCHEMA.empty_table()]
        for segments, duplicates in deduplicated:
            keys = segments["key"].to_numpy()
            messages = {_SETTLED: send_spans(duplicates, block_id)}
            buckets = np.where(
                segments["hot"].to_numpy(zero_copy_only=False),
                _HOT,
                keys % SEARCH_PASSES,
            )
            for bucket in (_HOT, *range(SEARCH_PASSES)):
                mask = buckets == bucket
                messages[bucket] = segment_exchange.send(
                    segments.filter(mask),
                    range_buckets_numpy(keys[mask], segment_exchange.count),
                    block_id,
                )
            for bucket, table in messages.items():
                tables.append(
                    table.append_column(
                        "shelf", pa.array(np.full(len(table), bucket, np.int32))
                    )
                )
        return pa.concat_tables(tables)

    def search_key_range(messages: pa.Table) -> pa.Table:
        spans = pa.concat_batches(
            list(search(config, segment_exchange.receive(messages)))
        )
        return send_spans(spans, messages["address"][0].as_py())

    limit = max_variants if config.with_longer_anchors() else np.inf
    bucketed = stored(
        _segment_at_shared_anchors(
            text_blocks, config, limit, assign_buckets, _BUCKETED_MESSAGE_SCHEMA
        ),
        "shelf",
    )

    def read_bucket(bucket: int) -> DataFrame:
        return bucketed.where(F.col("shelf") == bucket).drop("shelf")

    passes = (
        segment_exchange.route(read_bucket(pass_index))
        for pass_index in range(SEARCH_PASSES)
    )
    results = [
        stored(groups.applyInArrow(search_key_range, from_arrow_schema(MESSAGE_SCHEMA)))
        for groups in passes
    ]
    hot_segments = read_bucket(_HOT).mapInArrow(
        lambda batches: map(segment_exchange.receive, batches),
        from_arrow_schema(SEGMENT_SCHEMA),
    )
    return [read_bucket(_SETTLED), *results], hot_segments


def _segment_at_shared_anchors(
    blocks: Blocks,
    config: WindowConfig,
    max_variants: float,
    emit: Callable[[int, DeduplicatedBatches], pa.Table],
    schema: pa.Schema,
) -> DataFrame:
    """Apply `emit` to each block's segments with a shared anchor. `starts` locates each `text` in its document."""
    by_block = blocks.docs.groupBy("block")
    message_schema = from_arrow_schema(MESSAGE_SCHEMA)
    request_exchange = Exchange(_REQUEST_SCHEMA, blocks.count)
    response_exchange = Exchange(_RESPONSE_SCHEMA, blocks.count)

    def send_requests(docs: pa.Table) -> pa.Table:
        block_id, (keys, variant_counts) = docs["block"][
            0
        ].as_py(), _count_anchor_variants(docs, config)
        rows = pa.record_batch(
            [keys, variant_counts, np.full(len(keys), block_id, np.int32)],
            _REQUEST_SCHEMA,
        )
        return request_exchange.send(
            rows, range_buckets_numpy(keys, request_exchange.count), block_id
        )

    def send_responses(requests: pa.Table) -> pa.Table:
        keys, variant_counts, block_ids = (
            column.to_numpy() for column in request_exchange.receive(requests).columns
        )
        is_shared, is_hot = _find_shared_anchors(keys, variant_counts, max_variants)
        rows = pa.record_batch([keys[is_shared], is_hot], _RESPONSE_SCHEMA)
        return response_exchange.send(
            rows, block_ids[is_shared], requests["address"][0].as_py()
        )

    def segment_block(docs: pa.Table, responses: pa.Table) -> pa.Table:
        segments = coalesce_batches(
            _find_shared_segments(docs, response_exchange.receive(responses), config),
            4 * _SEGMENTS_PER_BATCH,
        )
        return emit(
            docs["block"][0].as_py(),
            (deduplicate_segments(batch, config.within) for batch in segments),
        )

    responses = request_exchange.route(
        by_block.applyInArrow(send_requests, message_schema)
    ).applyInArrow(send_responses, message_schema)
    return by_block.cogroup(response_exchange.route(responses)).applyInArrow(
        segment_block, from_arrow_schema(schema)
    )


def _scan_segments(
    docs: pa.Table, config: WindowConfig
) -> Iterator[tuple[pa.RecordBatch, SymbolSequence, Segments]]:
    for batch in docs.filter(pc.is_valid(docs["doc_id"])).to_batches():
        for rows in slice_texts(batch["text"], 2**17):
            symbols = config.read(batch["text"][rows])
            yield batch[rows], symbols, find_segments(symbols, config)


def _count_anchor_variants(
    docs: pa.Table, config: WindowConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct key and its distinct segment count, or 0 if the key occurs only once in the block."""
    keys = [np.zeros(0, np.int64)]
    hashes = [np.zeros(0, np.uint64)]
    for _, symbols, segments in _scan_segments(docs, config):
        keys.append(segments.key)
        hashes.append(hash_segments(symbols, segments))
    keys = np.concatenate(keys)
    hashes = np.concatenate(hashes)
    distinct_keys, counts = count_values(keys)
    is_repeated, key_indices = _match_keys(keys, distinct_keys[counts > 1])
    variant_counts = np.zeros(len(distinct_keys), np.int16)
    distinct_counts = np.bincount(
        key_indices[np.unique(hashes[is_repeated], return_index=True)[1]],
        minlength=np.sum(counts > 1),
    )
    variant_counts[counts > 1] = np.clip(distinct_counts, 1, 2**15 - 1)
    return distinct_keys, variant_counts


def _find_shared_anchors(
    keys: np.ndarray, variant_counts: np.ndarray, limit: float
) -> tuple[np.ndarray, np.ndarray]:
    """Flag keys that occur more than once and, among those, hot keys with more than `limit` segments in total."""
    distinct_keys, counts = count_values(
        np.concatenate([keys, keys[variant_counts > 0]])
    )
    is_shared, key_indices = _match_keys(keys, distinct_keys[counts > 1])
    is_hot = np.bincount(key_indices, np.maximum(variant_counts[is_shared], 1)) > limit
    return is_shared, is_hot[key_indices]


def _match_keys(
    keys: np.ndarray, lookup_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the keys found in `lookup_keys`, and the lookup index of each match."""
    indices = pc.index_in(keys, pa.array(lookup_keys)).fill_null(-1).to_numpy()
    return indices >= 0, indices[indices >= 0]


def _find_shared_segments(
    docs: pa.Table, shared_anchors: pa.RecordBatch, config: WindowConfig
) -> Iterator[pa.RecordBatch]:
    order = np.argsort(shared_anchors["key"].to_numpy())
    keys, is_hot = (
        column.to_numpy(zero_copy_only=False)[order]
        for column in shared_anchors.columns
    )
    # Most keys are not shared, so prefilter on the low bits to avoid a binary search for them.
    prefilter = np.zeros(2**20, bool)
    prefilter[keys & 2**20 - 1] = True
    for batch, symbols, segments in _scan_segments(docs, config):
        candidates = np.flatnonzero(prefilter[segments.key & 2**20 - 1])
        key_indices = np.minimum(
            np.searchsorted(keys, segments.key[candidates]), len(keys) - 1
        )
        is_match = keys[key_indices] == segments.key[candidates]
        text_spans = to_record_batch(
            {**_batch_to_dict(batch), "length": symbols.counts}, SPAN_SCHEMA
        )
        yield from _build_segment_batches(
            text_spans,
            symbols,
            Segments(*(column[candidates[is_match]] for column in segments)),
            is_hot[key_indices[is_match]],
        )


def _build_segment_batches(
    text_spans: pa.RecordBatch,
    symbols: SymbolSequence,
    segments: Segments,
    is_hot: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield record batches for segments of `symbols`, using `text_spans` to locate them in their documents."""
    for offset in range(0, len(is_hot), _SEGMENTS_PER_BATCH):
        batch_slice = slice(offset, offset + _SEGMENTS_PER_BATCH)
        start, length, anchor, key = (column[batch_slice] for column in segments)
        rows = np.searchsorted(symbols.first, start, "right") - 1
        relative_start = start - symbols.first[rows]
        span_columns = _batch_to_dict(
            to_document_spans(
                text_spans, Intervals(rows, relative_start, relative_start + length)
            )
        )
        segment_columns = {
            "lead": anchor - start,
            "key": key,
            "hot": is_hot[batch_slice],
            "content": symbols.cut(start, length),
        }
        yield to_record_batch(span_columns | segment_columns, SEGMENT_SCHEMA)


def deduplicate_segments(
    segments: pa.RecordBatch, within: bool
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return the earliest rows for each content, and rows with null content for the later duplicates.

    Unless `within` enables within-document deduplication, all starts in the earliest document are kept in one row.
    """
    rows = pc.list_parent_indices(segments["starts"]).to_numpy()
    starts = flatten_column(segments, "starts")
    content_ids = encode(segments["content"])[0][rows]
    text_ids = encode(segments["text_key"])[0][rows]
    doc_ranks = (
        pc.rank(segments["doc_id"], tiebreaker="dense")
        .to_numpy()
        .astype(np.int64)[rows]
    )
    order_keys = doc_ranks << 31 | starts if within else doc_ranks
    earliest = np.full(len(segments), 2**63 - 1)
    np.minimum.at(earliest, content_ids, order_keys)
    is_duplicate = order_keys > earliest[content_ids]

    keep_idx = np.flatnonzero(~is_duplicate)
    keep_idx = keep_idx[
        sort_order(content_ids[keep_idx], text_ids[keep_idx], starts[keep_idx])
    ]
    keep_idx = keep_idx[
        find_runs(content_ids[keep_idx], text_ids[keep_idx], starts[keep_idx])[0]
    ]  # Duplicate rows have the same starts
    run_starts, sizes = find_runs(content_ids[keep_idx], text_ids[keep_idx])
    deduplicated = _replace_columns(
        segments.take(rows[keep_idx[run_starts]]),
        starts=to_list_array(starts[keep_idx], sizes),
    )

    dup_idx = np.flatnonzero(is_duplicate)
    dup_idx = dup_idx[
        sort_order(doc_ranks[dup_idx], text_ids[dup_idx], starts[dup_idx])
    ]
    dup_starts = starts[dup_idx]
    dup_ends = starts[dup_idx] + segments["length"].to_numpy()[rows[dup_idx]]
    # Segments of one text never nest, so overlapping segments are consecutive and can be merged.
    span_ids = np.cumsum(dup_starts > np.roll(dup_ends, 1))
    run_starts, sizes = find_runs(doc_ranks[dup_idx], text_ids[dup_idx], span_ids)
    duplicate_spans = _replace_columns(
        segments.take(rows[dup_idx[run_starts]]),
        starts=to_list_array(dup_starts[run_starts], np.ones(len(run_starts), int)),
        length=dup_ends[run_starts + sizes - 1] - dup_starts[run_starts],
        hot=np.zeros(len(run_starts), bool),
        content=pa.nulls(len(run_starts), pa.binary()),
    )
    return deduplicated, duplicate_spans


def _intervals_by_row(docs: pa.Table, spans: pa.Table) -> Intervals:
    join_keys = ["doc_id", "text_key"]
    indexed_docs = docs.select(join_keys).append_column(
        "row", pa.array(np.arange(len(docs)))
    )
    pairs = spans.select(join_keys).append_column(
        "span", pa.array(np.arange(len(spans)))
    )
    pairs = pairs.join(
        indexed_docs, join_keys, join_type="inner", use_threads=False
    ).sort_by("row")
    span_idx = pairs["span"].to_numpy()
    sizes = pc.list_value_length(spans["starts"]).to_numpy()
    starts = flatten_column(spans, "starts")[
        concat_ranges(sizes_to_offsets(sizes)[span_idx], sizes[span_idx])
    ].astype(np.int64)
    lengths = np.repeat(spans["length"].to_numpy()[span_idx], sizes[span_idx])
    return Intervals(
        np.repeat(pairs["row"].to_numpy(), sizes[span_idx]), starts, starts + lengths
    )


def _batch_to_dict(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    return dict(zip(batch.schema.names, batch.columns))


def _replace_columns(
    batch: pa.RecordBatch, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return to_record_batch(
        _batch_to_dict(batch) | columns,
        pa.schema(map(SEGMENT_SCHEMA.field, batch.schema.names)),
    )
