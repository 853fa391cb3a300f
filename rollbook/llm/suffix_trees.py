"""Deduplicate passages at the word level using prefix-partitioned suffix trees.

Suffixes are partitioned as in Mansour et al., "ERA: Efficient Serial and Parallel Suffix Tree Construction
for Very Long Strings" (2011): by their first word, then by progressively longer prefixes if a group would
not fit in memory. Each group is a subtree of the corpus's suffix tree and is built independently.

The tree is sparse: it contains only suffixes that start at a shared anchor (see `pieces`), and every repeated
window contains such an anchor. Leaves under an internal node share a prefix as long as the node's depth.
Extending these matches as far left as possible and merging overlaps gives the maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.anchors import WindowConfig, WordSymbols
from rollbook.llm.arrays import encode, to_list_array, list_sums, sizes_to_offsets
from rollbook.llm.batches import Columns
from rollbook.llm.blocks import partition_into_blocks
from rollbook.llm.pieces import (
    MAX_VARIANTS,
    find_candidate_segments,
    remove_spans,
    to_document_spans,
    search_groups,
)
from rollbook.llm.spans import Intervals, merge_intervals, remove_intervals
from rollbook.llm.stages import stored
from rollbook.llm.words import Words, get_text_buffers
from rollbook.plans import measured

_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start long, end long>>"


class SuffixTree(NamedTuple):
    """A compacted trie: the `parent` and string `depth` of each internal node, and each leaf's parent."""

    parent: np.ndarray
    depth: np.ndarray
    leaf_parent: np.ndarray


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 20,
    keep_layout: bool = True,
    group_size: int = 1024,
    max_variants: int = MAX_VARIANTS,
) -> DataFrame:
    """Remove from each `text` every sequence of `min_words` words that also starts earlier in the corpus.

    Earlier means under a smaller `doc_id`, or at a smaller offset in the same document; matches are computed
    on the original input. Each output row has `doc_id`, the remaining `text`, `n_words`, `n_removed` and the
    maximal `removed` spans in words, end exclusive. Words are removed along with their trailing whitespace.
    If `keep_layout` is false, the remaining words are joined by single spaces.

    A null text is treated as empty. Rows with a null id are excluded from matching and keep all their words.
    Rows that share an id count as one document, so duplicate rows get identical results. Other columns are
    ignored.
    """
    if min_words < 1:
        raise ValueError("a repeat has at least one word")
    windows = WindowConfig(
        WordSymbols, min_words, gram=max(1, 2 * min_words // 5), within=True
    )
    blocks = partition_into_blocks(
        docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    )
    segments, resolved_spans = find_candidate_segments(blocks, windows, max_variants)
    subtrees = partition_by_prefix(segments, windows.gram, group_size)
    spans = search_groups(
        blocks, subtrees, "prefix", _find_repeated_spans, windows, rows=2**15
    )
    return remove_spans(
        blocks,
        spans.union(resolved_spans),
        partial(_remove_marked_spans, keep_layout),
        _RESULT_SCHEMA,
    )


def partition_by_prefix(
    pieces: DataFrame, anchor_words: int, group_size: int
) -> DataFrame:
    """Add a hash of the shortest `prefix` of 1, 2, 4, ... words shared by at most `group_size` suffixes.

    The longest prefix is the anchor. Hot anchors have been extended to a full window, so its group is small.
    """
    words_from_anchor = F.expr("substring_index(string(content), ' ', lead - length)")
    lengths = [
        2**power
        for power in range(anchor_words.bit_length())
        if 2**power < anchor_words
    ]
    prefixes = {
        f"prefix_{n}": F.xxhash64(F.substring_index(words_from_anchor, " ", n))
        for n in lengths
    }
    suffixes = pieces.withColumns(prefixes).withColumnRenamed("key", "prefix")
    all_prefixes = suffixes.select(
        F.explode(F.array(*prefixes).cast("array<long>")).alias("crowded")
    )
    prefix_counts = all_prefixes.groupBy("crowded").count()
    hot_prefixes = measured(stored(prefix_counts.filter(F.col("count") > group_size)))
    for prefix_col in reversed(prefixes):
        joined = suffixes.join(
            hot_prefixes.withColumnRenamed("crowded", prefix_col), prefix_col, "left"
        )
        suffixes = joined.withColumn(
            "prefix", F.nvl2("count", "prefix", prefix_col)
        ).drop("count", prefix_col)
    return suffixes.drop("hot")


def build_suffix_tree(
    word_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> SuffixTree:
    """Build the tree of the suffixes of `word_ids` that begin at `starts`, top-down, one word per level.

    Leaves that share the next word descend together. If they are all of their node's leaves, its depth
    increases; otherwise they form a new child. A leaf stops once its suffix is unique or exhausted.
    """
    parent, depth, size = np.zeros((3, len(starts) + 1), np.int64)
    leaf_parent = np.zeros(len(starts), np.int64)
    active = np.arange(len(starts))
    n_nodes, level = 1, 0
    while len(active := active[lengths[active] > level]):
        edge_ids, edges = encode(
            leaf_parent[active] << 31 | word_ids[starts[active] + level]
        )
        targets = edges.to_numpy() >> 31
        leaf_counts = np.bincount(edge_ids)
        splits = np.flatnonzero((leaf_counts > 1) & (leaf_counts != size[targets]))
        new_nodes = np.arange(n_nodes, n_nodes + len(splits))
        parent[new_nodes], size[new_nodes] = targets[splits], leaf_counts[splits]
        targets[splits], n_nodes, level = new_nodes, n_nodes + len(splits), level + 1
        depth[targets[leaf_counts > 1]] = level
        shares_edge = leaf_counts[edge_ids] > 1
        active = active[shares_edge]
        leaf_parent[active] = targets[edge_ids[shares_edge]]
    return SuffixTree(parent[:n_nodes], depth[:n_nodes], leaf_parent)


def _find_repeated_spans(
    windows: WindowConfig, pieces: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    yield to_document_spans(pieces, _find_anchor_repeats(pieces, windows))


def _find_anchor_repeats(pieces: pa.RecordBatch, windows: WindowConfig) -> Intervals:
    """Return the interval around each anchor that matches an earlier occurrence for at least one window."""
    tokens = pc.split_pattern(pieces["content"], b" ")
    word_ids = encode(tokens.flatten())[0]
    lengths = pieces["length"].to_numpy()
    anchor_offsets = pieces["lead"].to_numpy().astype(np.int64)
    anchors = sizes_to_offsets(lengths)[:-1] + anchor_offsets
    tree = build_suffix_tree(word_ids, anchors, lengths - anchor_offsets)

    doc_ranks = (
        pc.rank(pieces["doc_id"], tiebreaker="dense").to_numpy().astype(np.int64)
    )
    corpus_positions = (
        doc_ranks << 31
        | pc.list_element(pieces["starts"], 0).to_numpy() + anchor_offsets
    )
    leaves = np.flatnonzero(tree.depth[tree.leaf_parent] >= windows.gram)
    nodes = tree.leaf_parent[leaves]
    contexts = np.zeros(len(leaves), np.int64)
    intervals = []
    for extension in range(windows.size - windows.gram + 1):
        # With `extension` matching words on the left, a node needs this depth to complete a window.
        min_depth = windows.size - extension
        nodes = np.where(
            tree.depth[tree.parent[nodes]] >= min_depth, tree.parent[nodes], nodes
        )
        is_deep = tree.depth[nodes] >= min_depth
        members, (group_ids, group_keys) = leaves[is_deep], encode(
            nodes[is_deep] << 31 | contexts[is_deep]
        )
        earliest = np.full(len(group_keys), 2**63 - 1)
        np.minimum.at(earliest, group_ids, corpus_positions[members])
        duplicates = members[corpus_positions[members] > earliest[group_ids]]
        intervals.append(
            (
                duplicates,
                anchor_offsets[duplicates] - extension,
                anchor_offsets[duplicates] + min_depth,
            )
        )

        can_extend = anchor_offsets[leaves] > extension
        leaves = leaves[can_extend]
        nodes = nodes[can_extend]
        contexts = encode(
            contexts[can_extend] << 31 | word_ids[anchors[leaves] - extension - 1]
        )[0]
    return merge_intervals(Intervals(*map(np.concatenate, zip(*intervals))))


def _remove_marked_spans(
    keep_layout: bool, texts: pa.Array, marks: Intervals
) -> Columns:
    words = Words(texts)
    marks = merge_intervals(marks)
    start_words = words.first[marks.row] + marks.start
    end_words = words.first[marks.row] + marks.end
    if keep_layout:
        data, offsets = get_text_buffers(texts)
        row_starts = words.text_offsets[marks.row]
        word_offsets = np.append(words.starts, len(words.data))
    else:
        data, word_offsets = words.spaced
        offsets = np.append(word_offsets[words.first], len(data))
        row_starts = offsets[marks.row]
    ends = np.minimum(word_offsets[end_words] - row_starts, np.diff(offsets)[marks.row])
    deduped = remove_intervals(
        data,
        offsets,
        Intervals(marks.row, word_offsets[start_words] - row_starts, ends),
    ).view(pa.string())
    span_counts = np.bincount(marks.row, minlength=len(texts))
    return {
        "text": deduped if keep_layout else pc.ascii_rtrim(deduped, " "),
        "n_words": words.counts,
        "n_removed": list_sums(marks.end - marks.start, span_counts),
        "removed": to_list_array(marks.as_structs(), span_counts),
    }
