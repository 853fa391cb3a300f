"""Near-duplicate detection using SimHash fingerprints and exact, tiled Hamming distance comparison.

Fingerprints follow Charikar (2002). They are deduplicated first, so a group of exact duplicates costs one
row. Two fingerprints within the Hamming radius match on at least two of `radius + 2` bit blocks, so distinct
fingerprints are hash-partitioned into cells once per pair of blocks; this misses no edges and keeps the work
linear. Each cell is split into tiles with a single popcount each. Only tiles whose popcounts differ by at
most the radius are paired, and each pair is compared using XOR and popcount.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm.arrays import (
    list_sums,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
)
from rollbook.llm.batches import Columns, with_kernel_columns, coalesce_batches
from rollbook.llm.hashing import LOW_BIT_OF_EACH_BYTE, xxh64_slices
from rollbook.llm.stages import stored
from rollbook.llm.words import Words, lower_ascii
from rollbook.operators import connected_groups
from rollbook.plans import measured

SHINGLE_SEED = 42
_EDGES_PER_BATCH = 2**20
_EDGE_SCHEMA = "source long, target long"


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add the 64-bit SimHash `fingerprint` of each `text`, replacing any existing column of that name.

    Text is split on whitespace and ASCII-lowercased. A bit is set if it is set in the XXH64 hash of more
    than half of the shingles, counting duplicates. A text shorter than `shingle_words` is a single shingle;
    a null text or one without words has fingerprint 0.
    """
    return with_kernel_columns(
        docs, partial(_compute_fingerprints, shingle_words), "fingerprint long"
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, tile_size: int = 1024
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most `radius`. Texts without words share
    fingerprint 0 and are matched like any other. Rows with a null id are matched too; `component_id` is null
    only if every id in the component is null. Duplicate rows are preserved, and other columns are ignored.
    """
    fingerprints = stored(
        with_fingerprints(docs.select("doc_id", "text"), shingle_words).drop("text")
    )
    members = _assign_components(
        fingerprints.withColumnRenamed("doc_id", "member"), radius, tile_size
    )
    min_ids = stored(members.groupBy("root").agg(F.min("member").alias("component_id")))
    components = stored(
        members.join(min_ids, "root").select("fingerprint", "component_id")
    )
    return fingerprints.join(components, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, tile_size: int = 1024
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each group found by `find_near_duplicate_groups`.

    Null ids sort last. Ties, including duplicate rows, are broken by a content hash.
    """
    doc_key = F.struct(
        F.coalesce("doc_id", F.lit(2**63 - 1)).alias("id"),
        F.xxhash64("text").alias("hash"),
    )
    fingerprints = stored(
        with_fingerprints(
            docs.select(doc_key.alias("member"), "text"), shingle_words
        ).drop("text")
    )
    survivors = (
        _assign_components(fingerprints, radius, tile_size)
        .groupBy("root")
        .agg(F.min("member").alias("member"))
    )
    # Join back to the texts only the keys to drop and the few surviving keys that have multiple rows.
    flagged = (
        fingerprints.groupBy("member")
        .count()
        .join(survivors.withColumn("stays", F.lit(True)), "member", "left")
    )
    affected_keys = stored(
        flagged.filter("stays IS NULL OR count > 1").select("member.*", "stays")
    )

    def filter_docs_by_keys(keys: DataFrame, how: str) -> DataFrame:
        keys = measured(keys.drop("stays"))
        return docs.join(
            keys, (doc_key["id"] == keys["id"]) & (doc_key["hash"] == keys["hash"]), how
        )

    unaffected_docs = filter_docs_by_keys(affected_keys, "left_anti")
    tied_keys = affected_keys.filter("stays")
    if tied_keys.isEmpty():
        return unaffected_docs
    dedup_window = Window.partitionBy("member").orderBy(
        F.xxhash64(F.col("row").cast("string"))
    )
    tied_rows = filter_docs_by_keys(tied_keys, "left_semi").select(
        doc_key.alias("member"), F.struct("*").alias("row")
    )
    return unaffected_docs.union(
        tied_rows.withColumn("copy", F.row_number().over(dedup_window))
        .filter("copy = 1")
        .select("row.*")
    )


def find_fingerprint_edges(
    fingerprints: DataFrame, radius: int = 2, tile_size: int = 1024
) -> DataFrame:
    """Return (`source`, `target`) edges between distinct near-duplicate fingerprints.

    The edges form the same connected components as all pairs within `radius` would. Each task reduces its
    matching pairs to a spanning forest, so a dense component produces few edges.
    """
    tiles = stored(_build_tiles(fingerprints, radius, tile_size))
    popcounts = F.explode(F.sequence("ones", F.col("ones") + radius))
    left_tiles = tiles.select(
        "cell",
        F.struct("ones", "tile", "members").alias("left"),
        popcounts.alias("ones"),
    )
    pairs = left_tiles.join(tiles, ["cell", "ones"]).filter(
        "left.ones < ones OR left.tile <= tile"
    )
    pair_keys = ["cell", "ones", "tile", "left.ones", "left.tile"]
    # The spanning forest depends on edge order, so sort to make task retries deterministic.
    return (
        pairs.repartition(*pair_keys)
        .sortWithinPartitions(*pair_keys)
        .selectExpr("left.members AS left", "members AS right")
        .mapInArrow(partial(_compare_tiles, radius), _EDGE_SCHEMA)
        .hint("rebalance", "target")
        .sortWithinPartitions("target", "source")
        .mapInArrow(_build_spanning_forests, _EDGE_SCHEMA)
    )


def _assign_components(
    fingerprints: DataFrame, radius: int, tile_size: int
) -> DataFrame:
    """Return each distinct fingerprint with its smallest `member` and its component's `root` fingerprint."""
    distinct = stored(
        fingerprints.groupBy("fingerprint").agg(F.min("member").alias("member"))
    )
    roots = connected_groups(find_fingerprint_edges(distinct, radius, tile_size))
    joined = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return joined.withColumn("root", F.coalesce("root", "fingerprint"))


def _block_pair_masks(radius: int) -> list[int]:
    if not 0 <= radius <= 62:
        raise ValueError("the radius must be between 0 and 62 bits")
    n_blocks = radius + 2
    blocks = [
        sum(1 << bit for bit in range(first_bit, 64, n_blocks))
        for first_bit in range(n_blocks)
    ]
    return (
        np.array([a | b for a, b in combinations(blocks, 2)], np.uint64)
        .view(np.int64)
        .tolist()
    )


def _build_tiles(fingerprints: DataFrame, radius: int, tile_size: int) -> DataFrame:
    """Group fingerprints by cell and popcount into tiles of up to roughly `tile_size` members."""
    masks = _block_pair_masks(radius)
    cells_per_mask = fingerprints.count() // (4 * tile_size) + 1
    fingerprint = F.col("fingerprint")
    cells = [
        F.pmod(F.xxhash64(fingerprint.bitwiseAND(mask)), cells_per_mask)
        + mask_index * cells_per_mask
        for mask_index, mask in enumerate(masks)
    ]
    bucketed = fingerprints.select(
        fingerprint,
        F.bit_count(fingerprint).alias("ones"),
        F.explode(F.array(*cells)).alias("cell"),
    )
    tile_counts = bucketed.groupBy("cell", "ones").agg(
        F.ceil(F.count("*") / tile_size).alias("tiles")
    )
    return (
        bucketed.join(stored(tile_counts), ["cell", "ones"])
        .groupBy(
            "cell", "ones", F.pmod(F.hash(fingerprint), F.col("tiles")).alias("tile")
        )
        .agg(F.collect_list(fingerprint).alias("members"))
    )


def _compare_tiles(
    radius: int, pairs: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def generate_edges() -> Iterator[pa.RecordBatch]:
        for batch in pairs:
            for pair in zip(batch["left"], batch["right"]):
                left, right = (tile.values.to_numpy() for tile in pair)
                distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
                rows, columns = np.divmod(
                    np.flatnonzero(distances <= radius), len(right)
                )
                differs = left[rows] != right[columns]
                if differs.any():
                    yield pa.record_batch(
                        {
                            "source": left[rows[differs]],
                            "target": right[columns[differs]],
                        }
                    )

    return _build_spanning_forests(generate_edges())


def _build_spanning_forests(
    links: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce each coalesced batch to one edge from every non-root node to the smallest node in its component."""
    for batch in coalesce_batches(links, _EDGES_PER_BATCH):
        nodes, endpoints = np.unique(
            np.concatenate([batch["source"], batch["target"]]), return_inverse=True
        )
        sources, targets = np.split(endpoints, 2)
        roots = np.arange(len(nodes))
        while len(sources):
            np.minimum.at(
                roots, np.maximum(sources, targets), np.minimum(sources, targets)
            )
            while not np.array_equal(roots, grandparents := roots[roots]):
                roots = grandparents
            is_unmerged = roots[sources] != roots[targets]
            sources = roots[sources[is_unmerged]]
            targets = roots[targets[is_unmerged]]
        has_parent = roots != np.arange(len(nodes))
        yield pa.record_batch(
            {"source": nodes[has_parent], "target": nodes[roots[has_parent]]}
        )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> Columns:
    words = Words(texts)
    data, offsets = words.spaced
    widths = np.clip(words.counts, 1, shingle_words)
    shingle_counts = words.counts - widths + 1
    first_words = concat_ranges(words.first, shingle_counts)
    starts = offsets[first_words]
    ends = offsets[first_words + np.repeat(widths, shingle_counts)] - 1
    hashes = xxh64_slices(lower_ascii(data), starts, ends - starts, SHINGLE_SEED)
    majority_bits = (
        2 * _count_set_bits(hashes, shingle_counts) > shingle_counts[:, None]
    )
    return {
        "fingerprint": np.packbits(majority_bits, axis=1, bitorder="little").view(
            "<i8"
        )[:, 0]
    }


def _count_set_bits(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Count set bits per position in each list, summing eight positions at once in chunks of 255 hashes."""
    chunk_counts = -(-sizes // 255)
    starts = sizes_to_offsets(sizes)[
        parent_indices(chunk_counts)
    ] + 255 * concat_ranges(0, chunk_counts)
    sums = [
        np.add.reduceat(hashes >> bit & LOW_BIT_OF_EACH_BYTE, starts).view(np.uint8)
        for bit in range(8)
    ]
    return list_sums(np.stack(sums, axis=1).reshape(-1, 64), chunk_counts)
