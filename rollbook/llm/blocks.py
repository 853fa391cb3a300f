"""Partition documents into blocks that fit in memory, for corpus-wide lookups on 64-bit keys.

Each block sends its distinct keys through an `exchange` to the buckets that own their key ranges, and
receives the results. A key therefore costs at most one entry per block, however often it occurs.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.exchange import repartition_groups
from rollbook.llm.hashing import xxh64_longs

BLOCK_BYTES = 8 * 2**20


class Blocks(NamedTuple):
    """Documents partitioned by `block`, with a `text_key` that distinguishes texts sharing an ID."""

    docs: DataFrame
    count: int


def partition_into_blocks(docs: DataFrame, n_blocks: int | None = None) -> Blocks:
    """Hash-partition documents into `n_blocks` blocks, by default of about `BLOCK_BYTES` of text each.

    An existing `text_key` column is preserved.
    """
    if n_blocks is None:
        total_bytes = docs.agg(F.sum(F.octet_length("text") + 32)).first()[0] or 0
        n_blocks = max(
            math.ceil(total_bytes / BLOCK_BYTES),
            docs.sparkSession.sparkContext.defaultParallelism,
        )
    keyed_docs = (
        docs
        if "text_key" in docs.columns
        else docs.withColumn("text_key", F.xxhash64("text"))
    )
    docs_with_block = keyed_docs.withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "text_key"), n_blocks)
    )
    return Blocks(repartition_groups(docs_with_block, "block", n_blocks), n_blocks)


def get_block_ids(batch: pa.RecordBatch, n_blocks: int) -> np.ndarray:
    """Compute each row's block ID from its `doc_id` and `text_key`. `doc_id` must not be null."""
    hashes = np.full(len(batch), 42, np.uint64)
    for name in ("doc_id", "text_key"):
        hashes = xxh64_longs(batch[name].to_numpy().view(np.uint64), hashes)
    return hashes.view(np.int64) % n_blocks


def range_bucket(key: Column, n_buckets: int) -> Column:
    """Map `key` to one of `n_buckets` equal-width, ascending ranges of the signed 64-bit key space."""
    return F.shiftright((F.shiftright(key, 33) + 2**30) * n_buckets, 31)


def range_buckets_numpy(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Compute `range_bucket` with NumPy, for use inside a task."""
    return ((keys >> 33) + 2**30) * n_buckets >> 31


def flatten_column(table: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    """Flatten a list column into a NumPy array."""
    return pc.list_flatten(table[name]).to_numpy(zero_copy_only=False)
