"""Pack documents into token-budget batches, using length buckets that minimise padding."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm.stages import stored
from rollbook.plans import literal_table

# Sequences are numbered within 2**10 shards per bucket, which bounds the size of the shard offset table.
_SHARD_BITS = 10


def find_optimal_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return at most `buckets` padded lengths that minimise total padding for a length histogram.

    Uses dynamic programming: `costs[end]` is the minimum padded token count for the `end` shortest lengths
    with the buckets used so far. Each additional bucket tries every split point; ties go to the earliest.
    """
    if buckets < 1:
        raise ValueError("there must be at least one bucket")
    lengths = sorted(histogram)
    cum_counts = np.cumsum([0, *(histogram[length] for length in lengths)])
    costs = cum_counts * np.array([0, *lengths])
    backpointers = [np.zeros(len(cum_counts), int)]
    for _ in range(min(buckets, len(lengths)) - 1):
        prev_costs = costs.copy()
        splits = np.zeros(len(cum_counts), int)
        for end, length in enumerate(lengths, 1):
            candidate_costs = (
                prev_costs[:end] + (cum_counts[end] - cum_counts[:end]) * length
            )
            splits[end] = candidate_costs.argmin()
            costs[end] = candidate_costs[splits[end]]
        backpointers.append(splits)
    boundaries, end = [], len(lengths)
    while end:
        boundaries.append(lengths[end - 1])
        end = backpointers.pop()[end]
    return boundaries[::-1]


def pack_in_buckets(
    lengths_df: DataFrame,
    max_length: int = 2048,
    buckets: int = 16,
    token_budget: int = 65536,
    seed: int = 0,
) -> DataFrame:
    """Split documents, given as `doc_id` and `n_tokens`, into sequences and assign each to a batch slot.

    Sequences have at most `max_length` tokens; nothing is truncated. The result has one row per sequence:
    `doc_id`, `token_start`, `n_tokens`, `padded_length` (its bucket), `padding`, `batch_id` and `slot`.
    A batch holds as many padded sequences from one bucket as fit in `token_budget`, and only the last batch
    in a bucket may be partial. Order within a bucket is pseudo-random, determined by `seed` and independent
    of input partitioning.

    A document with a zero or null token count produces one row of length 0 with no batch. Duplicate rows
    and rows with a null id each get their own slots. Other columns are ignored.
    """
    if not 0 < max_length <= token_budget:
        raise ValueError("the token budget must hold a sequence of the greatest length")
    sequences_df = stored(_split_into_sequences(lengths_df, max_length))
    nonempty_df = sequences_df.filter("n_tokens > 0")
    boundaries = find_optimal_boundaries(
        dict(nonempty_df.groupBy("n_tokens").count().collect()), buckets
    )

    padded_length = F.when(F.col("n_tokens") == 0, 0)
    for boundary in boundaries:
        padded_length = padded_length.when(F.col("n_tokens") <= boundary, boundary)
    # Duplicate rows hash to the same sort key. They are interchangeable, so no tie-breaker is needed.
    sort_key = F.xxhash64("doc_id", "token_start", "n_tokens", F.lit(seed))
    bucketed_df = sequences_df.withColumns(
        {
            "padded_length": padded_length.cast("long"),
            "lot": sort_key,
            "shard": F.shiftright(sort_key, 64 - _SHARD_BITS),
        }
    )
    shard_window = Window.partitionBy("padded_length", "shard").orderBy(
        "lot", "doc_id", "token_start", "n_tokens"
    )
    return (
        bucketed_df.join(
            F.broadcast(_compute_shard_offsets(bucketed_df, token_budget)),
            ["padded_length", "shard"],
            "left",
        )
        .withColumn(
            "place", F.col("first_place") + F.row_number().over(shard_window) - 1
        )
        .selectExpr(
            "doc_id",
            "token_start",
            "n_tokens",
            "padded_length",
            "padded_length - n_tokens AS padding",
            "first_batch + place DIV capacity AS batch_id",
            "place % capacity AS slot",
        )
    )


def _split_into_sequences(lengths_df: DataFrame, max_length: int) -> DataFrame:
    total_tokens = F.greatest(F.col("n_tokens").cast("long"), F.lit(0))
    starts = F.sequence(
        F.lit(0), F.greatest(total_tokens - 1, F.lit(0)), F.lit(max_length)
    )
    return lengths_df.select(
        "doc_id", total_tokens.alias("total"), F.explode(starts).alias("token_start")
    ).selectExpr(
        "doc_id", "token_start", f"least(total - token_start, {max_length}) AS n_tokens"
    )


def _compute_shard_offsets(bucketed_df: DataFrame, token_budget: int) -> DataFrame:
    """Return each shard's offset within its bucket, plus the bucket's first batch id and batch capacity."""
    shard_counts = sorted(
        bucketed_df.filter("n_tokens > 0")
        .groupBy("padded_length", "shard")
        .count()
        .collect()
    )
    bucket_sizes, rows = Counter(), []
    for length, shard, count in shard_counts:
        if length not in bucket_sizes:
            first_batch = sum(
                -(-size // (token_budget // prev_length))
                for prev_length, size in bucket_sizes.items()
            )
        rows.append(
            (length, shard, bucket_sizes[length], first_batch, token_budget // length)
        )
        bucket_sizes[length] += count
    schema = "padded_length long, shard long, first_place long, first_batch long, capacity long"
    return literal_table(bucketed_df.sparkSession, rows, schema)
