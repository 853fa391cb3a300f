"""Train and apply per-language, byte-level interpolated modified Kneser-Ney models with Spark.

Smoothing follows Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language
Modeling" (1998). Tokens are UTF-8 bytes, so there is no vocabulary cutoff or out-of-vocabulary token.

The model is stored as sorted arrays of hashes with one weight each. A context's weight is its log backoff
mass; an n-gram's weight is its log-probability gain over backing off. The log probability of a byte is then
computed by summing the weights present in the model across all orders.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rollbook.llm.arrays import (
    encode,
    find_sorted,
    list_sums,
    concat_ranges,
    count_values,
)
from rollbook.llm.batches import (
    Columns,
    with_kernel_columns,
    ddl_to_arrow_schema,
    to_record_batch,
    sum_slices,
    slice_texts,
)
from rollbook.llm.blocks import (
    range_bucket,
    range_buckets_numpy,
    flatten_column,
    partition_into_blocks,
)
from rollbook.llm.exchange import MESSAGE_SCHEMA, Exchange, repartition_groups
from rollbook.llm.hashing import PRIME_1, uint64_windows, xxh64_longs
from rollbook.llm.stages import stored
from rollbook.llm.words import wrap_texts, get_text_buffers
from rollbook.plans import measured

MAX_ORDER = 6
SHARD_ENTRIES = 2**15
# Entries are 12 bytes each. Larger models stay sharded, and each document block fetches the weights it needs.
MAX_BROADCAST_ENTRIES = 2**23

# Discounts for n-gram counts of 1, 2 and 3+, used when there is too little data to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# The start and end markers are bytes that never occur in UTF-8. N-grams are packed little-endian.
_BEGIN, _END, _ALPHABET = b"\xff", b"\xfe", 256
_GRAM_BITS = 8 * MAX_ORDER
_GRAM_MASK = (1 << _GRAM_BITS) - 1
# Larger slices contain more duplicate n-grams, and each distinct n-gram is looked up only once.
_SLICE_BYTES = 2**20
_CACHE_BITS = 21

Lookup = Callable[[np.ndarray], np.ndarray]


class NgramModel(NamedTuple):
    """An n-gram model range-partitioned by hash into rows of `bucket`, sorted `keys` and their `weights`."""

    shards: DataFrame
    buckets: int
    entries: int
    order: int


def train_model(
    docs: DataFrame,
    order: int = 5,
    min_count: int = 1,
    trusted: DataFrame | None = None,
) -> NgramModel:
    """Train one model per `lang` on `text`. Null text is treated as empty, and null `lang` as its own language.

    N-grams with fewer than `min_count` occurrences are counted, but all their mass backs off to the lower order.
    If `trusted` documents are given, `min_count` applies to occurrences in those, for languages that have any.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be between 1 and {MAX_ORDER}")
    highest_order_df = _count_highest_order_ngrams(docs, order)
    if trusted is not None:
        highest_order_df = _with_trusted_occurrences(
            highest_order_df, _count_highest_order_ngrams(trusted, order)
        )
    counts_df = stored(_compute_adjusted_counts(highest_order_df, order))
    entries_df = stored(
        _interpolate_weights(
            stored(_apply_discounts(counts_df, min_count)), order
        ).where("weight != 0")
    )
    num_entries = entries_df.count()
    num_buckets = num_entries // SHARD_ENTRIES + 1
    shards_df = (
        entries_df.groupBy(range_bucket(F.col("key"), num_buckets).alias("bucket"))
        .agg(
            F.collect_list("key").alias("keys"),
            F.collect_list("weight").alias("weights"),
        )
        .withColumn("pairs", F.sort_array(F.arrays_zip("keys", "weights")))
        .select("bucket", "pairs.keys", "pairs.weights")
    )
    return NgramModel(stored(shards_df), num_buckets, num_entries, order)


def score_documents(
    docs: DataFrame,
    model: NgramModel,
    extract_features: Callable[[pa.Array], Columns] = lambda texts: {},
    feature_ddl: str = "",
    max_broadcast: int = MAX_BROADCAST_ENTRIES,
) -> DataFrame:
    """Return each document's `doc_id`, `lang` and per-byte `perplexity` under its language's model.

    The end-of-text marker counts as one byte. Languages missing from the model use a uniform distribution.
    `extract_features` can compute extra columns from the texts in the same pass, as declared in `feature_ddl`.
    """
    docs = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "string(lang) AS lang", "string(text) AS text"
    )
    metrics_ddl = ", ".join(filter(None, ["perplexity double", feature_ddl]))

    def compute_metrics(
        scorer: _Scorer, texts: pa.Array, languages: pa.Array
    ) -> Columns:
        return {
            "perplexity": scorer.perplexities(texts, languages),
            **extract_features(texts),
        }

    if model.entries > max_broadcast:
        return _score_against_shards(docs, model, compute_metrics, metrics_ddl)
    model_table = model.shards.toArrow().sort_by("bucket")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (flatten_column(model_table, "keys"), flatten_column(model_table, "weights"))
    )
    kernel = partial(
        compute_metrics,
        _Scorer(
            lambda wanted: _look_up_weights(*broadcast_model.value, wanted), model.order
        ),
    )
    return with_kernel_columns(
        docs, kernel, metrics_ddl, _language_hash(), max_bytes=_SLICE_BYTES
    ).drop("text")


def _score_against_shards(
    docs: DataFrame,
    model: NgramModel,
    compute_metrics: Callable[..., Columns],
    metrics_ddl: str,
) -> DataFrame:
    """Score each block of documents, fetching only the weights it needs from the model shards."""
    blocks = partition_into_blocks(docs.withColumn("language", _language_hash()))
    order = model.order
    request_exchange = Exchange(
        pa.schema({"key": pa.int64(), "block": pa.int32()}), model.buckets
    )
    response_exchange = Exchange(
        pa.schema({"key": pa.int64(), "weight": pa.float32()}), blocks.count
    )
    message_schema = from_arrow_schema(MESSAGE_SCHEMA)
    output_schema = ddl_to_arrow_schema(f"doc_id long, lang string, {metrics_ddl}")

    def build_requests(block: pa.Table) -> pa.Table:
        block_id = block["block"][0].as_py()
        keys = _get_lookup_keys(block, order)
        rows = pa.record_batch(
            [keys, np.full(len(keys), block_id, np.int32)], request_exchange.schema
        )
        return request_exchange.send(
            rows, range_buckets_numpy(keys, request_exchange.count), block_id
        )

    def build_responses(
        bucket: tuple[pa.Scalar], wanted: pa.Table, shard: pa.Table
    ) -> pa.Table:
        keys, block_ids = (
            column.to_numpy() for column in request_exchange.receive(wanted).columns
        )
        weights = _look_up_weights(
            flatten_column(shard, "keys"), flatten_column(shard, "weights"), keys
        )
        rows = pa.record_batch([keys, weights], response_exchange.schema).filter(
            weights != 0
        )
        return response_exchange.send(rows, block_ids[weights != 0], bucket[0].as_py())

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        keys, weights = (
            column.to_numpy() for column in response_exchange.receive(responses).columns
        )
        sort_indices = np.argsort(keys)
        scorer = _Scorer(
            partial(_look_up_weights, keys[sort_indices], weights[sort_indices]), order
        )
        batches = []
        for batch in _slice_block(block):
            metrics = compute_metrics(scorer, batch["text"], batch["language"])
            batches.append(
                to_record_batch(
                    {"doc_id": batch["doc_id"], "lang": batch["lang"], **metrics},
                    output_schema,
                )
            )
        return pa.Table.from_batches(batches, output_schema)

    by_block = blocks.docs.groupBy("block")
    shards_df = repartition_groups(model.shards, "bucket", model.buckets)
    requests = request_exchange.route(
        by_block.applyInArrow(build_requests, message_schema)
    )
    responses_df = requests.cogroup(shards_df.groupBy("bucket")).applyInArrow(
        build_responses, message_schema
    )
    return by_block.cogroup(response_exchange.route(responses_df)).applyInArrow(
        score_block, from_arrow_schema(output_schema)
    )


def _language_hash() -> Column:
    return F.xxhash64(F.col("lang").cast("string"))


def _count_highest_order_ngrams(docs: DataFrame, order: int) -> DataFrame:
    texts_df = docs.select(_language_hash().alias("lang"), F.col("text").cast("string"))
    counts_df = sum_slices(
        texts_df, partial(_count_ngrams, order), "lang long, gram long", _SLICE_BYTES
    )
    return stored(counts_df).withColumn("occurrences", F.col("n"))


def _with_trusted_occurrences(
    highest_order_df: DataFrame, trusted: DataFrame
) -> DataFrame:
    """Keep the corpus-wide counts `n`, and take `occurrences` from `trusted` for the languages it covers."""
    languages_df = measured(
        stored(trusted.selectExpr("lang", "0 AS unseen").distinct())
    )
    joined_df = highest_order_df.drop("occurrences").join(
        trusted.drop("n").hint("merge"), ["lang", "gram"], "left"
    )
    return joined_df.join(languages_df, "lang", "left").selectExpr(
        "lang", "gram", "n", "coalesce(occurrences, unseen, n) AS occurrences"
    )


def _compute_adjusted_counts(highest_order_df: DataFrame, order: int) -> DataFrame:
    """Compute `occurrences` and `n` per n-gram. For lower orders, `n` counts distinct preceding bytes."""
    lower_orders = F.explode(F.lit(list(range(1, order))).cast("array<int>"))
    continuation_counts_df = (
        highest_order_df.withColumn("order", lower_orders)
        .groupBy(
            "lang",
            "order",
            F.expr(f"shiftright(gram, 8 * ({order} - order - 1)) AS extended"),
        )
        .agg(F.sum("occurrences").alias("occurrences"))
        .groupBy("lang", "order", F.shiftright("extended", 8).alias("gram"))
        .agg(F.count("*").alias("n"), F.sum("occurrences").alias("occurrences"))
    )
    return continuation_counts_df.unionByName(
        highest_order_df.withColumn("order", F.lit(order))
    )


def _apply_discounts(counts_df: DataFrame, min_count: int) -> DataFrame:
    """Compute each n-gram's discounted conditional probability (`share`) and its context's `backoff` mass."""
    count_of_counts_df = counts_df.groupBy("lang", "order").agg(
        *(F.count_if(F.col("n") == k).alias(f"t{k}") for k in (1, 2, 3, 4))
    )
    y = "try_divide(t1, t1 + 2 * t2)"
    estimates = F.array(
        *(
            F.expr(f"{k} - {k + 1} * {y} * try_divide(t{k + 1}, t{k})")
            for k in (1, 2, 3)
        )
    )
    is_valid = F.forall(estimates, lambda discount: discount > 0) & (F.col("t4") > 0)
    discounts = F.when(is_valid, estimates).otherwise(F.lit(list(FALLBACK_DISCOUNTS)))
    discounts_df = measured(
        stored(count_of_counts_df.select("lang", "order", discounts.alias("discounts")))
    )

    # At most 256 n-grams share a context.
    context_window = Window.partitionBy("lang", "order", "context")
    total = F.sum("n").over(context_window)
    return (
        counts_df.join(discounts_df, ["lang", "order"])
        .withColumn(
            "discount",
            F.expr(
                f"if(occurrences < {min_count}, n, discounts[int(least(n, 3)) - 1])"
            ),
        )
        .withColumn("context", F.expr("gram & (shiftleft(1L, 8 * (order - 1)) - 1)"))
        .select(
            "lang",
            "order",
            "gram",
            F.when(
                F.col("gram") == F.min("gram").over(context_window), F.col("context")
            ).alias("own_context"),
            ((F.col("n") - F.col("discount")) / total).alias("share"),
            (F.sum("discount").over(context_window) / total).alias("backoff"),
        )
    )


def _interpolate_weights(ngrams_df: DataFrame, order: int) -> DataFrame:
    """Interpolate each order with the next lower one and return a `key` and `weight` per n-gram and context."""
    order_df = all_orders_df = ngrams_df.where("order = 1").withColumn(
        "lower", F.lit(1 / _ALPHABET)
    )
    for length in range(2, order + 1):
        lower_order_df = order_df.selectExpr(
            "lang", "gram AS tail", "share + backoff * lower AS lower"
        )
        order_df = ngrams_df.where(F.col("order") == length).withColumn(
            "tail", F.shiftright("gram", 8)
        )
        order_df = order_df.join(lower_order_df, ["lang", "tail"]).drop("tail")
        all_orders_df = all_orders_df.unionByName(order_df)

    def build_entry(ngram_col: str, kind: int, weight: Column) -> Column:
        tagged = F.col(ngram_col) + F.shiftleft(
            2 * F.col("order").cast("long") + kind, _GRAM_BITS
        )
        key = F.when(tagged.isNotNull(), F.xxhash64("lang", tagged))
        return F.struct(key.alias("key"), weight.cast("float").alias("weight"))

    gain = F.log1p(F.expr("share / (backoff * lower)"))
    return all_orders_df.select(
        F.inline(
            F.array(
                build_entry("gram", 0, gain),
                build_entry("own_context", 1, F.log("backoff")),
            )
        )
    ).dropna()


def _grams(
    order: int, texts: pa.Array, language_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each byte, tagged with its language ID, and the n-gram count per text."""
    data, offsets = get_text_buffers(wrap_texts(texts, _BEGIN * (order - 1), _END))
    in_bounds = np.ones(len(data) + 1, bool)
    in_bounds[-1] = in_bounds[
        concat_ranges(offsets[1:] - order + 1, np.full(len(texts), order - 1))
    ] = False
    counts = np.diff(offsets) - order + 1
    ngrams = uint64_windows(data)[in_bounds].view(np.int64)
    ngrams &= (1 << 8 * order) - 1
    ngrams |= np.repeat(language_ids << _GRAM_BITS, counts)
    return ngrams, counts


def _count_ngrams(order: int, rows: pa.RecordBatch) -> Columns:
    language_ids, languages = encode(rows["lang"])
    ngrams, counts = count_values(_grams(order, rows["text"], language_ids)[0])
    return {
        "lang": languages.take(ngrams >> _GRAM_BITS),
        "gram": ngrams & _GRAM_MASK,
        "n": counts,
    }


class _Scorer:
    """Scores batches of texts, caching n-gram log probabilities so that only cache misses are looked up."""

    def __init__(self, lookup: Lookup, order: int):
        self._lookup, self._order = lookup, order

    @cached_property
    def _memory(self) -> tuple[np.ndarray, np.ndarray]:
        return np.zeros(2**_CACHE_BITS, np.uint64), np.zeros(2**_CACHE_BITS, np.float32)

    def perplexities(self, texts: pa.Array, languages: pa.Array) -> np.ndarray:
        (cached_tags, cached_log_probs), (language_ids, seeds) = (
            self._memory,
            _language_seeds(languages),
        )
        ngrams, counts = _grams(self._order, texts, language_ids)
        tags = (ngrams & _GRAM_MASK).view(np.uint64)
        tags ^= seeds[language_ids].repeat(counts)
        tags *= PRIME_1
        slots = (tags >> 64 - _CACHE_BITS).view(np.int64)
        log_probs = cached_log_probs.take(slots)
        misses = np.flatnonzero(cached_tags.take(slots) != tags)
        log_probs[misses] = _log_probabilities(
            self._lookup, seeds, ngrams[misses], self._order
        )
        cached_tags[slots[misses]], cached_log_probs[slots[misses]] = (
            tags[misses],
            log_probs[misses],
        )
        return np.exp(-list_sums(log_probs, counts, np.float64) / counts)


def _language_seeds(languages: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's dictionary-encoded language ID and each language's hash seed."""
    language_ids, distinct = encode(languages)
    return language_ids, xxh64_longs(
        distinct.to_numpy().view(np.uint64), np.full(len(distinct), 42, np.uint64)
    )


def _log_probabilities(
    lookup: Lookup, seeds: np.ndarray, ngrams: np.ndarray, length: int
) -> np.ndarray:
    def get_weights(ngrams: np.ndarray, tag: int) -> np.ndarray:
        tagged = (ngrams & _GRAM_MASK | tag << _GRAM_BITS).view(np.uint64)
        return lookup(xxh64_longs(tagged, seeds[ngrams >> _GRAM_BITS]).view(np.int64))

    if not length:
        return np.full(len(ngrams), -math.log(_ALPHABET))
    ngram_indices, ngrams = encode(ngrams)
    ngrams = ngrams.to_numpy()
    language_bits = ngrams & ~_GRAM_MASK
    context_indices, contexts = encode(
        language_bits | ngrams & (1 << 8 * (length - 1)) - 1
    )
    lower_log_probs = _log_probabilities(
        lookup, seeds, language_bits | (ngrams & _GRAM_MASK) >> 8, length - 1
    )
    backoff = get_weights(contexts.to_numpy(), 2 * length + 1)[context_indices]
    return (lower_log_probs + backoff + get_weights(ngrams, 2 * length))[ngram_indices]


def _look_up_weights(
    keys: np.ndarray, weights: np.ndarray, wanted: np.ndarray
) -> np.ndarray:
    indices = find_sorted(keys, wanted)
    result = np.zeros(len(wanted), np.float32)
    result[indices < len(keys)] = weights[indices[indices < len(keys)]]
    return result


def _slice_block(block: pa.Table) -> list[pa.RecordBatch]:
    return [
        batch[rows]
        for batch in block.to_batches()
        for rows in slice_texts(batch["text"], _SLICE_BYTES)
    ]


def _get_lookup_keys(block: pa.Table, order: int) -> np.ndarray:
    """Return the lookup keys for a block's distinct n-grams, their suffixes and their contexts."""
    (language_ids, seeds), texts = (
        _language_seeds(block["language"].combine_chunks()),
        block["text"].combine_chunks(),
    )
    slices = slice_texts(texts, _SLICE_BYTES)
    requested_keys = []

    def record_keys(wanted: np.ndarray) -> np.ndarray:
        requested_keys.append(wanted)
        return np.zeros(len(wanted))

    distinct_ngrams = [
        count_values(_grams(order, texts[rows], language_ids[rows])[0])[0]
        for rows in slices
    ]
    _log_probabilities(record_keys, seeds, np.concatenate(distinct_ngrams), order)
    return np.concatenate(requested_keys)
