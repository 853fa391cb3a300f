import os
import random
from collections import defaultdict
from itertools import combinations
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rollbook.llm import queries, tokens
from rollbook.llm.packing import find_optimal_boundaries, pack_in_buckets
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm.brute_force import EDGE_CASE_TEXTS, generate_text

SCHEMA = "doc_id long, n_tokens long"


@pytest.fixture(scope="module")
def encoding():
    rank_file = Path(
        os.environ["TOKENIZER_DIR"], tokens.DEFAULT_VOCABULARY
    ).read_bytes()
    return tokens.build_encoding(tokens.read_ranks(rank_file))


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 10**9), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_bucket_boundaries_minimize_padding(histogram, max_buckets):
    def count_padded_tokens(boundaries):
        return sum(
            count * min(b for b in boundaries if b >= length)
            for length, count in histogram.items()
        )

    optimal = find_optimal_boundaries(histogram, max_buckets)
    candidates = [
        (*rest, max(histogram))
        for n in range(max_buckets)
        for rest in combinations(histogram, n)
    ]
    assert len(optimal) <= max_buckets and count_padded_tokens(optimal) == min(
        map(count_padded_tokens, candidates)
    )


def test_packs_each_token_once_with_at_most_one_partial_batch_per_bucket(table):
    rng = random.Random(0)
    lengths = [(n, 7 if n % 3 else rng.randint(1, 300)) for n in range(900)] + [
        (-1, 50_000)
    ]
    source = table(SCHEMA, *lengths).withColumns(
        {name: F.lit("?") for name in ("slot", "total", "shard")}
    )
    packed = pack_in_buckets(source, max_length=64, buckets=4, token_budget=200)
    token_positions = defaultdict(list)
    batches = defaultdict(list)
    partial_batch_buckets = []
    for row in packed.collect():
        token_positions[row.doc_id] += range(
            row.token_start, row.token_start + row.n_tokens
        )
        batches[row.batch_id].append(row)
    assert all(
        sorted(token_positions[doc_id]) == list(range(total))
        for doc_id, total in lengths
    )
    assert sorted(batches) == list(range(len(batches)))
    for rows in batches.values():
        (length,) = {row.padded_length for row in rows}
        assert (
            sorted(row.slot for row in rows) == list(range(len(rows)))
            and len(rows) * length <= 200
        )
        assert all(row.padding == length - row.n_tokens >= 0 for row in rows)
        partial_batch_buckets += [length] * (len(rows) < 200 // length)
    assert len(partial_batch_buckets) == len(set(partial_batch_buckets)) <= 4
    assert collect_sorted_rows(
        pack_in_buckets(source.repartition(7), 64, 4, 200)
    ) == collect_sorted_rows(packed)


def test_preserves_empty_null_and_duplicate_documents(table):
    packed = pack_in_buckets(table(SCHEMA, (1, 0), (2, None), (None, 5), (None, 5)))
    unassigned = (0, 0, 0, 0, None, None)
    assert_rows_equal(
        packed,
        [
            (1, *unassigned),
            (2, *unassigned),
            (None, 0, 5, 5, 0, 0, 0),
            (None, 0, 5, 5, 0, 0, 1),
        ],
    )
    assert pack_in_buckets(table(SCHEMA)).count() == 0


def test_token_counts_match_unchunked_encoding_for_edge_case_and_long_texts(
    documents, encoding
):
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        generate_text(1, 30_000).replace(" a", " \n\xa0  a"),
    ]
    fragments = [
        " ",
        " ",
        "\n",
        "a",
        "é",
        "'s",
        "\xa0",
        "\u3000",
        "日",
        "1",
        ".",
        "\x1c",
        "\x85",
        "the",
    ]
    texts += [
        "".join(random.Random(seed).choices(fragments, k=seed % 13))
        for seed in range(3000)
    ]
    texts += [
        generate_text(2, 30_000).replace(" ", "\n"),
        generate_text(3, 4000).replace(" ", ""),
        "\n" * 20_001 + "x",
    ]
    token_counts = tokens.count_tokens(
        documents(*enumerate(texts), (-1, "a" * 1_000_000))
    ).drop("text")
    expected = [
        (n, len(encoding.encode_ordinary(text or ""))) for n, text in enumerate(texts)
    ]
    assert_rows_equal(token_counts, [*expected, (-1, 250_000)])


def test_unset_tokenizer_dir_raises_descriptive_error(documents, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        tokens.count_tokens(documents())


def test_corpus_query_packs_all_tokens_with_low_padding_overhead(
    spark, medium, corpus, encoding
):
    total_tokens, total_padding = (
        queries.length_bucket_batches(spark, medium)
        .agg(F.sum("n_tokens"), F.sum("padding"))
        .first()
    )
    assert total_tokens == sum(
        len(encoding.encode_ordinary(row["text"])) for row in corpus
    )
    assert total_padding < 0.08 * total_tokens
