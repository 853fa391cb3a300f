import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rollbook.llm import exchange, queries
from rollbook.llm.suffix_arrays import remove_repeated_bytes
from rollbook.llm.suffix_trees import partition_by_prefix, remove_repeated_passages
from tests.comparing import assert_rows_equal
from tests.llm.brute_force import (
    EDGE_CASE_TEXTS,
    mark_repeated_windows,
    generate_text,
    find_covered_spans,
    sha256,
    split_words,
)


def reference_remove_repeated_words(rows, width):
    masks = mark_repeated_windows(
        rows, lambda text: tuple(split_words(text)), width, within=True
    )
    for (doc_id, text), mask in zip(rows, masks):
        cleaned = " ".join(
            word for word, is_repeat in zip(split_words(text), mask) if not is_repeat
        )
        yield doc_id, cleaned, len(mask), sum(mask), find_covered_spans(mask)


def reference_remove_repeated_bytes(rows, width):
    masks = mark_repeated_windows(
        rows, lambda text: (text or "").encode(), width, within=False
    )
    for (doc_id, text), mask in zip(rows, masks):
        cleaned = bytes(
            byte
            for byte, is_repeat in zip((text or "").encode(), mask)
            if not is_repeat
        )
        yield doc_id, cleaned, len(mask), sum(mask), find_covered_spans(mask)


@pytest.fixture(scope="module")
def tangled():
    """Return synthetic rows with exact and near duplicates, shared passages, periodic runs, and null or duplicate IDs."""
    rng = random.Random(1)
    passage = generate_text(1, 60)
    original = generate_text(2, 300).split()
    texts = [
        *EDGE_CASE_TEXTS,
        "la " * 400,
        "la\n" * 90 + "li",
        "a" * 700,
        "a" * 60,
        "ab" * 200,
        f"{passage}\n\t{passage}",
    ]
    texts += [
        f"{generate_text(seed, seed % 30)} {passage} {generate_text(-seed - 99, seed % 7)}"
        for seed in range(3, 50)
    ]
    texts += [
        " ".join(w if rng.random() < 0.97 else "edit" for w in original)
        for _ in range(25)
    ]
    texts += [" ".join(rng.choices("ab", k=300)) for _ in range(10)] + [
        " ".join(original)
    ] * 5
    ids = rng.sample(range(-200, 200), len(texts))
    return [
        *zip(ids, texts),
        (None, passage),
        (-999, generate_text(7, 50)),
        (-999, generate_text(7, 50)),
        (-999, generate_text(7, 70)),
    ]


@pytest.mark.parametrize(("width", "max_variants"), [(20, 256), (20, 2), (3, 8)])
def test_word_repeats_match_brute_force(documents, tangled, width, max_variants):
    result = remove_repeated_passages(
        documents(*tangled), width, False, group_size=5, max_variants=max_variants
    )
    assert_rows_equal(result, reference_remove_repeated_words(tangled, width))


@pytest.mark.parametrize(("width", "max_variants"), [(50, 256), (50, 2), (7, 8)])
def test_byte_repeats_match_brute_force(documents, tangled, width, max_variants):
    result = remove_repeated_bytes(documents(*tangled), width, max_variants)
    assert_rows_equal(result, reference_remove_repeated_bytes(tangled, width))


def test_multi_stage_shuffle_and_group_splitting_preserve_results(
    documents, tangled, monkeypatch
):
    monkeypatch.setattr(exchange, "FAN_OUT", 3)
    assert_rows_equal(
        remove_repeated_bytes(documents(*tangled), group_size=3),
        reference_remove_repeated_bytes(tangled, 50),
    )


def test_shuffle_block_count_is_linear_in_number_of_senders(table, monkeypatch):
    monkeypatch.setattr(exchange, "FAN_OUT", 4)
    shuffle = exchange.Exchange(pa.schema({"letter": pa.int64()}), 50)
    records = pa.record_batch([np.arange(50)], shuffle.schema)
    blocks = pa.concat_tables(
        shuffle.send(records, np.arange(50), sender) for sender in range(50)
    )

    def summarize_blocks(received):
        counts = {"address": received["address"][:1], "parcels": [len(received)]}
        return pa.table(
            {**counts, "letters": [shuffle.receive(received)["letter"].to_pylist()]}
        )

    routed = shuffle.route(
        table("address long, content binary", *zip(*blocks.to_pydict().values()))
    )
    result = routed.applyInArrow(
        summarize_blocks, "address long, parcels long, letters array<long>"
    )
    assert len(blocks) == 4 * 50
    assert_rows_equal(
        result, [(destination, 4, [destination] * 50) for destination in range(50)]
    )


def test_preserves_whitespace_and_ignores_extra_columns(documents):
    docs = documents(
        (1, " one two\tthree\n"),
        (2, "Title:\n one  two three\nEnd.\n"),
        (3, "x one two three"),
    )
    conflicting_df = docs.withColumns(
        {name: F.lit("?") for name in ("block", "text_key", "removed", "n_words")}
    )
    result = remove_repeated_passages(conflicting_df, 3).select(
        "doc_id", "text", "removed"
    )
    assert_rows_equal(
        result,
        [
            (1, " one two\tthree\n", []),
            (2, "Title:\n End.\n", [(1, 4)]),
            (3, "x ", [(1, 4)]),
        ],
    )
    assert (
        remove_repeated_bytes(conflicting_df, 9).filter("n_removed > 0").first().kept
        == b"x one"
    )


def test_finds_repeats_at_the_end_of_very_long_texts(documents):
    suffix, run = generate_text(1, 25), "z" * 400_000
    docs = documents(
        (1, f"{'la ' * 300_000}{run} {suffix}"),
        (2, f"{generate_text(2, 100_000)}\n{run} {suffix}"),
    )
    assert_rows_equal(
        remove_repeated_passages(docs).select("doc_id", "n_removed"),
        [(1, 299_999), (2, 26)],
    )
    expected = len(f"{run} {suffix}".encode())
    assert_rows_equal(
        remove_repeated_bytes(docs).select("doc_id", "n_removed"),
        [(1, 0), (2, expected)],
    )


def test_thousands_of_duplicate_rows_get_the_same_result(documents):
    passage = generate_text(1, 200)
    docs = documents(
        *((-n, f"{n} {passage}") for n in range(1, 9)), *[(5, f"{passage} end")] * 3000
    )
    cleaned = remove_repeated_passages(docs).filter("doc_id = 5")
    assert_rows_equal(cleaned.groupBy("text").count(), [("end", 3000)])


def test_empty_table_returns_no_rows(documents):
    assert (
        remove_repeated_passages(documents()).count()
        == remove_repeated_bytes(documents()).count()
        == 0
    )


def test_prefixes_are_extended_only_for_oversized_groups(table):
    suffixes = [
        "a b c d e",
        "a b c x e",
        "a b y z e",
        "a k l m e",
        "q r s t e",
        "q u v w e",
    ]
    rows = [
        (key, False, 1, 6, f"before {suffix}".encode())
        for key, suffix in enumerate(suffixes)
    ]
    segments = table(
        "key long, hot boolean, lead int, length int, content binary", *rows
    )
    groups = (
        partition_by_prefix(segments, anchor_words=5, group_size=2)
        .groupBy("prefix")
        .count()
    )
    assert sorted(row["count"] for row in groups.collect()) == [1, 1, 1, 1, 2]


def test_corpus_query_digests_and_counts_match_brute_force(spark, medium, corpus):
    rows = [(row["doc_id"], row["text"]) for row in corpus]
    expected_word_rows = [
        (i, n, n_removed, sha256(cleaned), len(spans))
        for i, cleaned, n, n_removed, spans in reference_remove_repeated_words(rows, 20)
    ]
    assert_rows_equal(
        queries.repeated_passage_removal(spark, medium), expected_word_rows
    )
    expected_byte_rows = [
        (i, n, n_removed, len(spans), sha256(cleaned))
        for i, cleaned, n, n_removed, spans in reference_remove_repeated_bytes(rows, 50)
    ]
    assert_rows_equal(queries.repeated_byte_removal(spark, medium), expected_byte_rows)
