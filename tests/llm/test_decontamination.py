import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollbook.llm import decontamination, queries
from rollbook.llm.decontamination import (
    HammingIndex,
    MatchConfig,
    WindowFingerprints,
    drop_contaminated,
    find_contamination,
)
from tests.comparing import assert_rows_equal, read_table_rows
from tests.llm.brute_force import EDGE_CASE_TEXTS, generate_text

ITEMS_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("compact", [False, True])
@pytest.mark.parametrize("radius", [3, 7, 9])
def test_hamming_index_returns_exactly_the_pairs_within_radius(radius, compact):
    rng = np.random.default_rng(radius)
    indexed = rng.integers(0, 2**64, 300, np.uint64)
    flip_masks = np.packbits(rng.random((3000, 64)) < radius / 64, axis=1).view(
        np.uint64
    )[:, 0]
    probes = np.tile(indexed, 10) ^ flip_masks
    actual = {
        pair
        for probe_indices, entry_indices in HammingIndex(
            indexed, radius, compact
        ).search(probes)
        for pair in zip(probe_indices, entry_indices)
    }
    assert actual == set(
        zip(*np.nonzero(np.bitwise_count(probes[:, None] ^ indexed) <= radius))
    )


@pytest.mark.parametrize("size", [1, 4, 11, 255])
def test_window_fingerprints_match_bitwise_majority(size):
    hashes = np.random.default_rng(0).integers(0, 2**64, 2000, np.uint64) | np.uint64(
        0xF00F
    )
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    majority_bits = [
        2 * bits[start : start + size].sum(axis=0) > size
        for start in range(0, 2001 - size, 3)
    ]
    assert (
        WindowFingerprints(hashes).of_size(size, 3).tobytes()
        == np.packbits(majority_bits).tobytes()
    )


@pytest.mark.parametrize("index_bytes", [2**20, 2**14])
def test_finds_exact_copies_at_every_length_and_offset(table, documents, index_bytes):
    lengths = [*range(5, 70), 200, 900]
    items = table(
        ITEMS_SCHEMA, *((length, generate_text(length, length)) for length in lengths)
    )
    cases = [(length, offset) for length in lengths for offset in range(12)]
    texts = [
        f"{generate_text(-1, offset)} {generate_text(length, length)}\n{generate_text(-2, offset % 3)}"
        for length, offset in cases
    ]
    result = find_contamination(
        documents(*enumerate(texts)), items, MatchConfig(index_bytes=index_bytes)
    )
    expected = [
        (n, [(length, 1.0, offset, length)]) for n, (length, offset) in enumerate(cases)
    ]
    assert_rows_equal(result.select("doc_id", "matches"), expected)


def test_candidates_are_filtered_by_similarity(table, documents):
    words = generate_text(1, 80).replace("ß", "s").split()
    cases = {
        " ".join([*words[:40], "edited", *words[41:]]): True,
        ", ".join(words).upper(): True,
        f"{generate_text(2, 200_000)} {' '.join(words)}": True,
        " ".join(words[:40]): False,
        " ".join(reversed(words)): False,
        **dict.fromkeys(EDGE_CASE_TEXTS, False),
        "x": True,
    }
    items = table(
        ITEMS_SCHEMA,
        *[(None, " ".join(words))] * 2,
        (2, None),
        (3, ""),
        (4, "x"),
        (5, "?!"),
    )
    docs = documents(*[(None, text) for text in cases] * 2).withColumn(
        "matches", F.lit("?")
    )
    result = find_contamination(docs, items).select(
        "text", "contaminated", F.size("matches")
    )
    assert_rows_equal(
        result,
        [
            (text, contaminated, int(contaminated))
            for text, contaminated in cases.items()
        ]
        * 2,
    )
    assert_rows_equal(
        drop_contaminated(docs, items),
        [(None, text, "?") for text in cases if not cases[text]] * 2,
    )


def test_finds_copies_adjacent_to_repeats_or_partial_quotes(table, documents):
    items = {length: generate_text(length, length) for length in range(15, 60)}
    texts, expected = [], []
    for length, item in items.items():
        title = " ".join(item.split()[:8])
        layouts = {
            f"{item} {item}": 0,
            f"{title}\n{item}": 8,
            f"{title}\n{item}\nRe: {title}": 8,
        }
        for text, offset in layouts.items():
            expected.append((len(texts), [(length, 1.0, offset, length)]))
            texts.append(text)
    result = find_contamination(
        documents(*enumerate(texts)), table(ITEMS_SCHEMA, *items.items())
    )
    assert_rows_equal(result.select("doc_id", "matches"), expected)


def weighted_similarity(left, right):
    left, right = (
        Counter(zip(*(words[n:] for n in range(5)))) for words in (left, right)
    )
    intersection, union = (
        "".join(map("".join, counts.elements()))
        for counts in (left & right, left | right)
    )
    return len(intersection.encode()) / len(union.encode())


def test_finds_edited_items_with_exact_similarity_scores(table, documents):
    rng = random.Random(0)
    items = {
        n: generate_text(n, rng.randrange(50, 200)).lower().split()
        for n in range(1, 200)
    }
    edited, similarities = {}, {}
    for n, words in items.items():
        position = rng.randrange(5, len(words) - 6)
        replacement = rng.choice([[], ["edited"], [words[position], "added"]])
        edited[n] = words[:position] + replacement + words[position + 1 :]
        # With an edit near one end, a prefix or suffix can score higher than the full edited copy.
        passages = [
            part
            for split in range(len(edited[n]))
            for part in (edited[n][:split], edited[n][split:])
        ]
        similarities[n] = max(
            weighted_similarity(words, passage) for passage in passages
        )
    expected = {
        n: similarity for n, similarity in similarities.items() if similarity >= 0.8
    }

    docs = documents(
        *(
            (n, f"{generate_text(1000 + n, n)} {' '.join(words)} end")
            for n, words in edited.items()
        )
    )
    benchmark = table(
        ITEMS_SCHEMA, *((n, " ".join(words)) for n, words in items.items())
    )
    matches = (
        find_contamination(docs, benchmark)
        .select("doc_id", F.inline("matches"))
        .collect()
    )
    actual = {row.doc_id: row.similarity for row in matches}
    assert all(row.doc_id == row.item_id for row in matches)
    assert actual == pytest.approx({n: expected[n] for n in actual})
    assert len(actual) >= 0.97 * len(expected) > 150


def test_finds_short_quoted_and_cjk_items(table, documents):
    # Synthetic test data.
    questions = [
        "Who wrote Paradise Lost?",
        "Define entropy",
        generate_text(1, 8),
        "光在真空中的传播速度大约是多少？",
    ]
    cases = {
        "So, who wrote “Paradise Lost”?": [(0, 1.0, 1, 4)],
        "Who wrote Paradise Regained? Entropy: define it.": [],
        "1.\xa0«Define\u2009entropy»…": [(1, 1.0, 1, 2)],
        f"They said—“{questions[2]}”😀": [(2, 1.0, 2, 8)],
        questions[3]: [(3, 1.0, 0, 15)],
        f"Q1请问{questions[3][:-1]}米": [(3, 1.0, 3, 15)],
        "光在水中的传播速度是多少？": [],
    }
    result = find_contamination(
        documents(*enumerate(cases)), table(ITEMS_SCHEMA, *enumerate(questions))
    )
    assert_rows_equal(result.select("text", "matches"), cases.items())


def test_recall_against_brute_force_search(table, documents):
    rng = random.Random(2)
    vocabulary = generate_text(0, 400).split()
    items = [rng.choices(vocabulary, k=length) for length in (5, 7, 12, 18, 25, 34, 48)]
    texts = []
    for item in items * 8:
        edited = list(item)
        position = rng.choice([0, 1, len(item) - 1, rng.randrange(len(item))])
        edited[position : position + rng.randrange(2)] = rng.choices(
            vocabulary, k=rng.randrange(2)
        )
        texts.append(
            rng.choices(vocabulary, k=rng.randrange(7))
            + edited
            + rng.choices(vocabulary, k=2)
        )
    expected = {}
    for (doc_id, words), (item_id, item) in product(enumerate(texts), enumerate(items)):
        if weighted_similarity(item, words):
            passages = (
                words[start:end]
                for start, end in combinations(range(len(words) + 1), 2)
            )
            if (
                max_similarity := max(
                    weighted_similarity(item, passage) for passage in passages
                )
            ) >= 0.8:
                expected[doc_id, item_id] = max_similarity
    docs = documents(*enumerate(map(" ".join, texts)))
    benchmark = table(ITEMS_SCHEMA, *enumerate(map(" ".join, items)))
    matches = (
        find_contamination(docs, benchmark)
        .select("doc_id", F.inline("matches"))
        .collect()
    )
    actual = {(row.doc_id, row.item_id): row.similarity for row in matches}
    assert actual == pytest.approx({pair: expected[pair] for pair in actual})
    assert len(actual) >= 0.9 * len(expected) > 20


def test_20_mb_benchmark_is_searched_in_a_single_scan(spark, documents, monkeypatch):
    monkeypatch.delattr(decontamination, "_matched_texts")
    words_expr = "transform(sequence(1, 60), n -> left(md5(concat(id, ' ', n)), 9))"
    items = spark.range(35_000).selectExpr(
        "id AS item_id", f"array_join({words_expr}, ' ') AS text"
    )
    docs = documents(
        (1, f"Q: {items.filter('item_id = 34567').first().text}"),
        (2, generate_text(1, 500)),
    )
    assert_rows_equal(
        find_contamination(docs, items).select("doc_id", "matches"),
        [(1, [(34567, 1.0, 1, 60)]), (2, [])],
    )


def test_sharded_index_matches_unsharded_on_edge_cases(table, documents):
    items = table(
        ITEMS_SCHEMA, *((n % 7 or None, generate_text(n, 30)) for n in range(1, 13))
    )
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(3, 30),
        " ".join(generate_text(n, 30) for n in range(1, 13)),
    ]
    conflicting_columns = {name: F.lit(name) for name in ("digest", "more", "match")}
    docs = documents(*[(None, text) for text in texts] * 2).withColumns(
        conflicting_columns
    )
    unsharded, sharded = (
        find_contamination(docs, items, MatchConfig(index_bytes=size))
        for size in (2**20, 800)
    )
    assert (
        sharded.columns
        == unsharded.columns
        == [*docs.columns, "matches", "contaminated"]
    )
    assert unsharded.agg(F.max(F.size("matches"))).first()[0] == 12
    assert sorted(map(str, sharded.collect())) == sorted(map(str, unsharded.collect()))


def test_empty_tables_produce_no_matches(table, documents):
    assert_rows_equal(
        find_contamination(documents((1, "a")), table(ITEMS_SCHEMA)),
        [(1, "a", [], False)],
    )
    assert (
        find_contamination(
            documents(), table(ITEMS_SCHEMA, (1, generate_text(1, 9)))
        ).count()
        == 0
    )


def test_corpus_query_flags_exactly_the_contaminated_documents(spark, medium, corpus):
    items = read_table_rows(medium, "benchmark")
    expected = [
        (
            doc["doc_id"],
            ",".join(
                str(item["item_id"]) for item in items if item["text"] in doc["text"]
            ),
        )
        for doc in corpus
    ]
    assert_rows_equal(
        queries.benchmark_contamination(spark, medium).select("doc_id", "item_ids"),
        expected,
    )
