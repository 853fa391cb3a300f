import random

import pytest
from pyspark.sql import functions as F

from rollbook.llm import queries
from rollbook.llm.kneser_ney import score_documents, train_model
from rollbook.llm.quality import (
    apply_bands,
    evaluate_quality,
    compute_perplexity_bands,
    train_quality_model,
)
from tests.comparing import assert_rows_equal, read_table_rows
from tests.llm.brute_force import (
    EDGE_CASE_TEXTS,
    KneserNey,
    generate_text,
    text_statistics,
)

SCHEMA = "doc_id long, lang string, text string"
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_base_rules(text):
    counts = text_statistics(text)
    return *counts, counts[0] < 50 or 100 * counts[4] > 50 * counts[0]


@pytest.mark.parametrize(("order", "min_count"), [(1, 1), (5, 1), (3, 2)])
def test_perplexities_match_reference_with_and_without_broadcast(
    table, corpus, order, min_count
):
    training = {
        "en": [row["text"] for row in corpus[:25]],
        None: [*EDGE_CASE_TEXTS, "x"],
    }
    reference_models = {
        lang: KneserNey(texts, order, min_count)
        for lang, texts in {**training, "unseen": []}.items()
    }
    assert sum(
        reference_models["en"].probability((b" the" + bytes([b]))[-order:])
        for b in range(256)
    ) == pytest.approx(1)
    model = train_model(
        table(
            SCHEMA, *((0, lang, t) for lang, texts in training.items() for t in texts)
        ),
        order,
        min_count,
    )
    assert all(row["keys"] == sorted(row["keys"]) for row in model.shards.collect())

    texts = [*EDGE_CASE_TEXTS, corpus[0]["text"], corpus[99]["text"]]
    docs = table(
        SCHEMA,
        *((n, lang, text) for lang in reference_models for n, text in enumerate(texts)),
    )
    expected = {
        (n, lang): reference.perplexity(text)
        for lang, reference in reference_models.items()
        for n, text in enumerate(texts)
    }
    for broadcast_limit in (model.entries, model.entries - 1):
        scored = score_documents(docs, model, max_broadcast=broadcast_limit).collect()
        assert {
            (row.doc_id, row.lang): row.perplexity for row in scored
        } == pytest.approx(expected, rel=1e-5)


def test_perplexity_bands_are_computed_per_language(table):
    rows = [("a", 2.0**power) for power in (1, 2, 3, 9)] + [(None, 5.0)]
    bands = {
        row.lang: row[1:]
        for row in compute_perplexity_bands(
            table("lang string, perplexity double", *rows), 1, 1
        ).collect()
    }
    assert bands == {
        "a": pytest.approx((0.5, 32), rel=0.01),
        None: pytest.approx((4.756, 5.256), rel=0.01),
    }


def test_perplexity_band_bounds_are_inclusive(table):
    expected = {1.999: False, 2.0: True, 8.0: True, 8.001: False}
    scored = table(
        "lang string, perplexity double, base_failed boolean",
        *((None, p, False) for p in expected),
    )
    bands = table("lang string, band_low double, band_high double", (None, 2.0, 8.0))
    assert_rows_equal(
        apply_bands(scored, bands).select("perplexity", "kept"), expected.items()
    )


def test_rejects_noise_and_boilerplate_and_computes_edge_case_statistics(table, corpus):
    english = [row["text"] for row in corpus if row["lang"] == "en"][:150]
    # Synthetic test data: random letters, a heavily duplicated text, and edge-case or very long texts.
    noise = generate_text(1, 300)
    boilerplate = " ".join(f"lorem{word}ipsum" for word in generate_text(2, 60).split())
    edge_cases = [
        *EDGE_CASE_TEXTS,
        "a\n \n \na\r\na\n#<|>\n#<|>",
        "a b c a b c a b",
        "é " * 300_000,
        "b c a",
    ]
    rows = [(n, "en", text) for n, text in enumerate(english)] + [
        (-1, "en", noise),
        *[(-2, "en", boilerplate)] * 20,
    ]
    rows += [
        (None, random.Random(n).choice(["en", None]), text)
        for n, text in enumerate(edge_cases)
    ]
    result = evaluate_quality(
        table(SCHEMA, *rows).withColumns({"kept": F.lit(1), "n_words": F.lit("?")})
    )
    assert_rows_equal(
        result.select("doc_id", *COUNT_COLUMNS, "base_failed"),
        [(n, *reference_base_rules(text)) for n, _, text in rows],
    )
    outliers = (
        result.filter("doc_id < 0")
        .selectExpr("doc_id", "kept", "perplexity > band_high")
        .distinct()
    )
    assert_rows_equal(outliers, [(-1, False, True), (-2, False, False)])
    assert result.filter("kept IS NULL OR kept AND base_failed").count() == 0


def test_model_trained_on_good_documents_rejects_frequent_junk_and_keeps_light_markup(
    table, corpus, medium
):
    good_ids = {
        row["doc_id"]
        for row in read_table_rows(medium, "labels")
        if row["quality"] == 1
    }
    good_docs = [
        row["text"].split()
        for row in corpus
        if row["lang"] == "en" and row["doc_id"] in good_ids
    ]
    good_docs = [words for words in good_docs if len(words) >= 100]
    # Synthetic test data: prose with some words in bold, and menus that have none of the counted symbols.
    bold_docs = [
        [f"**{word}**" if n % 20 == 0 else word for n, word in enumerate(words)]
        for words in good_docs[:20]
    ]
    menu_docs = [[f"{word} ~" for word in words] for words in good_docs[20:60]]
    rows = [
        (category, "en", " ".join(words))
        for category, texts in enumerate((good_docs, bold_docs, menu_docs))
        for words in texts
    ]
    docs = table(
        SCHEMA, *rows, *((3, "unlabelled", " ".join(words)) for words in good_docs[:30])
    )
    result = evaluate_quality(
        docs, train_quality_model(docs, docs.filter("doc_id = 0"))
    )
    assert_rows_equal(
        result.select("doc_id", "kept").distinct(),
        [(0, True), (1, True), (2, False), (3, True)],
    )
    assert result.filter("doc_id = 3 AND perplexity > 20").isEmpty()


def test_empty_table_returns_no_rows(table):
    assert evaluate_quality(table(SCHEMA)).count() == 0


def test_perplexity_bands_keep_good_documents_and_reject_most_bad_ones(
    spark, medium, corpus
):
    result = queries.quality_verdicts(spark, medium).collect()
    assert_rows_equal(
        [row[:7] for row in result],
        [(row["doc_id"], *reference_base_rules(row["text"])) for row in corpus],
    )
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(medium, "labels")
    }
    bad_kept, good_kept = (
        [r.kept for r in result if not r.base_failed and labels.get(r.doc_id) == q]
        for q in (0, 1)
    )
    assert sum(good_kept) >= 0.95 * len(good_kept) and sum(bad_kept) <= 0.5 * len(
        bad_kept
    )
