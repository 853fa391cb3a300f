import zlib
from collections import Counter

import pytest
import regex
from pyspark.sql import functions as F

from rollbook.llm import queries
from rollbook.llm.language_id import (
    identify_languages,
    keep_known_languages,
    learn_profiles,
)
from tests.comparing import assert_rows_equal
from tests.llm.brute_force import EDGE_CASE_TEXTS

SCHEMA = "lang string, text string"
# Synthetic test data.
LABELLED_TEXTS = [
    (
        "en",
        "The weather is rather nice, and the other things that they think are there.",
    ),
    ("de", "Der schöne Schüler schreibt nicht, und die Kinder lachen über sich."),
    ("ru", "Привет, это просто короткий пример текста."),
    (None, "zzz zzz"),
    ("xx", None),
    ("yy", "123"),
]


def top_ngrams(text, size):
    counts = Counter()
    for word in regex.findall(r"[\p{L}\p{M}]+", (text or "").lower()):
        padded = f"\1{word}\1"
        counts.update(
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        )
    del counts["\1"]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def find_nearest_language(text, profile_size, doc_profile_size):
    doc_profile = top_ngrams(text, doc_profile_size)
    if not doc_profile:
        return "und", 0.0
    profiles = {
        lang: top_ngrams(sample, profile_size) for lang, sample in LABELLED_TEXTS[:3]
    }
    distance, lang = min(
        (
            sum(
                abs(ngrams.index(g) - rank) if g in ngrams else profile_size
                for rank, g in enumerate(doc_profile)
            ),
            lang,
        )
        for lang, ngrams in profiles.items()
    )
    return lang, 1 - distance / (len(doc_profile) * profile_size)


@pytest.fixture(scope="module")
def profiles(table):
    return learn_profiles(table(SCHEMA, *LABELLED_TEXTS), size=80)


def test_out_of_place_distances_match_brute_force(documents, profiles):
    texts = [
        *EDGE_CASE_TEXTS,
        "THE OTHER THING",
        "Schöne Kinder",
        "это пример",
        "qqq",
        "x " * 300_000 + "über " * 400_000,
    ]
    rows = [*enumerate(texts), (None, "the"), (None, "the")]
    conflicting_df = documents(*rows).withColumns(
        {"Score": F.lit("?"), "lang_pred": F.lit(1)}
    )
    assert_rows_equal(
        identify_languages(conflicting_df, profiles, 20),
        [(*row, *find_nearest_language(row[1], 80, 20)) for row in rows],
    )


def test_keep_known_languages_filters_rows_and_preserves_columns(documents, profiles):
    docs = documents(
        (1, "the other thing"), (2, "12 34"), (3, None), (4, "ωψχ φυτ")
    ).withColumn("score", F.lit(7))
    assert_rows_equal(keep_known_languages(docs, profiles), [(1, "the other thing", 7)])


def test_language_is_undetermined_without_training_data(table, documents):
    empty_profiles = learn_profiles(table(SCHEMA))
    assert_rows_equal(
        identify_languages(documents((1, "text")), empty_profiles),
        [(1, "text", "und", 0.0)],
    )
    assert identify_languages(documents(), empty_profiles).count() == 0


def test_accuracy_on_held_out_documents(spark, medium, corpus):
    labels = {row["doc_id"]: row["lang"] for row in corpus}
    rows = queries.language_predictions(spark, medium).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert len(rows) == len(corpus) and sum(is_correct) >= 0.97 * len(is_correct)
