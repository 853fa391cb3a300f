import math
import random
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rollbook.llm import queries, sanitisation
from rollbook.llm.identifiers import PREFILTER_PATTERN, KINDS, find_identifiers
from rollbook.llm.sanitisation import (
    DisclosurePolicy,
    compute_disclosure_risks,
    find_mentions,
    sanitise,
    sanitise_texts,
)
from tests.comparing import assert_rows_equal
from tests.llm.brute_force import EDGE_CASE_TEXTS, identifiers, generate_text, sha256

# All addresses, numbers and names in these tests are synthetic.
CARD_NUMBER = "4111111111111111"
TEXT_FRAGMENTS = [
    "a",
    "@",
    ".",
    " ",
    "-",
    "+",
    "(",
    ")",
    "0",
    "7",
    "255",
    "256",
    "1.2",
    "b@c.de",
    "+49 30",
    "5550100",
    CARD_NUMBER,
]


@settings(deadline=None, database=None, derandomize=True, max_examples=1500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_linear_scan_matches_reference_regexes(text):
    expected = identifiers(text)
    assert (
        sorted(find_identifiers(text.encode()), key=lambda span: span.start) == expected
    )
    assert re.search(PREFILTER_PATTERN, text) or not expected


def test_masks_identifiers_and_reports_code_point_offsets(documents):
    expected_by_text = {
        f"😀é a@b.org, +1 (202) 555-0100; {CARD_NUMBER}": "😀é [EMAIL], [PHONE]; [CARD]",
        "x@10.0.0.1 and 10.0.0.256": "[EMAIL] and 10.0.0.256",
        f"10.0.0.1 {CARD_NUMBER}": "[IP] [CARD]",
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    rows = [(None, text) for text in expected_by_text] * 2
    result_df = sanitise(
        documents(*rows).withColumns({"spans": F.lit(1), "sanitised": F.lit(2)})
    )
    assert_rows_equal(
        result_df,
        [(None, text, identifiers(text), expected_by_text[text]) for _, text in rows],
    )
    assert sanitise(documents()).count() == 0


def test_scans_long_character_runs_in_linear_time(documents):
    long_text = f"{'a' * 500_000} {'1' * 500_000} x {'1 ' * 300_000}x +1{'.' * 300_000} {'@a' * 200_000}"
    assert (
        sanitise_texts(documents((1, f"{long_text} b@c.de"))).first().text
        == f"{long_text} [EMAIL]"
    )


def test_removes_or_generalises_quasi_identifiers(documents):
    clean_texts = [
        f"please write to {generate_text(seed, 20)}" for seed in range(400)
    ] + ["Quenby is a village"]
    pii_texts = [
        f"{generate_text(-n, 3)} please write to Zorvath Quenby zq@example.org"
        for n in (1001, 1002, 1003, 1004)
    ]
    duplicate_texts = ["only Halvix knows h@example.org"] * 30
    texts = [*pii_texts, *clean_texts, *duplicate_texts]
    rows_by_id = {
        row.doc_id: row for row in sanitise(documents(*enumerate(texts))).collect()
    }
    for doc_id, text in enumerate(texts):
        if text in pii_texts:
            assert rows_by_id[doc_id].sanitised.endswith(
                "please write to  [NAME] [EMAIL]"
            )
            assert [span.kind for span in rows_by_id[doc_id].spans] == [
                "removed",
                "generalised",
                "email",
            ]
        elif text in duplicate_texts:
            assert rows_by_id[doc_id].sanitised == "[TERM] [NAME] [TERM] [EMAIL]"
        else:
            assert rows_by_id[doc_id].sanitised == text


def test_masks_name_next_to_email_that_occurs_once(documents):
    clean_texts = [f"please write to {generate_text(seed, 20)}" for seed in range(400)]
    docs_df = documents(
        *enumerate(["please write to Halvix h@example.org", *clean_texts])
    )
    assert_rows_equal(
        sanitise_texts(docs_df),
        list(enumerate(["please write to [NAME] [EMAIL]", *clean_texts])),
    )


def test_preserves_common_words_when_line_repeats_within_document(documents):
    clean_texts = [f"please write to {generate_text(seed, 20)}" for seed in range(400)]
    docs_df = documents(
        *enumerate(["please write to Halvix h@example.org\n" * 500, *clean_texts])
    )
    assert_rows_equal(
        sanitise_texts(docs_df),
        list(enumerate(["please write to  [EMAIL]\n" * 500, *clean_texts])),
    )


def test_masks_quasi_identifier_throughout_documents_containing_its_entity(documents):
    filler = generate_text(-1, 30)
    expected_by_text = {
        **{
            f"{filler} {generate_text(seed, 5)}": f"{filler} {generate_text(seed, 5)}"
            for seed in range(2, 402)
        },
        **{
            f"{word} Zorvath zq@example.org": f"{word} [NAME] [EMAIL]"
            for word in filler.split()[:12]
        },
        f"Zorvath, {filler} zq@example.org {filler} ZORVATH": f"[NAME], {filler} [EMAIL] {filler} [NAME]",
        f"Zorvath, {filler} other@example.org": f"Zorvath, {filler} [EMAIL]",
        f"Zorvath, {filler}": f"Zorvath, {filler}",
    }
    assert_rows_equal(
        sanitise_texts(documents(*enumerate(expected_by_text))),
        list(enumerate(expected_by_text.values())),
    )


def extract_terms(text):
    identifier_offsets = {
        offset for _, start, end in identifiers(text) for offset in range(start, end)
    }
    return [
        (match[0].lower(), *match.span())
        for match in re.finditer(r"[^\W_]+", text)
        if match.start() not in identifier_offsets
    ]


def reference_disclosures(texts, window_radius):
    entity_contexts = defaultdict(set)
    pair_contexts = defaultdict(set)
    pair_doc_ids = defaultdict(set)
    doc_freq = Counter()
    for doc_id, text in enumerate(texts):
        terms = extract_terms(text)
        doc_freq.update({term for term, _, _ in terms})
        for _, start, end in identifiers(text):
            position = sum(term_start < start for _, term_start, _ in terms)
            context = tuple(
                term
                for term, _, _ in terms[
                    max(0, position - window_radius) : position + window_radius
                ]
            )
            for term in context:
                entity_contexts[text[start:end]].add(context)
                pair_contexts[text[start:end], term].add(context)
                pair_doc_ids[text[start:end], term].add(doc_id)
    risks = {}
    for (entity, term), contexts in pair_contexts.items():
        prior = len(entity_contexts[entity]) / len(texts)
        posterior = len(contexts) / (
            len(contexts) + doc_freq[term] - len(pair_doc_ids[entity, term])
        )
        if posterior >= 2 * prior:
            confidence = (1 - prior ** len(contexts)) ** (2 * window_radius)
            risks[entity, term] = math.log(posterior / prior, 1 / prior) * confidence
    return risks


def test_disclosure_risks_and_spans_match_reference_with_inclusive_thresholds(
    documents, monkeypatch
):
    rng = random.Random(3)
    vocabulary = generate_text(0, 300).split()
    texts = [
        rng.choices(vocabulary, [1 / rank for rank in range(1, 301)], k=12)
        for _ in range(300)
    ]
    for words in rng.choices(texts, k=60):
        person_id = rng.randrange(20)
        for mention in (f"p{person_id}@example.org", f"“Name{person_id}x”"):
            words.insert(rng.randrange(13), mention)
    texts = list(map(" ".join, texts + texts[:20]))
    docs_df = documents(*enumerate(texts))
    expected_risks = reference_disclosures(texts, 4)
    risks = sorted(
        row.disclosure
        for row in compute_disclosure_risks(
            docs_df, find_mentions(docs_df, 4), 4
        ).collect()
    )
    assert risks == pytest.approx(sorted(expected_risks.values()))

    low_threshold = risks[len(risks) // 2]
    high_threshold = risks[-10]
    expected = []
    for doc_id, text in enumerate(texts):
        spans = identifiers(text)
        for term, *offsets in extract_terms(text):
            entities = [text[start:end] for _, start, end in identifiers(text)]
            risk = (
                max(
                    (expected_risks.get((entity, term), 0) for entity in entities),
                    default=0,
                )
                + 1e-12
            )
            spans += [
                ("removed" if risk >= high_threshold else "generalised", *offsets)
            ] * (risk >= low_threshold)
        expected.append((doc_id, sorted(spans, key=lambda span: span[1])))
    monkeypatch.setattr(sanitisation, "MAX_BROADCAST_BYTES", 0)
    assert_rows_equal(
        sanitise(docs_df, DisclosurePolicy(low_threshold, high_threshold, 4)).select(
            "doc_id", "spans"
        ),
        expected,
    )


def test_corpus_query_hashes_identifier_spans_and_does_not_flag_clean_documents(
    spark, medium, corpus
):
    rows_by_id = {
        row.doc_id: row for row in queries.personal_data_spans(spark, medium).collect()
    }
    assert len(rows_by_id) == len(corpus)
    for document in corpus:
        row, spans = rows_by_id[document["doc_id"]], identifiers(document["text"])
        span_strings = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert row[1:6] == (
            *(sum(span[0] == kind for span in spans) for kind in KINDS),
            sha256(",".join(span_strings)),
        )
        assert set(span_strings) <= set(row.spans.split(",")) and bool(
            row.spans
        ) == bool(span_strings)
