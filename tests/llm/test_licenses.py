import random
import re

import pytest
from pyspark.sql import functions as F

from rollbook.llm import queries
from rollbook.llm.license_templates import FAMILY_NAMES, NOTICES, TEMPLATES, Template
from rollbook.llm.licenses import scan_licenses
from tests.comparing import assert_rows_equal
from tests.llm.brute_force import EDGE_CASE_TEXTS, generate_text

MIT = next(notice for notice in NOTICES if notice.label == "mit")


def tokenize_lowercase(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def find_exact_copies(text, templates):
    words, matches = tokenize_lowercase(text), []
    for template_id, (label, template_text) in enumerate(templates):
        pattern = tokenize_lowercase(template_text)
        positions = [
            n
            for n, word in enumerate(words)
            if word == pattern[0] and words[n : n + len(pattern)] == pattern
        ]
        matches += [
            (position, len(pattern), template_id, label, 1.0) for position in positions
        ]
    return sorted(matches)


def test_finds_all_exact_matches_in_edge_cases_without_python_udfs(documents):
    rng = random.Random(0)
    templates = [*TEMPLATES, Template("one", "cc"), Template("echo", "by by by by")]
    fragments = [
        "cc",
        "CC",
        "by",
        "BY",
        "nc",
        "mit",
        "MİT",
        "license",
        "gnu general",
        "public",
        "apache",
        "é",
        "0",
    ]
    texts = [
        "".join(
            rng.choice(fragments) + rng.choice([*"  \n-_", "", "\xa0"])
            for _ in range(80)
        )
        for _ in range(80)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "cc by " * 3000,
        f"{generate_text(1, 200_000)} MIT license",
    ]
    texts += [
        f"{text} {text}\n{generate_text(2, 3)} {text.upper()}" for _, text in templates
    ]
    rows = [(n % 7 or None, text) for n, text in enumerate(texts)] * 2
    docs = documents(*rows).withColumns(
        {name: F.lit("?") for name in ("words", "place", "matches", "score")}
    )
    scanned = scan_licenses(docs, templates, min_similarity=1)
    expected = [
        (doc_id, len(tokenize_lowercase(text)), find_exact_copies(text, templates))
        for doc_id, text in rows
    ]
    assert_rows_equal(scanned.select("doc_id", "n_words", "matches"), expected)
    assert not re.search(
        "Python|Arrow", scanned._jdf.queryExecution().executedPlan().toString()
    )


def test_nearby_alignment_diagonals_are_merged_and_scored(documents):
    # Synthetic test data: a notice with words substituted, inserted, deleted or reordered.
    words = tokenize_lowercase(MIT.text)
    size = len(words)
    filler = generate_text(1, 9).split()
    edited = {
        1: [*words[:20], "changed", *words[21:]],
        2: [*words[:10], *filler[:2], *words[10:30], *filler[:3], *words[30:]],
        3: [*words[:26], *words[30:]],
        4: [*words[:24], *filler, *words[24:]],
        5: words[: size // 2],
        6: [*words[24:], *words[:24]],
    }
    docs = documents(
        *((n, " ".join(["Some", "title:", *text, "end"])) for n, text in edited.items())
    )
    matches = (
        scan_licenses(docs, [MIT])
        .select("doc_id", F.inline("matches"))
        .drop("template", "label")
    )
    assert_rows_equal(
        matches,
        [
            (1, 2, size, (size - 1) / size),
            (2, 2, size + 5, size / (size + 5)),
            (3, 2, size - 4, (size - 4) / size),
        ],
    )


def test_edited_notice_similarity_is_bounded_by_longest_common_subsequence(documents):
    def compute_lcs_length(left, right):
        row = [0] * (len(right) + 1)
        for left_word in left:
            prev_row, row = row, [0]
            for n, right_word in enumerate(right):
                row.append(
                    prev_row[n] + 1
                    if left_word == right_word
                    else max(row[n], prev_row[n + 1])
                )
        return row[-1]

    rng = random.Random(1)
    words = tokenize_lowercase(MIT.text)
    variants = {}
    for n in range(300):
        variants[n] = list(words)
        for position in rng.sample(range(3, len(words) - 6), 2):
            variants[n][position : position + rng.randrange(3)] = generate_text(
                n, rng.randrange(3)
            ).split()
    scanned = scan_licenses(
        documents(*((n, " ".join(variant)) for n, variant in variants.items())), [MIT]
    ).collect()
    for row in scanned:
        for match in row.matches:
            span = variants[row.doc_id][match.first_word :][: match.n_words]
            assert (
                0.8
                <= match.similarity
                <= compute_lcs_length(span, words) / max(len(span), len(words))
            )
    assert sum(row.labels == ["mit"] for row in scanned) >= 0.98 * len(variants)


def test_similar_licenses_are_distinguished_and_threshold_is_inclusive(documents):
    lgpl = next(notice for notice in NOTICES if notice.label == "lgpl")
    assert_rows_equal(
        scan_licenses(documents((1, lgpl.text))).select("labels", "score"),
        [(["lgpl"], 1.0)],
    )
    scanned = scan_licenses(
        documents((1, "a b c d"), (2, "a b c")), [Template("x", "a b c d e")]
    )
    assert_rows_equal(
        scanned.select("doc_id", "labels", "score"), [(1, ["x"], 0.8), (2, [], 0.0)]
    )


def test_empty_table_returns_no_rows_and_empty_template_raises(documents):
    assert scan_licenses(documents()).count() == 0
    with pytest.raises(ValueError, match="no run of words"):
        scan_licenses(documents(), [Template("x", "?!")])


def test_corpus_query_counts_license_family_mentions(spark, medium, corpus):
    expected = []
    for row in corpus:
        mentions, all_matches = find_exact_copies(
            row["text"], FAMILY_NAMES
        ), find_exact_copies(row["text"], TEMPLATES)
        mention_bounds = (mentions[0][0], mentions[-1][0]) if mentions else (None, None)
        labels = [
            ",".join(sorted({match[3] for match in matches}))
            for matches in (mentions, all_matches)
        ]
        expected.append(
            (
                row["doc_id"],
                len(tokenize_lowercase(row["text"])),
                len(mentions),
                *mention_bounds,
                *labels,
                float(bool(all_matches)),
            )
        )
    assert_rows_equal(queries.license_findings(spark, medium), expected)
