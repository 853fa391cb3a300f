"""Tests that approximate aggregations stay within their error bounds of the exact results."""

import re
from collections import Counter, defaultdict

from rollbook.reports import estimates
from tests.builders import write_tables
from tests.comparing import read_table_rows


def test_approx_headcounts(spark, rough, tmp_path):
    large_major_rows = [
        {
            "student_id": n * 7 % 50_000,
            "primary_major": "Large",
            "term_desc": f"{2020 + n % 3} Fall",
        }
        for n in range(90_000)
    ]
    rows = read_table_rows(rough, "enrollment") + large_major_rows
    ids_by_group = defaultdict(list)
    for row in rows:
        if None not in (row["student_id"], row["primary_major"], row["term_desc"]):
            for term in (row["term_desc"], None):
                ids_by_group[row["primary_major"], term].append(row["student_id"])
    result = estimates.approx_headcounts(
        spark, write_tables(rough, tmp_path, enrollment=rows)
    ).collect()
    assert len(result) == len(ids_by_group)
    for major, term, n_rows, estimate in result:
        exact = len(set(ids_by_group[major, term]))
        assert n_rows == len(ids_by_group[major, term])
        assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_score_quartiles(spark, rough):
    max_scores = defaultdict(dict)
    for row in read_table_rows(rough, "applications"):
        group = (row["reporting_year"], row["test_id"], row["test_component"])
        student_id = row["student_id"]
        is_number = re.fullmatch(r" *[+-]?[0-9]+(\.[0-9]+)? *", row["score"] or "")
        if row["offer_flag"] == 1 and None not in (*group, student_id) and is_number:
            max_scores[group][student_id] = max(
                float(row["score"]), max_scores[group].get(student_id, float("-inf"))
            )
    result = estimates.approx_score_quartiles(spark, rough).collect()
    assert len(result) == len(max_scores)
    for row in result:
        scores = list(max_scores[row[:3]].values())
        assert row.n_students == len(scores)
        for name, fraction in estimates.QUARTILES.items():
            assert row[name] in scores
            assert sum(score <= row[name] for score in scores) >= (
                fraction - 0.01
            ) * len(scores)
            assert sum(score < row[name] for score in scores) <= (
                fraction + 0.01
            ) * len(scores)


def test_approx_frequent_values(spark, rough):
    rows = read_table_rows(rough, "enrollment")
    counts = Counter(
        (name, str(row[name]))
        for row in rows
        for name in estimates.KEY_COLUMNS
        if row[name] is not None
    )
    actual = {
        (name, value): n
        for name, value, n in estimates.approx_frequent_values(spark, rough).collect()
    }
    assert {key for key, n in counts.items() if n >= 0.01 * len(rows)} <= actual.keys()
    assert all(n == counts[key] >= 0.005 * len(rows) for key, n in actual.items())
