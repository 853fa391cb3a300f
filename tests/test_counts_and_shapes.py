import random

import pytest
from pyspark.errors import SparkRuntimeException

from rollbook import operators as ops
from rollbook.operators import rules
from rollbook.plans import TooManyRowsError, domain_of
from rollbook.reports.class_sizes import get_class_band_transitions
from tests.comparing import assert_rows_equal


@pytest.fixture
def letters(table):
    return table("`a.b` string", ("a",), ("a",), ("b",), (None,))


def test_count_unique_includes_null_only_when_requested(letters):
    assert ops.count_unique(letters, "a.b").first()[0] == 2
    assert ops.count_unique(letters, "a.b", count_null=True).first()[0] == 3


def test_profile_reports_proportions_with_and_without_nulls(letters):
    expected = [
        ("a.b", "a", 2, 50.0, 2 / 3),
        ("a.b", "b", 1, 25.0, 1 / 3),
        ("a.b", None, 1, 25.0, None),
    ]
    assert_rows_equal(ops.profile_columns(letters), expected)
    assert_rows_equal(ops.profile_columns(letters, drop_nulls=True), expected[:2])


def test_dense_counts_zero_fills_missing_labels_and_drops_unlisted_labels(letters):
    assert_rows_equal(
        ops.dense_counts(letters, "a.b", ["z", "a"]), [("z", 0, 0), ("a", 1, 2)]
    )


def test_empty_table_has_unique_key(table):
    assert_rows_equal(ops.count_duplicates(table("id int"), "id"), [(0, 0, 0, 0, True)])


def test_totals_per_group(table):
    df = table("name string, g int, n long", ("a", 1, 2), ("b", 1, 3), ("c", 2, None))
    totals_df = ops.with_totals(df, "name", ["n"], "below", by="g").filter("part = 2")
    assert_rows_equal(totals_df.drop("part"), [("total", 1, 5), ("total", 2, 0)])


def test_pivot_keeps_empty_rows_and_columns_when_requested(table):
    df = table(
        "id int, test string, score double",
        (1, "x.1", 1.0),
        (1, "x.1", 2.0),
        (2, "y", None),
    )
    assert_rows_equal(ops.pivot_mean(df, "id", "test", "score"), [(1, 1.5)])
    assert_rows_equal(
        ops.pivot_mean(df, "id", "test", "score", keep_empty=True),
        [(1, 1.5, None), (2, None, None)],
    )


def test_crosstab_handles_name_collisions_and_special_characters(table):
    df = table(
        "major string, way string",
        ("m", "Art"),
        ("m", "ART"),
        ("n", "major"),
        ("n", "a`b"),
        (None, "x"),
    )
    crosstab_df = ops.crosstab_counts(df, "major", "way")
    assert crosstab_df.columns == ["major", "ART", "Art (2)", "a`b", "major (2)"]
    assert_rows_equal(crosstab_df, [("m", 1, 1, 0, 0), ("n", 0, 0, 1, 1)])


def test_spread_repeats_preserves_all_values(table):
    schema = "id int, n int, wish string"
    df = table(schema, (None, 3, "c"), (None, 1, "a"), (None, 2, "a"), (7, 4, None))
    assert_rows_equal(
        ops.spread_repeats(df, "wish", "n"),
        [(None, 1, "a", "a", "c"), (7, 4, None, None, None)],
    )
    assert_rows_equal(
        ops.spread_repeats(df, "wish", "n", 1),
        [(None, 1, "a", ["a", "c"]), (7, 4, None, [])],
    )
    wide_df = ops.spread_repeats(
        table(schema, *((1, n, str(n)) for n in range(1, 102))), "wish", "n"
    )
    assert wide_df.columns[-1] == "wish 101" and wide_df.first()[-1] == "101"


def test_oversized_group_fails_to_pivot_but_exports_as_lines(spark):
    df = spark.range(50_001).selectExpr(
        "sign(id) AS who", "id AS n", "string(id) AS wish"
    )
    with pytest.raises(TooManyRowsError, match="50,000 columns"):
        ops.spread_repeats(df, "wish", "n")
    lines_df = ops.numbered_lines(
        ops.collapse_repeats(df, "wish", "n", "wishes"), "wishes", "wish", keep="n"
    )
    header, short_line, long_line = (
        row.cells for row in lines_df.orderBy("part", "n").collect()
    )
    assert header == ["who", "n", *(f"wish {n}" for n in range(1, 50_001))]
    assert (short_line, long_line) == (
        ["0.0", "0", "0"],
        ["1.0", "1", *map(str, range(1, 50_001))],
    )


def test_wide_lines_supports_any_number_of_columns(spark, table):
    small_df = table(
        "k string, c string, n int",
        ("b", "y", 1),
        ("a", "x", 2),
        ("a", "z", 3),
        (None, "w", 4),
    )
    lines = (
        ops.wide_lines(small_df, "k", "c", "n", fill="0").orderBy("part", "k").collect()
    )
    assert [row.cells for row in lines] == [
        ["k", "x", "y", "z"],
        ["a", "2", "0", "3"],
        ["b", "0", "1", "0"],
    ]
    wide_df = ops.wide_lines(
        spark.range(10_001).selectExpr("id % 2 AS k", "id AS c", "id AS n"),
        "k",
        "c",
        "n",
    )
    assert wide_df.filter("k = 0").first().cells[-3:] == ["9998", None, "10000"]


def test_count_by_rules_handles_large_rule_sets(spark, table):
    rules_df = spark.range(100_001).selectExpr("id", "array(id % 3) AS level")
    counts_df = ops.count_by_rules(table("level long", (0,), (0,), (1,)), rules_df)
    assert_rows_equal(
        counts_df.groupBy("headcount").count(), [(2, 33_334), (1, 33_334), (0, 33_333)]
    )


def test_transpose_round_trip(table):
    df = table(
        "line string, q1 string, q2 string",
        ("label", "Men", "Women"),
        ("unit", "count", None),
    )
    assert_rows_equal(
        ops.transpose_table(ops.transpose_table(df, "line"), "field", out="line"),
        df.collect(),
    )


def test_pair_periods_rejects_duplicate_key_within_period(table):
    df = table(
        "id int, term string, band string", (1, "a", "x"), (1, "a", "y"), (1, "b", "x")
    )
    with pytest.raises(SparkRuntimeException, match="several rows"):
        ops.pair_periods(df, "id", "term", "band", ["a", "b"]).collect()


@pytest.mark.parametrize("text_order, counts", [(False, [1, 1, 1]), (True, [2, 0, 1])])
def test_class_size_band_uses_largest_section(table, text_order, counts):
    earlier = [
        ("X", "10-19"),
        ("Y", "100+"),
        ("Y", "2-9"),
        ("Z", "30-39"),
        ("W", "2-9"),
    ]
    later = [("X", "20-29"), ("Y", "50-99"), ("Z", "30-39")]
    rows = [(*row, "a") for row in earlier] + [(*row, "b") for row in later]
    sections_df = table("class_title string, size_band string, term_desc string", *rows)
    bands = ["2-9", "10-19", "20-29", "30-39", "50-99", "100+"]
    summary_df = ops.change_summary(
        get_class_band_transitions(sections_df, "a", "b", bands, text_order),
        "from_band",
        "to_band",
        bands,
    )
    assert_rows_equal(
        summary_df.drop("portion"),
        zip(["total", "grew", "shrank", "no change"], [3, *counts]),
    )


def test_diff_reports_update_as_delete_and_insert(table):
    old_df = table("id string, n int", ("A", 1), ("B", 2), ("C", 3), ("C", 3))
    new_df = table("n int, id string", (1, "A"), (9, "B"))
    expected = [
        ("A", 1, "persisting"),
        ("B", 2, "gone"),
        ("B", 9, "new"),
        ("C", 3, "gone"),
    ]
    assert_rows_equal(
        ops.diff_snapshots(old_df, new_df).drop("n_old", "n_new"), expected
    )
    assert_rows_equal(ops.tables_equal(old_df, new_df), [(1, 3, 1, False)])


def test_map_comparison_ignores_entry_order(table):
    left_df, right_df = (
        table("m map<string,int>", (m,))
        for m in ([("a", 1), ("b", 2)], [("b", 2), ("a", 1)])
    )
    assert ops.tables_equal(left_df, right_df).first().is_equal
    assert ops.distinct_rows(left_df.union(right_df), "copies").collect() == [
        ({"a": 1, "b": 2}, 2)
    ]


def test_domain_over_limit_raises_instead_of_truncating(spark):
    with pytest.raises(TooManyRowsError):
        domain_of(spark.range(11), "id", limit=10)


def test_count_by_rules_matches_brute_force(table, monkeypatch):
    monkeypatch.setattr(rules, "RULES_PER_PAGE", 128)
    rng = random.Random(3)
    colors = ["r", "g", "b", "", None]
    sizes = [1, 2, 3, None]
    fact_rows = [
        (rng.choice([*range(40), None]), rng.choice(colors), rng.choice(sizes))
        for _ in range(150)
    ]

    def sample_allowed_values(values):
        return None if rng.random() < 0.1 else rng.sample(values, rng.randint(0, 3))

    rule_rows = [
        (n, sample_allowed_values([*colors, "absent"]), sample_allowed_values(sizes))
        for n in range(400)
    ]
    expected = []
    for n, *criteria in rule_rows:
        matched_ids = [
            person_id
            for person_id, *values in fact_rows
            if all(
                allowed is None or v in allowed for v, allowed in zip(values, criteria)
            )
        ]
        expected.append((n, len(set(matched_ids) - {None}), len(matched_ids)))
    counts_df = ops.count_by_rules(
        table("who int, color string, size int", *fact_rows),
        table("n int, color array<string>, size array<int>", *rule_rows),
        "who",
        rows_out="rows",
    )
    assert_rows_equal(counts_df.select("n", "headcount", "rows"), expected)
