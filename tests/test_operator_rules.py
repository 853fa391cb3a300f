"""Tests for null handling and tie-breaking in the basic operators, with hand-computed expected results."""

import math

import pytest
from pyspark.sql import functions as F

from rollbook import operators as ops
from rollbook.sources import complete_manifest
from tests.comparing import assert_rows_equal


@pytest.fixture
def codes(table):
    return table(
        "n int, code string",
        (1, "b"),
        (2, "a"),
        (3, None),
        (4, "b"),
        (5, None),
        (6, "a"),
        (None, "???"),
    )


@pytest.fixture
def moves(table):
    return table(
        "was string, now string",
        ("s", "l"),
        ("s", "l"),
        ("l", "l"),
        ("s", None),
        ("odd", "s"),
    )


def test_filter_in_drops_nulls_and_filter_excluding_keeps_them(codes):
    assert_rows_equal(
        ops.filter_in(codes, "code", ["a", None]).select("n"), [(2,), (6,)]
    )
    assert_rows_equal(
        ops.filter_excluding(codes, "code", ["a", "b", None]),
        [(3, None), (5, None), (None, "???")],
    )
    assert (
        ops.filter_in(codes, "code", []).isEmpty()
        and ops.filter_excluding(codes, "code", []).count() == 7
    )


def test_filter_population_treats_null_conditions_as_false(codes):
    any_of = [F.col("code") != "b", F.col("n") == 3]
    all_of = [F.col("n") < 6]
    assert_rows_equal(
        ops.filter_population(codes, any_of, all_of), [(2, "a"), (3, None)]
    )
    assert ops.filter_population(codes, all_of=all_of).count() == 5


def test_null_counts_as_a_value_unless_dropped(codes):
    assert_rows_equal(ops.distinct_values(codes, "code"), zip(["a", "b", "???", None]))
    assert_rows_equal(
        ops.distinct_values(codes, "code", drop_nulls=True), zip(["a", "b", "???"])
    )
    assert_rows_equal(
        ops.value_counts(codes, "code", drop_nulls=True),
        [("a", 2), ("b", 2), ("???", 1)],
    )
    assert ops.value_counts(codes, ["n", "code"], drop_nulls=True).count() == 4
    expected = [("a", 2, 28.57), ("b", 2, 28.57), (None, 2, 28.57), ("???", 1, 14.29)]
    assert_rows_equal(ops.frequency_table(codes, "code"), expected)


def test_frequency_table_rounds_percentages_half_to_even(spark):
    df = spark.range(800).selectExpr("id = 0 AS rare")
    assert_rows_equal(
        ops.frequency_table(df, "rare"), [(True, 1, 0.12), (False, 799, 99.88)]
    )


def test_count_where_returns_zero_for_null_conditions_and_empty_input(codes):
    conditions = {"early": F.col("n") < 4, "late": F.col("n") >= 4}
    expected = [("a", 2, 1, 1), ("b", 2, 1, 1), (None, 2, 1, 1), ("???", 1, 0, 0)]
    assert_rows_equal(ops.count_where(codes, conditions, by="code"), expected)
    assert_rows_equal(ops.count_where(codes.filter("n > 9"), conditions), [(0, 0, 0)])


def test_top_groups_breaks_ties_by_value_with_nulls_last(codes):
    assert_rows_equal(
        ops.top_groups(codes, "code", 3), [("a", 2, 1), ("b", 2, 2), (None, 2, 3)]
    )


def test_head_rows_sorts_nulls_last_in_both_directions(codes):
    assert_rows_equal(
        ops.head_rows(codes, 2, "n", out="rank"), [(1, "b", 1), (2, "a", 2)]
    )
    assert_rows_equal(ops.head_rows(codes, 1, ops.desc("n")), [(6, "a")])


def test_blocks_are_ranked_independently_with_nulls_last_in_both_directions(table):
    df = table("block string, amount int", (None, None), (None, 1), (None, 2), ("x", 9))
    asc_df, desc_df = (
        ops.sort_within_blocks(df, "block", direction("amount"))
        for direction in (ops.asc, ops.desc)
    )
    assert_rows_equal(
        asc_df, [(None, 1, 1), (None, 2, 2), (None, None, 3), ("x", 9, 1)]
    )
    assert_rows_equal(
        desc_df, [(None, 2, 1), (None, 1, 2), (None, None, 3), ("x", 9, 1)]
    )


def test_transitions_require_two_known_bands_but_net_movement_counts_each_side(moves):
    expected_matrix = [("s", "s", 0), ("s", "l", 2), ("l", "s", 0), ("l", "l", 1)]
    assert_rows_equal(
        ops.transition_matrix(moves, "was", "now", ["s", "l"]), expected_matrix
    )
    assert_rows_equal(
        ops.transition_matrix(moves, "was", "now", ["s", "l"], [("l", "s")]),
        [("l", "s", 0)],
    )
    expected_net = [("s", 0, 3, 1, -2), ("m", 1, 0, 0, 0), ("l", 2, 1, 3, 2)]
    assert_rows_equal(
        ops.net_movement(moves, "was", "now", ["s", "m", "l"]), expected_net
    )


def test_unpivot_keeps_nulls_and_drops_unmatched_columns(table):
    panel_df = table(
        "id int, grad_ft_2024 int, undergrad_ft_2023 int, grad_2024_note int",
        (1, None, 5, 9),
    )
    long_df = ops.unpivot_years(panel_df, "id", r"(?P<measure>\w+)_(?P<year>\d{4})")
    assert_rows_equal(
        long_df, [(1, "grad_ft", 2024, None), (1, "undergrad_ft", 2023, 5)]
    )
    families = {"level": {"undergrad": "U", "grad": "G"}, "load": {"_ft": "full"}}
    expected = [
        (1, "G", "full", "grad_ft_2024", None),
        (1, "U", "full", "undergrad_ft_2023", 5),
    ]
    assert_rows_equal(ops.split_column_families(panel_df, "id", families), expected)


def test_stack_tables_unions_by_name_and_union_keys_drops_null_and_nan(table):
    first_df = table("id double, a int", (1.0, 7), (None, 8))
    second_df = table("b int, id double", (9, 1.0), (6, math.nan))
    expected = [
        ("x", 1.0, 7, None),
        ("x", None, 8, None),
        ("y", 1.0, None, 9),
        ("y", math.nan, None, 6),
    ]
    assert_rows_equal(ops.stack_tables({"x": first_df, "y": second_df}), expected)
    assert_rows_equal(ops.union_keys([first_df, second_df], "id"), [(1.0,)])
    assert_rows_equal(
        ops.union_keys([first_df, second_df], "id", distinct=False), [(1.0,), (1.0,)]
    )


def test_diff_groups_is_null_safe(codes):
    diff_df = ops.diff_groups(
        codes.filter("n IN (1, 3, 4)"), codes.filter("n IN (2, 5)"), "code"
    )
    assert_rows_equal(
        diff_df, [("b", 2, 0, "gone"), (None, 1, 1, "persisting"), ("a", 0, 1, "new")]
    )


def test_with_constants_uses_literals_and_overwrites_existing_columns(codes):
    assert_rows_equal(
        ops.with_constants(codes.filter("n = 1"), {"code": "n", "note": None}),
        [(1, "n", None)],
    )


def test_complete_manifest_adds_placeholders_and_drops_unexpected_extracts(
    table, codes
):
    manifest_df = complete_manifest(codes, table("code string", ("a",), ("z",)), "code")
    assert_rows_equal(manifest_df, [("a", 2), ("a", 6), ("z", None)])
