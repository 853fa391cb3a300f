from collections import Counter

import pytest
from pyspark.sql import functions as F

from rollbook import operators as ops
from rollbook.functions.names import MissingColumnsError
from rollbook.recipes.extracts import graduate_degrees_by_level
from tests.comparing import assert_rows_equal, read_table_rows


@pytest.fixture
def wide(table):
    return table(
        "`Item: Type` long, `a.b` string, `Comments V1` string", (1, " x\t", None)
    )


def test_project_by_name_and_position(wide):
    assert ops.project(wide, keep=[-1, "a.b", 0], drop=["absent", 0]).columns == [
        "Comments V1",
        "a.b",
    ]


def test_select_matching(wide):
    assert ops.select_matching(wide, "comments", ignore_case=True).columns == [
        "Comments V1"
    ]
    assert ops.select_matching(wide, ["Comments", r"\."], invert=True).columns == [
        "Item: Type"
    ]


def test_rename_columns_can_swap_names(wide):
    swapped_df = ops.rename_columns(
        wide, {"A.B": "Item: Type", "item: type": "a.b"}, ignore_case=True
    )
    assert swapped_df.columns[:2] == ["a.b", "Item: Type"]


@pytest.mark.parametrize("names", [["a", "b"], ["a", "b", "A"]])
def test_rename_positional_rejects_wrong_count_or_duplicate_names(wide, names):
    with pytest.raises(ValueError):
        ops.rename_positional(wide, names)


def test_rename_rules_apply_in_order(table):
    df = table("`Awards (C2022_A_RV)` long", (1,))
    assert ops.rename_by_rule(df, [("_RV", ""), (r"\(C(\d+)_A\)", r"\1")]).columns == [
        "Awards 2022"
    ]


def test_conform_to_template_requires_case_sensitive_match(wide):
    with pytest.raises(MissingColumnsError) as exc_info:
        ops.conform_to_template(wide, ["a.b", "comments v1"])
    assert exc_info.value.missing == ["comments v1"]


def test_trim_strings_ignores_numeric_columns(wide):
    assert_rows_equal(ops.trim_strings(wide), [(1, "x", None)])


def test_round_numeric_leaves_integers_and_strings_unchanged(table):
    assert_rows_equal(
        ops.round_numeric(table("a double, b long, c string", (0.125, 7, "0.125"))),
        [(0.12, 7, "0.125")],
    )


def test_overwrite_where_treats_null_condition_as_false(table):
    df = table("a string, b int", ("x", 1), ("y", None))
    assert_rows_equal(
        ops.overwrite_where(df, F.col("b") == 1, "a", "z"), [("z", 1), ("y", None)]
    )


def test_first_populated_group_does_not_mix_fields_across_groups(table):
    plans_df = table(
        "d1 string, l1 string, d2 string, l2 string",
        (" ", "BACH", "Data", None),
        (None,) * 4,
    )
    groups = {"absent": ["d0", "l0"], "maj": ["d1", "l1"], "crt": ["d2", "l2"]}
    result_df = ops.first_populated_group(plans_df, groups, ["desc", "level"])
    assert_rows_equal(
        result_df.select("group", "desc", "level"),
        [("crt", "Data", None), (None, None, None)],
    )


def test_pruning_treats_zero_sum_and_null_measures_as_empty(table):
    df = table("id int, a int, b int, c int", (1, 1, None, -1), (2, -1, None, 5))
    assert ops.prune_zero_columns(df, ["a", "b", "c"]).columns == ["id", "c"]
    assert_rows_equal(ops.prune_zero_rows(df, ["a", "b", "c"]).select("id"), [(2,)])


def test_degree_pivot_omits_levels_with_no_awards(spark, medium):
    degrees = [
        row
        for row in read_table_rows(medium, "completions")
        if row["career"] == "GRAD" and row["major"]
    ]
    counts = Counter((row["major"], row["degree_level"]) for row in degrees)
    pivot_df = graduate_degrees_by_level(spark, medium)
    assert set(pivot_df.columns[1:]) == {level for _, level in counts} - {None}
    assert all(
        row[level] == counts[row.major, level]
        for row in pivot_df.collect()
        for level in pivot_df.columns[1:]
    )


@pytest.mark.parametrize(
    "op, kept", [(">", [2]), ("<=", [1]), ("==", [1]), ("!=", [2, 3, 4])]
)
def test_null_and_nan_fail_comparisons_except_not_equal(table, op, kept):
    df = table("id int, units double", (1, 0.0), (2, 3.0), (3, None), (4, float("nan")))
    assert_rows_equal(ops.filter_compare(df, "units", op, 0).select("id"), zip(kept))


def test_drop_null_rows_treats_column_names_literally(wide):
    assert ops.drop_null_rows(wide, "a.b").count() == 1
    assert ops.drop_null_rows(wide, ["a.b", "Comments V1"]).count() == 0
