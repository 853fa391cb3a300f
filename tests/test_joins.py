import pytest

from rollbook import operators as ops
from tests.comparing import assert_rows_equal


@pytest.fixture
def left(table):
    return table("id int, name string", (1, "a"), (1, "b"), (2, "c"), (None, "d"))


@pytest.fixture
def right(table):
    return table("id int, name string", (1, "x"), (1, "y"), (3, "z"), (None, "n"))


FAN_OUT_ROWS = [(1, "a", "x"), (1, "a", "y"), (1, "b", "x"), (1, "b", "y")]


def test_inner_join_fans_out_duplicate_keys_and_is_null_safe(left, right):
    joined_df = ops.join_inner(left, right, "id")
    assert joined_df.columns == ["id", "name_x", "name_y"]
    assert_rows_equal(joined_df, [*FAN_OUT_ROWS, (None, "d", "n")])


def test_left_join_without_null_matches(left, right):
    joined_df = ops.join_left(left, right, "id", match_nulls=False)
    assert_rows_equal(joined_df, [*FAN_OUT_ROWS, (2, "c", None), (None, "d", None)])


@pytest.mark.parametrize(
    "match_nulls, nulls",
    [(True, [(None, "d", "n")]), (False, [(None, "d", None), (None, None, "n")])],
)
def test_outer_join(left, right, match_nulls, nulls):
    joined_df = ops.join_outer(left, right, "id", match_nulls=match_nulls)
    assert_rows_equal(
        joined_df, [*FAN_OUT_ROWS, (2, "c", None), (3, None, "z"), *nulls]
    )


def test_crosswalk_is_skipped_when_join_key_is_missing(left, table):
    crosswalk_df = table("code string, number int", ("c", 9))
    assert ops.join_crosswalk(left, crosswalk_df, "state_id", "code") is left
    assert_rows_equal(
        ops.join_crosswalk(left, crosswalk_df, "name", "code").dropna(), [(2, "c", 9)]
    )


def test_join_indicator_handles_null_keys(left, right):
    joined_df = ops.join_with_indicator(left, right.select("id").distinct(), "id")
    assert_rows_equal(
        joined_df.drop("id"),
        [("a", "both"), ("b", "both"), ("c", "left_only"), ("d", "both")],
    )


def test_anti_join_handles_null_key_on_right_side(left, right):
    assert_rows_equal(ops.join_anti(left, right, "id"), [(2, "c")])
    assert_rows_equal(
        ops.join_anti(left, right, "id", match_nulls=False), [(2, "c"), (None, "d")]
    )


def test_mark_membership_does_not_duplicate_rows(left, right):
    flagged_df = ops.mark_membership(left, right, "id", match_nulls=False)
    assert_rows_equal(
        flagged_df.drop("id"), [("a", True), ("b", True), ("c", False), ("d", False)]
    )
    assert ops.mark_membership(left, right, "id", only_matches=True).count() == 3


def test_check_references_counts_unmatched_keys(left, right):
    assert_rows_equal(ops.check_references(left, right, "id"), [(2, 1)])
    assert ops.check_references(left, left, "id").isEmpty()


def test_lookup_returns_first_match_even_if_value_is_null(table):
    names_df = table("name string", ("ÉVA",), ("bo",), ("cy",), (None,))
    aliases = [
        (2, "éva", "B"),
        (1, "Éva", "A"),
        (3, "Bo", None),
        (4, "bo", "C"),
        (5, None, "D"),
    ]
    lookup_df = table("n int, name string, alias string", *aliases)
    result_df = ops.lookup_first(
        names_df, lookup_df, "name", "alias", "n", ignore_case=True
    )
    assert_rows_equal(
        result_df, [("ÉVA", "A"), ("bo", None), ("cy", None), (None, None)]
    )


def test_carry_annotations_uses_first_matching_old_row(table):
    new_df = table("id string, amount int", ("B", 9), ("D", 4))
    old_df = table(
        "n int, id string, amount int, `Comments V1` string",
        (2, "B", 2, "later"),
        (1, "B", 2, "first"),
    )
    assert_rows_equal(
        ops.carry_annotations(new_df, old_df, "id", "n"),
        [("B", 9, "first"), ("D", 4, None)],
    )


def test_alignment_pads_the_shorter_side(table):
    aligned_df = ops.align_by_position(
        table("a int", (30,), (10,)), table("b int", (7,)), [], "a", "b"
    )
    assert_rows_equal(
        aligned_df.select("position", "a", "b"), [(1, 10, 7), (2, 30, None)]
    )
