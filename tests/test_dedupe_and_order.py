import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook import operators as ops
from rollbook.codes import GRADUATE_LEVELS
from tests.comparing import assert_rows_equal

SMALL_INT_STRATEGY = st.one_of(st.none(), st.integers(0, 3))
ROWS_STRATEGY = st.lists(
    st.tuples(SMALL_INT_STRATEGY, SMALL_INT_STRATEGY), max_size=30
).map(lambda rows: [(*r, n) for n, r in enumerate(rows)])
HYPOTHESIS_SETTINGS = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)
SCHEMA = "key int, value int, place int"


def sort_rows(rows, descending):
    return sorted(
        rows,
        key=lambda r: (r[1] is None, -(r[1] or 0) if descending else r[1] or 0, r[2]),
    )


@HYPOTHESIS_SETTINGS
@given(rows=ROWS_STRATEGY)
@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("keep", ["first", "last"])
def test_dedupe_by_value_sorts_nulls_last_and_keeps_first_or_last_row(
    table, descending, keep, rows
):
    sorted_rows = sort_rows(rows, descending)
    expected = {
        row[0]: row
        for row in (sorted_rows if keep == "last" else reversed(sorted_rows))
    }
    sort_key = ops.desc("value") if descending else "value"
    deduped_df = ops.dedupe_by_value(
        table(SCHEMA, *rows), "key", sort_key, "place", keep
    )
    assert_rows_equal(deduped_df, expected.values())


@HYPOTHESIS_SETTINGS
@given(rows=ROWS_STRATEGY)
def test_number_within_group_adds_group_size_and_row_number(table, rows):
    group_sizes = Counter(row[0] for row in rows)
    row_numbers = Counter()
    expected = []
    for row in sort_rows(rows, descending=True):
        row_numbers[row[0]] += 1
        expected.append((*row, group_sizes[row[0]], row_numbers[row[0]]))
    order_by = [ops.desc("value"), "place"]
    assert_rows_equal(
        ops.number_within_group(table(SCHEMA, *rows), "key", order_by, size_col="n"),
        expected,
    )


def test_priority_ranks_unlisted_levels_last_and_keeps_their_label(table):
    rows = [
        (1, "CERT", 1),
        (1, "DOCT", 2),
        (2, "COS", 3),
        (2, "SP", 4),
        (3, "JD", 5),
        (3, None, 6),
    ]
    priorities = {"level": GRADUATE_LEVELS}
    deduped_df = ops.dedupe_by_priority(
        table("id int, level string, n int", *rows), "id", priorities, "n"
    )
    assert_rows_equal(deduped_df.drop("n"), [(1, "DOCT"), (2, "SP"), (3, "JD")])


def test_rows_with_maps_can_be_deduplicated(table):
    df = table(
        "id int, n int, notes map<string,int>", (1, 2, [("a", 1)]), (1, 1, [("b", 2)])
    )
    assert ops.dedupe_by_position(df, "id", "n").first().notes == {"b": 2}


def test_dedupe_ignoring_accepts_regex_column_patterns(table):
    df = table(
        "id int, `X Scholar` string, rank int, n int",
        (1, "Y", 9, 1),
        (1, "N", 4, 2),
        (2, "N", 1, 3),
    )
    deduped_df = ops.dedupe_ignoring(df, ["rank", re.compile("Scholar")], "rank", "n")
    assert_rows_equal(deduped_df.select("n"), [(2,), (3,)])


def test_variants_and_duplicates_treat_nulls_as_equal(table):
    df = table(
        "item int, word string, n int", (None, "b", 1), (None, "a", 2), (5, "a", 3)
    )
    variants_df = ops.flag_variants(df, ["word"], "word", "n", "later")
    assert_rows_equal(
        variants_df.select("n", "status"), [(1, "later"), (2, None), (3, None)]
    )
    flagged_df = ops.flag_all_duplicates(df, "item")
    assert_rows_equal(
        flagged_df.select("n", "duplicated"), [(1, True), (2, True), (3, False)]
    )


def test_pseudonymize_numbers_by_id_order_and_drops_id(table):
    df = table("id long, n int", (30, 1), (10, 2), (30, 3), (20, 4), (None, 5))
    pseudonyms = ["Student 3", "Student 1", "Student 3", "Student 2", None]
    assert_rows_equal(ops.pseudonymize(df, "id"), enumerate(pseudonyms, 1))


def test_sort_uses_fallback_key_when_column_is_missing(table):
    df = table("Rowid int", (2,), (None,), (3,))
    assert [
        row.Rowid for row in ops.sort_rows(df, "SSID", {"Rowid": "desc"}).collect()
    ] == [3, 2, None]
    assert ops.sort_rows(df, "SSID") is df


def test_top_movers_excludes_unchanged_rows(table):
    df = table(
        "name string, change int", ("b", -2), ("a", -2), ("c", 0), ("d", 1), ("e", None)
    )
    assert_rows_equal(
        ops.top_movers(df, "name", "change", 5, "decrease"),
        [("a", -2, 1), ("b", -2, 2)],
    )


def test_pinned_row_is_ranked_first(table):
    df = table("name string, n int", (None, 1), ("home", 3), ("x", 2))
    assert_rows_equal(
        ops.pin_first(df, "name", "home", "n").drop("name"), [(3, 1), (1, 2), (2, 3)]
    )
