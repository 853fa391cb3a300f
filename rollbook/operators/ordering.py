"""Sorting and top-k operators."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any, Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.logic import is_none_of
from rollbook.functions.names import Names, column, to_name_list
from rollbook.operators.counts import value_counts
from rollbook.operators.numbering import number_rows, number_within_group
from rollbook.operators.sort_keys import (
    Order,
    asc,
    desc,
    sort_columns,
    flatten_sort_keys,
)

SortDirections = Names | Mapping[str, Literal["asc", "desc"]]


def sort_rows(
    df: DataFrame,
    keys: SortDirections,
    fallback_keys: SortDirections = (),
    out: str | None = None,
) -> DataFrame:
    """Sort by `keys`, or by `fallback_keys` if any column in `keys` is missing.

    Keys are column names or a mapping from name to direction. `out` adds a row number. If neither
    set of keys is present, the table is returned unsorted, or `ValueError` is raised if `out` is set.
    """
    for names in (keys, fallback_keys):
        directions = (
            names
            if isinstance(names, Mapping)
            else dict.fromkeys(to_name_list(names), "asc")
        )
        if directions and set(directions) <= set(df.columns):
            order = [
                {"asc": asc, "desc": desc}[direction](name)
                for name, direction in directions.items()
            ]
            return (
                number_rows(df, order, out) if out else df.orderBy(*sort_columns(order))
            )
    if out:
        raise ValueError(
            "rows cannot be numbered because the table has none of the sort keys"
        )
    return df


def head_rows(
    df: DataFrame, n: int, order_by: Order, out: str | None = None
) -> DataFrame:
    """Return the first `n` rows without a full sort. `out` adds a 1-based rank."""
    order = sort_columns(order_by)
    head_df = df.orderBy(*order).limit(n)
    return (
        head_df.withColumn(out, F.row_number().over(Window.orderBy(*order)))
        if out
        else head_df
    )


def top_groups(df: DataFrame, cols: Names, k: int = 20) -> DataFrame:
    """Return the `k` most frequent combinations, with `n` and `rank_no`. Ties sort by ascending value."""
    return head_rows(
        value_counts(df, cols), k, flatten_sort_keys(desc("n"), cols), "rank_no"
    )


def top_movers(
    df: DataFrame,
    key: Names,
    change_col: str,
    k: int = 20,
    direction: Literal["increase", "decrease"] = "increase",
) -> DataFrame:
    """Return the `k` largest increases or decreases, with `rank_no`. Ties sort by ascending key."""
    magnitude = {"increase": column(change_col), "decrease": -column(change_col)}[
        direction
    ]
    return head_rows(
        df.filter(magnitude > 0), k, flatten_sort_keys(desc(magnitude), key), "rank_no"
    )


def pin_first(
    df: DataFrame,
    col: str,
    value: Any,
    order_by: Order,
    by: Names = (),
    out: str = "position",
) -> DataFrame:
    """Number the rows, per group if `by` is given, ranking rows where `col` equals `value` first."""
    order = flatten_sort_keys(is_none_of(col, [value]), order_by)
    return (
        number_within_group(df, by, order, out) if by else number_rows(df, order, out)
    )


def sort_within_blocks(
    df: DataFrame, block_cols: Names, order_by: Order, out: str = "rank_no"
) -> DataFrame:
    """Rank rows independently within each block defined by `block_cols`."""
    return number_within_group(df, block_cols, order_by, out)
