"""Row filters. Null and NaN never match a comparison, so exclusion filters keep them."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.logic import all_hold, any_holds, is_none_of
from rollbook.functions.names import (
    ColumnLike,
    Names,
    column,
    columns,
    to_name_list,
    quoted,
)

_COMPARISONS = {
    "==": operator.eq,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}


def filter_compare(df: DataFrame, col: str, op: str, value: Any) -> DataFrame:
    """Keep rows where `col op value` is true; `op` is one of == != < <= > >=."""
    if op == "!=":
        return filter_excluding(df, col, [value])
    if op not in _COMPARISONS:
        raise ValueError(f"unknown comparison {op!r}")
    condition = _COMPARISONS[op](column(col), value)
    if dict(df.dtypes).get(col) in ("float", "double"):
        condition &= ~F.isnan(
            column(col)
        )  # Spark treats NaN as greater than any number
    return df.filter(condition)


def filter_in(df: DataFrame, col: ColumnLike, values: Iterable[Any]) -> DataFrame:
    """Keep rows where `col` is in `values`."""
    return df.filter(column(col).isin(*values))


def filter_excluding(
    df: DataFrame, col: ColumnLike, values: Iterable[Any]
) -> DataFrame:
    """Drop rows where `col` is in `values`. Nulls are kept."""
    return df.filter(is_none_of(col, values))


def filter_population(
    df: DataFrame, any_of: Sequence[Column] = (), all_of: Sequence[Column] = ()
) -> DataFrame:
    """Keep rows that meet every `all_of` condition and, if given, at least one `any_of` condition."""
    return df.filter(all_hold([*all_of, any_holds(any_of)] if any_of else all_of))


def drop_null_rows(df: DataFrame, subset: Names) -> DataFrame:
    """Drop rows with a missing value in any `subset` column."""
    return df.dropna(subset=[quoted(name) for name in to_name_list(subset)])


def prune_zero_rows(
    df: DataFrame, value_cols: Sequence[str], cancelling: bool = True
) -> DataFrame:
    """Drop rows whose `value_cols` sum to 0, treating nulls as 0.

    If `cancelling` is false, a row is dropped only when every value is 0.
    """
    amounts = [
        F.zeroifnull(value if cancelling else F.abs(value))
        for value in columns(value_cols)
    ]
    return df.filter(sum(amounts, F.lit(0)) != 0)
