"""Null-safe predicates and labelling helpers that treat a null condition as false."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any, Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.names import ColumnLike, column


def holds(condition: Column) -> Column:
    """Return the condition with null coalesced to false."""
    return F.coalesce(condition, F.lit(False))


def all_hold(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND; return true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_holds(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; return false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def is_none_of(col: ColumnLike, values: Iterable[Any]) -> Column:
    """Return true if the value is null or not in `values`."""
    return ~holds(column(col).isin(*values))


def case_when(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN expression from `(condition, value)` pairs, evaluated in order."""
    result = None
    for condition, value in cases:
        result = (
            F.when(condition, value)
            if result is None
            else result.when(condition, value)
        )
    return F.lit(default) if result is None else result.otherwise(default)


def flag(condition: ColumnLike, yes: Any = "Y", no: Any = "N") -> Column:
    """Return `yes` if the condition is true, or `no` if it is false or null."""
    return F.when(column(condition), yes).otherwise(no)


def recode(
    col: ColumnLike,
    mapping: Mapping[Any, Any],
    unmapped: Literal["null", "keep"] = "null",
) -> Column:
    """Map codes using `mapping`. `unmapped` controls whether other values become null or are kept."""
    if unmapped not in ("null", "keep"):
        raise ValueError(f"unmapped must be 'null' or 'keep', not {unmapped!r}")
    value = column(col)
    cases = [(value.eqNullSafe(old), new) for old, new in mapping.items()]
    return case_when(cases, value if unmapped == "keep" else None)


def ordinal_rank(col: ColumnLike, levels: Sequence[Any]) -> Column:
    """Return the value's zero-based index in `levels`, or null if it is not found."""
    position = F.array_position(F.lit(list(levels)), column(col))
    return (F.nullif(position, F.lit(0)) - 1).cast("int")


def level_from_rank(rank: ColumnLike, levels: Sequence[Any]) -> Column:
    """Return the level at `rank`, or null if it is out of range. Inverse of `ordinal_rank`."""
    return F.get(F.lit(list(levels)), column(rank))


def classify_by_lists(
    col: ColumnLike, values_by_label: Mapping[str, Iterable[Any]]
) -> Column:
    """Return the label of the first list containing the value, or null if none does."""
    value = column(col)
    return case_when(
        (value.isin(*members), label) for label, members in values_by_label.items()
    )


def classify_by_keywords(
    col: ColumnLike, rules: Mapping[str, Any], default: Any = None
) -> Column:
    """Return the label of the first rule whose keyword occurs in the text (case-insensitive)."""
    text = F.lower(column(col))
    return case_when(
        ((text.contains(k.lower()), label) for k, label in rules.items()), default
    )
