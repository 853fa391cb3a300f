"""Choosing, renaming and rewriting columns. Only `prune_zero_columns` looks at the data."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.logic import case_when
from rollbook.functions.names import (
    Names,
    column,
    to_name_list,
    require_columns,
    require_distinct,
)
from rollbook.functions.numbers import round_half_even, total
from rollbook.functions.text import is_filled, strip

RenameRule = tuple[str, str | Callable[[re.Match], str]]


def project(
    df: DataFrame,
    keep: Sequence[str | int] | None = None,
    drop: Sequence[str | int] = (),
) -> DataFrame:
    """Keep, reorder or drop columns by name or position. A dropped name may be absent."""

    def named(items: Sequence[str | int]) -> list[str]:
        return [df.columns[item] if isinstance(item, int) else item for item in items]

    kept = named(df.columns if keep is None else keep)
    dropped = named(drop)
    return conform_to_template(df, [name for name in kept if name not in dropped])


def select_matching(
    df: DataFrame, patterns: Names, ignore_case: bool = False, invert: bool = False
) -> DataFrame:
    """Keep the columns whose name matches any of the regular expressions, or none if `invert`."""
    flags = re.IGNORECASE if ignore_case else 0

    def matches(name: str) -> bool:
        return any(
            re.search(pattern, name, flags) for pattern in to_name_list(patterns)
        )

    return conform_to_template(
        df, [name for name in df.columns if matches(name) != invert]
    )


def rename_columns(
    df: DataFrame, mapping: Mapping[str, str], ignore_case: bool = False
) -> DataFrame:
    """Rename the columns that are present, all at once, so that names can be swapped."""
    fold = str.lower if ignore_case else str
    new_names = {fold(old): new for old, new in mapping.items()}
    return rename_positional(
        df, [new_names.get(fold(name), name) for name in df.columns]
    )


def rename_positional(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace all headers by position."""
    if len(names) != len(df.columns):
        raise ValueError(f"{len(names)} names were given for {len(df.columns)} columns")
    require_distinct(names)
    return df.toDF(*names)


def rename_by_rule(df: DataFrame, rules: Sequence[RenameRule]) -> DataFrame:
    """Rewrite coded headers with `(pattern, replacement)` rules, applied one after another."""
    names = df.columns
    for pattern, replacement in rules:
        names = [re.sub(pattern, replacement, name) for name in names]
    return rename_positional(df, names)


def conform_to_template(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Exactly the template's columns in its order. A missing one is an error, never null."""
    require_columns(df, columns)
    return df.select(*map(column, columns))


def with_constants(df: DataFrame, values: Mapping[str, Any]) -> DataFrame:
    """Add columns with fixed values; None gives an empty text column."""
    blank = F.lit(None).cast("string")
    return df.withColumns(
        {k: blank if v is None else F.lit(v) for k, v in values.items()}
    )


def overwrite_where(df: DataFrame, cond: Column, col: str, value: Any) -> DataFrame:
    """Set a column in the rows that meet a condition and leave the others."""
    return df.withColumn(col, F.when(cond, value).otherwise(column(col)))


def first_populated_group(
    df: DataFrame,
    groups: Mapping[str, Sequence[str]],
    out: Sequence[str],
    name_col: str = "group",
) -> DataFrame:
    """Copy to `out` all fields of the first column group whose leading column is filled.

    Fields are never mixed between groups. Groups that the table lacks are skipped.
    """
    present = {
        name: fields for name, fields in groups.items() if fields[0] in df.columns
    }
    chosen = case_when((is_filled(fields[0]), name) for name, fields in present.items())
    cases = [(column(name_col) == name, fields) for name, fields in present.items()]
    picked = {
        target: case_when(
            (is_chosen, column(fields[place])) for is_chosen, fields in cases
        )
        for place, target in enumerate(out)
    }
    return df.withColumn(name_col, chosen).withColumns(picked)


def prune_zero_columns(df: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Drop the measures that add up to 0, all-null and cancelling ones included."""
    sums = df.agg(*map(total, value_cols)).first() if value_cols else ()
    return df.drop(*(name for name, amount in zip(value_cols, sums) if amount == 0))


def trim_strings(df: DataFrame) -> DataFrame:
    """Remove outer white space in every text column."""
    return df.withColumns(
        {name: strip(name) for name, kind in df.dtypes if kind == "string"}
    )


def round_numeric(df: DataFrame, digits: int = 2) -> DataFrame:
    """Round every floating-point column and leave the rest."""
    floats = [name for name, kind in df.dtypes if kind in ("float", "double")]
    return df.withColumns({name: round_half_even(name, digits) for name in floats})
