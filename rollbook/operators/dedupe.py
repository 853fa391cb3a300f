"""Deduplicate rows by key using an explicit ordering.

Key comparisons are null-safe. Each partition is reduced to one candidate per key before the
shuffle, so a hot key, such as a placeholder id on a third of all rows, does not cause skew.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from typing import Any, Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.logic import ordinal_rank
from rollbook.functions.names import Names, column, columns, to_name_list, quoted
from rollbook.operators.equijoin import equijoin
from rollbook.operators.sort_keys import (
    Order,
    first_by,
    has_uniform_direction,
    sort_columns,
    flatten_sort_keys,
)

Keep = Literal["first", "last"]
IgnoredColumns = Sequence[str | re.Pattern]


def dedupe_by_position(
    df: DataFrame, keys: Names, order_by: Order, keep: Keep = "first"
) -> DataFrame:
    """Keep the first or last row per key. `order_by` should be unique within each key."""
    if keep not in ("first", "last"):
        raise ValueError(f"keep must be 'first' or 'last', not {keep!r}")
    keys = to_name_list(keys)
    order = [
        key if keep == "first" else key.reversed()
        for key in flatten_sort_keys(order_by)
    ]
    value_cols = [name for name in df.columns if name not in keys]
    if not value_cols:
        return df.distinct()
    if has_uniform_direction(order) and not any(
        "map<" in dtype for _, dtype in df.dtypes
    ):
        row_struct = F.expr(f"struct({', '.join(map(quoted, value_cols))})")
        deduped_df = df.groupBy(*columns(keys)).agg(
            first_by(row_struct, order).alias("_best")
        )
        select_exprs = [
            quoted(name) if name in keys else f"_best.{quoted(name)}"
            for name in df.columns
        ]
        return deduped_df.selectExpr(*select_exprs)
    # Spark optimizes this filter into a window group limit, which it also applies before the shuffle.
    rank = F.row_number().over(
        Window.partitionBy(*columns(keys)).orderBy(*sort_columns(order))
    )
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def dedupe_by_value(
    df: DataFrame, keys: Names, sort: Order, order_by: Order, keep: Keep = "first"
) -> DataFrame:
    """Keep the first or last row per key by `sort`, breaking ties by input order (`order_by`)."""
    return dedupe_by_position(df, keys, flatten_sort_keys(sort, order_by), keep)


def dedupe_by_priority(
    df: DataFrame, keys: Names, priorities: Mapping[str, Sequence[Any]], order_by: Order
) -> DataFrame:
    """Keep the highest-priority row per key, given ordered code lists. Unlisted codes tie for last."""
    ranks = [ordinal_rank(name, levels) for name, levels in priorities.items()]
    return dedupe_by_value(df, keys, ranks, order_by)


def dedupe_ignoring(
    df: DataFrame, ignore: IgnoredColumns, sort: Order, order_by: Names
) -> DataFrame:
    """Deduplicate on all columns except `ignore` (names or patterns) and `order_by`, keeping the first row."""
    return dedupe_by_value(
        df, columns_except(df, [*ignore, *to_name_list(order_by)]), sort, order_by
    )


def flag_variants(
    df: DataFrame,
    ignore: IgnoredColumns,
    sort: Order,
    order_by: str,
    label: Any,
    out: str = "status",
) -> DataFrame:
    """Set `out` to `label` on every duplicate after the first, excluding `ignore` from the comparison.

    `order_by` must name a unique column. The flags are joined back on it, so the join cannot be skewed.
    """
    keys = columns_except(df, [*ignore, order_by, out])
    order = flatten_sort_keys(sort)
    first_id = (
        first_by(order_by, [*order, order_by]) if order else F.min(column(order_by))
    )
    first_ids_df = df.groupBy(*columns(keys)).agg(first_id.alias(order_by))
    # Force a sort-merge join: Spark may broadcast this narrow side, but it can have as many rows as `df`.
    first_ids_df = first_ids_df.select(
        column(order_by), F.lit(True).alias("_is_first")
    ).hint("merge")
    existing_value = column(out) if out in df.columns else None
    return (
        equijoin(df, first_ids_df, order_by, how="left")
        .withColumn(out, F.when(F.col("_is_first"), existing_value).otherwise(label))
        .drop("_is_first")
    )


def flag_all_duplicates(
    df: DataFrame, keys: Names, out: str = "duplicated"
) -> DataFrame:
    """Flag every row with a duplicate key, including the first occurrence."""
    duplicate_keys_df = (
        df.groupBy(*columns(keys))
        .agg((F.count("*") > 1).alias(out))
        .filter(column(out))
    )
    return equijoin(df, duplicate_keys_df, keys, how="left").withColumn(
        out, column(out).isNotNull()
    )


def columns_except(df: DataFrame, ignore: IgnoredColumns) -> list[str]:
    """Return the column names that match no name or compiled pattern in `ignore`."""
    patterns = [item for item in ignore if isinstance(item, re.Pattern)]
    return [
        name
        for name in df.columns
        if name not in ignore and not any(pattern.search(name) for pattern in patterns)
    ]
