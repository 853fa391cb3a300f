"""Headcounts, frequency tables and totals."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any, Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.names import Names, column, columns, to_name_list, quoted
from rollbook.functions.numbers import percent, total
from rollbook.operators.equijoin import equijoin
from rollbook.plans import literal_table

# Sort positions of total rows and detail rows in a table with totals.
ABOVE, BODY, BELOW = 0, 1, 2


def count_where(
    df: DataFrame, conditions: Mapping[str, Column], by: Names = ()
) -> DataFrame:
    """Count all rows (`n_rows`) and the rows that meet each named condition, in one pass."""
    counts = [
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    return df.groupBy(*columns(by)).agg(F.count("*").alias("n_rows"), *counts)


def count_unique(
    df: DataFrame,
    col: str,
    count_null: bool = False,
    by: Names = (),
    out: str = "headcount",
) -> DataFrame:
    """Return the exact distinct count. With `count_null`, null counts as a value."""
    distinct_df = df.select(*columns([*to_name_list(by), col])).distinct()
    return distinct_df.groupBy(*columns(by)).agg(
        F.count("*" if count_null else column(col)).alias(out)
    )


def distinct_values(df: DataFrame, col: str, drop_nulls: bool = False) -> DataFrame:
    """Return the distinct values of a column."""
    values_df = df.select(column(col))
    return (values_df.dropna() if drop_nulls else values_df).distinct()


def count_duplicates(df: DataFrame, keys: Names) -> DataFrame:
    """Return a one-row summary of key uniqueness and duplicate counts."""
    n_rows, n_keys = total("_n"), F.count("*")
    return value_counts(df, keys, out="_n").agg(
        n_rows.alias("n_rows"),
        n_keys.alias("n_keys"),
        (n_rows - n_keys).alias("extra_rows"),
        F.coalesce(F.max("_n"), F.lit(0)).alias("largest_group"),
        (n_rows == n_keys).alias("is_unique"),
    )


def value_counts(
    df: DataFrame, cols: Names, drop_nulls: bool = False, out: str = "n"
) -> DataFrame:
    """Count rows per value or combination of values. Use `top_groups` to rank them."""
    values_df = df.select(*columns(cols))
    if drop_nulls:
        values_df = values_df.dropna()
    return values_df.groupBy(*columns(cols)).agg(F.count("*").alias(out))


def frequency_table(df: DataFrame, col: str) -> DataFrame:
    """Return the count `n` and percentage `pct` of each value, including null."""
    counts_df = value_counts(df, col)
    return counts_df.withColumn("pct", percent("n", counts_df.agg(F.sum("n")).scalar()))


def profile_columns(
    df: DataFrame, cols: Names | None = None, drop_nulls: bool = False
) -> DataFrame:
    """Build a frequency table for multiple columns in a single scan.

    For each `column_name` and `category`, returns the count `n`, the rounded percentage of all rows
    `pct`, and `filled_portion`, the fraction (0 to 1) of the column's non-null rows.
    """
    names = to_name_list(df.columns if cols is None else cols)
    strings_df = df.selectExpr(
        *(f"CAST({quoted(name)} AS STRING) AS {quoted(name)}" for name in names)
    )
    counts_df = value_counts(
        strings_df.unpivot([], None, "column_name", "category"),
        ["column_name", "category"],
    )
    n_non_null = F.when(F.col("category").isNotNull(), F.col("n"))
    totals_df = counts_df.groupBy("column_name").agg(
        F.sum("n").alias("n_rows"), F.sum(n_non_null).alias("n_filled")
    )
    profile_df = counts_df.join(
        F.broadcast(totals_df), "column_name"
    ).select(  # broadcasts one row per column
        "column_name",
        "category",
        "n",
        percent("n", "n_rows").alias("pct"),
        F.try_divide(n_non_null, "n_filled").alias("filled_portion"),
    )
    return (
        profile_df.filter(F.col("filled_portion").isNotNull())
        if drop_nulls
        else profile_df
    )


def dense_counts(df: DataFrame, col: str, domain: Sequence[Any]) -> DataFrame:
    """Count rows for each label in `domain`, with its index as `rank`. Other labels are dropped."""
    return reindex_counts(
        value_counts(df.filter(column(col).isin(*domain)), col), col, domain
    )


def reindex_counts(counts_df: DataFrame, col: str, domain: Sequence[Any]) -> DataFrame:
    """Reindex counts to one row per label in `domain`, adding `rank` and filling missing counts with 0."""
    schema = f"{quoted(col)} {dict(counts_df.dtypes)[col]}, rank int"
    labels_df = literal_table(
        counts_df.sparkSession, zip(domain, range(len(domain))), schema
    )
    zero_filled = {
        name: F.zeroifnull(column(name)) for name in counts_df.columns if name != col
    }
    return equijoin(labels_df, counts_df, col, how="left").withColumns(zero_filled)


def with_totals(
    df: DataFrame,
    label_col: str,
    value_cols: Sequence[str],
    position: Literal["above", "below", "both"] = "both",
    by: Names = (),
    label: str = "total",
) -> DataFrame:
    """Add total rows, per group if `by` is given. Sort the result by `part` to position them."""
    parts = {"above": [ABOVE], "below": [BELOW], "both": [ABOVE, BELOW]}[position]
    totals_df = df.groupBy(*columns(by)).agg(
        *(total(name).alias(name) for name in value_cols)
    )
    totals_df = totals_df.select(
        "*", F.lit(label).alias(label_col), F.explode(F.lit(parts)).alias("part")
    )
    return df.withColumn("part", F.lit(BODY)).unionByName(
        totals_df, allowMissingColumns=True
    )
