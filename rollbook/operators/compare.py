"""Union tables and compare snapshots. Row comparisons are null-safe."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from rollbook.functions.logic import flag
from rollbook.functions.names import Names, column, columns
from rollbook.functions.numbers import total
from rollbook.operators.dedupe import IgnoredColumns, columns_except
from rollbook.operators.joins import mark_membership

Statuses = tuple[str, str, str]
ROW_STATUSES = ("gone", "persisting", "new")


def stack_tables(
    tables: Mapping[str, DataFrame], tag_col: str | None = "source"
) -> DataFrame:
    """Union tables by column name, recording each row's source table in `tag_col`."""
    tagged_dfs = [
        df.select(F.lit(name).alias(tag_col), "*") if tag_col else df
        for name, df in tables.items()
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged_dfs)


def union_keys(
    tables: Iterable[DataFrame], col: str, distinct: bool = True
) -> DataFrame:
    """Union the non-null values of a key column across tables, deduplicating if `distinct` is set."""
    keys_df = reduce(
        lambda a, b: a.union(b), (df.select(column(col)) for df in tables)
    ).dropna()
    return keys_df.distinct() if distinct else keys_df


def distinct_rows(df: DataFrame, count_col: str | None = None) -> DataFrame:
    """Drop exact duplicates, with support for map columns. `count_col` adds each row's occurrence count."""
    map_cols = _get_map_columns(df)
    counts_df = (
        _normalize_map_columns(df)
        .groupBy(*columns(df.columns))
        .agg(F.count("*").alias("_copies"))
    )
    deduped_df = counts_df.withColumns(
        {name: F.map_from_entries(column(name)) for name in map_cols}
    )
    return (
        deduped_df.withColumnRenamed("_copies", count_col)
        if count_col
        else deduped_df.drop("_copies")
    )


def diff_snapshots(
    old: DataFrame,
    new: DataFrame,
    ignore: IgnoredColumns = (),
    statuses: Statuses = ROW_STATUSES,
) -> DataFrame:
    """Return each distinct row with counts `n_old` and `n_new` and a `status` of gone, persisting or new.

    An updated row appears as one gone row and one new row. Column order does not matter.
    """
    combined_df = stack_tables({"old": old, "new": new}, "_side")
    compare_cols = columns_except(combined_df, [*ignore, "_side"])
    counts_df = (
        _normalize_map_columns(combined_df)
        .groupBy(*columns(compare_cols))
        .agg(
            F.count_if(F.col("_side") == "old").alias("n_old"),
            F.count_if(F.col("_side") == "new").alias("n_new"),
        )
    )
    removed, persisting, added = statuses
    status = F.when(F.col("n_new") == 0, removed).when(F.col("n_old") == 0, added)
    return counts_df.withColumn("status", status.otherwise(persisting))


def diff_groups(
    old: DataFrame, new: DataFrame, group: Names, statuses: Statuses = ROW_STATUSES
) -> DataFrame:
    """Label each group by whether it appears in the old table only, both tables or the new table only."""
    return diff_snapshots(
        old.select(*columns(group)), new.select(*columns(group)), (), statuses
    )


def tables_equal(
    a: DataFrame, b: DataFrame, ignore: IgnoredColumns = (), by: Names = ()
) -> DataFrame:
    """Compare two tables as multisets of rows, overall or per group.

    Returns the `matched` row count, each side's unmatched count (`a_only`, `b_only`) and `is_equal`.
    """
    n_matched = F.least("n_old", "n_new")
    summary_df = (
        diff_snapshots(a, b, ignore)
        .groupBy(*columns(by))
        .agg(
            total(n_matched).alias("matched"),
            total(F.col("n_old") - n_matched).alias("a_only"),
            total(F.col("n_new") - n_matched).alias("b_only"),
        )
    )
    return summary_df.withColumn("is_equal", F.col("a_only") + F.col("b_only") == 0)


def split_peer_groups(
    df: DataFrame,
    key: str,
    members: DataFrame | Sequence[Any],
    focal: Any,
    labels: tuple[str, str] = ("peers", "other"),
    out: str = "peer_group",
) -> DataFrame:
    """Label entities as peers (in `members`) or others. The focal entity gets a row in both groups."""
    if isinstance(members, DataFrame):
        flagged_df = mark_membership(df, members, key, "_listed", match_nulls=False)
    else:
        flagged_df = df.withColumn("_listed", column(key).isin(*members))
    groups = F.when(column(key) == focal, F.lit(list(labels)))
    groups = groups.otherwise(F.array(flag("_listed", *labels)))
    return flagged_df.withColumn(out, F.explode(groups)).drop("_listed")


def _get_map_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, MapType)]


def _normalize_map_columns(df: DataFrame) -> DataFrame:
    entries = {
        name: F.sort_array(F.map_entries(column(name))) for name in _get_map_columns(df)
    }
    return df.withColumns(entries) if entries else df
