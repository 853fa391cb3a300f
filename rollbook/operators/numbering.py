"""Assign consecutive row numbers without moving a whole table or large group into a single partition.

Rows are sorted into range partitions of roughly equal size, regardless of group, and materialized. A
row's number is its offset within its partition plus the row count of all preceding partitions.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.names import Names, column, columns, to_name_list
from rollbook.operators.equijoin import equijoin
from rollbook.operators.sort_keys import Order, sort_columns
from rollbook.plans import pin, scratch_folder, staged

# `monotonically_increasing_id` stores a row's offset within its partition in the lower 33 bits.
_ROW_OFFSET_MASK = 2**33 - 1


def number_rows(
    df: DataFrame, order_by: Order, out: str = "position", start: int = 1
) -> DataFrame:
    """Assign global row numbers by `order_by`, a total ordering. The result is also sorted in that order."""
    return _assign_row_numbers(
        pin(_sort_into_range_partitions(df, order_by)), out, start
    )


def number_within_group(
    df: DataFrame,
    keys: Names,
    order_by: Order,
    out: str = "position",
    size_col: str | None = None,
) -> DataFrame:
    """Number the rows of each group from 1. `size_col` adds the group's row count."""
    keys = to_name_list(keys)
    partitioned_df = pin(_sort_into_range_partitions(df, keys, order_by))
    partition_stats_df = partitioned_df.groupBy("_range", *columns(keys)).agg(
        F.min("_place").alias("_first"), F.count("*").alias("_rows")
    )
    group_window = Window.partitionBy(
        *columns(keys)
    )  # each group has at most one row per range partition
    cumulative_rows = F.sum("_rows").over(group_window.orderBy("_range"))
    offsets_df = partition_stats_df.select(
        "_range",
        *columns(keys),
        (cumulative_rows - F.col("_rows") - F.col("_first") + 1).alias("_shift"),
        *([F.sum("_rows").over(group_window).alias(size_col)] if size_col else []),
    )
    return (
        equijoin(partitioned_df, offsets_df, [*keys, "_range"])
        .withColumn(out, F.col("_place") + F.col("_shift"))
        .drop("_range", "_place", "_shift")
    )


def assign_pseudonyms(
    df: DataFrame,
    id_col: str,
    prefix: str = "Student ",
    out: str = "name_masked",
    start: int = 1,
    restricted: str | None = None,
) -> DataFrame:
    """Build a crosswalk from each distinct non-null id to a pseudonym, numbered in ascending id order.

    The sorted ids are as sensitive as the crosswalk, so they are staged in the folder `restricted`, which
    defaults to a path under `restricted/` in the shared folder.
    """
    ids_df = df.select(column(id_col)).dropna().distinct()
    restricted = restricted or scratch_folder(df.sparkSession, "restricted/pseudonyms")
    numbered_df = _assign_row_numbers(
        staged(_sort_into_range_partitions(ids_df, id_col), restricted), out, start
    )
    return numbered_df.withColumn(
        out, F.concat(F.lit(prefix), column(out).cast("string"))
    )


def pseudonymize(
    df: DataFrame,
    id_col: str,
    prefix: str = "Student ",
    drop_id: bool = True,
    out: str = "name_masked",
    restricted: str | None = None,
) -> DataFrame:
    """Assign each id a pseudonym (`Student 1`, `Student 2`, ...). Null ids get a null pseudonym.

    Pseudonyms depend on the set of ids in `df`. Store a crosswalk if they must be stable across runs.
    """
    crosswalk_df = assign_pseudonyms(df, id_col, prefix, out, restricted=restricted)
    masked_df = equijoin(df, crosswalk_df, id_col, how="left")
    return masked_df.drop(id_col) if drop_id else masked_df


def _assign_row_numbers(partitioned_df: DataFrame, out: str, start: int) -> DataFrame:
    row_counts = dict(
        partitioned_df.groupBy("_range").count().collect()
    )  # one row per partition
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=start
    )
    offsets_sql = ", ".join(f"{offset}L" for offset in offsets)
    row_number = F.expr(f"array({offsets_sql})[_range] + _place")
    return partitioned_df.withColumn(out, row_number).drop("_range", "_place")


def _sort_into_range_partitions(df: DataFrame, *orders: Order) -> DataFrame:
    # Range boundaries are sampled, so the result must be materialized before the positions are read.
    position_cols = {
        "_range": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK),
    }
    return df.orderBy(*sort_columns(*orders)).withColumns(position_cols)
