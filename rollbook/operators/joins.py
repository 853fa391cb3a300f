"""Join operators for reporting. Joins are null-safe unless `match_nulls` is false."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.names import Names, column, to_name_list, quoted
from rollbook.operators.dedupe import dedupe_by_position
from rollbook.operators.equijoin import equijoin
from rollbook.operators.numbering import number_rows, number_within_group
from rollbook.operators.skew import salted_join, salt_lookup_join_inputs
from rollbook.operators.sort_keys import Order
from rollbook.plans.bounds import MAX_BROADCAST_BYTES, get_size_in_bytes

# Maximum build-side size per task in a shuffled hash join, since hash tables cannot spill to disk.
MAX_HASHED_BYTES = 256 * 2**20

Suffixes = tuple[str, str]
DEFAULT_SUFFIXES = ("_x", "_y")


def join_inner(
    left: DataFrame,
    right: DataFrame,
    on: Names,
    match_nulls: bool = True,
    suffixes: Suffixes = DEFAULT_SUFFIXES,
) -> DataFrame:
    """Inner join on equal keys, adding `suffixes` to conflicting column names."""
    left, right = _suffix_conflicting_columns(left, right, on, suffixes)
    return equijoin(left, right, on, match_nulls=match_nulls)


def join_left(
    left: DataFrame,
    right: DataFrame,
    on: Names,
    columns: Names | None = None,
    match_nulls: bool = True,
    suffixes: Suffixes = DEFAULT_SUFFIXES,
) -> DataFrame:
    """Left join the right side's `columns`. A left row with multiple matches appears once per match.

    Both sides are read twice so that a hot key can be split on either. Materialize an expensive input
    with `pin` first, or use `join_lookup` if the right side's keys are unique.
    """
    if columns is not None:
        right = _select_columns(right, on, columns)
    left, right = _suffix_conflicting_columns(left, right, on, suffixes)
    return _skew_safe_left_join(left, right, on, on, match_nulls)


def join_lookup(
    left: DataFrame,
    right: DataFrame,
    on: Names,
    columns: Names | None = None,
    match_nulls: bool = True,
    suffixes: Suffixes = DEFAULT_SUFFIXES,
) -> DataFrame:
    """Left join a lookup table with unique keys. Unlike `join_left`, this reads each side only once."""
    if columns is not None:
        right = _select_columns(right, on, columns)
    left, right = _suffix_conflicting_columns(left, right, on, suffixes)
    return equijoin(left, right, on, how="left", match_nulls=match_nulls)


def join_streamed_lookup(
    left: DataFrame, right: DataFrame, on: Names, columns: Names
) -> DataFrame:
    """Run `join_lookup` on a large, wide left side, streaming its rows without sorting or buffering them.

    A small right side is broadcast. Otherwise hot keys are salted and a shuffled hash join is used, falling
    back to a sort-merge join only if the per-task build side is too large. The right side and the left
    side's keys are read more than once.
    """
    right = _select_columns(right, on, columns)
    right_bytes = get_size_in_bytes(right)
    if right_bytes <= MAX_BROADCAST_BYTES:
        return join_lookup(left, right.hint("broadcast"), on)
    n_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    join_hint = (
        "shuffle_hash" if right_bytes <= n_partitions * MAX_HASHED_BYTES else "merge"
    )
    left, right = salt_lookup_join_inputs(left, right, on)
    return join_lookup(left, right.hint(join_hint), [*to_name_list(on), "_salt"]).drop(
        "_salt"
    )


def join_crosswalk(
    df: DataFrame,
    crosswalk_df: DataFrame,
    left_on: Names,
    right_on: Names,
    match_nulls: bool = True,
) -> DataFrame:
    """Left join on differently named keys. Return `df` unchanged if it lacks any join key."""
    if not set(to_name_list(left_on)) <= set(df.columns):
        return df
    df, crosswalk_df = _suffix_conflicting_columns(
        df, crosswalk_df, right_on, ("", DEFAULT_SUFFIXES[1])
    )
    return _skew_safe_left_join(df, crosswalk_df, left_on, right_on, match_nulls)


def join_outer(
    left: DataFrame,
    right: DataFrame,
    on: Names,
    suffixes: Suffixes = DEFAULT_SUFFIXES,
    match_nulls: bool = True,
    unique_keys: bool = False,
) -> DataFrame:
    """Full outer join two tables, coalescing their key columns.

    Spark cannot split skewed partitions in a full outer join, so hot keys are detected and salted. Set
    `unique_keys` to skip detection when the keys are unique on both sides.
    """
    left, right = _suffix_conflicting_columns(left, right, on, suffixes)
    join_fn = equijoin if unique_keys else salted_join
    return join_fn(left, right, on, how="full", match_nulls=match_nulls)


def join_with_indicator(
    left: DataFrame,
    right: DataFrame,
    left_on: Names,
    right_on: Names | None = None,
    match_nulls: bool = True,
    out: str = "found_in",
) -> DataFrame:
    """Left join and label each row `both` or `left_only`."""
    left, right = _suffix_conflicting_columns(
        left, right, right_on or left_on, ("", DEFAULT_SUFFIXES[1])
    )
    flagged_df = right.withColumn(out, F.lit("both"))
    joined_df = _skew_safe_left_join(
        left, flagged_df, left_on, right_on or left_on, match_nulls
    )
    return joined_df.withColumn(out, F.coalesce(column(out), F.lit("left_only")))


def join_anti(
    left: DataFrame,
    right: DataFrame,
    left_on: Names,
    right_on: Names | None = None,
    match_nulls: bool = True,
) -> DataFrame:
    """Return the left rows with no matching key on the right, preserving duplicates."""
    keys_df = _select_columns(right, right_on or left_on).distinct()
    return equijoin(left, keys_df, left_on, right_on, "left_anti", match_nulls)


def join_semi(
    left: DataFrame,
    right: DataFrame,
    left_on: Names,
    right_on: Names | None = None,
    match_nulls: bool = True,
) -> DataFrame:
    """Return the left rows with at least one matching key on the right."""
    keys_df = _select_columns(right, right_on or left_on).distinct()
    return equijoin(left, keys_df, left_on, right_on, "left_semi", match_nulls)


def mark_membership(
    df: DataFrame,
    other: DataFrame,
    on: Names,
    out: str = "is_member",
    only_matches: bool = False,
    match_nulls: bool = True,
) -> DataFrame:
    """Flag the rows whose key occurs in `other`, without duplicating rows."""
    if only_matches:
        return join_semi(df, other, on, match_nulls=match_nulls).withColumn(
            out, F.lit(True)
        )
    members_df = _select_columns(other, on).distinct().withColumn(out, F.lit(True))
    flagged_df = equijoin(df, members_df, on, how="left", match_nulls=match_nulls)
    return flagged_df.withColumn(out, column(out).isNotNull())


def check_references(
    df: DataFrame,
    dim_df: DataFrame,
    left_on: Names,
    right_on: Names | None = None,
    match_nulls: bool = True,
) -> DataFrame:
    """Return keys missing from `dim_df`, with row counts. The result is empty if referential integrity holds."""
    key_counts_df = df.groupBy(*map(column, to_name_list(left_on))).agg(
        F.count("*").alias("n_rows")
    )
    return join_anti(key_counts_df, dim_df, left_on, right_on, match_nulls)


def lookup_first(
    df: DataFrame,
    dim_df: DataFrame,
    on: str | tuple[str, str],
    value_cols: Names,
    order_by: Order,
    ignore_case: bool = False,
) -> DataFrame:
    """Add `value_cols` from the first matching row of `dim_df`, like an exact-match VLOOKUP.

    `on` is the join key's name, or its names in `df` and `dim_df`. Unmatched and null keys yield null.
    """
    key_names = (on, on) if isinstance(on, str) else on
    left_key, right_key = (
        F.lower(column(name)) if ignore_case else column(name) for name in key_names
    )
    lookup_df = dedupe_by_position(
        dim_df.withColumn("_sought", right_key), "_sought", order_by
    )
    keyed_df = df.withColumn("_sought", left_key)
    return join_lookup(
        keyed_df, lookup_df, "_sought", value_cols, match_nulls=False
    ).drop("_sought")


def carry_annotations(
    new: DataFrame,
    old: DataFrame,
    key: Names,
    order_by: Order,
    pattern: str = "comments",
) -> DataFrame:
    """Carry forward the columns whose names match `pattern` from the first `old` row per key.

    A carried column that already exists in `new` gets the suffix `_old`. If keys are not unique,
    use `pair_rows` to match new and old rows one to one.
    """
    annotation_cols = [
        name
        for name in old.columns
        if re.search(pattern, name, re.IGNORECASE) and name not in to_name_list(key)
    ]
    return join_lookup(
        new,
        dedupe_by_position(old, key, order_by),
        key,
        annotation_cols,
        suffixes=("", "_old"),
    )


def align_by_position(
    left: DataFrame,
    right: DataFrame,
    group: Names,
    left_order: Order,
    right_order: Order,
    out: str = "position",
    suffixes: Suffixes = DEFAULT_SUFFIXES,
) -> DataFrame:
    """Full outer join on row number within each group, padding the shorter side with nulls."""
    group = to_name_list(group)

    def add_row_numbers(df: DataFrame, order: Order) -> DataFrame:
        return (
            number_within_group(df, group, order, out)
            if group
            else number_rows(df, order, out)
        )

    numbered_dfs = add_row_numbers(left, left_order), add_row_numbers(
        right, right_order
    )
    return join_outer(*numbered_dfs, [*group, out], suffixes, unique_keys=True)


def _skew_safe_left_join(
    left: DataFrame,
    right: DataFrame,
    left_on: Names,
    right_on: Names,
    match_nulls: bool,
) -> DataFrame:
    """Union an inner join and an anti join, since Spark cannot handle right-side skew in a left join."""
    matched_df = equijoin(left, right, left_on, right_on, "inner", match_nulls)
    unmatched_df = join_anti(left, right, left_on, right_on, match_nulls)
    return matched_df.unionByName(unmatched_df, allowMissingColumns=True)


def _select_columns(df: DataFrame, *names: Names) -> DataFrame:
    return df.selectExpr(
        *(quoted(name) for group in names for name in to_name_list(group))
    )


def _suffix_conflicting_columns(
    left: DataFrame, right: DataFrame, right_keys: Names, suffixes: Suffixes
) -> tuple[DataFrame, DataFrame]:
    right_value_cols = {
        name.lower() for name in right.columns if name not in to_name_list(right_keys)
    }
    conflicts = right_value_cols & {name.lower() for name in left.columns}

    def add_suffix(df: DataFrame, suffix: str) -> DataFrame:
        return df.toDF(
            *(
                name + suffix if name.lower() in conflicts else name
                for name in df.columns
            )
        )

    return (
        (add_suffix(left, suffixes[0]), add_suffix(right, suffixes[1]))
        if conflicts
        else (left, right)
    )
