"""Salted joins for skewed keys, which Spark cannot split automatically in a full outer join.

Rows are first counted per join key on both sides. Each hot key (one that would produce far more than a
task's share of the output) gets a grid of salt buckets. Each left row is replicated across one grid row
and each right row across one grid column, so every pair is joined in exactly one cell.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.logic import any_holds
from rollbook.functions.names import Names, columns, to_name_list
from rollbook.operators.equijoin import equijoin
from rollbook.plans import measured, pin

# Lower bound on the target number of output rows per grid cell.
MIN_CELL_SIZE = 1000
_CELLS_PER_TASK = 4


def hot_keys(left: DataFrame, right: DataFrame, on: Names) -> DataFrame:
    """Return skewed join keys with their row counts (`n_left`, `n_right`), `grid_rows` and `grid_columns`.

    There are at most a few hot keys per shuffle partition. Grids are shaped to limit row replication.
    """
    total_cells = _CELLS_PER_TASK * int(
        left.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    keys = columns(on)
    sides = {True: left, False: right}
    left_keys, right_keys = (
        df.select(*keys, F.lit(is_left).alias("_is_left"))
        for is_left, df in sides.items()
    )
    counts = (
        left_keys.union(right_keys)
        .groupBy(*keys)
        .agg(
            F.count_if("_is_left").alias("n_left"),
            F.count_if(~F.col("_is_left")).alias("n_right"),
        )
    )
    n_left, n_right = (F.greatest(name, F.lit(1.0)) for name in ("n_left", "n_right"))
    cell_size = counts.agg(
        F.greatest(F.sum(n_left * n_right) / total_cells, F.lit(MIN_CELL_SIZE))
    ).scalar()
    n_cells = F.col("_cells")
    grid_rows = F.least(
        F.ceil(F.sqrt(n_cells * n_left / n_right)), n_cells, n_left
    ).cast("int")
    return (
        counts.withColumn("_cells", F.ceil(n_left * n_right / cell_size))
        .filter(n_cells > 1)
        .withColumn("grid_rows", grid_rows)
        .withColumn(
            "grid_columns",
            F.least(F.ceil(n_cells / F.col("grid_rows")), n_right).cast("int"),
        )
        .drop("_cells")
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Names,
    how: Literal["inner", "left", "full"] = "inner",
    match_nulls: bool = True,
) -> DataFrame:
    """Join two DataFrames, salting hot keys across tasks with or without adaptive query execution.

    Skew detection rescans both inputs, so `pin` expensive ones first. Non-key column names must not overlap.
    """
    keys = to_name_list(on)
    if not match_nulls:
        # Tag null keys with their side so that they never match the other input.
        has_null_key = any_holds(key.isNull() for key in columns(keys))
        left, right = (
            df.withColumn("_side", F.when(has_null_key, i))
            for i, df in enumerate((left, right))
        )
        keys = [*keys, "_side"]
    skewed_keys = pin(hot_keys(left, right, keys))
    if skewed_keys.isEmpty():
        return equijoin(left, right, keys, how=how).drop("_side")
    grid = F.expr(
        "struct(grid_rows, grid_columns, n_left > 0 AND n_right > 0 AS is_shared) AS _grid"
    )
    grids = measured(skewed_keys.select(*columns(keys), grid))
    left = _salt_and_replicate(left, grids, keys, "rows", "columns").withColumnRenamed(
        "_shared", "_left_shared"
    )
    right = _salt_and_replicate(
        right, grids, keys, "columns", "rows"
    ).withColumnRenamed("_shared", "_right_shared")
    # Drop unmatched replicas whose key exists on both sides, since those rows match in another cell.
    is_valid = (
        "_left_shared = _right_shared OR NOT coalesce(_left_shared, _right_shared)"
    )
    joined_df = equijoin(
        left, right, [*keys, "_in_rows", "_in_columns"], how=how
    ).filter(is_valid)
    return joined_df.drop(
        "_side", "_in_rows", "_in_columns", "_left_shared", "_right_shared"
    )


def salt_lookup_join_inputs(
    left: DataFrame, right: DataFrame, on: Names
) -> tuple[DataFrame, DataFrame]:
    """Add a `_salt` join key that splits each hot key's left rows and replicates its lookup rows.

    The salt is a hash of the row, which avoids a sort but puts identical rows in the same bucket.
    """
    salt_counts = (
        hot_keys(left, right, on)
        .select(*columns(on), F.col("grid_rows").alias("_salts"))
        .hint("broadcast")
    )
    left, right = (
        equijoin(side, salt_counts, on, how="left") for side in (left, right)
    )
    row_hash = F.xxhash64(F.to_json(F.struct(*columns(left.columns))))
    left_salt = F.when(
        F.isnotnull("_salts"), F.pmod(row_hash, F.col("_salts")).cast("int")
    ).otherwise(0)
    right_salts = F.expr("explode(sequence(0, nvl(_salts, 1) - 1))")
    return left.withColumn("_salt", left_salt).drop("_salts"), right.withColumn(
        "_salt", right_salts
    ).drop("_salts")


def _salt_and_replicate(
    df: DataFrame,
    grids: DataFrame,
    keys: Sequence[str],
    salt_axis: str,
    replica_axis: str,
) -> DataFrame:
    """Assign each row a bucket on the `salt_axis` of its key's grid and replicate it along `replica_axis`."""
    # Salting by position distributes even identical rows. Sorting first keeps task retries deterministic.
    row_hash = F.when(
        F.isnotnull("_grid"), F.xxhash64(F.to_json(F.struct(*columns(df.columns))))
    )
    sorted_df = (
        equijoin(df, grids, keys, how="left")
        .withColumn("_salt", row_hash)
        .sortWithinPartitions("_salt")
    )
    grid_cols = {
        f"_in_{salt_axis}": F.expr(
            f"pmod(hash(_salt), nvl(_grid.grid_{salt_axis}, 1))"
        ),
        f"_in_{replica_axis}": F.expr(
            f"explode(sequence(0, nvl(_grid.grid_{replica_axis}, 1) - 1))"
        ),
        "_shared": F.expr("nvl(_grid.is_shared, false)"),
    }
    salted_df = sorted_df.withColumn("_salt", F.monotonically_increasing_id())
    return salted_df.withColumns(grid_cols).drop("_grid", "_salt")
