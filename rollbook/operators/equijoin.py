"""The core equi-join shared by the other operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.names import Names, column, to_name_list, quoted


def equijoin(
    left: DataFrame,
    right: DataFrame,
    left_on: Names,
    right_on: Names | None = None,
    how: str = "inner",
    match_nulls: bool = True,
) -> DataFrame:
    """Join on equal keys and keep the left key columns. A full join coalesces the keys of both sides.

    Except in a full join, keys are always compared with null-safe `<=>`; if `match_nulls` is false, null
    keys are filtered from the right side first. Using `<=>` also matters for skew: adaptive query
    execution (AQE) splits a skewed partition only if both sides come directly from a shuffle. With `=`,
    a side just grouped by the join key reuses that shuffle, which prevents the split; with `<=>` it does not.
    No join hints are applied, so Spark broadcasts a side when it finds it small enough.
    """
    left_keys = to_name_list(left_on)
    right_keys = left_keys if right_on is None else to_name_list(right_on)
    aliases = [f"_key_{i}" for i in range(len(right_keys))]
    right = right.withColumnsRenamed(dict(zip(right_keys, aliases)))
    if not match_nulls and how != "full":
        right = right.filter(" AND ".join(f"{alias} IS NOT NULL" for alias in aliases))
    key_pairs = list(zip(left_keys, aliases, strict=True))
    eq_op = "=" if how == "full" and not match_nulls else "<=>"
    joined_df = left.join(
        right,
        F.expr(" AND ".join(f"{quoted(k)} {eq_op} {alias}" for k, alias in key_pairs)),
        how,
    )
    if how == "full":
        joined_df = joined_df.withColumns(
            {key: F.coalesce(column(key), alias) for key, alias in key_pairs}
        )
    return joined_df.drop(*aliases)
