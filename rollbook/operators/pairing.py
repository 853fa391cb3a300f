"""Match old and new rows one to one within each group, maximizing the number of shared features.

Nearly all of the work is done by joins and counts, which distribute a large group across tasks:

1. A group with one row on each side is paired directly.
2. A feature that appears on only one side can never be shared, so it is dropped.
3. Rows with the same remaining features have the same signature (`kind`). Some optimal matching pairs old
   and new rows with equal signatures, since |A| + |X & Y| >= |A & Y| + |X & A| for any sets.

Only the distinct signatures of unmatched rows go to the `transport` solver. For each group, these must fit
in a single task.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import ArrayType

from rollbook.functions.names import ColumnLike, Names, column, columns
from rollbook.operators import transport
from rollbook.operators.joins import join_inner, join_lookup, join_semi
from rollbook.operators.numbering import number_within_group
from rollbook.plans import staged

cloudpickle.register_pickle_by_value(transport)

_PAIR_BATCH_SIZE = 10_000


def pair_rows(
    old: DataFrame, new: DataFrame, group: Names, id_col: str, features: ColumnLike
) -> DataFrame:
    """Pair old and new rows within each `group` to maximize the total number of shared `features`.

    `features` is an array treated as a set, and `id_col` must be unique per side within a group. Returns the
    group columns, `old_id`, `new_id` and `n_shared`. Every row on a group's smaller side is paired, even if it
    shares no features. Group keys are null-safe, and tie-breaking does not depend on partitioning.
    """

    def prepare_side(df: DataFrame, is_new: bool) -> DataFrame:
        json_features = F.transform(
            column(features), lambda feature: F.to_json(F.array(feature))
        )
        return df.select(
            F.struct(*columns(group)).alias("group"),
            F.lit(is_new).alias("is_new"),
            column(id_col).alias("id"),
            F.coalesce(F.array_distinct(json_features), F.array()).alias("features"),
        )

    rows_df = staged(prepare_side(old, False).union(prepare_side(new, True)))
    row_struct = F.struct("id", "features")
    summary_df = rows_df.groupBy("group").agg(
        F.count("*").alias("n_rows"),
        F.min(F.when(~F.col("is_new"), row_struct)).alias("old"),
        F.min(F.when(F.col("is_new"), row_struct)).alias("new"),
    )
    n_shared = F.size(F.array_intersect("old.features", "new.features")).alias(
        "n_shared"
    )
    id_cols = F.col("old.id").alias("old_id"), F.col("new.id").alias("new_id")
    groups_df = staged(
        summary_df.dropna().select("group", "n_rows", *id_cols, n_shared)
    )
    signature_pairs_df = _pair_by_signature(
        _with_feature_signatures(
            join_semi(rows_df, groups_df.where("n_rows > 2"), "group")
        )
    )
    pairs_df = (
        groups_df.where("n_rows = 2").drop("n_rows").unionByName(signature_pairs_df)
    )
    return pairs_df.select("group.*", "old_id", "new_id", "n_shared")


def _with_feature_signatures(rows: DataFrame) -> DataFrame:
    """Keep only the `features` present on both sides of each group, and add their hash as `kind`."""
    exploded_df = rows.withColumn("feature", F.explode_outer("features")).drop(
        "features"
    )
    overlap_df = exploded_df.groupBy("group", "feature").agg(
        F.expr("min(is_new) != max(is_new) AS on_both")
    )
    shared_features = F.sort_array(
        F.collect_list(F.when(F.col("on_both"), F.col("feature")))
    ).alias("features")
    rows = join_lookup(
        exploded_df, overlap_df.where("on_both"), ["group", "feature"]
    ).groupBy("group", "is_new", "id")
    return staged(
        rows.agg(shared_features).withColumn(
            "kind", F.unhex(F.sha2(F.to_json("features"), 256))
        )
    )


def _pair_by_signature(df: DataFrame) -> DataFrame:
    signatures_df = df.groupBy("group", "kind", "features").agg(
        F.expr("least(count_if(is_new), count_if(NOT is_new)) AS skip"),
        F.expr("count_if(is_new) - count_if(NOT is_new) AS surplus"),
    )
    exact_matches_df = signatures_df.where("skip > 0").selectExpr(
        "group", "kind", "0L", "kind", "0L", "skip", "size(features)"
    )
    surplus_struct = F.expr(
        "struct(kind, features, skip, surplus > 0 AS is_new, abs(surplus) AS copies)"
    )
    unresolved_groups_df = (
        signatures_df.where("surplus != 0")
        .groupBy("group")
        .agg(F.sort_array(F.collect_list(surplus_struct)).alias("kinds"))
        .where("array_min(kinds.is_new) != array_max(kinds.is_new)")
    )
    solve_udf = F.arrow_udf(
        transport.solve_groups, ArrayType(from_arrow_type(transport.FLOW_TYPE))
    )
    flows_df = unresolved_groups_df.select("group", F.inline(solve_udf("kinds"))).union(
        exact_matches_df
    )
    pairs_df = (
        flows_df.withColumn(
            "first", F.expr(f"explode(sequence(1, copies, {_PAIR_BATCH_SIZE}))")
        )
        .repartition("group", "first")
        .withColumn(
            "copy",
            F.expr(
                f"explode(sequence(first, least(first + {_PAIR_BATCH_SIZE - 1}, copies)))"
            ),
        )
    )
    numbered_df = number_within_group(
        df.drop("features"), ["group", "is_new", "kind"], "id"
    )
    for side, side_df in {
        "old": numbered_df.where("NOT is_new"),
        "new": numbered_df.where("is_new"),
    }.items():
        join_keys = {
            "kind": F.col(f"{side}_kind"),
            "position": F.col(f"{side}_skip") + F.col("copy"),
        }
        ids_df = side_df.selectExpr("group", *join_keys, f"id AS {side}_id")
        pairs_df = join_inner(
            pairs_df.withColumns(join_keys), ids_df, ["group", *join_keys]
        )
    return pairs_df.select("group", "old_id", "new_id", "n_shared")
