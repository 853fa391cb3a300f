"""Exact Jaccard set-similarity join that avoids comparing all pairs.

Based on Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008). Items in each set
are sorted by ascending frequency. Sets that meet the threshold must share an item within a short prefix
of each, so only the prefixes are joined. Length and positional filters then prune most candidate pairs
before the full sets are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.names import ColumnLike, column, columns
from rollbook.operators.dedupe import columns_except
from rollbook.operators.joins import join_inner
from rollbook.operators.skew import salted_join
from rollbook.plans import staged

# Relax the filter bounds so that floating-point error cannot drop a pair exactly at the threshold.
_TOLERANCE = 1e-9


def letter_grams(col: ColumnLike, size: int = 3) -> Column:
    """Return the distinct character n-grams of length `size` from the lowercased, space-padded words."""
    padded = F.regexp_replace(
        F.concat(F.lit(" "), F.lower(column(col)), F.lit(" ")), r"[^\p{L}\p{Nd}]+", " "
    )
    return F.array_distinct(F.regexp_extract_all(padded, F.lit(f"(?=(.{{{size}}})).")))


def join_similar(
    left: DataFrame,
    right: DataFrame,
    left_items: ColumnLike,
    right_items: ColumnLike,
    threshold: float,
    out: str = "similarity",
) -> DataFrame:
    """Join rows whose arrays, treated as sets, have a Jaccard similarity of at least `threshold`.

    There are no false negatives. Null elements are ignored, and null or empty arrays never match. Sets
    are deduplicated before comparison, so each distinct pair is compared once.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    left = _with_set_hash(left, left_items)
    right = _with_set_hash(right, right_items)
    combined_df = left.selectExpr("_set", "_items", "true AS is_left").union(
        right.selectExpr("_set", "_items", "false")
    )
    sets = staged(
        combined_df.groupBy("_set").agg(
            F.first("_items").alias("items"),
            F.bool_or("is_left").alias("on_left"),
            F.bool_or(~F.col("is_left")).alias("on_right"),
        )
    )
    pairs = find_candidate_pairs(sets, threshold)
    for side in ("left", "right"):
        items = sets.filter(f"on_{side}").selectExpr(
            f"_set AS _{side}", f"items AS {side}_items"
        )
        pairs = join_inner(pairs, items, f"_{side}")
    overlap = F.col("shared")
    similar_pairs = (
        pairs.withColumn(
            "shared", F.size(F.array_intersect("left_items", "right_items"))
        )
        .withColumn(
            out, overlap / (F.size("left_items") + F.size("right_items") - overlap)
        )
        .filter(column(out) >= threshold)
        .select("_left", "_right", column(out))
    )
    matched_df = join_inner(
        left.drop("_items").withColumnRenamed("_set", "_left"), similar_pairs, "_left"
    )
    matched_df = join_inner(
        matched_df, right.drop("_items").withColumnRenamed("_set", "_right"), "_right"
    )
    return matched_df.select(
        *columns(columns_except(matched_df, ["_left", "_right", out])), column(out)
    )


def find_candidate_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """Return the (`_left`, `_right`) set pairs that pass the prefix, length and positional filters.

    `sets` has one row per `_set`, with its distinct `items` and the `on_left` and `on_right` flags.
    """
    set_items = sets.select(
        "_set", "on_left", "on_right", F.explode("items").alias("item")
    )
    # Measure an item's frequency as the number of pairs that joining on it would produce.
    frequencies = set_items.groupBy("item").agg(
        F.expr("double(count_if(on_left)) * count_if(on_right) AS pairings")
    )
    sorted_sets = (
        join_inner(set_items, frequencies, "item")
        .groupBy("_set", "on_left", "on_right")
        .agg(F.sort_array(F.collect_list(F.struct("pairings", "item"))).alias("items"))
    )
    size = F.size("items")
    prefix = F.slice(
        "items", 1, (size - F.ceil(size * threshold - _TOLERANCE) + 1).cast("int")
    )
    prefixes = sorted_sets.select(
        "*", size.alias("size"), F.posexplode(prefix).alias("place", "entry")
    )
    prefixes = staged(prefixes.filter("entry.pairings > 0").drop("items"))

    def get_prefixes(side: str) -> DataFrame:
        return prefixes.filter(f"on_{side}").selectExpr(
            "entry.item",
            f"_set AS _{side}",
            f"size AS {side}_size",
            f"size - place AS {side}_rest",
        )

    min_overlap = (F.col("left_size") + F.col("right_size")) * (
        threshold / (1 + threshold)
    ) - _TOLERANCE
    # This is a valid upper bound because the join counts every shared item up to the last prefix match.
    max_overlap = F.count("*") - 1 + F.least(F.min("left_rest"), F.min("right_rest"))
    return (
        salted_join(get_prefixes("left"), get_prefixes("right"), "item")
        .filter(F.least("left_size", "right_size") >= min_overlap)
        .groupBy("_left", "_right", "left_size", "right_size")
        .agg(max_overlap.alias("attainable"))
        .filter(F.col("attainable") >= min_overlap)
        .select("_left", "_right")
    )


def _with_set_hash(df: DataFrame, items: ColumnLike) -> DataFrame:
    normalized_df = df.withColumn(
        "_items", F.sort_array(F.array_distinct(F.array_compact(column(items))))
    )
    return normalized_df.withColumn("_set", F.unhex(F.sha2(F.to_json("_items"), 256)))
