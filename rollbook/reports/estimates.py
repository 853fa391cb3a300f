"""Approximate statistics from fixed-size sketches. For exploration only, never official reporting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions import column, plain_number
from rollbook.operators import drop_null_rows, profile_columns
from rollbook.sources import read_table

# 2**14 HyperLogLog registers give a standard error below 1%.
SKETCH_BITS = 14
QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
KEY_COLUMNS = ("student_id", "email", "primary_name", "maj_cip")


def find_heavy_hitters(
    df: DataFrame, cols: Sequence[str], min_share: float
) -> DataFrame:
    """Return the values that occur in at least `min_share` of all rows, with their counts.

    A frequent-items sketch yields a few hundred candidates per column, including every heavy hitter.
    A second pass counts only those, so the long tail of rare keys is never shuffled.
    """
    string_df = df.select(*(column(name).cast("string").alias(name) for name in cols))
    candidates = string_df.freqItems(list(cols), support=min_share / 2).first()
    masked_cols = [
        F.when(column(name).isin(*values), column(name)).alias(name)
        for name, values in zip(cols, candidates)
    ]
    counts = profile_columns(string_df.select(*masked_cols), drop_nulls=True)
    return counts.filter(F.col("pct") >= round(min_share * 100, 2)).select(
        "column_name", "category", "n"
    )


def approx_headcounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct students per major and term, and per major over all terms."""
    group_cols = ["primary_major", "term_desc"]
    enrollment = drop_null_rows(
        read_table(spark, data_dir, "enrollment"), ["student_id", *group_cols]
    )
    term_sketches = enrollment.groupBy(*group_cols).agg(
        F.count("*").alias("rows"),
        F.hll_sketch_agg("student_id", SKETCH_BITS).alias("students"),
    )
    return term_sketches.groupingSets([group_cols, group_cols[:1]], *group_cols).agg(
        F.sum("rows").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("students")).alias("students_estimate"),
    )


def approx_score_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles of admitted applicants' best scores by year, test and component."""
    group_cols = ["reporting_year", "test_id", "test_component"]
    admitted = read_table(spark, data_dir, "applications").filter(
        F.col("offer_flag") == 1
    )
    scores = admitted.select(
        *group_cols, "student_id", plain_number("score").alias("score")
    ).dropna()
    best_scores = scores.groupBy(*group_cols, "student_id").agg(
        F.max("score").alias("score")
    )
    quartiles = F.percentile_approx("score", list(QUARTILES.values()))
    return best_scores.groupBy(*group_cols).agg(
        F.count("*").alias("n_students"),
        *(quartiles[index].alias(name) for index, name in enumerate(QUARTILES)),
    )


def approx_frequent_values(
    spark: SparkSession,
    data_dir: str,
    *,
    keys: Sequence[str] = KEY_COLUMNS,
    share: float = 0.01,
) -> DataFrame:
    """Detect placeholder IDs and other frequent values in join keys before they skew a join."""
    heavy_hitters = find_heavy_hitters(
        read_table(spark, data_dir, "enrollment"), keys, share
    )
    return heavy_hitters.toDF("column_name", "frequent_value", "rows_estimate")
