"""Suggest program codes for uncoded titles by fuzzy matching against titles that already have a code."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators import (
    desc,
    distinct_values,
    join_anti,
    join_similar,
    letter_grams,
    number_within_group,
    value_counts,
)
from rollbook.plans import staged
from rollbook.sources import read_table, scan_csv


def match_titles(
    uncoded: DataFrame, coded: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Match each distinct `program_title` in `uncoded` to every similar `coded` title and its `cip_code`.

    Titles are compared by the Jaccard similarity of their character trigrams, and every match at or above
    the threshold is returned. `rank_no` ranks a title's matches by similarity, then by frequency in `coded`
    (`n_coded`), then by code and title. An unmatched title gets one row with null match columns.
    """
    titles = staged(distinct_values(uncoded, "program_title", drop_nulls=True))
    candidates = value_counts(
        coded, ["program_title", "cip_code"], drop_nulls=True, out="n_coded"
    )
    candidates = staged(candidates.withColumnRenamed("program_title", "matched_title"))
    matches = join_similar(
        titles,
        candidates,
        letter_grams("program_title"),
        letter_grams("matched_title"),
        threshold,
    )
    matches = staged(
        matches.select(
            "program_title", "matched_title", "cip_code", "similarity", "n_coded"
        )
    )
    rank_order = [desc("similarity"), desc("n_coded"), "cip_code", "matched_title"]
    ranked = number_within_group(matches, "program_title", rank_order, "rank_no")
    unmatched = join_anti(titles, matches, "program_title")
    ranked = ranked.withColumn("rank_no", F.col("rank_no").cast("int"))
    return ranked.unionByName(unmatched, allowMissingColumns=True)


def program_title_matches(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = 0.5,
    titles: str | None = None,
) -> DataFrame:
    """Find and rank all similar coded titles for each program title that has no code.

    `titles` is the path to a CSV file with a `program_title` column to match instead of the uncoded degrees.
    """
    degrees = read_table(spark, data_dir, "completions")
    uncoded = (
        scan_csv(spark, titles, all_strings=True)
        if titles
        else degrees.filter(F.isnull("cip_code"))
    )
    return match_titles(uncoded, degrees, threshold)
