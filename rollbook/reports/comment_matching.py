"""Carry comments forward between error report versions when a person has several rows on a sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.operators import join_anti, join_inner, join_lookup, pair_rows
from rollbook.plans import staged
from rollbook.reports.error_rows import (
    SHEET_KEY,
    comment,
    filter_error_sheets,
    facts,
    state_id,
)
from rollbook.sources import read_table
from rollbook.storage import Outputs

_PERSON_KEY = [*SHEET_KEY, "version_no", "state_id"]


def get_next_versions(error_rows: DataFrame) -> DataFrame:
    """Map each `report` and `version_no` to its `next_version`, omitting each report's latest version."""
    next_no = F.lead("version_no").over(
        Window.partitionBy("report").orderBy("version_no")
    )
    return (
        error_rows.select("report", "version_no")
        .distinct()
        .withColumn("next_version", next_no)
        .dropna()
    )


def comment_row_matching(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Carry comments forward by matching each person's old and new error rows for maximum similarity.

    `n_shared` counts the `facts` a row shares with its match in the previous version. `best_total` is
    the sum over the person's rows, which the matching maximizes. Rows without a state id stay
    unmatched. Writes the old comments whose rows have no match.
    """
    source = read_table(spark, data_dir, "error_rows")
    versions = staged(get_next_versions(source))
    derived_cols = {"state_id": state_id(), "comment": comment(), "facts": facts()}
    rows = staged(filter_error_sheets(source).withColumns(derived_cols).drop("cells"))
    old = join_inner(rows, versions, ["report", "version_no"])
    new = join_inner(
        rows,
        versions.selectExpr("report", "next_version AS version_no"),
        ["report", "version_no"],
    )
    match_inputs = (
        df.dropna(subset="state_id")
        for df in (old.withColumn("version_no", F.col("next_version")), new)
    )
    matches = pair_rows(*match_inputs, _PERSON_KEY, "row_id", "facts")
    matches = staged(
        matches.withColumnsRenamed({"old_id": "old_row_id", "new_id": "row_id"})
    )

    commented_rows = old.dropna(subset="comment").drop("facts")
    out = Outputs(spark, output_dir, "comment_row_matching")
    out.table(
        "uncarried_comments", join_anti(commented_rows, matches, "row_id", "old_row_id")
    )

    old_comments = commented_rows.selectExpr(
        "row_id AS old_row_id", "comment AS old_comment"
    )
    enriched_matches = join_lookup(
        matches.drop(*_PERSON_KEY), old_comments, "old_row_id"
    )
    totals = matches.groupBy(*_PERSON_KEY).agg(F.sum("n_shared").alias("best_total"))
    return join_lookup(
        join_lookup(new, enriched_matches, "row_id"), totals, _PERSON_KEY
    ).select(
        "row_id",
        "report",
        "version_no",
        "sheet",
        "state_id",
        "old_row_id",
        "n_shared",
        F.when(F.isnotnull("state_id"), F.zeroifnull("best_total")).alias("best_total"),
        "old_comment",
    )
