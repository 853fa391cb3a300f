"""Audits across versions of the state agency's error reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions import flag
from rollbook.operators import (
    desc,
    filter_in,
    join_lookup,
    mark_membership,
    number_within_group,
)
from rollbook.plans import pin
from rollbook.reports.error_rows import (
    SHEET_KEY,
    comment,
    filter_error_sheets,
    state_id,
)
from rollbook.sources import lookup_list, read_table
from rollbook.storage import Outputs


def build_person_error_histories(error_rows: DataFrame) -> DataFrame:
    """Summarize each error's version history and latest comment by report, sheet and person."""
    rows = filter_error_sheets(error_rows).select(
        state_id().alias("state_id"),
        *SHEET_KEY,
        "version_no",
        "row_id",
        comment().alias("comment"),
    )
    comment_struct = F.when(
        F.isnotnull("comment"), F.struct("version_no", "row_id", "comment")
    )
    occurrences = (
        rows.groupBy("state_id", *SHEET_KEY, "version_no")
        .agg(F.max(comment_struct).alias("remark"))
        .dropna(subset="state_id")
    )
    versions = error_rows.select("report", "version_no").distinct()
    ranked_versions = number_within_group(versions, "report", desc("version_no"), "age")
    return (
        join_lookup(occurrences, ranked_versions, versions.columns)
        .groupBy(*SHEET_KEY, "state_id")
        .agg(
            F.min("version_no").alias("first_version"),
            F.max("version_no").alias("last_version"),
            F.count("*").cast("int").alias("n_versions"),
            (F.max("age") - F.min("age") >= F.count("*")).alias("reopened"),
            (F.min("age") == 1).alias("still_open"),
            F.max("remark")["comment"].alias("last_comment"),
        )
    )


def error_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each person's errors across versions as they are opened, resolved and reopened."""
    return build_person_error_histories(read_table(spark, data_dir, "error_rows"))


def error_rows_by_position(
    spark: SparkSession, data_dir: str, *, old: int = 1, new: int = 2
) -> DataFrame:
    """Match each sheet's old and new rows by position to show where copy-pasting would mismatch people."""
    rows = filter_in(
        read_table(spark, data_dir, "error_rows"), "version_no", [old, new]
    ).select("row_id", *SHEET_KEY, "version_no", state_id().alias("state_id"))
    numbered = number_within_group(
        rows, [*SHEET_KEY, "version_no"], "row_id", "line_no"
    )

    def get_version_value(version: int, col_name: str) -> Column:
        return F.max(F.when(F.col("version_no") == version, F.col(col_name)))

    return numbered.groupBy(*SHEET_KEY, "line_no").agg(
        get_version_value(old, "row_id").alias("old_row_id"),
        get_version_value(new, "row_id").alias("new_row_id"),
        (
            get_version_value(old, "state_id") == get_version_value(new, "state_id")
        ).alias("same_person"),
    )


def unknown_error_codes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the error codes missing from the lookup table, as a check before a report is published.

    Writes a pass or fail status for every report.
    """
    sheets = read_table(spark, data_dir, "error_rows").groupBy(*SHEET_KEY)
    sheets = pin(
        sheets.agg(
            F.count("*").alias("n_rows"), F.min("version_no").alias("first_version")
        )
    )
    codes = lookup_list(read_table(spark, data_dir, "lookups"), "error_code")
    flagged = mark_membership(
        filter_error_sheets(sheets), codes.selectExpr("code AS sheet"), "sheet", "known"
    )
    unknown = flagged.filter("NOT known").drop("known")
    statuses = mark_membership(
        sheets.select("report").distinct(), unknown, "report", "failed"
    )
    statuses = statuses.select(
        "report", flag("failed", "fail", "pass").alias("verdict")
    )
    Outputs(spark, output_dir, "unknown_error_codes").csv("verdicts", statuses)
    return unknown
