"""Build the change log between two versions of each error report.

All reports and sheets are compared at once. Rows are never collected per sheet: sheet-level values
are aggregated and joined back, so the data can be arbitrarily skewed toward one sheet.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions import digest, flag, format_summary
from rollbook.operators import (
    count_where,
    filter_in,
    join_anti,
    join_inner,
    join_lookup,
    lookup_first,
    mark_membership,
    number_rows,
)
from rollbook.plans import measured, pin
from rollbook.reports.catalog_sheets import read_catalog
from rollbook.reports.error_rows import (
    SHEET_KEY,
    comments,
    filter_error_sheets,
    facts,
    state_id_cell,
)
from rollbook.reports.error_workbooks import SUMMARY_SHEET
from rollbook.reports.loads import error_workbook_rows
from rollbook.sources import lookup_list, read_table
from rollbook.storage import Outputs

LOG_NAME = "change_log"
CHANGE_HEADERS = {"gone": "Gone", "persisting": "Still present", "added": "New"}


def select_version_pair(error_rows: DataFrame, old: int, new: int) -> DataFrame:
    """Return the rows of both versions with their state ID, comments and a hash of the error details."""
    if old == new:
        raise ValueError("the two versions must differ")
    rows = filter_error_sheets(filter_in(error_rows, "version_no", [old, new])).select(
        "row_id",
        *SHEET_KEY,
        (F.col("version_no") == new).alias("is_new"),
        state_id_cell().alias("person"),
        comments().alias("comments"),
        facts().alias("facts"),
    )
    derived_cols = {
        "state_id": F.col("person.content"),
        "has_state_id": F.isnotnull("person"),
        "comment": F.get("comments", 0)["content"],
        "digest": digest([rows.schema["facts"]]),
    }
    return rows.withColumns(derived_cols).drop("person", "facts")


def get_sheet_states(rows: DataFrame) -> DataFrame:
    """Compute the `has_old`, `has_new` and `comparable` flags for each sheet.

    Rows can be matched only if `state_id` is unique in the new version of the sheet.
    """
    is_new = F.col("is_new")
    person_stats = rows.groupBy(*SHEET_KEY, "state_id").agg(
        F.count_if(is_new).alias("n_new"),
        F.bool_or(~is_new).alias("has_old"),
        F.bool_or(is_new & F.col("has_state_id")).alias("keyed"),
    )
    return person_stats.groupBy(*SHEET_KEY).agg(
        F.bool_or("has_old").alias("has_old"),
        (F.max("n_new") > 0).alias("has_new"),
        (F.bool_or("has_old") & F.bool_or("keyed") & (F.max("n_new") == 1)).alias(
            "comparable"
        ),
    )


def sheet_status(has_old: Column, has_new: Column) -> Column:
    """Classify an error code as complete, new or recurring between two versions."""
    return (
        F.when(~has_new, "Complete")
        .when(~has_old, "New Error")
        .otherwise("Recurring error")
    )


def change_log(rows: DataFrame, merge_sheets: DataFrame) -> DataFrame:
    """Return the new version's rows with a new-error flag and comments carried over from `old_row_id`.

    Sheets listed in `merge_sheets` (keyed by `sheet`) can have several rows per person. Their
    comments still carry over, and identical rows are deduplicated.
    """
    sheets = mark_membership(get_sheet_states(rows), merge_sheets, "sheet", "listed")
    is_merged = F.col("listed") & F.col("has_old") & ~F.col("comparable")
    sheets = measured(
        pin(sheets.select(*SHEET_KEY, "comparable", is_merged.alias("merged")))
    )
    old_rows = rows.filter("NOT is_new")
    new_rows = join_inner(rows.filter("is_new"), sheets, SHEET_KEY)

    first_occurrences = (
        new_rows.filter("merged")
        .groupBy(*SHEET_KEY, "digest", "comment")
        .agg(F.min("row_id").alias("row_id"))
        .select("row_id", *SHEET_KEY, F.lit(True).alias("is_first"))
    )
    deduped = new_rows.join(first_occurrences, ["row_id", *SHEET_KEY], "left").filter(
        "is_first OR NOT merged"
    )
    first_old_row = F.min(F.struct("row_id", "comment", "comments"))
    old_notes = old_rows.groupBy("state_id", *SHEET_KEY).agg(
        first_old_row.alias("note")
    )
    flagged = mark_membership(deduped, old_rows, ["digest", *SHEET_KEY], "seen")
    old_note = F.when(F.col("comparable") | F.col("merged"), F.col("note"))
    return join_lookup(
        flagged, old_notes.dropna(subset="note.comment"), ["state_id", *SHEET_KEY]
    ).select(
        "row_id",
        *SHEET_KEY,
        "state_id",
        F.when(F.col("comparable"), flag("seen", "No", "Yes")).alias("new_error"),
        old_note["comment"].alias("old_comment"),
        F.col("comment").alias("new_comment"),
        old_note["row_id"].alias("old_row_id"),
        F.coalesce(old_note["comments"], F.array()).alias("old_comments"),
        F.col("comments").alias("new_comments"),
    )


def uncarried_comments(rows: DataFrame, log: DataFrame) -> DataFrame:
    """Return the old comments that were not carried over to the change log."""
    commented_rows = rows.filter("NOT is_new AND comment IS NOT NULL")
    commented_rows = commented_rows.select(
        "row_id", *SHEET_KEY, "state_id", "comment", "comments"
    )
    return join_anti(
        commented_rows, log, ["row_id", *SHEET_KEY], ["old_row_id", *SHEET_KEY]
    )


def count_row_changes(
    rows: DataFrame, group_cols: Sequence[str] = SHEET_KEY
) -> DataFrame:
    """Count the distinct errors that are `gone`, `persisting` and `added`, per sheet by default."""
    errors = rows.groupBy(*group_cols, "digest").agg(
        F.bool_or(~F.col("is_new")).alias("in_old"), F.bool_or("is_new").alias("in_new")
    )
    in_old, in_new = F.col("in_old"), F.col("in_new")
    change_conditions = {
        "gone": ~in_new,
        "persisting": in_old & in_new,
        "added": ~in_old,
    }
    return count_where(errors, change_conditions, group_cols).drop("n_rows")


def build_status_summary(
    rows: DataFrame, assignees: DataFrame, error_codes: DataFrame
) -> DataFrame:
    """Summarize each sheet's status, distinct row changes, assignee and description."""
    sheets = get_sheet_states(rows).join(count_row_changes(rows), SHEET_KEY)
    sheets = sheets.select(
        *SHEET_KEY,
        sheet_status(F.col("has_old"), F.col("has_new")).alias("status"),
        *(
            F.when(F.col("comparable"), F.col(name)).alias(name)
            for name in CHANGE_HEADERS
        ),
    )
    for name, lookup in {"assigned_to": assignees, "description": error_codes}.items():
        labels = lookup.withColumnRenamed("label", name)
        sheets = lookup_first(sheets, labels, ("sheet", "code"), name, "entry_id")
    counts_text = format_summary(
        "{gone:,} gone, {persisting:,} still present, {added:,} new"
    )
    change_text = (
        F.when(F.isnotnull("gone"), counts_text)
        .when(F.col("status") == "Complete", "all rows are gone")
        .when(F.col("status") == "New Error", "all rows are new")
        .otherwise("still present, but its rows cannot be matched by person")
    )
    return sheets.withColumn(
        "summary", format_summary("{sheet}: {verdict}.", {"verdict": change_text})
    )


def error_change_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    old: int = 1,
    new: int = 2,
    folder: str | None = None,
    old_catalog: str | None = None,
    new_catalog: str | None = None,
) -> DataFrame:
    """Compare two versions of each error report, flagging new errors and carrying comments over.

    Overwrites each report's log with a folder containing one section per sheet, with each row's error
    details and all its comments. Also writes the old comments that were not carried over. If `folder`
    is set, its workbooks are compared instead of the `error_rows` table. `old_catalog` and `new_catalog`
    load the corresponding version from the sheets that `portal_error_rows` wrote to that path.
    """
    merge_sheets = lookup_list(read_table(spark, data_dir, "lookups"), "merge_sheet")
    source = _with_catalogs(
        _load_error_rows(spark, data_dir, folder), {old: old_catalog, new: new_catalog}
    )
    rows = pin(select_version_pair(source, old, new))
    log = pin(change_log(rows, merge_sheets.selectExpr("code AS sheet")))
    new_details = source.filter(F.col("version_no") == new).select(
        "row_id", facts().alias("facts")
    )
    out = Outputs(spark, output_dir, "error_change_log")
    reports = rows.select("report")
    out.together(
        lambda: out.sections(
            LOG_NAME,
            log.join(new_details, "row_id"),
            "report",
            reports,
            ["sheet", "row_id"],
        ),
        lambda: out.table("uncarried_comments", uncarried_comments(rows, log)),
    )
    return log.drop("old_row_id", "old_comments", "new_comments")


def error_status_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    old: int = 1,
    new: int = 2,
    folder: str | None = None,
) -> DataFrame:
    """Summarize the status, row changes, assignee and description of each error code.

    Overwrites each report's summary section in the change log and preserves its other sections.
    """
    lookups = read_table(spark, data_dir, "lookups")
    rows = select_version_pair(_load_error_rows(spark, data_dir, folder), old, new)
    summary = pin(
        build_status_summary(
            rows, lookup_list(lookups, "assignee"), lookup_list(lookups, "error_code")
        )
    )
    section = summary.withColumnRenamed("sheet", "error_code").withColumn(
        "sheet", F.lit(SUMMARY_SHEET)
    )
    out = Outputs(spark, output_dir, "error_status_summary")
    out.sections(LOG_NAME, section, "report", section.select(*SHEET_KEY), "error_code")
    return summary


def _load_error_rows(
    spark: SparkSession, data_dir: str, folder: str | None
) -> DataFrame:
    if folder is None:
        return read_table(spark, data_dir, "error_rows")
    return error_workbook_rows(spark, data_dir, folder=folder)


def _with_catalogs(
    rows: DataFrame, catalog_paths: Mapping[int, str | None]
) -> DataFrame:
    for version, path in catalog_paths.items():
        if path:
            catalog_rows = number_rows(
                read_catalog(rows.sparkSession, path),
                [*SHEET_KEY, "row_no", "cells"],
                "row_id",
            )
            other_versions = rows.filter(F.col("version_no") != version)
            rows = other_versions.unionByName(
                catalog_rows.drop("row_no").withColumn("version_no", F.lit(version))
            )
    return rows
