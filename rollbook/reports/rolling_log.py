"""Rolling change log across all versions of each error workbook, with comments carried forward.

Each log is written as a workbook that can be the baseline for the next comparison. Processing versions
sequentially would take one job each, so they are all compared at once: a person's comments carry forward
through a run of consecutive versions, and each row inherits the comments from earlier in its run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rollbook.codes import STATE_ID_HEADER
from rollbook.functions import digest, flag, holds
from rollbook.operators import (
    dedupe_by_position,
    join_anti,
    join_inner,
    join_lookup,
    join_outer,
    join_semi,
    mark_membership,
    stack_tables,
)
from rollbook.plans import pin, pin_together, staged
from rollbook.reports.error_changes import (
    CHANGE_HEADERS,
    count_row_changes,
    sheet_status,
)
from rollbook.reports.error_rows import (
    SHEET_KEY,
    filter_error_sheets,
    is_comment_header,
)
from rollbook.reports.error_workbooks import (
    ASSIGNEE_HEADER,
    ERROR_HEADER,
    SUMMARY_SHEET,
    VERDICT_HEADER,
    extract_sheet_assignments,
    parse_versioned_paths,
)
from rollbook.reports.loads import ERROR_HEADER_ROW
from rollbook.reports.workbook_changes import (
    map_cells_to_headers,
    extract_sheet_headers,
)
from rollbook.sources import (
    drive_files,
    lookup_list,
    read_table,
    scan_files,
    unreadable_files,
    workbook_rows,
)
from rollbook.sources.workbooks import get_cell
from rollbook.storage import Outputs
from rollbook.storage.layout import encode_partition_value

# `step` is the 1-based sequence number of a report's readable workbooks.
_BOOK = ["report", "step"]
_SHEET = [*SHEET_KEY, "step"]
_PERSON = [*_SHEET, "state_id"]
_ROW = [*_SHEET, "row_no"]


def build_sheet_histories(
    rows: DataFrame, sheet_headers: DataFrame, merge_sheets: DataFrame
) -> DataFrame:
    """Add `recurs`, `comparable` and `merged` flags to each sheet, relative to its previous version."""
    duplicate_ids = rows.groupBy(*_PERSON).count().filter("count > 1")
    sheets = mark_membership(sheet_headers, duplicate_ids, _SHEET, "repeats")
    sheets = mark_membership(sheets, _increment_step(sheet_headers), _SHEET, "recurs")
    has_state_id = holds(F.array_contains("top.content", STATE_ID_HEADER))
    return (
        mark_membership(sheets, merge_sheets, "sheet", "listed")
        .withColumn("comparable", F.col("recurs") & has_state_id & ~F.col("repeats"))
        .withColumn("merged", F.expr("recurs AND listed AND NOT comparable"))
        .drop("repeats", "listed")
    )


def build_rolling_rows(rows: DataFrame, sheets: DataFrame) -> DataFrame:
    """Build all log rows, with `new_error` and the notes `inherited` from the previous log's `old_row_no`."""
    rows = join_inner(rows, sheets.select(*_SHEET, "comparable", "merged"), _SHEET)
    merged = dedupe_by_position(
        rows.filter("merged"), [*_SHEET, "digest", "comments"], "row_no"
    )
    log_rows = staged(rows.filter("NOT merged").unionByName(merged))

    can_inherit = F.expr("comparable OR merged")
    first_rows = log_rows.select(
        *_PERSON, "row_no", "notes", can_inherit.alias("carries")
    )
    first_rows = _with_run_ids(
        dedupe_by_position(first_rows, _PERSON, "row_no"), F.col("carries"), "state_id"
    )
    run_window = Window.partitionBy(*SHEET_KEY, "state_id", "run").orderBy("step")
    cumulative_notes = F.struct(
        "row_no", F.flatten(F.collect_list("notes").over(run_window)).alias("notes")
    )
    previous_notes = _increment_step(
        first_rows.select(*_PERSON, cumulative_notes.alias("legacy")).filter(
            "size(legacy.notes) > 0"
        )
    )

    marked = mark_membership(
        log_rows, _increment_step(log_rows), [*_SHEET, "digest"], "seen"
    )
    inherited = F.when(can_inherit, F.col("legacy"))
    return join_lookup(marked, previous_notes, _PERSON).select(
        *_ROW,
        "state_id",
        "stored",
        "notes",
        F.when(F.col("comparable"), flag("seen", "No", "Yes")).alias("new_error"),
        inherited["row_no"].alias("old_row_no"),
        F.coalesce(inherited["notes"], F.array()).alias("inherited"),
    )


def build_rolling_summary(
    rows: DataFrame, sheets: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Summarize the `status`, description, change counts and latest `assigned_to` per log and sheet."""
    old_and_new = (
        _increment_step(rows)
        .withColumn("is_new", F.lit(False))
        .union(rows.withColumn("is_new", F.lit(True)))
    )
    counts = count_row_changes(
        join_semi(old_and_new, sheets.filter("comparable"), _SHEET), _SHEET
    )
    previous_sheets = _increment_step(sheets).selectExpr(
        *_SHEET, "description AS old_description"
    )
    all_sheets = join_outer(
        sheets.select(*_SHEET, "recurs", "description"),
        previous_sheets,
        _SHEET,
        unique_keys=True,
    )
    all_sheets = join_lookup(
        all_sheets,
        dedupe_by_position(assignments, _SHEET, "row_no"),
        _SHEET,
        "assigned_to",
    )
    run_window = Window.partitionBy(*SHEET_KEY, "run").orderBy("step")
    return _with_run_ids(join_lookup(all_sheets, counts, _SHEET), F.lit(True)).select(
        *_SHEET,
        F.last("assigned_to", ignorenulls=True).over(run_window).alias("assigned_to"),
        sheet_status(F.col("recurs"), F.isnotnull("recurs")).alias("status"),
        F.coalesce("description", "old_description").alias("description"),
        *CHANGE_HEADERS,
    )


def build_log_workbook_rows(
    banners: DataFrame, log: DataFrame, sheets: DataFrame, summary: DataFrame
) -> DataFrame:
    """Build the workbook rows: a summary sheet, then each source sheet with a new-error flag column.

    Inherited comment columns are inserted before the sheet's own to keep comments in chronological order.
    """

    def get_origin(note: Column) -> Column:
        return note.dropFields("content")

    origins = log.select(
        *_SHEET, F.explode(F.transform("inherited", get_origin)).alias("origin")
    )
    origins = origins.groupBy(*_SHEET).agg(
        F.sort_array(F.collect_set("origin")).alias("origins")
    )
    comment_headers = F.filter("top", lambda cell: is_comment_header(cell["content"]))
    next_col_no = F.zeroifnull("width") + 1
    n_added = F.size("origins")
    layouts = join_lookup(sheets, origins, _SHEET).select(
        *_SHEET,
        "sheet_no",
        "top",
        next_col_no.alias("end"),
        F.coalesce(F.get(comment_headers, 0)["col_no"], next_col_no).alias("gap"),
        F.coalesce("origins", F.array()).alias("origins"),
    )

    def build_row_cells(
        cells_col: str, added_cells: Column, new_error: Column
    ) -> Column:
        def shift_cell(cell: Column) -> Column:
            offset = F.when(cell["col_no"] >= F.col("gap"), n_added).otherwise(0)
            return cell.withField("col_no", cell["col_no"] + offset)

        flag_cell = _build_cell(F.col("end") + n_added, new_error)
        return F.concat(
            F.transform(cells_col, shift_cell), added_cells, F.array(flag_cell)
        ).alias("cells")

    def build_note_cell(note: Column) -> Column:
        return _build_cell(
            F.col("gap") + F.array_position("origins", get_origin(note)) - 1,
            note["content"],
        )

    headers = F.transform(
        "origins",
        lambda origin, index: _build_cell(F.col("gap") + index, origin["header"]),
    )
    notes = F.transform("inherited", build_note_cell)
    sheet_cols = [*_SHEET, "sheet_no"]
    parts = {
        "banners": banners.select(*sheet_cols, "row_no", "cells"),
        "headers": layouts.select(
            *sheet_cols,
            F.lit(ERROR_HEADER_ROW).alias("row_no"),
            build_row_cells("top", headers, F.lit(VERDICT_HEADER)),
        ),
        "rows": join_inner(log, layouts.drop("top"), _SHEET).select(
            *sheet_cols, "row_no", build_row_cells("stored", notes, F.col("new_error"))
        ),
        "summary": _build_summary_rows(summary),
    }
    return stack_tables(parts, tag_col=None)


def rolling_change_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    report: str | None = None,
    folder: str | None = None,
    log: str | None = None,
    workbook: str | None = None,
) -> DataFrame:
    """Build the change log across all versions of each error workbook, carrying staff comments forward.

    `report` filters to one report, and `folder` reads workbooks from a folder instead of `error_files`. To
    resume from a log that staff have edited, pass its path as `log` and the next version's path as
    `workbook`. Writes one workbook per version with a summary sheet, plus the old comments that matched no
    row, overwriting existing output for those versions. Also writes a list of unreadable workbooks.
    """
    if bool(log) != bool(workbook):
        raise ValueError("name both the edited log and the next workbook, or neither")
    files = parse_versioned_paths(
        drive_files(
            spark, data_dir, "errors/", ".xlsx", workbook or folder, table="error_files"
        )
    )
    if log:
        files = files.unionByName(_as_previous_version(scan_files(spark, log), files))
    files = files if report is None else files.filter(F.col("report") == report)
    decoded = staged(workbook_rows(files))
    if log and (unreadable := unreadable_files(decoded).first()):
        raise ValueError(f"{unreadable.file_path} cannot be read: {unreadable.reason}")
    readable = join_semi(
        files.select("file_path", "report", "version_no"),
        decoded.filter("error IS NULL"),
        "file_path",
    )
    workbooks = staged(
        readable.withColumn(
            "step",
            F.row_number().over(Window.partitionBy("report").orderBy("version_no")),
        )
    )

    cells = filter_error_sheets(join_inner(decoded, workbooks, "file_path"))
    sheet_headers = staged(extract_sheet_headers(cells, [*_SHEET, "sheet_no"]))
    rows = staged(
        _parse_rows_with_notes(
            cells.filter(F.col("row_no") > ERROR_HEADER_ROW), sheet_headers
        )
    )
    merge_sheets = lookup_list(read_table(spark, data_dir, "lookups"), "merge_sheet")
    sheets = pin(
        build_sheet_histories(
            rows, sheet_headers, merge_sheets.selectExpr("code AS sheet")
        )
    )
    assignments = join_inner(
        extract_sheet_assignments(decoded).drop("report", "version_no"),
        workbooks,
        "file_path",
    )
    log_rows, summary = pin_together(
        build_rolling_rows(rows, sheets),
        build_rolling_summary(rows, sheets, assignments),
    )

    output_workbooks = (workbooks.filter("step > 1") if log else workbooks).drop(
        "file_path"
    )
    file_name = F.format_string(
        "%s v%d.xlsx",
        encode_partition_value(F.col("report"), StringType()),
        "version_no",
    )
    output_rows = build_log_workbook_rows(
        cells.filter(F.col("row_no") < ERROR_HEADER_ROW),
        log_rows,
        sheets,
        summary.unionByName(workbooks.select(*_BOOK), allowMissingColumns=True),
    )
    change_log = log_rows.select(
        *_ROW, "state_id", "new_error", _combine_comments().alias("comments")
    )
    unmatched = join_anti(
        _increment_step(change_log).filter("size(comments) > 0"),
        log_rows,
        _ROW,
        [*_SHEET, "old_row_no"],
    )
    unmatched = unmatched.drop("new_error").withColumnRenamed("row_no", "old_sheet_row")

    def join_output_versions(df: DataFrame) -> DataFrame:
        return join_inner(output_workbooks, df, _BOOK).drop("step")

    out = Outputs(spark, output_dir, "rolling_change_log")
    versions = output_workbooks.drop("step")
    out.together(
        lambda: out.workbooks(
            "logs",
            join_output_versions(output_rows).withColumn("file_path", file_name),
            versions.columns,
        ),
        lambda: out.sections(
            "uncarried_comments", join_output_versions(unmatched), (), versions
        ),
        lambda: out.csv("unreadable_workbooks", unreadable_files(decoded)),
    )
    return join_output_versions(change_log).withColumnRenamed("row_no", "sheet_row")


def _as_previous_version(log: DataFrame, workbook: DataFrame) -> DataFrame:
    """Label the edited log as the version preceding the single `workbook`, regardless of its file name."""
    reports = workbook.select("report").limit(2).collect()
    if len(reports) != 1 or log.count() != 1:
        raise ValueError(
            "name one log, and one workbook that is called '<report> v<number>.xlsx'"
        )
    metadata = {
        "file_path": "errors/edited/log v1.xlsx",
        "report": reports[0].report,
        "version_no": 0,
    }
    return log.withColumns({name: F.lit(value) for name, value in metadata.items()})


def _parse_rows_with_notes(data_rows: DataFrame, sheet_headers: DataFrame) -> DataFrame:
    """Parse each row into `stored` cells, a state ID, a data `digest`, and `notes` with their origin."""

    def build_note(cell: Column) -> Column:
        header = get_cell(cell["col_no"], "top")["content"].alias("header")
        return F.struct(
            "step",
            cell["col_no"].alias("col_no"),
            header,
            cell["content"].alias("content"),
        )

    rows = map_cells_to_headers(
        data_rows.selectExpr(*_ROW, "cells", "sort_array(cells) AS stored"),
        sheet_headers,
        _SHEET,
    )
    rows = rows.withColumn(
        "facts",
        F.filter("facts", lambda field: ~field["header"].eqNullSafe(VERDICT_HEADER)),
    )
    notes = F.filter(
        F.transform("stored", build_note),
        lambda note: is_comment_header(note["header"]),
    )
    row_hash = digest([rows.schema["facts"]])
    return rows.select(
        *_ROW,
        "stored",
        "state_id",
        "comments",
        notes.alias("notes"),
        row_hash.alias("digest"),
    )


def _combine_comments() -> Column:
    return F.transform(
        F.concat("inherited", "notes"), lambda note: note.dropFields("step", "col_no")
    )


def _increment_step(df: DataFrame) -> DataFrame:
    return df.withColumn("step", F.col("step") + 1)


def _with_run_ids(df: DataFrame, continues_run: Column, *key_cols: str) -> DataFrame:
    """Assign a `run` ID to consecutive steps per sheet and `key_cols`, assuming at most one row per step."""
    step_window = Window.partitionBy(*SHEET_KEY, *key_cols).orderBy("step")
    is_run_start = ~holds(
        continues_run & (F.lag("step").over(step_window) == F.col("step") - 1)
    )
    return df.withColumn("run", is_run_start).withColumn(
        "run", F.count_if("run").over(step_window)
    )


def _build_cell(col_no: Column, content: Column, cell_type: str = "text") -> Column:
    return F.struct(col_no, F.lit(cell_type), content).cast(
        "struct<col_no int, cell_type string, content string>"
    )


def _build_summary_rows(summary: DataFrame) -> DataFrame:
    """Build the summary sheet rows. In each log, the row with a null `sheet` becomes the header row."""
    text_headers = {
        "sheet": ERROR_HEADER,
        "assigned_to": ASSIGNEE_HEADER,
        "status": "Status",
        "description": "Description",
    }
    columns = list(enumerate({**text_headers, **CHANGE_HEADERS}.items(), 1))
    headers = [_build_cell(F.lit(n), F.lit(header)) for n, (_, header) in columns]
    values = [
        _build_cell(F.lit(n), F.col(name), "text" if name in text_headers else "number")
        for n, (name, _) in columns
    ]
    return summary.select(
        *_BOOK,
        F.row_number()
        .over(Window.partitionBy(*_BOOK).orderBy("sheet"))
        .alias("row_no"),
        F.when(F.isnull("sheet"), F.array(*headers))
        .otherwise(F.array(*values))
        .alias("cells"),
    ).withColumns({"sheet": F.lit(SUMMARY_SHEET), "sheet_no": F.lit(0)})
