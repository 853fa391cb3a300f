"""Build the change log directly from two versions of each error workbook, keeping all comment columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.codes import STATE_ID_HEADER
from rollbook.functions import digest
from rollbook.operators import (
    dedupe_by_position,
    filter_in,
    join_inner,
    join_lookup,
    join_semi,
    stack_tables,
)
from rollbook.plans import measured, pin, pin_together
from rollbook.reports.error_changes import (
    CHANGE_HEADERS,
    change_log,
    count_row_changes,
    get_sheet_states,
    sheet_status,
    uncarried_comments,
)
from rollbook.reports.error_rows import (
    SHEET_KEY,
    comments,
    filter_error_sheets,
    facts,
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
from rollbook.reports.loads import ERROR_BANNER, ERROR_HEADER_ROW
from rollbook.sources import (
    drive_files,
    lookup_list,
    read_table,
    unreadable_files,
    workbook_rows,
)
from rollbook.sources.workbooks import get_cell
from rollbook.storage import Outputs

_SIDE_KEY = [*SHEET_KEY, "is_new"]
_ROW_KEY = ["row_id", *SHEET_KEY]
_MAX_ROW_NO = 2**31 - 1


def select_versions_to_compare(
    rows: DataFrame, versions: tuple[int, int] | None = None
) -> DataFrame:
    """Select each report's two latest readable versions, or the given pair, with an `is_new` flag."""
    workbooks = parse_versioned_paths(
        rows.filter("error IS NULL").select("file_path").distinct()
    )
    if versions:
        workbooks = filter_in(workbooks, "version_no", versions)
    window = Window.partitionBy("report")
    newest_first = (
        (F.col("version_no") != versions[1]) if versions else F.desc("version_no")
    )
    window_cols = {
        "place": F.row_number().over(window.orderBy(newest_first)),
        "books": F.count("*").over(window),
    }
    pairs = workbooks.withColumns(window_cols).filter("books > 1 AND place <= 2")
    return pairs.selectExpr("file_path", "report", "version_no", "place = 1 AS is_new")


def extract_sheet_headers(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each sheet's banner fields, header row cells (`top`) and column count (`width`)."""

    def value_at_row(row_no: int, value: Column) -> Column:
        return F.max(F.when(F.col("row_no") == row_no, value))

    return rows.groupBy(*key).agg(
        *(
            value_at_row(row_no, get_cell(col_letters)["content"]).alias(name)
            for name, (col_letters, row_no) in ERROR_BANNER.items()
        ),
        F.coalesce(
            value_at_row(ERROR_HEADER_ROW, F.sort_array("cells")), F.array()
        ).alias("top"),
        F.max(
            F.when(F.col("row_no") >= ERROR_HEADER_ROW, F.array_max("cells.col_no"))
        ).alias("width"),
    )


def map_cells_to_headers(
    data_rows: DataFrame, headers: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Pair each row's `cells` with their headers, and add `state_id`, `comments` and `facts`."""

    def with_header(cell: Column) -> Column:
        return F.struct(
            get_cell(cell["col_no"], "top")["content"].alias("header"),
            cell["content"].alias("content"),
        )

    id_column = F.get(
        F.filter("top", lambda cell: cell["content"] == STATE_ID_HEADER), 0
    )["col_no"]
    return (
        join_inner(data_rows, headers.select(*key, "top"), key)
        .withColumn("id_column", id_column)
        .withColumn("state_id", get_cell(F.col("id_column"))["content"])
        .withColumn("cells", F.transform(F.sort_array("cells"), with_header))
        .withColumns({"comments": comments(), "facts": facts()})
    )


def prepare_comparison_rows(data_rows: DataFrame, headers: DataFrame) -> DataFrame:
    """Build the input for `change_log`, with the sheet row number as `row_id` and all comments as `comment`.

    Adds a placeholder row to each old sheet so that header-only sheets still count as present.
    """
    rows = map_cells_to_headers(data_rows, headers, _SIDE_KEY)
    placeholders = headers.filter("NOT is_new").select(
        *_SIDE_KEY, F.lit(_MAX_ROW_NO).alias("row_id")
    )
    return rows.select(
        *_ROW_KEY,
        "is_new",
        "state_id",
        F.isnotnull("id_column").alias("has_state_id"),
        "comments",
        F.when(F.size("comments") > 0, F.col("comments")).alias("comment"),
        digest([rows.schema["facts"]]).alias("digest"),
    ).unionByName(placeholders, allowMissingColumns=True)


def pair_sheet_versions(
    headers: DataFrame, comparison_rows: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Return `old` and `new` headers, `status`, change counts and `assigned_to` per sheet in either version."""
    metadata = F.struct("version_no", *ERROR_BANNER, "top", "width")
    pairs = headers.groupBy(*SHEET_KEY).agg(
        F.max(F.when(~F.col("is_new"), metadata)).alias("old"),
        F.max(F.when(F.col("is_new"), metadata)).alias("new"),
    )
    sheets = pairs.withColumn(
        "status", sheet_status(F.isnotnull("old"), F.isnotnull("new"))
    )
    comparable = join_semi(
        comparison_rows.dropna(subset="digest"),
        get_sheet_states(comparison_rows).filter("comparable"),
        SHEET_KEY,
    )
    sheets = join_lookup(sheets, count_row_changes(comparable), SHEET_KEY)
    return join_lookup(
        sheets,
        dedupe_by_position(assignments, SHEET_KEY, "row_no"),
        SHEET_KEY,
        "assigned_to",
    )


def build_log_sheet_lines(
    log: DataFrame, data_rows: DataFrame, sheets: DataFrame
) -> DataFrame:
    """Build output rows for the summary and for each new sheet, with verdict and old comment columns appended."""

    def make_line(line_no: Column | int, cells: Column) -> Column:
        return F.struct(F.lit(line_no).alias("line_no"), cells.alias("cells"))

    def get_values(cells_col: str, positions: Column) -> Column:
        return F.transform(
            positions, lambda position: get_cell(position, F.col(cells_col))["content"]
        )

    comment_headers = F.filter(
        F.coalesce("old.top", F.array()),
        lambda cell: is_comment_header(cell["content"]),
    )
    new_sheets = sheets.dropna(subset="new").select(
        *SHEET_KEY, "old.version_no", "new", comment_headers.alias("noted")
    )
    new_positions = F.sequence(F.lit(1), F.coalesce("new.width", F.lit(1)))

    def suffix_on_collision(name: Column) -> Column:
        return F.when(
            F.array_contains("new.top.content", name),
            F.format_string("%s (v%d)", name, "version_no"),
        )

    old_headers = F.transform(
        "noted.content", lambda name: F.coalesce(suffix_on_collision(name), name)
    )
    banner = F.array(
        make_line(1, F.array("new.description")),
        make_line(2, F.array(F.lit(None), F.lit(None), "new.link")),
        make_line(
            ERROR_HEADER_ROW,
            F.concat(
                get_values("new.top", new_positions),
                F.lit([VERDICT_HEADER]),
                old_headers,
            ),
        ),
    )
    old_rows = data_rows.filter("NOT is_new").selectExpr(
        *SHEET_KEY, "row_id AS old_row_id", "cells AS old_cells"
    )
    rows = join_lookup(
        log.join(data_rows.filter("is_new"), _ROW_KEY),
        old_rows,
        ["old_row_id", *SHEET_KEY],
    )
    layouts = new_sheets.select(
        *SHEET_KEY, new_positions.alias("own"), F.col("noted.col_no").alias("noted")
    )
    cells = F.concat(
        get_values("cells", F.col("own")),
        F.array("new_error"),
        get_values("old_cells", F.col("noted")),
    )

    summary_sheet = F.lit(SUMMARY_SHEET).alias("sheet")
    summary_header = make_line(
        1,
        F.lit(
            [
                ERROR_HEADER,
                ASSIGNEE_HEADER,
                "Status",
                "Description",
                *CHANGE_HEADERS.values(),
            ]
        ),
    )
    summary_cells = F.array(
        "sheet",
        "assigned_to",
        "status",
        F.coalesce("new.description", "old.description"),
    )
    summary_line = make_line(
        2, F.concat(summary_cells, F.array(*CHANGE_HEADERS).cast("array<string>"))
    )
    parts = {
        "banner": new_sheets.select(*SHEET_KEY, F.explode(banner).alias("line")),
        "rows": join_inner(rows, layouts, SHEET_KEY).select(
            *SHEET_KEY, make_line(F.col("row_id"), cells).alias("line")
        ),
        "heading": sheets.select(
            "report", summary_sheet, summary_header.alias("line")
        ).distinct(),
        "summary": sheets.select("report", summary_sheet, summary_line.alias("line")),
    }
    return stack_tables(parts, tag_col=None).select(*SHEET_KEY, "line.*")


def workbook_change_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    old: int = 0,
    new: int = 0,
    report: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Compare each report's two latest error workbooks, carrying over every comment column.

    `old` and `new` select a different pair of versions, `report` limits the run to one report, and `folder`
    reads workbooks from a folder instead of `error_files`. For each report, writes one sheet per error code,
    a summary and any unmatched old comments, overwriting earlier output. Also lists unreadable workbooks.
    """
    if (old or new) and (old == new or not old or not new):
        raise ValueError("name two different versions, or none")
    files = parse_versioned_paths(
        drive_files(spark, data_dir, "errors/", ".xlsx", folder, table="error_files")
    )
    decoded = pin(
        workbook_rows(
            files if report is None else files.filter(F.col("report") == report)
        )
    )
    workbooks = measured(
        pin(select_versions_to_compare(decoded, (old, new) if new else None))
    )
    rows = filter_error_sheets(join_inner(decoded, workbooks, "file_path"))
    headers, data_rows = pin_together(
        extract_sheet_headers(rows, [*_SIDE_KEY, "version_no"]),
        rows.filter(F.col("row_no") > ERROR_HEADER_ROW).selectExpr(
            *_SIDE_KEY, "row_no AS row_id", "cells"
        ),
    )
    assignments = extract_sheet_assignments(decoded).join(
        workbooks.filter("NOT is_new"), "file_path", "left_semi"
    )
    comparison_rows = pin(prepare_comparison_rows(data_rows, headers))
    merge_sheets = lookup_list(read_table(spark, data_dir, "lookups"), "merge_sheet")
    log, sheets = pin_together(
        change_log(comparison_rows, merge_sheets.selectExpr("code AS sheet")),
        pair_sheet_versions(headers, comparison_rows, assignments),
    )

    out = Outputs(spark, output_dir, "workbook_change_log")
    reports = workbooks.select("report")
    out.together(
        lambda: out.binder(
            "logs",
            build_log_sheet_lines(log, data_rows, sheets),
            SHEET_KEY,
            ["line_no", "cells"],
            reports,
        ),
        lambda: out.sections(
            "uncarried_comments",
            uncarried_comments(comparison_rows, log).drop("comment"),
            (),
            reports,
        ),
        lambda: out.csv("unreadable_workbooks", unreadable_files(decoded)),
    )
    return join_inner(log, headers.filter("is_new"), SHEET_KEY).selectExpr(
        *SHEET_KEY,
        "row_id AS sheet_row",
        "version_no",
        "state_id",
        "new_error",
        "old_comments",
        "new_comments",
        *ERROR_BANNER,
    )
