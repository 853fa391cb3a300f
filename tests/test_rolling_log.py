"""Tests for the rolling change log against a reference that processes one version at a time."""

import zipfile
from pathlib import Path
from xml.etree import ElementTree

import pytest
from pyspark.errors import SparkRuntimeException

from rollbook.reports.rolling_log import rolling_change_log
from rollbook.sources import scan_workbooks
from rollbook.storage import Outputs, binder_contents, write_workbooks
from tests.builders import cells_from_rows, workbook, write_files
from tests.by_hand import (
    read_exported_csv,
    parse_error_records,
    error_reports,
    is_error_sheet,
    read_sheet_texts,
)
from tests.comparing import assert_rows_equal, read_table_rows

ROWS_SCHEMA = (
    "file_path string, sheet_no int, sheet string, row_no int,"
    " cells array<struct<col_no int, cell_type string, content string>>"
)


def get_log_paths(out):
    contents = binder_contents(out.spark, out.path("logs")).collect()
    return {
        (row.report, row.version_no): Path(out.path("logs"), row.file)
        for row in contents
    }


def sheet_to_lines(sheet):
    return [
        [cells.get(n) for n in range(1, max(cells) + 1)] for cells in sheet.values()
    ]


def reference_next_log(previous_log, sheets, merge_sheets):
    """Build `{sheet: [(row_no, state_id, new_error, comments, facts)]}` from the previous log and next workbook."""
    log = {}
    for name in filter(is_error_sheet, sheets):
        old_rows, new_rows, seen = (
            previous_log.get(name, []),
            list(parse_error_records(sheets[name])),
            [],
        )
        has_unique_key = "SOCSEC1" in sheets[name].get(3, {}).values() and len(
            {r[1] for r in new_rows}
        ) == len(new_rows)
        is_comparable = name in previous_log and has_unique_key
        should_merge, log[name] = (
            name in previous_log and not is_comparable and name in merge_sheets,
            [],
        )
        for row_no, state_id, facts, comments in new_rows:
            if not (should_merge and (facts, comments) in seen):
                new_error = (
                    ("No" if facts in [r[4] for r in old_rows] else "Yes")
                    if is_comparable
                    else None
                )
                old_comments = next(
                    (
                        r[3]
                        for r in old_rows
                        if r[1] == state_id and (is_comparable or should_merge)
                    ),
                    [],
                )
                log[name].append(
                    (row_no, state_id, new_error, old_comments + comments, facts)
                )
                seen.append((facts, comments))
    return log


def test_batch_result_and_workbooks_match_sequential_reference(spark, medium, tmp_path):
    merge_sheets = {
        row["code"]
        for row in read_table_rows(medium, "lookups")
        if row["list_name"] == "merge_sheet"
    }
    result_df = rolling_change_log(spark, medium, str(tmp_path))
    expected = []
    log_paths = get_log_paths(Outputs(spark, str(tmp_path), ""))
    for report, versions in error_reports(medium).items():
        log = {}
        for version, sheets in sorted(versions.items()):
            log, exported = reference_next_log(
                log, sheets, merge_sheets
            ), read_sheet_texts(log_paths[report, version].read_bytes())
            assert list(exported) == ["Comparison Summary", *log]
            for name, rows in log.items():
                expected += [(report, version, name, *row[:4]) for row in rows]
                assert all(exported[name].get(n) == sheets[name].get(n) for n in (1, 2))
                assert list(parse_error_records(exported[name])) == [
                    (
                        row_no,
                        state_id,
                        facts | ({("New Error?", new_error)} if new_error else set()),
                        comments,
                    )
                    for row_no, state_id, new_error, comments, facts in rows
                ]
    assert_rows_equal(result_df, expected)


def test_edited_log_is_baseline_for_next_version(spark, rough, tmp_path):
    # Synthetic test data.
    def build_sheet(*rows):
        return cells_from_rows(
            ["About"], [None, None, "rules/1"], ["SOCSEC1", "Comments", "Amount"], *rows
        )

    summary_sheet = cells_from_rows(
        ["Assigned To:", "Error"], ["Ada", "E1"], ["Bo", "E2"]
    )
    v1_sheets = {
        "E1": build_sheet(["01", "ask", 5], ["02", "gone", 6]),
        "E2": build_sheet(),
        "Comparison Summary": summary_sheet,
    }
    workbooks = {
        "aid v1.xlsx": workbook(v1_sheets),
        "aid v2.xlsx": b"",
        "aid v10.xlsx": workbook({"E1": build_sheet(["03"], ["01", "asked", 5])}),
    }
    out = Outputs(spark, str(tmp_path / "out"), "")
    rolling_change_log(
        spark, rough, out.folder, folder=write_files(tmp_path / "in", workbooks)
    )
    assert [
        row["file_path"] for row in read_exported_csv(out, "unreadable_workbooks")
    ] == ["errors/aid v2.xlsx"]
    paths_before = get_log_paths(out)
    log = {
        name: sheet_to_lines(rows)
        for name, rows in read_sheet_texts(paths_before["aid", 10].read_bytes()).items()
    }
    assert log["E1"][2:] == [
        ["SOCSEC1", "Comments", "Comments", "Amount", "New Error?"],
        ["03", None, None, None, "Yes"],
        ["01", "ask", "asked", "5", "No"],
    ]
    assert log["Comparison Summary"] == [
        [
            "Error",
            "Assigned To:",
            "Status",
            "Description",
            "Gone",
            "Still present",
            "New",
        ],
        ["E1", "Ada", "Recurring error", "About", "1", "1", "1"],
        ["E2", "Bo", "Complete", "About"],
    ]

    log["E1"][3][2], log["Comparison Summary"][1][1] = "typed in", "Cy"
    edited_log = workbook(
        {name: cells_from_rows(*lines) for name, lines in log.items()}
    )
    input_dir = write_files(
        tmp_path,
        {
            "mine.xlsx": edited_log,
            "aid v11.xlsx": workbook({"E1": build_sheet(["03"], ["01", None, 7])}),
        },
    )
    result_df = rolling_change_log(
        spark,
        rough,
        out.folder,
        log=f"{input_dir}/mine.xlsx",
        workbook=f"{input_dir}/aid v11.xlsx",
    )
    expected = [(11, "03", "No", ["typed in"]), (11, "01", "Yes", ["ask", "asked"])]
    assert_rows_equal(
        result_df.select("version_no", "state_id", "new_error", "comments.content"),
        expected,
    )
    paths_after = get_log_paths(out)
    assert (
        read_sheet_texts(paths_after.pop(("aid", 11)).read_bytes())[
            "Comparison Summary"
        ][2][2]
        == "Cy"
    )
    assert paths_after == paths_before
    assert_rows_equal(
        out.read("uncarried_comments"),
        [("aid", 10, "E1", 5, "02", [("Comments", "gone")])],
    )


def test_workbook_round_trip_preserves_cells(spark, table, tmp_path):
    cells = [
        (1, "text", ' <a> & "é"\r\n'),
        (26, "number", "1.50"),
        (27, "boolean", "FALSE"),
        (702, "error", "#N/A"),
    ]
    cells += [(703, "boolean", "TRUE"), (16_384, "text", "%s 😀")]
    rows = [
        ("a b/x%.xlsx", 1, 'R&D "1"', 1_048_576, cells[::-1]),
        ("a b/x%.xlsx", 2, "Empty", None, []),
    ]
    output_dir = tmp_path / "o 1"
    write_workbooks(
        table(
            ROWS_SCHEMA,
            *rows,
            ("y.xlsx", 1, "S", 1, [(1, "text", "\0"), (2, "text", None)]),
        ),
        str(output_dir),
    )
    expected = [
        ("a b/x%.xlsx", 1, 1_048_576, n, 'R&D "1"', *cell) for n, *cell in cells
    ]
    assert_rows_equal(
        scan_workbooks(spark, str(output_dir)),
        [*expected, ("y.xlsx", 1, 1, 1, "S", "text", "�")],
    )
    with zipfile.ZipFile(output_dir / "y.xlsx") as archive:
        parts = {
            name: ElementTree.fromstring(archive.read(name))
            for name in archive.namelist()
        }
    assert {
        entry.get("PartName")[1:] for entry in parts["[Content_Types].xml"][1:]
    } < set(parts)
    for path, row_no in {"../z.xlsx": 1, "z.xlsx": 1_048_577}.items():
        with pytest.raises(SparkRuntimeException, match="z.xlsx"):
            write_workbooks(
                table(ROWS_SCHEMA, (path, 1, "S", row_no, cells)), str(output_dir)
            )
