"""Tests for change logs and worklists built from versioned error workbooks and saved portal pages."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rollbook.reports.error_changes import error_change_log
from rollbook.reports.portal import error_catalog, portal_error_rows
from rollbook.reports.workbook_changes import workbook_change_log
from rollbook.storage import Outputs, binder_contents
from rollbook.streaming.errors import OpenErrors, stream_open_errors
from tests.builders import NOON, cells_from_rows, workbook, write_files, write_tables
from tests.by_hand import (
    delivered,
    read_exported_csv,
    drive,
    parse_error_records,
    error_reports,
    is_error_sheet,
    read_workbook,
    sheet_rows,
)
from tests.comparing import assert_rows_equal, read_table_rows


@pytest.fixture(scope="module")
def reports(medium):
    return error_reports(medium)


def get_sheet_paths(out, name):
    contents = binder_contents(out.spark, out.path(name)).collect()
    return {
        (row.report, row.sheet): Path(out.path(name), row.folder) for row in contents
    }


def test_change_log_compares_two_latest_versions(spark, medium, reports):
    merge_sheets = {
        row["code"]
        for row in read_table_rows(medium, "lookups")
        if row["list_name"] == "merge_sheet"
    }
    expected = []
    for report, versions in (
        (report, versions) for report, versions in reports.items() if len(versions) > 1
    ):
        previous, latest = sorted(versions)[-2:]
        for sheet in filter(is_error_sheet, versions[latest]):
            rows = versions[latest][sheet]
            in_both = sheet in versions[previous]
            old, new = list(
                parse_error_records(versions[previous].get(sheet, {}))
            ), list(parse_error_records(rows))
            seen = []
            has_unique_key = "SOCSEC1" in rows.get(3, {}).values() and len(
                {r[1] for r in new}
            ) == len(new)
            is_comparable = in_both and has_unique_key
            is_merged = in_both and not is_comparable and sheet in merge_sheets
            for row_no, state_id, values, comments in new:
                if not (is_merged and (values, comments) in seen):
                    new_error = (
                        ("No" if values in [r[2] for r in old] else "Yes")
                        if is_comparable
                        else None
                    )
                    old_comments = next(
                        (
                            r[3]
                            for r in old
                            if r[1] == state_id and (is_comparable or is_merged)
                        ),
                        [],
                    )
                    metadata = rows.get(1, {}).get(1), rows.get(2, {}).get(3)
                    expected.append(
                        (
                            report,
                            sheet,
                            row_no,
                            latest,
                            state_id,
                            new_error,
                            old_comments,
                            comments,
                            *metadata,
                        )
                    )
                    seen.append((values, comments))
    assert_rows_equal(workbook_change_log(spark, medium), expected)


def test_exported_log_includes_all_comment_columns(spark, rough, tmp_path):
    # Synthetic test data.
    old_cells = cells_from_rows(
        ["SOCSEC1", "Comments V1", "Office comments"],
        ["01", "ask", "asked"],
        ["02", "gone"],
        first_row=3,
    )
    new_cells = cells_from_rows(
        ["About"],
        [None, None, "rules/1"],
        ["SOCSEC1", "Office comments"],
        ["01", "fixed"],
        ["03"],
    )
    summary = cells_from_rows(
        ["Assigned To:", "Error"], [None, "E1"], ["Ada", "E1"], ["Bo", "E1"]
    )
    workbooks = {
        1: workbook({"E1": old_cells, "E2": old_cells, "Comparison Summary": summary}),
        2: workbook({"E1": new_cells}),
    }
    files = {
        f"{report} v{n}.xlsx": content
        for report in ("aid", "fees")
        for n, content in workbooks.items()
    }
    folder = write_files(
        tmp_path / "in",
        {**files, "aid v3.xlsx": b"", "fees v3.xlsx": workbook({"E9": new_cells})},
    )
    out = Outputs(spark, str(tmp_path / "out"), "")
    workbook_change_log(spark, rough, out.folder, folder=folder)
    assert [
        row["file_path"] for row in read_exported_csv(out, "unreadable_workbooks")
    ] == ["errors/aid v3.xlsx"]
    assert ("fees", "E9") in get_sheet_paths(out, "logs")

    workbook_change_log(
        spark, rough, out.folder, old=1, new=2, report="fees", folder=folder
    )
    sheets = {
        key: sheet_rows(path) for key, path in get_sheet_paths(out, "logs").items()
    }
    expected_log = [
        ["About"],
        ["", "", "rules/1"],
        [
            "SOCSEC1",
            "Office comments",
            "New Error?",
            "Comments V1",
            "Office comments (v1)",
        ],
        ["01", "fixed", "No", "ask", "asked"],
        ["03", "", "Yes", "", ""],
    ]
    expected_summary = [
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
        ["E2", "", "Complete", "", "", "", ""],
    ]
    expected_sheets = {"E1": expected_log, "Comparison Summary": expected_summary}
    assert sheets == {
        (report, name): rows
        for report in ("aid", "fees")
        for name, rows in expected_sheets.items()
    }
    orphaned_df = out.read("uncarried_comments").select(
        "report", "sheet", "comments.content"
    )
    comments = [("E1", ["gone"]), ("E2", ["gone"]), ("E2", ["ask", "asked"])]
    assert_rows_equal(
        orphaned_df,
        [(report, *comment) for report in ("aid", "fees") for comment in comments],
    )


def test_exported_log_sheet_folders_contain_only_part_files(spark, made_up, tmp_path):
    # Synthetic test data.
    content = workbook({"E1": cells_from_rows(["SOCSEC1"], ["01"], first_row=3)})
    folder = write_files(
        tmp_path / "in", {"aid v1.xlsx": content, "aid v2.xlsx": content}
    )
    tables_dir = made_up(
        lookups=[{"entry_id": 1, "list_name": "merge_sheet", "code": "E2"}]
    )
    out = Outputs(spark, str(tmp_path / "out"), "")
    log_df = workbook_change_log(spark, tables_dir, out.folder, folder=folder)
    assert_rows_equal(
        log_df.select("sheet", "state_id", "new_error"), [("E1", "01", "No")]
    )
    sheet_paths = get_sheet_paths(out, "logs")
    assert sheet_rows(sheet_paths["aid", "E1"])[2:] == [
        ["SOCSEC1", "New Error?"],
        ["01", "No"],
    ]
    assert all(
        file.name.startswith("part-")
        for sheet_dir in sheet_paths.values()
        for file in sheet_dir.iterdir()
    )


def test_worklist_is_independent_of_arrival_order(spark, medium, reports, tmp_path):
    expected = []
    for report, versions in reports.items():
        assignees, latest = {}, max(versions)
        for rows in (
            versions[n].get("Comparison Summary", {})
            for n in sorted(versions, reverse=True)
        ):
            for record in (
                {rows[1].get(col): text for col, text in rows[n].items()}
                for n in rows
                if n > 1
            ):
                if "Assigned To:" in record:
                    assignees.setdefault(record.get("Error"), record["Assigned To:"])
        for sheet in filter(
            is_error_sheet, {sheet for sheets in versions.values() for sheet in sheets}
        ):
            n_open = sum(row_no > 3 for row_no in versions[latest].get(sheet, {}))
            expected.append((report, sheet, latest, n_open, assignees.get(sheet)))

    files = pq.read_table(f"{medium}/error_files.parquet")
    input_dir = tmp_path / "error_files.parquet"
    input_dir.mkdir()
    pq.write_table(files[len(files) // 2 :], input_dir / "later.parquet")
    stream_open_errors(spark, str(tmp_path), str(tmp_path / "out"))
    (input_dir / "later.parquet").write_bytes(
        b"made-up damage: a finished file is not read again"
    )
    pq.write_table(files[: len(files) // 2], input_dir / "earlier.parquet")
    assert_rows_equal(
        stream_open_errors(spark, str(tmp_path), str(tmp_path / "out")), expected
    )
    workbooks = drive(medium, "", "", "error_files").items()
    unreadable_paths = [
        (p,)
        for p, data in workbooks
        if re.fullmatch(r"errors/.+ v[1-9]\d*\.xlsx", p) and not read_workbook(data)
    ]
    assert_rows_equal(
        OpenErrors(spark, str(tmp_path / "out/worklist"))
        .quarantine()
        .read()
        .select("file_path"),
        unreadable_paths,
    )


def test_exported_catalog_round_trips_with_manual_comments(spark, rough, tmp_path):
    # Synthetic test data: two tables for one error code, with rows shorter and longer than the header.
    base_url = "https://portal.example/"
    pages = {
        "Viewerrorsummary.asp": '<a href="viewError.asp?Err=E1"><a href="viewError.asp?Err=E1&p=2">',
        "viewError.asp?Err=E1": '<iframe src="ErrorsList.asp?Errcode=E1">',
        "viewError.asp?Err=E1&p=2": '<iframe src="ErrorsList.asp?Errcode=E1&p=2">',
        "ErrorsList.asp?Errcode=E1": '<table><tr><th>socsec1<th>Name<tr><td>01<td>a,\n"b"<td>more<tr><td>02',
        "ErrorsList.asp?Errcode=E1&p=2": "<table><tr><th>Term<tr><td>Fall",
    }
    tables_dir = write_tables(
        rough,
        tmp_path,
        portal_pages=[
            {"url": base_url + url, "fetched_at": NOON, "html": html}
            for url, html in pages.items()
        ],
        lookups=[{"entry_id": 1, "list_name": "error_code", "code": "E1"}],
        rosters=[
            {"row_id": 1, "list_name": "crosswalk", "detail": "01", "student_id": 7}
        ],
    )
    old_out, new_out = (
        Outputs(spark, str(tmp_path / name), "") for name in ("v1", "v2")
    )
    expected_cells = [
        (
            1,
            [
                ("SOCSEC1", "01"),
                ("Name", 'a,\n"b"'),
                ("SSID", "7"),
                ("Comments V1", None),
                ("missing col name", "more"),
            ],
        ),
        (2, [("SOCSEC1", "02"), ("Name", None), ("SSID", None), ("Comments V1", None)]),
        (1, [("Term", "Fall"), ("Comments V1", None)]),
    ]
    errors_df = portal_error_rows(spark, tables_dir, old_out.folder, version=1)
    assert_rows_equal(
        errors_df,
        [(f"{base_url}Viewerrorsummary.asp", "E1", *row) for row in expected_cells],
    )

    (sheet_dir,) = get_sheet_paths(old_out, "catalog").values()
    for part in sheet_dir.glob("part-*"):
        part.write_text(part.read_text().replace("2,02,,,", "2,02,,,typed in"))
    portal_error_rows(spark, tables_dir, new_out.folder)
    log_df = error_change_log(
        spark,
        tables_dir,
        old_catalog=old_out.path("catalog"),
        new_catalog=new_out.path("catalog"),
    )
    expected_log = [("01", "No", None), ("02", "No", "typed in"), (None, "No", None)]
    assert_rows_equal(
        log_df.select("state_id", "new_error", "old_comment"), expected_log
    )

    error_catalog(spark, tables_dir, old_out.folder)
    assert ["7", "", "more"] in [
        row[-3:]
        for row in sheet_rows(delivered(old_out, "errors") / "by_error_code=E1")
    ]
