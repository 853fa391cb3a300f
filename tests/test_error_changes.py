"""Tests for the error change log, using a synthetic report."""

import pytest

from rollbook.reports.error_changes import (
    LOG_NAME,
    SUMMARY_SHEET,
    error_change_log,
    error_status_summary,
)
from rollbook.storage import Outputs, read_report
from tests.builders import cells_from_rows, workbook, write_files, write_tables
from tests.comparing import assert_rows_equal

ROWS = [
    (2, "KEYED", {"SOCSEC1": "A", "Amount": "1", "FAKeyint": "7", "Comments V2": None}),
    (
        2,
        "KEYED",
        {
            "SOCSEC1": "B",
            "Amount": "2",
            "Comments V2": "asked the office",
            "Office comments": "!",
        },
    ),
    (2, "KEYED", {"SOCSEC1": "C", "Amount": "3", "Comments V2": "fixed"}),
    (3, "KEYED", {"Amount": "1", "SOCSEC1": "A", "FAKeyint": "8", "Extra": None}),
    (3, "KEYED", {"Amount": "9", "SOCSEC1": "B"}),
    (3, "KEYED", {"Amount": "4", "SOCSEC1": "D"}),
    (2, "MERGED", {"SOCSEC1": "A", "Office comments": "known"}),
    (3, "MERGED", {"SOCSEC1": "A"}),
    (3, "MERGED", {"SOCSEC1": "A"}),
    (2, "GONE", {"SOCSEC1": "A"}),
    (3, "FRESH", {}),
    (3, " Warnings ", {"SOCSEC1": "A"}),
]


@pytest.fixture
def tables(rough, tmp_path):
    rows = [
        {
            "row_id": n,
            "report": "r",
            "version_no": version,
            "sheet": sheet,
            "cells": list(cells.items()),
        }
        for n, (version, sheet, cells) in enumerate(ROWS)
    ]
    lookups = [{"entry_id": 1, "list_name": "merge_sheet", "code": "MERGED"}]
    return write_tables(rough, tmp_path, error_rows=rows, lookups=lookups)


def test_log_and_summary_write_idempotently_to_same_report(spark, tables, tmp_path):
    out = Outputs(spark, str(tmp_path / "out"), "")
    for job in (
        error_change_log,
        error_change_log,
        error_status_summary,
        error_status_summary,
    ):
        job(spark, tables, out.folder, old=2, new=3)
    log_df = out.read(LOG_NAME)
    assert_rows_equal(
        log_df.filter(log_df.sheet != SUMMARY_SHEET).select(
            "sheet", "state_id", "new_error", "old_comment"
        ),
        [
            ("KEYED", "A", "No", None),
            ("KEYED", "B", "Yes", "asked the office"),
            ("KEYED", "D", "Yes", None),
            ("MERGED", "A", None, "known"),
            ("FRESH", None, None, None),
        ],
    )
    assert_rows_equal(
        log_df.filter(log_df.sheet == SUMMARY_SHEET).select(
            "error_code", "status", "gone", "persisting", "added"
        ),
        [
            ("KEYED", "Recurring error", 2, 1, 2),
            ("MERGED", "Recurring error", None, None, None),
            ("GONE", "Complete", None, None, None),
            ("FRESH", "New Error", None, None, None),
        ],
    )
    assert_rows_equal(
        out.read("uncarried_comments").select("state_id", "comment"), [("C", "fixed")]
    )
    sheet_df = read_report(spark, out.path(LOG_NAME), {"report": "r", "sheet": "KEYED"})
    assert_rows_equal(
        sheet_df.select("facts.content", "old_comments.content"),
        [(["1", "A"], []), (["9", "B"], ["asked the office", "!"]), (["4", "D"], [])],
    )


def test_two_workbooks_can_be_compared_directly(spark, tables, tmp_path):
    old_cells = cells_from_rows(
        ["SOCSEC1", "Amount", "Comments V1"], ["01", 5, "ask"], ["02", 6], first_row=3
    )
    new_cells = cells_from_rows(
        ["Amount", "SOCSEC1"], [7, "02"], [5, "01"], first_row=3
    )
    files = {
        "aid v1.xlsx": workbook({"E1": old_cells}),
        "aid v2.xlsx": workbook({"Summary": new_cells, "E1": new_cells}),
    }
    log_df = error_change_log(spark, tables, folder=write_files(tmp_path / "in", files))
    expected = [
        ("aid", "E1", "01", "No", "ask", None),
        ("aid", "E1", "02", "Yes", None, None),
    ]
    assert_rows_equal(log_df.drop("row_id"), expected)
