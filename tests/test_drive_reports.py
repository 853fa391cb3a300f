"""Tests for reports built directly from files on the drive. All input files are synthetic."""

import os
from decimal import Decimal

from rollbook.codes import REVIEW_CATEGORIES
from rollbook.reports.aid import award_workbook_reconciliation
from rollbook.reports.loads import csv_column_types
from rollbook.reports.program_review import (
    names_by_download_order,
    program_review_tables,
)
from rollbook.storage import Outputs, binder_contents
from tests.builders import NOON, cells_from_rows, workbook, write_files, write_tables
from tests.by_hand import read_exported_csv, sheet_rows
from tests.comparing import assert_rows_equal


def test_review_extracts_are_aligned_by_header(spark, rough, tmp_path):
    counts = cells_from_rows(
        ["Term Desc", "2023", "2024", "2023"],
        ["Fall", 0.125, "n/a", 9, "stray"],
        [],
        ["Spring"],
    )
    female = cells_from_rows(["2024", "2022"], [1200, True])
    files = {
        "counts": workbook({"S": counts}),
        "female": workbook({"S": female}),
        "international": b"",
    }
    files |= {name: workbook({"S": {}}) for name in (*REVIEW_CATEGORIES[3:], "Counts")}
    files_by_path = {
        f"Art/enrollment/ba/{name}.xlsx": content for name, content in files.items()
    }
    folder = write_files(
        tmp_path / "in", {**files_by_path, "Law/enrollment/jd/other.xlsx": b""}
    )
    out = Outputs(spark, str(tmp_path / "out"), "")
    review_df = program_review_tables(spark, rough, out.folder, folder=folder)

    years = ["2023", "2024", "2022"]
    nulls = [None] * 3
    art_rows = [
        ("counts", years, [0.12, None, None], [None, "n/a", None]),
        ("counts", years, nulls, nulls),
        ("female", years, [None, 1200.0, None], [None, None, "TRUE"]),
        ("international", years, nulls, nulls),
    ]
    law_rows = [
        ("Law", "enrollment_jd", n, name, [], [], [])
        for n, name in enumerate(REVIEW_CATEGORIES, 1)
    ]
    assert_rows_equal(
        review_df,
        [("Art", "enrollment_ba", n, *row) for n, row in enumerate(art_rows, 1)]
        + law_rows,
    )
    sheet_dir = (
        binder_contents(spark, out.path("tables"))
        .filter("department = 'Art'")
        .first()
        .folder
    )
    assert sheet_rows(out.path(f"tables/{sheet_dir}"))[:4] == [
        ["Category", *years],
        ["counts", "0.12", "n/a", ""],
        ["counts", "", "", ""],
        ["female", "", "1200", "TRUE"],
    ]


def test_failed_download_keeps_its_position_in_download_order(spark, rough, tmp_path):
    paths = [f"Art/enrollment/ba/{name}.xlsx" for name in REVIEW_CATEGORIES[:3]]
    folder = write_files(tmp_path, dict(zip(paths, [b"x", b"", b"x"])))
    for mtime, path in enumerate(paths, 1):
        os.utime(tmp_path / path, (mtime, mtime))
    assert_rows_equal(
        names_by_download_order(spark, rough, folder=folder).select("agrees"),
        [(True,)] * 3,
    )


def test_award_workbooks_are_reconciled_row_by_row(spark, rough, tmp_path):
    headers = ["ID", "Aid Yr", "Item Type", "Amount"]
    awards = [
        [1, 2020, 5, 9],
        [1, 2020, 6, "junk"],
        [2, 2018, 5, 1.5],
        [2, 2017, 5],
        ["x", 2020, 5],
        [None, 2020],
    ]
    files = {
        "a.xlsx": workbook(
            {"Award Data": cells_from_rows(headers, [9, 2020, 9], *awards)}
        ),
        "no amount.xlsx": workbook(
            {"Award Data": cells_from_rows(headers[:3], [], [None, 2021, 5])}
        ),
        "no id.xlsx": workbook(
            {"Award Data": cells_from_rows(headers[1:], [], [2020, 5])}
        ),
    }
    aid_records = [
        {"origin": "warehouse", "student_id": 1, "aid_year": 2020, "item_type": 5},
        {"origin": "warehouse", "aid_year": 2020},
        {"origin": "aid_office", "student_id": 2, "aid_year": 2018, "item_type": 5},
    ]
    tables_dir = write_tables(rough, tmp_path, aid_records=aid_records)
    out = Outputs(spark, str(tmp_path / "out"), "")
    unmatched_df = award_workbook_reconciliation(
        spark, tables_dir, out.folder, folder=write_files(tmp_path / "in", files)
    )
    expected = [
        ("awards/a.xlsx", 4, 1, 2020, 6, None, True),
        ("awards/a.xlsx", 5, 2, 2018, 5, Decimal("1.50"), False),
        ("awards/no amount.xlsx", 3, None, 2021, 5, None, True),
    ]
    assert_rows_equal(unmatched_df, expected)
    assert [
        row["student_id"] for row in read_exported_csv(out, "unknown_students")
    ] == ["2"]
    assert out.read("quarantine").first().raw_texts == ["x", "2020", "5", None]
    assert read_exported_csv(out, "refused_files") == [
        {"file_path": "awards/no id.xlsx", "reason": "missing headers: ID"}
    ]


def test_csv_type_inference_picks_first_matching_type(spark, rough, tmp_path):
    mixed_csv = (
        "id,big,ok,id,none\n-007,9223372036854775808,TRUE,01, \n +1 ,1.e3,,x,\n1,2\n"
    )
    contents = {
        "tracking/a.csv": mixed_csv.encode("utf-8-sig"),
        "tracking/bad.csv": b"\xff",
        "survey/b.csv": "title\r\n’only\r\n".encode("cp1252"),
    }
    files = [
        {"file_path": path, "modified_at": NOON, "content": data}
        for path, data in contents.items()
    ]
    out = Outputs(spark, str(tmp_path / "out"), "")
    expected = [
        ("tracking/a.csv", 1, "id", "integer", 2, 0, True),
        ("tracking/a.csv", 2, "big", "double", 2, 0, False),
        ("tracking/a.csv", 3, "ok", "boolean", 1, 1, False),
        ("tracking/a.csv", 4, "id", "text", 2, 0, False),
        ("tracking/a.csv", 5, "none", "empty", 0, 2, False),
        ("survey/b.csv", 1, "’only", "empty", 0, 0, False),
    ]
    assert_rows_equal(
        csv_column_types(
            spark, write_tables(rough, tmp_path, export_files=files), out.folder
        ),
        expected,
    )
    rejected = [
        ("tracking/a.csv", "ragged record"),
        ("tracking/bad.csv", "not valid utf-8"),
    ]
    assert_rows_equal(out.read("rejected").select("file_path", "reason"), rejected)
