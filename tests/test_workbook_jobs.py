"""Tests for workbook jobs against a plain-Python reference reader. The extra files and names are synthetic."""

import re
from collections import Counter
from decimal import Decimal

import pytest

from rollbook import codes
from rollbook.recipes.filing import award_cell_types, renewable_awards
from rollbook.reports import loads
from rollbook.reports.masking import masked_salary_ranking
from rollbook.reports.program_review import program_review_pack
from rollbook.storage import Outputs
from tests.builders import (
    NOON,
    RawCell,
    cells_from_rows,
    workbook,
    write_files,
    write_tables,
)
from tests.by_hand import read_exported_csv, drive, read_workbook
from tests.comparing import assert_rows_equal, read_table_rows

EDGE_CASE_FILES = {
    "awards/no sheet.xlsx": workbook({"award data": {"A1": "ID"}}),
    "awards/no header.xlsx": workbook(
        {"Award Data": cells_from_rows(["ID", "Amount"], [], [1, 2])}
    ),
    "awards/bad cells.xlsx": workbook(
        {
            "Award Data": cells_from_rows(
                ["Amount", "Item Type", "Aid Yr", "ID"],
                [],
                [1.005, "1e3", 3e9, " +7 "],
                [1e10, True],
            )
        }
    ),
    "errors/cut.xlsx": b"PK\x03\x04",
    "salaries/no marker.xlsx": workbook(
        {"S": {"E6": 7.5, "C7": "Ann Example", "D7": 1}}
    ),
    "salaries/ties.xlsx": workbook(
        {
            "S": {
                "E6": 9,
                "C7": "b",
                "D7": 5,
                "C8": "A",
                "D8": 5,
                "C9": "c",
                "D9": "9",
                "C10": "beyond",
                "D10": 99,
            }
        }
    ),
    "review/Odd/degree recipients/phd/counts.xlsx": workbook(
        {
            "S": cells_from_rows(
                ["Term Desc", None, "2020"],
                ["x", 1, 0.125],
                [None, None, RawCell('t="e"><v>#N/A</v>')],
            )
        }
    ),
    "review/Odd/degree recipients/phd/female.xlsx": workbook(
        {"S": {}, "T": cells_from_rows(["h"], [1])}
    ),
    "review/Odd/degree recipients/phd/minority.xlsx": b"",
    "review/Odd/enrollment/ba/Counts.xlsx": workbook(
        {"S": cells_from_rows(["h"], [1])}
    ),
}


@pytest.fixture(scope="module")
def tables(rough, tmp_path_factory):
    extra_files = [
        {"file_path": path, "modified_at": NOON, "content": data}
        for path, data in EDGE_CASE_FILES.items()
    ]
    return write_tables(
        rough,
        tmp_path_factory.mktemp("tables"),
        export_files=read_table_rows(rough, "export_files") + extra_files,
        rosters=read_table_rows(rough, "rosters"),
    )


@pytest.fixture
def out(spark, tmp_path):
    return Outputs(spark, str(tmp_path / "out"), "")


def books(tables_dir, prefix):
    return {
        path: read_workbook(data)
        for path, data in drive(tables_dir, prefix, ".xlsx").items()
    }


def get_cell_text(cells, row, col, default=None):
    return cells.get((row, col), (None, default))[1]


def test_cell_scan(spark, tables):
    expected = []
    for path, sheets in books(tables, "").items():
        if sheets is None:
            expected.append((path, None, None, None, None, "unreadable", None))
        for sheet_no, (name, cells) in enumerate((sheets or {}).items(), 1):
            expected += [
                (path, sheet_no, *position, name, *value)
                for position, value in cells.items()
            ]
    assert_rows_equal(loads.workbook_cell_scan(spark, tables), expected)


def test_error_sheets(spark, tables, out):
    expected = [
        (
            path,
            name,
            row - 3,
            col,
            get_cell_text(cells, 3, col, "missing col name"),
            content,
        )
        + (get_cell_text(cells, 1, 1), get_cell_text(cells, 2, 3))
        for path, sheets in books(tables, "errors/").items()
        for name, cells in (sheets or {}).items()
        for (row, col), (_, content) in cells.items()
        if row > 3 and name.strip().lower() not in codes.OVERVIEW_SHEETS
    ]
    assert_rows_equal(loads.error_sheet_records(spark, tables, out.folder), expected)
    assert "errors/cut.xlsx" in [
        row["file_path"] for row in read_exported_csv(out, "unreadable_workbooks")
    ]


def test_error_workbooks_load_as_numbered_rows(spark, tables):
    expected = []
    for path, sheets in sorted(books(tables, "errors/").items()):
        for name, cells in (sheets or {}).items():
            if name.strip().lower() not in codes.OVERVIEW_SHEETS:
                for row in sorted({row for row, _ in cells if row > 3}):
                    cols = sorted(col for cell_row, col in cells if cell_row == row)
                    pairs = [
                        (
                            get_cell_text(cells, 3, c, "missing col name"),
                            get_cell_text(cells, row, c),
                        )
                        for c in cols
                    ]
                    report = path.removeprefix("errors/").removesuffix(" v1.xlsx")
                    expected.append((len(expected) + 1, report, 1, name, pairs))
    assert_rows_equal(loads.error_workbook_rows(spark, tables), expected)


def test_award_sheets(spark, tables, out):
    limits = {
        "ID": (2**63, 1),
        "Aid Yr": (2**31, 1),
        "Item Type": (2**63, 1),
        "Amount": (10**10, 100),
    }

    def try_cast_cell(cell, limit, scale_factor):
        cell_type, text = cell or (None, "")
        if cell_type == "number" or (
            cell_type == "text" and re.fullmatch(r" *[+-]?[0-9]+(\.[0-9]+)? *", text)
        ):
            number = Decimal(text)
            if abs(number) < limit and number * scale_factor % 1 == 0:
                return int(number) if scale_factor == 1 else number
        return None

    expected = []
    for path, sheets in books(tables, "awards/").items():
        cells = (sheets or {}).get("Award Data", {})
        col_by_header = {
            text: col for (row, col), (_, text) in cells.items() if row == 1
        }
        if limits.keys() <= col_by_header.keys():
            for row in {
                row
                for row, col in cells
                if row > 2 and col in map(col_by_header.get, limits)
            }:
                raw_cells = {
                    name: cells.get((row, col_by_header[name])) for name in limits
                }
                values = {
                    name: try_cast_cell(raw_cells[name], *limits[name])
                    for name in limits
                }
                expected.append(
                    (
                        path,
                        row,
                        *values.values(),
                        [
                            name
                            for name in limits
                            if raw_cells[name] and values[name] is None
                        ],
                    )
                )
    assert_rows_equal(loads.typed_sheet_load(spark, tables, out.folder), expected)
    assert_rows_equal(out.read("awards"), [row[:-1] for row in expected if not row[-1]])
    quarantined_row = (
        out.read("quarantine")
        .filter("file_path = 'awards/bad cells.xlsx' AND row_no = 3")
        .first()
    )
    assert quarantined_row.raw_texts == [" +7 ", "3000000000.0", "1e3", "1.005"]
    reasons = {
        row["file_path"]: row["reason"]
        for row in read_exported_csv(out, "refused_files")
    }
    assert reasons["awards/no header.xlsx"] == "missing headers: Aid Yr, Item Type"
    assert "no sheet 'Award Data'" in reasons["awards/no sheet.xlsx"]


def test_award_recipes(spark, tables):
    sheets = [
        sheet
        for book in books(tables, "awards/").values()
        for sheet in (book or {}).items()
    ]
    data_cells = [
        (name, get_cell_text(cells, 1, col, "missing col name"), cell_type, text, row)
        for name, cells in sheets
        for (row, col), (cell_type, text) in cells.items()
        if row > 2
    ]
    assert_rows_equal(
        award_cell_types(spark, tables),
        [(*k, n) for k, n in Counter(c[:3] for c in data_cells).items()],
    )
    renewable_flags = [
        text
        for name, header, _, text, row in data_cells
        if (name, header) == ("Award Data", "Renewable")
    ]
    expected_count = sum(text.strip().upper() == "TRUE" for text in renewable_flags)
    assert (
        renewable_awards(spark, tables).filter("Renewable").count()
        == expected_count
        > 0
    )


def test_salary_ranking_masks_real_names(spark, tables, out):
    roster = sorted(read_table_rows(tables, "rosters"), key=lambda row: -row["row_id"])
    aliases = {
        r["person_name"].lower(): r["detail"]
        for r in roster
        if r["list_name"] == "aliases" and r["person_name"]
    }
    expected = []
    for path, sheets in books(tables, "salaries/").items():
        cells = next(iter((sheets or {"": {}}).values()))
        last_row = (
            int(get_cell_text(cells, 6, 5))
            if get_cell_text(cells, 6, 5, "").isdigit()
            else 0
        )
        for block_no, col in enumerate(range(3, 16, 3), 1):
            salary_records = []
            for row in (row for row in range(7, last_row + 1) if (row, col) in cells):
                cell_type, text = cells.get((row, col + 1), (None, None))
                salary = float(text) if cell_type == "number" else None
                salary_records.append(
                    (
                        salary is None,
                        -(salary or 0),
                        get_cell_text(cells, row, col).lower(),
                        row,
                        salary,
                    )
                )
            for rank, (_, _, name, _, salary) in enumerate(sorted(salary_records), 1):
                expected.append(
                    (
                        path,
                        block_no,
                        rank,
                        get_cell_text(cells, 6, col + 1),
                        aliases.get(name),
                        salary,
                    )
                )
    assert_rows_equal(masked_salary_ranking(spark, tables, out.folder), expected)
    assert "salaries/no marker.xlsx" in [
        row["file_path"] for row in read_exported_csv(out, "refused_workbooks")
    ]


def test_review_pack(spark, tables, out):
    extracts, expected = books(tables, "review/"), []
    for directory in {path.rpartition("/")[0] for path in extracts}:
        _, department, report_type, level = directory.split("/")
        extra_categories = (
            codes.DOCTORAL_CATEGORIES
            if directory.endswith("degree recipients/phd")
            else ()
        )
        for category_no, category in enumerate(
            codes.REVIEW_CATEGORIES + extra_categories, 1
        ):
            row_prefix = (department, f"{report_type}_{level}", category_no, category)
            sheets = extracts.get(f"{directory}/{category}.xlsx")
            if sheets is None:
                expected.append((*row_prefix, None, None, None, None))
                continue
            cells = next(iter(sheets.values()))
            for (row, col), (cell_type, text) in cells.items():
                header = get_cell_text(cells, 1, col)
                if row > 1 and header not in (None, "Degree Level Desc", "Term Desc"):
                    values = (
                        (round(float(text) * 100) / 100, None)
                        if cell_type == "number"
                        else (None, text)
                    )
                    expected.append((*row_prefix, row - 1, header, *values))
    assert_rows_equal(program_review_pack(spark, tables, out.folder), expected)
    assert_rows_equal(out.read("reports"), expected)


def test_rerun_overwrites_only_departments_present_in_input(
    spark, tables, out, tmp_path
):
    for run_no, counts_by_department in enumerate([{"Art": 1, "Law": 2}, {"Art": 3}]):
        files = {
            f"{d}/enrollment/ba/counts.xlsx": workbook(
                {"S": cells_from_rows(["2024"], [n])}
            )
            for d, n in counts_by_department.items()
        }
        program_review_pack(
            spark, tables, out.folder, folder=write_files(tmp_path / str(run_no), files)
        )
    assert_rows_equal(
        out.read("reports").select("department", "number_value").dropna(),
        [("Art", 3.0), ("Law", 2.0)],
    )
