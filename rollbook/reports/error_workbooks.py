"""Parse versioned error workbooks, with paths like `errors/aid 2425 v2.xlsx`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rollbook.sources import sheet_table

VERSIONED_PATH = r"(?s)\Aerrors/(.+) v([1-9][0-9]{0,8})\.xlsx\z"

# Name and headers of the sheet where errors are assigned to staff.
SUMMARY_SHEET = "Comparison Summary"
ERROR_HEADER = "Error"
ASSIGNEE_HEADER = "Assigned To:"

# The column that a change log adds to every sheet.
VERDICT_HEADER = "New Error?"


def parse_versioned_paths(rows: DataFrame) -> DataFrame:
    """Keep rows whose `file_path` matches an error workbook and extract `report` and `version_no`."""
    path = F.col("file_path")
    report, version = (
        F.regexp_extract(path, VERSIONED_PATH, group) for group in (1, 2)
    )
    matched_rows = rows.filter(path.rlike(VERSIONED_PATH))
    return matched_rows.withColumns(
        {"report": report, "version_no": version.try_cast("int")}
    )


def extract_sheet_assignments(rows: DataFrame) -> DataFrame:
    """Extract `sheet` and `assigned_to` pairs from the summary sheets of decoded workbooks."""
    column_types = dict.fromkeys([ERROR_HEADER, ASSIGNEE_HEADER], StringType())
    summary = sheet_table(rows.filter(F.col("sheet") == SUMMARY_SHEET), column_types)
    assignments = summary.select("file_path", "row_no", *column_types).toDF(
        "file_path", "row_no", "sheet", "assigned_to"
    )
    return parse_versioned_paths(assignments.dropna())
