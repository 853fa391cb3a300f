"""Build the error catalog sheets that staff comment on, and read them back.

There is one sheet per report and error code. Below its description and link, each table has a header line
followed by data rows. Each of these lines is prefixed with its table name and row number, so it can be
parsed even if the sheet was re-sorted or split across files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.codes import STATE_ID_HEADER
from rollbook.functions import null_if_empty
from rollbook.operators import join_inner, stack_tables
from rollbook.plans import pin
from rollbook.reports.error_rows import SHEET_KEY
from rollbook.sources import scan_files
from rollbook.sources.delimited import parse_csv_lines
from rollbook.sources.workbooks import BLANK_HEADER
from rollbook.storage import binder_contents

STUDENT_ID_HEADER = "SSID"
LINE_ORDER = ["table_no", "row_no"]

_TABLE, _ROW_HEADER = "Table ", "Row"


def build_worksheet_lines(rows: DataFrame, version: int) -> DataFrame:
    """Build worksheet lines from rows that include their table's `table_url` and `headers`.

    Tables with a state id column get a student id column, and every table gets a comment column. Cells
    beyond a row's headers are appended after these columns.
    """
    table_key = [*SHEET_KEY, "table_url"]
    tables = rows.select(*table_key, "headers", "description", "link").distinct()
    tables = tables.withColumn(
        "table_no",
        F.row_number().over(Window.partitionBy(*SHEET_KEY).orderBy("table_url")),
    )

    def build_line(
        row_no: Column,
        cells: Column,
        student_id: Column,
        comment: Column,
        *extra: Column,
    ) -> Column:
        ids = F.when(
            F.array_contains("headers", STATE_ID_HEADER), F.array(student_id)
        ).otherwise(F.array())
        prefix = F.array(F.concat(F.lit(_TABLE), "table_no"), row_no)
        return F.concat(prefix, cells, ids, F.array(comment), *extra).alias("cells")

    header_line = build_line(
        F.lit(_ROW_HEADER),
        F.col("headers"),
        F.lit(STUDENT_ID_HEADER),
        F.lit(f"Comments V{version}"),
    )
    row_no = F.col("row_no").cast("string")
    student_id = F.col("student_id").cast("string")
    data_line = build_line(
        row_no, align_cells_to_headers(), student_id, F.lit(None), overflow_cells()
    )
    labels = {"Description:": "description", "Link:": "link"}
    banner = F.array(
        *(
            F.array(F.concat_ws(" ", F.lit(label), name))
            for label, name in labels.items()
        )
    )
    numbered = join_inner(
        rows.hint("merge"), tables.select(*table_key, "table_no"), table_key
    )
    parts = {
        "banner": tables.filter("table_no = 1").select(
            *SHEET_KEY, F.posexplode(banner).alias("row_no", "cells")
        ),
        "headers": tables.select(*SHEET_KEY, "table_no", header_line),
        "rows": numbered.select(*SHEET_KEY, *LINE_ORDER, data_line),
    }
    return stack_tables(parts, tag_col=None).fillna(0, LINE_ORDER)


def align_cells_to_headers() -> Column:
    """Return `cell_texts` truncated or null-padded to the length of `headers`."""
    return F.transform("headers", lambda _, index: F.get("cell_texts", index))


def overflow_cells() -> Column:
    """Return the elements of `cell_texts` beyond the length of `headers`."""
    return F.slice("cell_texts", F.size("headers") + 1, F.size("cell_texts"))


def read_catalog(
    spark: SparkSession, path: str, reports: DataFrame | None = None
) -> DataFrame:
    """Read the current sheets at `path` into rows with a `cells` array, optionally limited to `reports`."""
    sheets = binder_contents(spark, path)
    if reports is not None:
        sheets = sheets.join(reports, "report", "left_semi")
    columns = {
        "folder": F.regexp_replace("file_path", r"/[^/]*\z", ""),
        "table": F.get("cells", 0),
        "number": F.get("cells", 1),
        "cells": F.slice("cells", 3, F.size("cells")),
    }
    lines = parse_csv_lines(
        scan_files(spark, path, "part-*", sheets.select("folder"))
    ).withColumns(columns)
    # Force a sort-merge join: Spark estimates the lines' size from the folder list and would broadcast them.
    lines = (
        pin(lines.drop("file_path"))
        .filter(F.col("table").startswith(_TABLE))
        .hint("merge")
    )
    is_header = F.col("number") == _ROW_HEADER
    headers = (
        lines.filter(is_header)
        .join(sheets, "folder")
        .selectExpr("folder", "table", *SHEET_KEY, "cells AS headers")
    )

    def build_cell(header: Column, text: Column) -> Column:
        return F.struct(
            F.coalesce(header, F.lit(BLANK_HEADER)).alias("header"),
            null_if_empty(text).alias("content"),
        )

    return join_inner(lines.filter(~is_header), headers, ["folder", "table"]).select(
        *SHEET_KEY,
        F.col("number").try_cast("int").alias("row_no"),
        F.zip_with("headers", "cells", build_cell).alias("cells"),
    )
