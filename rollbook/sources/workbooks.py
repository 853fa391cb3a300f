"""Read multiple Excel workbooks into a single DataFrame.

Each file is parsed into sheet rows within a task. Header lookup, type casting and all later
steps run in Spark, so a load scales with the number of files.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import DataType, DecimalType, IntegralType, NumericType

from rollbook.functions import exact_cast, is_none_of, strip
from rollbook.functions.names import ColumnLike, column
from rollbook.functions.numbers import PLAIN_DECIMAL
from rollbook.operators import join_inner, join_lookup
from rollbook.plans import spread
from rollbook.sources import xlsx
from rollbook.sources.files import scan_files

cloudpickle.register_pickle_by_value(xlsx)

BLANK_HEADER = "missing col name"
_SHEET_KEY = ["file_path", "sheet_no"]


def workbook_rows(files: DataFrame, sheet: str | int | None = None) -> DataFrame:
    """Return one row per sheet row, with its non-empty `cells` as `(col_no, cell_type, content)`.

    `sheet` selects a sheet by name or 1-based index. An empty sheet produces one row with a null
    `row_no`. A file that is unreadable or lacks the sheet produces one row with an `error`.
    """
    return spread(files.select("file_path", "content"), "file_path").mapInArrow(
        partial(xlsx.decode_batches, sheet=sheet), from_arrow_schema(xlsx.ROW_SCHEMA)
    )


def unreadable_files(rows: DataFrame) -> DataFrame:
    """Return the `file_path` and failure `reason` of each file that could not be read."""
    return rows.where(F.isnotnull("error")).select(
        "file_path", F.col("error").alias("reason")
    )


def workbook_cells(rows: DataFrame) -> DataFrame:
    """Return one row per non-empty cell, plus one of type `unreadable` per file that could not be read."""
    error_cells = F.expr(
        "array(named_struct('col_no', null, 'cell_type', 'unreadable', 'content', null))"
    )
    cells = F.when(F.isnull("error"), F.col("cells")).otherwise(error_cells)
    return rows.select(
        "file_path", "sheet_no", "row_no", "sheet", F.inline(cells)
    ).select(
        "file_path", "sheet_no", "row_no", "col_no", "sheet", "cell_type", "content"
    )


def scan_workbooks(
    spark: SparkSession, directory: str, glob: str = "*.xlsx"
) -> DataFrame:
    """Read the cells of all workbooks under a directory, recursively."""
    return workbook_cells(workbook_rows(scan_files(spark, directory, glob)))


def get_cell(col_no: Column | str, cells: ColumnLike = "cells") -> Column:
    """Look up a row's cell by column letters or number, returning null if it is empty."""
    target_col_no = xlsx.column_number(col_no) if isinstance(col_no, str) else col_no
    return F.get(
        F.filter(column(cells), lambda cell: cell["col_no"] == target_col_no), 0
    )


def find_header_positions(
    rows: DataFrame,
    headers: Sequence[str],
    header_row: int = 1,
    optional: Sequence[str] = (),
) -> DataFrame:
    """Return each sheet's column `positions` for the given headers, and any `missing` required headers."""

    def find_position(header: Column) -> Column:
        return F.get(F.filter("cells", lambda cell: cell["content"] == header), 0)[
            "col_no"
        ]

    expected_headers = F.lit(list(headers))
    positions = F.when(
        F.col("row_no") == header_row, F.transform(expected_headers, find_position)
    )
    sheets = rows.where(F.isnull("error")).groupBy(*_SHEET_KEY)
    missing = F.filter(
        expected_headers,
        lambda name, i: F.isnull(F.get("positions", i)) & ~name.isin(*optional),
    )
    return sheets.agg(F.max(positions).alias("positions")).withColumn(
        "missing", missing
    )


def sheet_table(
    rows: DataFrame,
    schema: Mapping[str, DataType],
    header_row: int = 1,
    skip_data_rows: int = 0,
    max_rows: int | None = None,
    optional: Sequence[str] = (),
) -> DataFrame:
    """Combine sheets into one typed table, matching columns by the headers in `schema`.

    A cell that cannot be cast losslessly becomes null. Its header is listed in `bad_columns`, and
    `raw_texts` preserves the row's original values. Sheets missing a required header produce no
    rows; a missing `optional` column is filled with nulls.
    """
    headers = list(schema)
    first_row = header_row + skip_data_rows + 1
    data_rows = rows.where(F.col("row_no") >= first_row)
    if max_rows is not None:
        data_rows = data_rows.where(F.col("row_no") < first_row + max_rows)
    layouts = find_header_positions(rows, headers, header_row, optional).where(
        F.size("missing") == 0
    )
    selected_cells = F.transform(
        "positions", lambda position: get_cell(position)
    ).alias("picked")
    cells = [F.col("picked")[i] for i in range(len(headers))]
    typed_df = (
        join_inner(data_rows, layouts, _SHEET_KEY)
        .where(F.arrays_overlap("cells.col_no", "positions"))
        .select("file_path", "sheet", "row_no", selected_cells)
        .withColumns(
            {name: _cast_cell(cell, schema[name]) for name, cell in zip(headers, cells)}
        )
    )
    bad_columns = [
        F.when(c.isNotNull() & column(name).isNull(), name)
        for name, c in zip(headers, cells)
    ]
    return typed_df.withColumns(
        {
            "bad_columns": F.array_compact(F.array(*bad_columns)),
            "raw_texts": F.col("picked")["content"],
        }
    ).drop("picked")


def sheet_records(
    rows: DataFrame,
    header_row: int = 1,
    exclude: Sequence[str] = (),
    metadata_cells: Mapping[str, tuple[str, int]] | None = None,
    blank_header: str | None = BLANK_HEADER,
) -> DataFrame:
    """Unpivot sheets of any layout to one row per cell below the header row, with its `header`.

    `row_no` is relative to the header row. Sheets named in `exclude` are skipped, ignoring their case
    and surrounding whitespace. `metadata_cells` maps output column names to `(letters, row)` cell
    references whose values are copied onto every record.
    """
    included_rows = rows.where(is_data_sheet("sheet", exclude))
    row_no = F.col("row_no")
    metadata_aggs = [
        F.max(F.when(row_no == row, get_cell(letters)["content"])).alias(name)
        for name, (letters, row) in (metadata_cells or {}).items()
    ]
    headers = included_rows.where(row_no <= header_row).groupBy(*_SHEET_KEY)
    headers = headers.agg(
        F.max(F.when(row_no == header_row, F.col("cells"))).alias("top"), *metadata_aggs
    )
    header = F.coalesce(
        get_cell(F.col("col_no"), "top")["content"], F.lit(blank_header)
    )
    return (
        join_lookup(included_rows.where(row_no > header_row), headers, _SHEET_KEY)
        .select("*", F.inline("cells"))
        .withColumns({"row_no": row_no - header_row, "header": header})
        .drop("cells", "top", "error")
    )


def is_data_sheet(sheet: ColumnLike, exclude: Sequence[str]) -> Column:
    """Return true unless the trimmed, lowercased sheet name is in `exclude`."""
    return is_none_of(F.lower(strip(sheet)), exclude) if exclude else F.lit(True)


def _cast_cell(cell: Column, dtype: DataType) -> Column:
    content = cell["content"]
    cell_type = cell["cell_type"]
    if not isinstance(dtype, NumericType):
        return content.try_cast(dtype)
    is_numeric = (cell_type == "number") | (
        (cell_type == "text") & content.rlike(PLAIN_DECIMAL)
    )
    is_exact_type = isinstance(dtype, (IntegralType, DecimalType))
    return F.when(
        is_numeric,
        exact_cast(content, dtype) if is_exact_type else content.try_cast(dtype),
    )
