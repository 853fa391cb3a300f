"""Write Excel workbooks for results that staff edit and return.

Spark renders the cells as XML and sorts the rows. Each workbook is then streamed to its file by one task,
so writes scale with the number of files, as reads do. Cells are written without formatting.
"""

from __future__ import annotations

import uuid
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.names import Names, columns
from rollbook.plans import pin
from rollbook.storage import xlsx
from rollbook.storage.filesystem import Location
from rollbook.storage.reports import replace_sections

cloudpickle.register_pickle_by_value(xlsx)

# Worksheet size limits of the XLSX format.
MAX_ROWS, MAX_COLUMNS = 1_048_576, 16_384

_XML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}
_INVALID_XML_CHARS = r"[\x00-\x08\x0B\x0C\x0E-\x1F\uFFFE\uFFFF]"


def write_workbooks(df: DataFrame, output_dir: str) -> None:
    """Write rows in the `sources.workbook_rows` schema to a new directory, one workbook per `file_path`.

    Invalid XML characters are replaced with U+FFFD. The job fails if a cell is outside the worksheet
    limits or a path escapes the output directory.
    """
    path, row_no = F.col("file_path"), F.col("row_no")
    in_bounds = (row_no <= MAX_ROWS) & (
        F.zeroifnull(F.array_max("cells.col_no")) <= MAX_COLUMNS
    )
    cells_xml = F.array_join(F.transform(F.sort_array("cells"), _build_cell_xml), "")
    row_xml = (
        F.when(
            path.rlike(r"(\A|/)\.\./"),
            F.raise_error(F.concat(path, F.lit(" is outside the folder"))),
        )
        .when(row_no.isNull(), "")
        .when(
            in_bounds,
            F.concat(
                F.lit('<row r="'), row_no, F.lit('">'), cells_xml, F.lit("</row>")
            ),
        )
        .otherwise(
            F.raise_error(
                F.concat(path, F.lit(" has a sheet that is too large for a workbook"))
            )
        )
    )
    n_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = df.repartition(n_tasks, path).sortWithinPartitions(
        path, "sheet_no", "sheet", row_no
    )
    write_partition = partial(
        xlsx.write_batches, address=Location(df.sparkSession, output_dir).uri()
    )
    xml_df = sorted_df.select(path, "sheet", row_xml.cast("binary").alias("markup"))
    xml_df.mapInArrow(write_partition, "file_path string").count()


def replace_workbooks(df: DataFrame, path: str, workbook_keys: Names) -> None:
    """Write workbooks and upsert their manifest entries by `workbook_keys`; see `binder_contents`."""
    df = pin(df)
    subdir = f"books-{uuid.uuid4().hex[:12]}"
    write_workbooks(df, f"{path}/{subdir}")
    manifest_df = df.select(
        *columns(workbook_keys),
        F.concat(F.lit(f"{subdir}/"), "file_path").alias("file"),
    )
    replace_sections(
        manifest_df.distinct(), f"{path}/contents", (), manifest_df.drop("file")
    )


def _build_cell_xml(cell: Column) -> Column:
    cell_type = cell["cell_type"]
    text = F.regexp_replace(cell["content"], _INVALID_XML_CHARS, "\ufffd")
    for char, entity in _XML_ESCAPES.items():
        text = F.replace(text, F.lit(char), F.lit(entity))
    value = (
        F.when(cell_type == "number", F.format_string("><v>%s</v>", text))
        .when(cell_type == "error", F.format_string(' t="e"><v>%s</v>', text))
        .when(
            cell_type == "boolean",
            F.format_string(' t="b"><v>%d</v>', (text == "TRUE").cast("int")),
        )
        .otherwise(
            F.format_string(
                ' t="inlineStr"><is><t xml:space="preserve">%s</t></is>', text
            )
        )
    )
    cell_xml = F.concat(
        F.lit('<c r="'),
        _column_letters(cell["col_no"]),
        "row_no",
        F.lit('"'),
        value,
        F.lit("</c>"),
    )
    return F.when(cell["content"].isNotNull(), cell_xml)


def _column_letters(col_no: Column) -> Column:
    """Convert a 1-based column number to Excel letters: 1 is A, 27 is AA and 703 is AAA."""
    digit_positions = [(703, 26**2), (27, 26), (1, 1)]
    return F.concat_ws(
        "",
        *(
            F.when(
                col_no >= offset,
                F.char(F.floor((col_no - offset) / place_value) % 26 + ord("A")),
            )
            for offset, place_value in digit_positions
        ),
    )
