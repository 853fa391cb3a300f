"""Load workbooks and nightly extracts into tables."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, LongType

from rollbook.codes import OVERVIEW_SHEETS
from rollbook.functions import column, extract_pattern
from rollbook.functions.logic import any_holds
from rollbook.operators import (
    dedupe_by_position,
    desc,
    filter_in,
    number_rows,
    rename_columns,
)
from rollbook.plans import collect_bounded, pin, scratch_folder
from rollbook.reports.graduate_survey import parse_template_records
from rollbook.sources import (
    column_types,
    csv_records,
    drive_files,
    list_files,
    named_fields,
    read_table,
    sheet_records,
    sheet_table,
    split_records,
    unreadable_files,
    workbook_cells,
    workbook_rows,
)
from rollbook.sources.delimited import (
    resolve_header_names,
    is_well_formed,
    rejected_records,
)
from rollbook.sources.splits import SPLIT_BYTES
from rollbook.sources.workbooks import find_header_positions
from rollbook.storage import MergeTable, Outputs, read_report, write_report

# Award sheet name and mapping of header to (column name, type). A filler row follows the headers.
AWARD_SHEET = "Award Data"
AWARD_COLUMNS = {
    "ID": ("student_id", LongType()),
    "Aid Yr": ("aid_year", IntegerType()),
    "Item Type": ("item_type", LongType()),
    "Amount": ("amount", DecimalType(12, 2)),
}

# Error sheet layout: the header row number and the banner cells above it.
ERROR_HEADER_ROW = 3
ERROR_BANNER = {"description": ("A", 1), "link": ("C", 2)}

# Captures the report name and version from an error workbook path, e.g. `errors/aid 2425 v2.xlsx`.
ERROR_WORKBOOK_PATH = r"\Aerrors/(.+?)[ _][vV]([0-9]{1,9})\.xlsx\z"

RECORD_KEY = ["student_id", "term_desc", "degree_level"]
RECORD_SCHEMA = (
    "student_id long, term_desc string, degree_level string, row_id long,"
    " withdraw_cancel string, expected_grad_term string, changed_at timestamp_ntz"
)
_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def get_current_records_table(spark: SparkSession, path: str) -> MergeTable:
    """Return the merge table that keeps the most recently changed row for each enrollment key."""

    def get_latest_records(df: DataFrame) -> DataFrame:
        return dedupe_by_position(df, RECORD_KEY, [desc("changed_at"), desc("row_id")])

    return MergeTable(spark, path, RECORD_SCHEMA, get_latest_records)


def load_awards(
    files: DataFrame, optional_headers: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Return the typed award rows, and the `file_path` and `reason` of each rejected workbook."""
    types = {header: dtype for header, (_, dtype) in AWARD_COLUMNS.items()}
    rename_map = {header: name for header, (name, _) in AWARD_COLUMNS.items()}
    rows = pin(workbook_rows(files, AWARD_SHEET))
    awards = rename_columns(
        sheet_table(rows, types, skip_data_rows=1, optional=optional_headers),
        rename_map,
    )
    invalid = find_header_positions(
        rows, list(types), optional=optional_headers
    ).filter(F.size("missing") > 0)
    reason = F.concat(F.lit("missing headers: "), F.array_join("missing", ", "))
    return pin(awards.drop("sheet")), unreadable_files(rows).union(
        invalid.select("file_path", reason)
    )


def to_error_rows(rows: DataFrame) -> DataFrame:
    """Convert parsed error workbooks to the `error_rows` schema used by the change log.

    A workbook with no version in its file name is treated as version 1 of a separate report.
    """
    records = sheet_records(rows, ERROR_HEADER_ROW, OVERVIEW_SHEETS)
    row_key = ["file_path", "sheet_no", "sheet", "row_no"]
    cells = F.sort_array(
        F.collect_list(F.struct("col_no", "header", "content"))
    )  # Bounded by one sheet row
    report, version = (
        extract_pattern("file_path", ERROR_WORKBOOK_PATH, group) for group in (1, 2)
    )
    return number_rows(
        records.groupBy(*row_key).agg(cells.alias("cells")), row_key, "row_id"
    ).select(
        "row_id",
        F.coalesce(report, "file_path").alias("report"),
        F.coalesce(version.cast("int"), F.lit(1)).alias("version_no"),
        "sheet",
        F.transform("cells", lambda cell: cell.dropFields("col_no")).alias("cells"),
    )


def workbook_cell_scan(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Load every workbook on the shared drive, or in `folder`, into one table of cells.

    A corrupt file produces one row of type `unreadable` instead of failing the load.
    """
    return workbook_cells(
        workbook_rows(drive_files(spark, data_dir, "", ".xlsx", folder))
    )


def typed_sheet_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    folder: str | None = None,
) -> DataFrame:
    """Load the award sheets with an explicit schema and quarantine invalid rows.

    Writes the valid rows, the quarantined rows with their raw text, and the rejected files with reasons.
    """
    awards, rejected_files = load_awards(
        drive_files(spark, data_dir, "awards/", ".xlsx", folder)
    )
    is_valid = F.size("bad_columns") == 0
    out = Outputs(spark, output_dir, "typed_sheet_load")
    out.together(
        lambda: out.table(
            "awards", awards.filter(is_valid).drop("bad_columns", "raw_texts")
        ),
        lambda: out.table("quarantine", awards.filter(~is_valid)),
        lambda: out.csv("refused_files", rejected_files),
    )
    return awards.drop("raw_texts")


def csv_column_types(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Infer the column types of the drive's CSV files, and warn where numbers would lose leading zeros.

    Writes the ragged records and undecodable files to `rejected`. Use `sources.typed_records` to read
    files with the inferred types.
    """
    tracking = csv_records(drive_files(spark, data_dir, "tracking/", ".csv"))
    records = pin(
        tracking.union(
            parse_template_records(drive_files(spark, data_dir, "survey/", ".csv"))
        )
    )
    Outputs(spark, output_dir, "csv_column_types").table(
        "rejected", rejected_records(records)
    )
    return column_types(records, ["file_path", "col_no", "header"])


def large_extract_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    file: str = "extract.csv",
    encoding: str = "utf-8",
    title_lines: int = 0,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Load all of a very large CSV file in parallel as strings, preserving unnamed and duplicate columns.

    `file` is relative to `data_dir`. Writes a table with `record_no` and one string column per header;
    records with too few or too many fields also keep all their fields in `ragged_fields`. Returns each
    record's `cells`, with empty fields as null. The job fails if the file cannot be decoded with `encoding`.
    """
    listing = list_files(spark, posixpath.join(data_dir, file))
    if listing.files.count() != 1:
        raise ValueError(f"{file} is not a single file")
    headers, records = split_records(listing, encoding, title_lines, split_bytes)
    column_names = resolve_header_names(headers, ["record_no", "ragged_fields"])
    read_error = F.raise_error(F.concat_ws(": ", "file_path", "error"))
    record_no = F.coalesce("record_no", read_error).alias("record_no")
    ragged_fields = F.when(~is_well_formed(), F.col("fields")).alias("ragged_fields")
    out = Outputs(spark, output_dir, "large_extract_load")
    out.table(
        "records",
        records.select(
            record_no, *named_fields(column_names, keep_ragged=True), ragged_fields
        ),
    )
    cells = F.array(
        *(
            F.struct(F.lit(header).alias("header"), column(name).alias("content"))
            for header, name in column_names.items()
        )
    )
    return out.read("records").select(
        "record_no",
        cells.cast("array<struct<header string, content string>>").alias("cells"),
    )


def error_sheet_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    folder: str | None = None,
) -> DataFrame:
    """Load error workbooks, whose sheets have banners and differing columns, into one table.

    Writes a list of the workbooks that could not be read.
    """
    rows = pin(workbook_rows(drive_files(spark, data_dir, "errors/", ".xlsx", folder)))
    Outputs(spark, output_dir, "error_sheet_records").csv(
        "unreadable_workbooks", unreadable_files(rows)
    )
    records = sheet_records(rows, ERROR_HEADER_ROW, OVERVIEW_SHEETS, ERROR_BANNER)
    return records.select(
        "file_path", "sheet", "row_no", "col_no", "header", "content", *ERROR_BANNER
    )


def error_workbook_rows(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Convert error workbooks to error rows so that any two versions can be compared."""
    return to_error_rows(
        pin(workbook_rows(drive_files(spark, data_dir, "errors/", ".xlsx", folder)))
    )


def enrollment_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert historical loads into the current enrollment table, one batch per calendar year.

    Rows with a null key column are quarantined. A restart processes only the years that have not been
    merged yet or whose rows have changed since they were merged.
    """
    out = Outputs(spark, output_dir, "enrollment_upsert")
    table = get_current_records_table(spark, out.path("records"))
    loads = read_table(spark, data_dir, "enrollment").withColumn(
        "load_year", F.year("loaded_at")
    )
    checksum = F.sum(
        F.xxhash64(F.to_json(F.struct(*table.schema.names), _TIMESTAMP_OPTIONS)).cast(
            "decimal(28,0)"
        )
    )
    year_stats = collect_bounded(
        loads.groupBy("load_year").agg(F.count("*"), checksum), "the list of load years"
    )
    batch_ids = {
        year: f"{year}, {n_rows} rows, checksum {hash_sum}"
        for year, n_rows, hash_sum in sorted(year_stats)
    }
    merged_batch_ids = table.merged_batches()
    pending_years = [
        year for year, batch_id in batch_ids.items() if batch_id not in merged_batch_ids
    ]
    has_null_key = any_holds(map(F.isnull, RECORD_KEY))
    # Partition the loads by year in a single pass so that each batch reads only its own rows.
    staging_dir = scratch_folder(spark, "enrollment_batches")
    pending_rows = filter_in(loads.filter(~has_null_key), "load_year", pending_years)
    out.together(
        lambda: write_report(
            pending_rows.select(*table.schema.names, "load_year"),
            staging_dir,
            "load_year",
        ),
        lambda: out.table("quarantine", loads.filter(has_null_key)),
    )
    for year in pending_years:
        table.merge(
            read_report(spark, staging_dir, {"load_year": year}), batch_ids[year]
        )
    return table.read()
