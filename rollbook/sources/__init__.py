"""Readers for source extracts: Parquet tables, CSV files, workbooks and saved web pages."""

from rollbook.sources.delimited import (
    column_types,
    csv_records,
    named_fields,
    typed_records,
)
from rollbook.sources.files import (
    complete_manifest,
    drive_files,
    list_files,
    scan_files,
)
from rollbook.sources.folders import scan_folder
from rollbook.sources.pages import (
    extract_embedded_source,
    extract_html_table,
    extract_links,
    page_addresses,
)
from rollbook.sources.splits import scan_csv, split_records
from rollbook.sources.tables import lookup_list, read_table, roster_list
from rollbook.sources.workbooks import (
    scan_workbooks,
    sheet_records,
    sheet_table,
    unreadable_files,
    workbook_cells,
    workbook_rows,
)

__all__ = [
    "column_types",
    "complete_manifest",
    "csv_records",
    "drive_files",
    "extract_embedded_source",
    "extract_html_table",
    "extract_links",
    "list_files",
    "lookup_list",
    "named_fields",
    "page_addresses",
    "read_table",
    "roster_list",
    "scan_csv",
    "scan_files",
    "scan_folder",
    "scan_workbooks",
    "sheet_records",
    "sheet_table",
    "split_records",
    "typed_records",
    "unreadable_files",
    "workbook_cells",
    "workbook_rows",
]
