"""Recipes for parsing workbooks and saved HTML pages, and for writing files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType

from rollbook import operators as ops
from rollbook import sources, storage
from rollbook.plans import pin
from rollbook.reports.loads import AWARD_SHEET
from rollbook.reports.portal import TABLE_PAGE
from rollbook.reports.program_review import (
    PATH_PARTS,
    expected_extracts,
    parse_extract_paths,
)
from rollbook.sources import drive_files, read_table


def renewable_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read student IDs and renewable flags from the award workbooks."""
    df = sources.workbook_rows(
        drive_files(spark, data_dir, "awards/", ".xlsx"), AWARD_SHEET
    )
    schema = {"ID": LongType(), "Renewable": BooleanType()}
    return sources.sheet_table(pin(df), schema, skip_data_rows=1).select(
        "file_path", "row_no", *schema
    )


def award_cell_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cell types per column in the award workbooks to detect values entered as text."""
    df = sources.workbook_rows(drive_files(spark, data_dir, "awards/", ".xlsx"))
    data_cells = sources.sheet_records(pin(df)).filter("row_no > 1")
    return ops.value_counts(data_cells, ["sheet", "header", "cell_type"])


def review_download_checklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a manifest of expected program review extracts with file sizes (null if missing)."""
    files = drive_files(spark, data_dir, "review/", ".xlsx")
    file_sizes = parse_extract_paths(files).select(
        *PATH_PARTS, F.length("content").alias("n_bytes")
    )
    return sources.complete_manifest(file_sizes, expected_extracts(files), PATH_PARTS)


def portal_help_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract help page links from the saved portal pages."""
    return sources.extract_links(
        read_table(spark, data_dir, "portal_pages"), "help.asp"
    )


def embedded_report_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the reporting year of each saved page's embedded table, if any."""
    pages = read_table(spark, data_dir, "portal_pages")
    return sources.extract_embedded_source(pages, TABLE_PAGE, "repyear")


def portal_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the rows and headers of the first HTML table in each saved page."""
    return sources.extract_html_table(read_table(spark, data_dir, "portal_pages"))


def aid_records_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the aid records as pipe-delimited files and read them back."""
    records = read_table(spark, data_dir, "aid_records")
    path = storage.Outputs(spark, output_dir, "aid_records_export").path("aid_records")
    with storage.new_edition(spark, path) as version_dir:
        storage.write_delimited(records, version_dir, sep="|")
    return storage.read_delimited(spark, version_dir, records.schema, sep="|")


def degrees_by_year_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the degree records partitioned by reporting year and read the report back."""
    path = storage.Outputs(spark, output_dir, "degrees_by_year_report").path("degrees")
    storage.write_report(
        read_table(spark, data_dir, "completions"), path, "reporting_year"
    )
    return storage.read_report(spark, path)


def corrected_class_list(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    term: str = "2025 Fall",
) -> DataFrame:
    """Write the class list partitioned by term, then overwrite one partition with deduplicated rows."""
    sections = read_table(spark, data_dir, "class_sections")
    path = storage.Outputs(spark, output_dir, "corrected_class_list").path("class_list")
    storage.write_report(sections, path, "term_desc")
    storage.replace_sections(
        sections.filter(F.col("term_desc") == term).distinct(), path, "term_desc"
    )
    return storage.read_report(spark, path)
