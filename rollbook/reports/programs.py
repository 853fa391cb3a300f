"""National market, accreditation and licensure reports for academic programs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions import extract_pattern, flag, total
from rollbook.functions.logic import case_when
from rollbook.functions.text import text_after
from rollbook.operators import filter_in, join_crosswalk, with_constants
from rollbook.operators.reshape import fill_sparse_row
from rollbook.plans import measured, pin
from rollbook.sources import lookup_list, read_table
from rollbook.storage import Outputs

MARKET_SUBJECTS = (
    "Exercise Physiology and Kinesiology",
    "Exercise Science and Kinesiology",
)
MARKET_YEARS = (2020, 2021, 2022, 2023)
CREDENTIAL_TERMS = ("2022 Fall", "2023 Spring", "2023 Fall", "2024 Spring")

TABLE_KEY = ["subject", "measure", "report_year"]
TOTAL_LABEL = "total"


def parse_headers(
    headers: DataFrame, subjects: Sequence[str], years: Sequence[int]
) -> DataFrame:
    """Parse `subject`, `measure`, `report_year` and a display `label` from each encoded `header`.

    Headers look like `Awards total (C2022_A_RV  First major  <subject>  <level>)` or
    `<level> programs listed (C2023DEP  <subject>)`; `_RV` marks a revised value.
    """
    header = F.col("header")
    measure = case_when(
        [
            (header.contains("major"), "degrees"),
            (header.contains("program"), "programs"),
        ]
    )
    year = extract_pattern(header, r"\(C([0-9]{4})")

    def extract_description(marker: str) -> Column:
        suffix = F.replace(text_after(header, marker), F.lit("_RV"))
        return F.substr(suffix, F.lit(2), F.length(suffix) - 2)

    level = F.array_join(
        F.slice(F.regexp_extract_all(header, F.lit(r"(?U)\S+"), 0), 1, 2), " "
    )
    degree_label = F.concat(extract_description("_A"), F.lit(" "), year)
    program_label = F.concat(
        F.concat_ws(" ", F.lit("Program Counts"), level, year),
        extract_description("DEP"),
    )
    parsed = headers.withColumns(
        {
            "subject": case_when(
                (header.contains(subject), subject) for subject in subjects
            ),
            "measure": measure,
            "report_year": year.cast("int"),
            "label": F.when(measure == "degrees", degree_label).otherwise(
                program_label
            ),
        }
    )
    return filter_in(parsed, "report_year", years).dropna(subset=[*TABLE_KEY, "label"])


def build_market_columns(
    cells: DataFrame, subjects: Sequence[str], years: Sequence[int]
) -> DataFrame:
    """Return one row per table and `label` with a nonzero national total.

    Each row has its column position (`slot`), table `width`, total `amount` and source `headers`.
    Cells are aggregated first, so each header is parsed once rather than once per institution.
    """
    header_totals = pin(cells.groupBy("header").agg(total("content").alias("amount")))
    table_window = Window.partitionBy(
        *TABLE_KEY
    )  # Each partition holds only one table's column labels
    return pin(
        parse_headers(header_totals, subjects, years)
        .groupBy(*TABLE_KEY, "label")
        .agg(F.sum("amount").alias("amount"), F.collect_list("header").alias("headers"))
        .filter("amount != 0")
        .withColumns(
            {
                "slot": F.row_number().over(table_window.orderBy("label")),
                "width": F.count("*").over(table_window),
            }
        )
    )


def build_market_rows(cells: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row per table and institution with a nonzero total, with `cells` sorted by `slot`."""
    headers = labels.select(
        *TABLE_KEY, "label", "slot", "width", F.explode("headers").alias("header")
    )
    cell = F.struct("slot", "label", F.col("content").alias("amount"))
    return (
        cells.join(measured(headers), "header")
        .groupBy(
            "unit_id", *TABLE_KEY, "institution_name", "width"
        )  # Group size is bounded by one panel row
        .agg(
            F.sort_array(F.collect_list(cell)).alias("cells"),
            F.sum("content").alias("row_total"),
        )
        .filter("row_total != 0")
    )


def build_market_sheet_lines(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Build the rows of each wide table: header, leading totals, institutions and trailing totals."""

    def build_line(part: int, row_label: Column, values: Column) -> Column:
        cells = F.array_prepend(values.cast("array<string>"), row_label)
        return F.struct(F.lit(part).alias("part"), cells.alias("cells"))

    def build_entry(slot: Column, amount: Column) -> Column:
        return F.struct(slot.alias("slot"), amount.cast("string").alias("text"))

    def sum_slot(slot: Column) -> Column:
        amounts = F.array_compact(
            F.filter("cells", lambda cell: cell["slot"] == slot)["amount"]
        )
        return build_entry(
            slot,
            F.aggregate(
                amounts, F.lit(None).cast("long"), lambda acc, x: F.zeroifnull(acc) + x
            ),
        )

    slots = F.array_distinct("cells.slot")
    cell_entries = F.transform(
        "cells", lambda cell: build_entry(cell["slot"], cell["amount"])
    )
    entries = F.when(F.size(slots) == F.size("cells"), cell_entries).otherwise(
        F.transform(slots, sum_slot)
    )
    body = build_line(
        2, F.col("institution_name"), fill_sparse_row(entries, F.col("width"))
    )
    layout = F.sort_array(F.collect_list(F.struct("slot", "label", "amount"))).alias(
        "layout"
    )
    header_and_totals = F.array(
        build_line(0, F.lit("Institution Name"), F.col("layout.label")),
        build_line(1, F.lit(TOTAL_LABEL), F.col("layout.amount")),
        build_line(3, F.lit(TOTAL_LABEL), F.col("layout.amount")),
    )
    header_and_total_lines = (
        labels.groupBy(*TABLE_KEY)
        .agg(layout)
        .select(*TABLE_KEY, F.inline(header_and_totals))
    )
    body_lines = rows.select(*TABLE_KEY, "unit_id", F.inline(F.array(body)))
    return body_lines.unionByName(header_and_total_lines, allowMissingColumns=True)


def build_credential_report(
    programs: DataFrame, accreditors: DataFrame, licensure: DataFrame, campus_state: str
) -> DataFrame:
    """Join programs to accreditors and licensure entries on CIP code, with one row per combination."""
    agencies = accreditors.selectExpr("code", "label AS agency")
    rulings = licensure.selectExpr("code", "label AS ruling")
    joined = join_crosswalk(
        join_crosswalk(programs, agencies, "cip_code", "code"),
        rulings,
        "cip_code",
        "code",
    )
    return with_constants(
        joined, {"campus_state": campus_state, "gainful_employment": "N"}
    ).select(
        *programs.columns,
        "agency",
        flag(F.isnotnull("agency")).alias("accredited"),
        "campus_state",
        flag(F.col("ruling") == "Meets").alias("prepares_for_licensure"),
        "gainful_employment",
    )


def program_market_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    subjects: Sequence[str] = MARKET_SUBJECTS,
    years: Sequence[int] = MARKET_YEARS,
) -> DataFrame:
    """Split the national panel into degree and program tables per subject and year.

    Drops empty columns and rows, adds totals, and writes each table in wide format.
    """
    panel = read_table(spark, data_dir, "institution_panel")
    cells = panel.select("unit_id", "institution_name", F.inline("program_cells"))
    labels = build_market_columns(cells, subjects, years)
    rows = pin(build_market_rows(cells, labels))
    out = Outputs(spark, output_dir, "program_market_tables")
    out.sheets(
        "tables", build_market_sheet_lines(rows, labels), TABLE_KEY, ["part", "unit_id"]
    )
    totals = labels.withColumn("institution_name", F.lit(TOTAL_LABEL))
    tables = rows.select("*", F.inline("cells")).unionByName(
        totals, allowMissingColumns=True
    )
    return tables.select(*TABLE_KEY, "label", "unit_id", "institution_name", "amount")


def program_credentials(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    terms: Sequence[str] = CREDENTIAL_TERMS,
    campus_state: str = "Home State",
) -> DataFrame:
    """List every program with its accreditors and licensure for financial transparency reporting."""
    programs = (
        filter_in(read_table(spark, data_dir, "enrollment"), "term_desc", terms)
        .selectExpr(
            "maj_cip AS cip_code",
            "maj_desc AS program_name",
            "maj_level AS credential_level",
        )
        .dropna(how="all")
        .distinct()
    )
    lookups = read_table(spark, data_dir, "lookups")
    accreditors = lookup_list(lookups, "accreditor")
    licensure = lookup_list(lookups, "licensure")
    out = Outputs(spark, output_dir, "program_credentials")
    out.table(
        "programs",
        build_credential_report(pin(programs), accreditors, licensure, campus_state),
    )
    return out.read("programs")
