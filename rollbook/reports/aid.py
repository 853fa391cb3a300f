"""Reports on awards and charges from two source systems: the aid office and the data warehouse."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions import strip, total
from rollbook.operators import (
    dedupe_by_position,
    desc,
    drop_null_rows,
    filter_in,
    join_anti,
    join_lookup,
    mark_membership,
    number_within_group,
    tables_equal,
)
from rollbook.plans import literal_table, pin
from rollbook.reports.loads import load_awards
from rollbook.sources import drive_files, read_table
from rollbook.storage import Outputs

AWARD_KEY = ["student_id", "aid_year", "item_type"]

# Warehouse data is reliable only after this aid year.
LAST_UNCHECKED_YEAR = 2017


def split_by_source_system(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records by `origin` into (aid office, warehouse) DataFrames."""
    origin = F.col("origin")
    return records.filter(origin == "aid_office"), records.filter(origin == "warehouse")


def sum_money(amount: Column | str = "amount") -> Column:
    """Sum a monetary column as a decimal, treating nulls as 0."""
    return total(amount).cast("decimal(22,2)")


def unmatched_awards(awards: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Return awards missing from the warehouse; `id_found` flags whether the student id exists there."""
    return mark_membership(
        join_anti(awards, warehouse, AWARD_KEY), warehouse, "student_id", "id_found"
    )


def get_latest_tuition_flags(item_maps: DataFrame) -> DataFrame:
    """Return the latest valid tuition flag (Y or N) for each item type."""
    flags = item_maps.select(
        "item_type", "origin", "row_id", strip("include_tuition").alias("flag")
    )
    valid_flags = filter_in(drop_null_rows(flags, "item_type"), "flag", ["Y", "N"])
    latest_first = [desc(F.col("origin") == "incoming"), desc("row_id")]
    return dedupe_by_position(valid_flags, "item_type", latest_first).select(
        "item_type", "flag"
    )


def scholarship_reconciliation(
    spark: SparkSession, data_dir: str, *, after_year: int = LAST_UNCHECKED_YEAR
) -> DataFrame:
    """Find awards missing from the warehouse, distinguishing unknown students from unmatched awards."""
    awards, warehouse = split_by_source_system(
        read_table(spark, data_dir, "aid_records")
    )
    recent = awards.filter(F.col("aid_year") > after_year).select(
        *AWARD_KEY, "amount", "posted_at"
    )
    return unmatched_awards(recent, warehouse)


def award_workbook_reconciliation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    after_year: int = LAST_UNCHECKED_YEAR,
    folder: str | None = None,
) -> DataFrame:
    """Report the file and row of each aid office workbook award that is missing from the warehouse.

    Amounts are not compared, so rows are not rejected for a missing or invalid amount. Writes separate
    outputs for awards to unknown students, other unmatched awards, quarantined rows with their raw text,
    and rejected files with reasons.
    """
    awards, rejected_files = load_awards(
        drive_files(spark, data_dir, "awards/", ".xlsx", folder), ["Amount"]
    )
    _, warehouse = split_by_source_system(read_table(spark, data_dir, "aid_records"))
    is_rejected = F.exists("bad_columns", lambda header: header != "Amount")
    recent = awards.filter(~is_rejected & (F.col("aid_year") > after_year)).drop(
        "bad_columns", "raw_texts"
    )
    unmatched = pin(unmatched_awards(recent, warehouse))
    out = Outputs(spark, output_dir, "award_workbook_reconciliation")
    sort_cols = ["file_path", "row_no"]
    out.together(
        lambda: out.csv(
            "unknown_students", unmatched.filter("NOT id_found"), sort_cols
        ),
        lambda: out.csv("unmatched_awards", unmatched.filter("id_found"), sort_cols),
        lambda: out.table("quarantine", awards.filter(is_rejected)),
        lambda: out.csv("refused_files", rejected_files),
    )
    return unmatched


def aid_sources_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the aid office and warehouse records match for each aid year."""
    records = read_table(spark, data_dir, "aid_records").select(
        "origin", *AWARD_KEY, "amount"
    )
    comparison = tables_equal(
        *split_by_source_system(records), ignore=["origin"], by="aid_year"
    )
    return comparison.withColumnsRenamed(
        {"a_only": "office_only", "b_only": "warehouse_only"}
    )


def ranked_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all students by their total aid within each year and source system."""
    records = drop_null_rows(
        read_table(spark, data_dir, "aid_records"), ["student_id", "aid_year"]
    )
    group_cols = ["origin", "aid_year"]
    totals = records.groupBy(*group_cols, "student_id").agg(
        sum_money().alias("total_amount")
    )
    return number_within_group(
        totals, group_cols, [desc("total_amount"), "student_id"], "rank_no"
    )


def tuition_charges_by_student(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each student's yearly charges into tuition and fees, other items and unmapped items."""
    keys = ["student_id", "aid_year"]
    _, warehouse = split_by_source_system(read_table(spark, data_dir, "aid_records"))
    flags = get_latest_tuition_flags(read_table(spark, data_dir, "item_maps"))
    flag = F.col("flag")
    categories = {
        "included": flag == "Y",
        "excluded": flag == "N",
        "unmapped": flag.isNull(),
    }
    sums = [
        sum_money(F.when(cond, F.col("amount"))).alias(name)
        for name, cond in categories.items()
    ]
    return (
        join_lookup(drop_null_rows(warehouse, keys), flags, "item_type")
        .groupBy(*keys)
        .agg(*sums)
    )


def replace_report_sections(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    years: Sequence[int] = (2017, 2024, 2025),
    after_year: int = LAST_UNCHECKED_YEAR,
) -> DataFrame:
    """Write the aid office report partitioned by year, then overwrite selected years from the warehouse.

    A restated year with no reliable warehouse data becomes empty. Returns control
    totals from the stored report.
    """
    office, warehouse = split_by_source_system(
        read_table(spark, data_dir, "aid_records")
    )
    restated = filter_in(warehouse, "aid_year", years).filter(
        F.col("aid_year") > after_year
    )
    out = Outputs(spark, output_dir, "replace_report_sections")
    out.table("aid_report", office, "aid_year")
    out.sections(
        "aid_report",
        restated,
        "aid_year",
        literal_table(spark, zip(years), "aid_year int"),
    )
    grouped = out.read("aid_report").groupBy("aid_year", "origin")
    return grouped.agg(F.count("*").alias("n_rows"), sum_money().alias("total_amount"))
