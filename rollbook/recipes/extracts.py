"""Recipes for selecting columns and filtering rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook import codes
from rollbook import operators as ops
from rollbook.plans import domain_of
from rollbook.sources import read_table


def degrees_without_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the personal identifier columns from the degree records."""
    degrees = read_table(spark, data_dir, "completions")
    return ops.project(degrees, drop=["student_id", "primary_name", "email"])


def employee_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the institution ID and employee columns from the national panel."""
    panel = read_table(spark, data_dir, "institution_panel")
    return ops.select_matching(panel, ["^unit_id$", "^employees_"])


def rosters_with_office_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the columns of the manually maintained rosters to match the office's spreadsheets."""
    column_mapping = {
        "STUDENT_ID": "Student ID",
        "EMAIL": "Email Address",
        "PHONE": "Phone Number",
    }
    return ops.rename_columns(
        read_table(spark, data_dir, "rosters"), column_mapping, ignore_case=True
    )


def class_list_for_print(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the class section columns by position to their display names."""
    sections = read_table(spark, data_dir, "class_sections")
    return ops.rename_positional(sections, ["Class", "Term", "Section", "Size"])


def student_totals_by_fall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each institution's total enrollment, with column names such as `Fall 2024`."""
    panel = read_table(spark, data_dir, "institution_panel")
    totals = ops.select_matching(panel, ["^unit_id$", "^students_total_"])
    return ops.rename_by_rule(totals, [(r"students_total_(\d{4})", r"Fall \1")])


def completer_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform all degree records to an agency's upload schema."""
    template_cols = ["cip_code", "degree_level", "completion_term", "race", "gender"]
    return ops.conform_to_template(
        read_table(spark, data_dir, "completions"), template_cols
    )


def item_map_worksheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a default status and a null comments column to the item maps for manual review."""
    item_maps = read_table(spark, data_dir, "item_maps")
    return ops.with_constants(item_maps, {"checked": "N", "comments": None})


def full_course_loads(
    spark: SparkSession, data_dir: str, *, units: float = 12.0
) -> DataFrame:
    """Return enrollment rows with at least `units` credits."""
    df = ops.filter_compare(
        read_table(spark, data_dir, "enrollment"), "units_taken", ">=", units
    )
    return df.select("row_id", "student_id", "term_desc", "units_taken")


def applications_with_visa_trouble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return application rows with a pending or refused visa."""
    applications = read_table(spark, data_dir, "applications")
    df = ops.filter_in(applications, "visa_status", ["Pending", "Refused"])
    return df.select("row_id", "student_id", "country", "visa_status")


def uncancelled_enrollment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out cancelled enrollment rows, keeping rows with a null status."""
    enrollment = read_table(spark, data_dir, "enrollment")
    df = ops.filter_excluding(enrollment, "withdraw_cancel", ["Cancelled"])
    return df.select("row_id", "student_id", "term_desc", "withdraw_cancel")


def outreach_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return admitted undergraduates who are first-generation, low-income or minority students."""
    df = ops.filter_population(
        read_table(spark, data_dir, "applications"),
        any_of=[
            F.col("first_generation") == "Y",
            F.col("low_income") == "Y",
            F.col("race").isin(*codes.MINORITY_RACES),
        ],
        all_of=[F.col("career") == "UGRD", F.col("offer_flag") == 1],
    )
    return df.select("student_id", "reporting_year").distinct()


def reportable_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return degrees with the non-null student ID, CIP code and year required for reporting."""
    required_cols = ["student_id", "cip_code", "reporting_year"]
    degrees = read_table(spark, data_dir, "completions").select(
        "row_id", *required_cols
    )
    return ops.drop_null_rows(degrees, required_cols)


def credited_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each enrollment row's credits, set to zero for audit-only rows."""
    enrollment = read_table(spark, data_dir, "enrollment")
    df = ops.overwrite_where(
        enrollment, F.col("audit_only_flag") == "Y", "units_taken", 0.0
    )
    return df.select("row_id", "units_taken")


def secondary_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the first populated plan per enrollment row: second major, minor, then certificate."""
    column_groups = {
        plan: [f"{plan}_desc", f"{plan}_cip"] for plan in ("mj2", "min", "crt")
    }
    enrollment = read_table(spark, data_dir, "enrollment")
    df = ops.first_populated_group(
        enrollment, column_groups, ["plan", "cip_code"], "kind"
    )
    return df.select("row_id", "kind", "plan", "cip_code")


def aid_differences_by_year(records: DataFrame) -> DataFrame:
    """Compute the aid office total minus the warehouse total per item type, pivoted by aid year."""
    signed_amount = F.when(F.col("origin") == "warehouse", -F.col("amount")).otherwise(
        F.col("amount")
    )
    df = records.withColumn(
        "aid_year", F.coalesce(F.col("aid_year").cast("string"), F.lit("no year"))
    )
    return df.groupBy("item_type").pivot("aid_year").agg(F.sum(signed_amount))


def unbalanced_item_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly differences for item types whose aid office and warehouse totals do not reconcile."""
    differences = aid_differences_by_year(read_table(spark, data_dir, "aid_records"))
    return ops.prune_zero_rows(differences, differences.columns[1:], cancelling=False)


def graduate_degrees_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate graduate degrees by major and level, dropping all-zero columns."""
    degrees = read_table(spark, data_dir, "completions")
    levels = domain_of(degrees, "degree_level")
    counts = ops.crosstab_counts(
        degrees.filter(F.col("career") == "GRAD"), "major", "degree_level", levels
    )
    return ops.prune_zero_columns(counts, counts.columns[1:])
