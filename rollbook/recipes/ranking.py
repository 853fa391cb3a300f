"""Recipes for sorting, ranking and deduplicating rows."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook import operators as ops
from rollbook.codes import DEGREE_LEVELS
from rollbook.functions import term_number
from rollbook.reports.peers import HOME_INSTITUTION
from rollbook.sources import read_table


def numbered_roster_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each roster row a line number within its source file."""
    df = read_table(spark, data_dir, "rosters").select(
        "row_id", "list_name", "file_name"
    )
    return ops.number_within_group(df, ["list_name", "file_name"], "row_id", "line_no")


def latest_contact_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's name and email from their most recently loaded row."""
    enrollment = read_table(spark, data_dir, "enrollment")
    df = enrollment.select("student_id", "row_id", "primary_name", "email")
    return ops.dedupe_by_position(df, "student_id", "row_id", keep="last")


def last_terms_attended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's latest term and their school in that term."""
    enrollment = read_table(spark, data_dir, "enrollment")
    df = enrollment.select("student_id", "row_id", "term_desc", "school")
    return ops.dedupe_by_value(
        df, "student_id", ops.desc(term_number("term_desc")), "row_id"
    )


def highest_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each graduate's highest degree."""
    degrees = read_table(spark, data_dir, "completions")
    df = degrees.select("student_id", "row_id", "degree_level", "major")
    return ops.dedupe_by_priority(
        df, "student_id", {"degree_level": DEGREE_LEVELS}, "row_id"
    )


def one_row_per_application(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the admissions export to one row per application, keeping the best class rank."""
    ignored_cols = [
        "score",
        "subject_interest",
        re.compile("^test_|_rank$|scholar|waitlist"),
    ]
    applications = read_table(spark, data_dir, "applications")
    return ops.dedupe_ignoring(applications, ignored_cols, "class_rank", "row_id")


def additional_majors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag rows that add a second or subsequent major to a degree."""
    degrees = read_table(spark, data_dir, "completions").select(
        "row_id", "student_id", "completion_term", "degree_level", "major"
    )
    majors = ops.dedupe_ignoring(
        ops.drop_null_rows(degrees, ["student_id", "major"]), [], [], "row_id"
    )
    flagged_majors = ops.flag_variants(
        majors, ["major"], [], "row_id", "Additional major"
    )
    return ops.join_lookup(degrees, flagged_majors, "row_id", "status")


def double_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag all duplicate aid records within each source system."""
    records = read_table(spark, data_dir, "aid_records")
    return ops.flag_all_duplicates(
        records, ["origin", "student_id", "aid_year", "item_type", "amount"]
    )


def masked_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize degree records, using one consistent pseudonym per student."""
    degrees = read_table(spark, data_dir, "completions")
    return ops.pseudonymize(
        degrees.select("student_id", "degree_level", "major"), "student_id", "Graduate "
    )


def item_map_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to the item maps, ordered by item type and then newest first."""
    df = read_table(spark, data_dir, "item_maps").select("row_id", "item_type")
    return ops.sort_rows(
        df, {"item_type": "asc", "row_id": "desc"}, "row_id", out="line_no"
    )


def largest_institutions(
    spark: SparkSession, data_dir: str, *, top: int = 20
) -> DataFrame:
    """Return the top institutions by total enrollment."""
    panel = read_table(spark, data_dir, "institution_panel")
    df = panel.select("unit_id", "institution_name", "students_total_2024")
    return ops.head_rows(
        df, top, [ops.desc("students_total_2024"), "unit_id"], "rank_no"
    )


def most_awarded_degrees(
    spark: SparkSession, data_dir: str, *, top: int = 20
) -> DataFrame:
    """Return the most frequently awarded combinations of major and degree level."""
    return ops.top_groups(
        read_table(spark, data_dir, "completions"), ["major", "degree_level"], top
    )


def fastest_shrinking_institutions(
    spark: SparkSession, data_dir: str, *, top: int = 20
) -> DataFrame:
    """Return the institutions with the largest enrollment decrease from 2020 to 2024."""
    change = (F.col("students_total_2024") - F.col("students_total_2020")).alias(
        "change"
    )
    panel = read_table(spark, data_dir, "institution_panel").select("unit_id", change)
    return ops.top_movers(panel, "unit_id", "change", top, "decrease")


def institution_directory(
    spark: SparkSession, data_dir: str, *, home: str = HOME_INSTITUTION
) -> DataFrame:
    """Assign row numbers with the home institution first and the rest in alphabetical order."""
    panel = read_table(spark, data_dir, "institution_panel").select(
        "unit_id", "institution_name"
    )
    return ops.pin_first(
        panel, "institution_name", home, ["institution_name", "unit_id"]
    )


def institution_ranks_by_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank institutions separately by employee, undergraduate and graduate student counts."""
    measure_cols = [
        f"{population}_total_2024"
        for population in ("employees", "undergrad", "graduate")
    ]
    long_df = read_table(spark, data_dir, "institution_panel").unpivot(
        "unit_id", measure_cols, "measure", "n"
    )
    return ops.sort_within_blocks(long_df, "measure", [ops.desc("n"), "unit_id"])
