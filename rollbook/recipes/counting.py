"""Recipes for counts, crosstabs and time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook import operators as ops
from rollbook.codes import SIZE_BANDS
from rollbook.reports.graduate_survey import (
    extract_template_questions,
    parse_template_records,
)
from rollbook.reports.headcounts import build_rule_table
from rollbook.reports.question_rules import RULE_COLUMNS, questions_to_rules
from rollbook.sources import drive_files, lookup_list, read_table

COMPARISON_TERMS = ("2024 Fall", "2025 Fall")
STUDY_YEARS = (
    "First-Year",
    "Second-Year",
    "Third-Year",
    "Fourth-Year",
    "Fifth-Year",
    "Graduate",
)


def study_years_by_fall(enrollment: DataFrame) -> DataFrame:
    """Return the study year in each comparison term for students enrolled in both."""
    df = enrollment.select("student_id", "term_desc", "row_id", "study_year")
    latest_records = ops.dedupe_by_position(
        df, ["student_id", "term_desc"], "row_id", keep="last"
    )
    valid_records = ops.drop_null_rows(latest_records, "student_id")
    return ops.pair_periods(
        valid_records, "student_id", "term_desc", "study_year", COMPARISON_TERMS
    )


def withdrawals_by_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count enrollment rows, withdrawals and cancellations per term."""
    status = F.col("withdraw_cancel")
    conditions = {
        "n_withdrew": status == "Withdrew",
        "n_cancelled": status == "Cancelled",
    }
    return ops.count_where(
        read_table(spark, data_dir, "enrollment"), conditions, by="term_desc"
    )


def students_by_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct students by school and term."""
    enrollment = read_table(spark, data_dir, "enrollment")
    return ops.count_unique(enrollment, "student_id", by=["school", "term_desc"])


def feeder_high_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct non-null high schools in the applications table."""
    applications = read_table(spark, data_dir, "applications")
    return ops.distinct_values(applications, "high_school", drop_nulls=True)


def repeated_section_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates to check whether title, term and section number form a unique key."""
    sections = read_table(spark, data_dir, "class_sections")
    return ops.count_duplicates(sections, ["class_title", "term_desc", "section_no"])


def results_per_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count results by admission test and component."""
    applications = read_table(spark, data_dir, "applications")
    return ops.value_counts(
        applications, ["test_id", "test_component"], drop_nulls=True
    )


def degree_shares_by_major(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and percentage of degrees by major."""
    return ops.frequency_table(read_table(spark, data_dir, "completions"), "major")


def graduate_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile degree recipients by gender, race and residency."""
    degrees = read_table(spark, data_dir, "completions")
    return ops.profile_columns(
        degrees, ["gender", "race", "residency"], drop_nulls=True
    )


def sections_per_size_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sections per official size band, including empty bands."""
    return ops.dense_counts(
        read_table(spark, data_dir, "class_sections"), "size_band", SIZE_BANDS
    )


def enrollment_with_national_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each institution's latest enrollment, with national totals as the first and last rows."""
    count_cols = ["undergrad_total_2024", "graduate_total_2024"]
    panel = read_table(spark, data_dir, "institution_panel").select(
        "institution_name", *count_cols
    )
    return ops.with_totals(panel, "institution_name", count_cols)


def template_question_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule parsed from each question in each survey template file."""
    records = parse_template_records(drive_files(spark, data_dir, "survey/", ".csv"))
    questions = extract_template_questions(records).withColumnRenamed(
        "question", "label"
    )
    keywords = lookup_list(read_table(spark, data_dir, "lookups"), "race_keyword")
    return questions_to_rules(questions, keywords).select(
        "file_path", "col_no", "label", *RULE_COLUMNS
    )


def applicants_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct applicants for each headcount rule that the admissions data supports."""
    rule_entries = lookup_list(read_table(spark, data_dir, "lookups"), "headcount_rule")
    rules = build_rule_table(rule_entries, ["degree_level", "gender", "race"]).filter(
        F.col("status") == "ok"
    )
    applications = read_table(spark, data_dir, "applications")
    counts = ops.count_by_rules(applications, rules, "student_id", out="applicants")
    return counts.select("rule_code", "applicants")


def study_year_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each continuing student's study year, with one column per comparison term."""
    return study_years_by_fall(read_table(spark, data_dir, "enrollment"))


def study_year_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a transition matrix of student counts between study years."""
    pairs = study_years_by_fall(read_table(spark, data_dir, "enrollment"))
    return ops.transition_matrix(pairs, *COMPARISON_TERMS, STUDY_YEARS)


def study_year_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count continuing students whose study year increased, decreased or was unchanged."""
    pairs = study_years_by_fall(read_table(spark, data_dir, "enrollment"))
    return ops.change_summary(pairs, *COMPARISON_TERMS, STUDY_YEARS)


def study_year_net_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count continuing students by study year in each comparison term."""
    pairs = study_years_by_fall(read_table(spark, data_dir, "enrollment"))
    return ops.net_movement(pairs, *COMPARISON_TERMS, STUDY_YEARS)


def aid_offered_by_residency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean aid offered per high school, pivoted by residency."""
    applications = read_table(spark, data_dir, "applications")
    return ops.pivot_mean(applications, "high_school", "residency", "aid_offered")


def majors_per_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each degree's distinct majors from rows into columns."""
    degrees = ops.drop_null_rows(
        read_table(spark, data_dir, "completions"), "student_id"
    ).select("student_id", "completion_term", "degree_level", "row_id", "major")
    majors = ops.dedupe_ignoring(degrees, [], [], "row_id")
    return ops.spread_repeats(majors, "major", "row_id")


def degrees_by_major_and_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate degrees by major and gender."""
    degrees = read_table(spark, data_dir, "completions")
    return ops.crosstab_counts(degrees, "major", "gender")


def aid_systems_side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-null values per aid record field, with one column per source system."""
    records = read_table(spark, data_dir, "aid_records")
    value_cols = [name for name in records.columns if name != "origin"]
    non_null_counts = records.groupBy("origin").agg(
        *(F.count(name).alias(name) for name in value_cols)
    )
    return ops.transpose_table(non_null_counts, "origin")


def employee_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each institution's yearly employee totals into a time series."""
    panel = read_table(spark, data_dir, "institution_panel")
    return ops.unpivot_years(
        panel, "unit_id", r"employees_total_(?P<year>\d{4})", "employees"
    )


def students_by_level_and_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshape the national panel's student counts by study level and study load."""
    dimensions = {
        "level": {"undergrad": "Undergraduate", "graduate": "Graduate"},
        "study_load": {"_ft_": "Full-Time", "_pt_": "Part-Time"},
    }
    panel = read_table(spark, data_dir, "institution_panel")
    return ops.split_column_families(panel, "unit_id", dimensions, "students")
