"""Recipes for cleaning data and deriving columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook import codes
from rollbook import functions as fn
from rollbook import operators as ops
from rollbook.functions.markup import (
    extract_attribute_values,
    extract_tags_with_attributes,
)
from rollbook.sources import read_table


def transfer_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each enrollment row is a transfer."""
    is_transfer = fn.flag(F.col("entry_status") == "Transfer").alias("is_transfer")
    return read_table(spark, data_dir, "enrollment").select("row_id", is_transfer)


def current_component_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map legacy test component codes to current ones, leaving unmapped codes unchanged."""
    component = fn.recode("test_component", codes.RENAMED_COMPONENTS, unmapped="keep")
    return read_table(spark, data_dir, "applications").select(
        "row_id", component.alias("component")
    )


def degree_level_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each degree by graduate level, starting at 0 for doctorates."""
    level_rank = fn.ordinal_rank("degree_level", codes.GRADUATE_LEVELS).alias(
        "level_rank"
    )
    return read_table(spark, data_dir, "completions").select(
        "row_id", "degree_level", level_rank
    )


def degree_seeking_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each application's degree-seeking status from its degree level."""
    seeking_status = fn.classify_by_lists("degree_level", codes.SEEKING_LEVELS).alias(
        "seeking"
    )
    return read_table(spark, data_dir, "applications").select("row_id", seeking_status)


def trimmed_item_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim whitespace from the string columns of the item maps."""
    return ops.trim_strings(read_table(spark, data_dir, "item_maps"))


def comparable_program_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize free-text program titles for comparison."""
    title = fn.normalize_text("program_title", {" & ": " and "}).alias("title")
    return read_table(spark, data_dir, "completions").select("row_id", title)


def labelled_test_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a composite key from each test result's test ID and component."""
    test_key = fn.concat_key(["test_id", "test_component"]).alias("test")
    return read_table(spark, data_dir, "applications").select("row_id", test_key)


def declared_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether the major and minor are populated in each enrollment row."""
    plan_flags = [
        fn.is_filled(f"{plan}_desc").alias(f"has_{plan}") for plan in ("maj", "min")
    ]
    return read_table(spark, data_dir, "enrollment").select("row_id", *plan_flags)


def portal_page_campuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the campus and error code from each saved page's URL."""
    return read_table(spark, data_dir, "portal_pages").select(
        "url",
        fn.extract_pattern("url", "/inst/([^/]+)/").alias("campus"),
        fn.extract_pattern("url", "Err(?:code)?=([^&]*)").alias("error_code"),
    )


def email_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each enrollment row's email address into account and domain."""
    return read_table(spark, data_dir, "enrollment").select(
        "row_id",
        fn.split_token("email", "@", 0).alias("account"),
        fn.split_token("email", "@", -1).alias("domain"),
    )


def degree_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify degrees into broad fields of study by keywords in the program title."""
    keyword_map = {
        "nursing": "Health",
        "biology": "Science",
        "physics": "Science",
        "finance": "Business",
    }
    field = fn.classify_by_keywords(
        "program_title", keyword_map, default="Other"
    ).alias("field")
    return read_table(spark, data_dir, "completions").select("row_id", field)


def numeric_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast test scores to numeric, returning null for pending or missing scores."""
    score = fn.to_numeric("score").alias("score")
    return read_table(spark, data_dir, "applications").select("row_id", score)


def graduate_fte(spark: SparkSession, data_dir: str, *, year: int = 2024) -> DataFrame:
    """Compute each institution's full-time-equivalent graduate enrollment."""
    fte = fn.full_time_equivalent(f"graduate_ft_{year}", f"graduate_pt_{year}").alias(
        "fte"
    )
    return read_table(spark, data_dir, "institution_panel").select("unit_id", fte)


def students_per_employee(
    spark: SparkSession, data_dir: str, *, year: int = 2024
) -> DataFrame:
    """Compute each institution's student-to-employee ratio, rounded to two decimal places."""
    ratio = fn.rounded_ratio(f"students_total_{year}", f"employees_total_{year}").alias(
        "ratio"
    )
    return read_table(spark, data_dir, "institution_panel").select("unit_id", ratio)


def rounded_school_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean class rank and offer rate per high school, rounded for display."""
    by_school = read_table(spark, data_dir, "applications").groupBy("high_school")
    means = by_school.agg(
        F.avg("class_rank").alias("mean_rank"), F.avg("offer_flag").alias("offers")
    )
    return ops.round_numeric(means)


def portal_embedded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct absolute URLs of scripts, images and frames embedded in saved pages."""
    src_col = F.explode(
        extract_attribute_values(extract_tags_with_attributes("html"), "src")
    ).alias("src")
    resources = read_table(spark, data_dir, "portal_pages").select("url", src_col)
    return resources.select(fn.absolute_url("url", "src").alias("address")).distinct()


def term_load_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each term's total and full-time enrollment row counts as a summary string."""
    conditions = {"full_time": F.col("study_load") == "Full-Time"}
    term_counts = ops.count_where(
        read_table(spark, data_dir, "enrollment"), conditions, "term_desc"
    )
    summary = fn.format_summary(
        "{term_desc}: {n_rows:,} records, {full_time:,} of them full-time"
    )
    return term_counts.select("term_desc", summary.alias("sentence"))


def drive_file_stems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the stem (no directory or extension) of each file path on the shared drive."""
    stem = fn.path_stem("file_path").alias("stem")
    return read_table(spark, data_dir, "export_files").select("file_path", stem)


def years_to_expected_graduation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the calendar years between each enrollment row's term and expected graduation."""
    years_left = fn.term_year_gap("term_desc", "expected_grad_term").alias("years_left")
    return read_table(spark, data_dir, "enrollment").select("row_id", years_left)


def degree_year_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each degree's reporting year as the academic year label used in federal templates."""
    year_label = fn.academic_year("reporting_year").alias("year_label")
    return read_table(spark, data_dir, "completions").select("row_id", year_label)
