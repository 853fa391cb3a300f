"""Reports on the admissions export, which has one row per application, test and interest."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook import codes
from rollbook.functions import (
    concat_key,
    digest,
    is_none_of,
    plain_number,
    recode,
    term_number,
)
from rollbook.functions.logic import case_when, holds
from rollbook.operators import (
    collapse_repeats,
    count_duplicates,
    count_where,
    dedupe_by_value,
    dedupe_ignoring,
    drop_null_rows,
    join_inner,
    join_lookup,
    numbered_lines,
    pivot_mean,
    value_counts,
    wide_lines,
)
from rollbook.operators.dedupe import columns_except
from rollbook.plans import pin
from rollbook.sources import read_table
from rollbook.storage import Outputs

# Maps each test and component included in a profile to its output column.
SCORE_COLUMNS = {
    "SAT I COMP": "sat_comp",
    "SAT I READ": "sat_read",
    "SAT I MATH": "sat_math",
    "ACT COMP": "act_comp",
    "ACT READ": "act_read",
    "ACT ENGL": "act_engl",
    "ACT MATH": "act_math",
}
PROFILE_COLUMNS = (
    "row_id",
    "student_id",
    "reporting_year",
    "high_school",
    "class_rank",
    "waitlist_flag",
    "honors_scholar_flag",
    "interests",
)
# Rows that differ only in these columns belong to the same application.
VARYING_COLUMNS = (
    "test_id",
    "test_component",
    "score",
    "class_rank",
    "percentile_rank",
    "waitlist_flag",
    re.compile("scholar", re.IGNORECASE),
)


def filter_undergraduates(df: DataFrame) -> DataFrame:
    """Filter to rows in the undergraduate career."""
    return df.filter(F.col("career") == "UGRD")


def scholarship_conditions() -> list[Column]:
    """Return the conditions a test result must meet to be considered for scholarships."""
    return [
        F.col("test_id").isin(*codes.SELECTION_TESTS),
        F.col("test_component").isin(*codes.SELECTION_COMPONENTS),
    ]


def results_with_interests(applications: DataFrame) -> DataFrame:
    """Return one row per eligible test result, with the applicant's `interests` as an array."""
    is_eligible_test, is_eligible_component = scholarship_conditions()
    eligible = filter_undergraduates(applications).filter(
        is_eligible_test & is_eligible_component
    )
    # Hash the columns that are compared but never output, to reduce the shuffle size.
    hash_cols = columns_except(
        eligible, [*PROFILE_COLUMNS, *VARYING_COLUMNS, "subject_interest"]
    )
    hashed = eligible.withColumn(
        "details", digest(eligible.schema[name] for name in hash_cols)
    )
    return collapse_repeats(
        hashed.drop(*hash_cols), "subject_interest", "row_id", "interests"
    )


def build_applicant_profiles(results: DataFrame) -> DataFrame:
    """Return one row per application, with the best class rank and the student's mean test scores."""
    test = recode(concat_key(["test_id", "test_component"]), SCORE_COLUMNS)
    scores = results.select(
        "student_id", test.alias("test"), plain_number("score").alias("score")
    )
    means = pivot_mean(
        scores, "student_id", "test", "score", list(SCORE_COLUMNS.values())
    )
    hashed = results.withColumn(
        "interests_digest", digest([results.schema["interests"]])
    )
    deduped = dedupe_ignoring(
        hashed,
        [*VARYING_COLUMNS, "interests"],
        ["class_rank", "waitlist_flag"],
        "row_id",
    )
    return join_lookup(
        deduped.select(*PROFILE_COLUMNS), means, "student_id", match_nulls=False
    )


def build_filter_funnel(
    df: DataFrame, stages: list[Column], group_col: str, id_col: str
) -> DataFrame:
    """Count the rows and distinct ids remaining after each successive filter, in a single scan."""
    stage_nos = range(len(stages) + 1)
    stages_passed = case_when(
        ((~holds(condition), n) for n, condition in enumerate(stages)), len(stages)
    )
    counts_by_id = (
        df.select(group_col, id_col, stages_passed.alias("reached"))
        .groupBy(group_col, id_col)
        .agg(*(F.count_if(F.col("reached") >= n).alias(f"rows_{n}") for n in stage_nos))
    )
    counts = counts_by_id.groupBy(group_col).agg(
        F.array(*(F.sum(f"rows_{n}") for n in stage_nos)).alias("rows"),
        F.array(
            *(F.count(F.when(F.col(f"rows_{n}") > 0, F.col(id_col))) for n in stage_nos)
        ).alias("ids"),
    )
    stage = F.col("stage_no")
    return counts.select(
        "*", F.posexplode("ids").alias("stage_no", "n_students")
    ).select(
        group_col,
        stage,
        F.get("rows", stage).alias("n_rows"),
        "n_students",
        F.zeroifnull(F.get("ids", stage - 1) - F.col("n_students")).alias(
            "students_lost"
        ),
    )


def current_admits(
    enrollment: DataFrame, applications: DataFrame, dedupe: bool = True
) -> DataFrame:
    """Join enrolled students to their undergraduate admissions and drop the student ids.

    With `dedupe`, only each student's row with the latest expected graduation term is used.
    """
    output_cols = [
        "primary_name",
        "email",
        "school",
        "primary_major",
        "expected_grad_term",
    ]
    students = drop_null_rows(enrollment, "student_id").select(
        "student_id", "row_id", *output_cols
    )
    if dedupe:
        latest_first = -term_number("expected_grad_term")
        students = dedupe_by_value(students, "student_id", latest_first, "row_id")
    admissions = filter_undergraduates(applications).select(
        "student_id", "reporting_year", "high_school", "offer_flag"
    )
    return join_inner(students, admissions.distinct(), "student_id").drop(
        "student_id", "row_id"
    )


def mean_scores(graduates: DataFrame, results: DataFrame) -> DataFrame:
    """Compute the mean score per major and component over all (degree, test result) pairs.

    Both sides are pre-aggregated per student and the mean is weighted, so the pairs are never materialized.
    """
    degrees = value_counts(
        graduates, ["student_id", "major"], drop_nulls=True, out="degrees"
    )
    component = recode("test_component", codes.RENAMED_COMPONENTS, unmapped="keep")
    scores = (
        results.select(
            "student_id",
            component.alias("component"),
            plain_number("score").alias("score"),
        )
        .dropna()
        .groupBy("student_id", "component")
        .agg(F.count("*").alias("results"), F.sum("score").alias("points"))
    )
    n_scores = F.sum(F.col("degrees") * F.col("results"))
    weighted_sum = F.sum(F.col("degrees") * F.col("points"))
    return (
        join_inner(degrees, scores, "student_id")
        .groupBy("major", "component")
        .agg(n_scores.alias("n_scores"), (weighted_sum / n_scores).alias("mean_score"))
    )


def applicant_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate undergraduate applications into profiles with interests and mean test scores.

    Writes a sheet of the profiles with numbered interest columns for the scholarship committee, and the
    student counts before and after the test filter, which should be nearly equal.
    """
    applications = read_table(spark, data_dir, "applications")
    profiles = pin(build_applicant_profiles(pin(results_with_interests(applications))))
    is_eligible_test, is_eligible_component = scholarship_conditions()
    student_counts = (
        drop_null_rows(filter_undergraduates(applications), "student_id")
        .groupBy("student_id")
        .agg(F.bool_or(is_eligible_test & is_eligible_component).alias("kept"))
        .agg(
            F.count("*").alias("before_filter"),
            F.count_if("kept").alias("after_filter"),
        )
    )
    lines = numbered_lines(profiles, "interests", "interest", keep="row_id")
    out = Outputs(spark, output_dir, "applicant_profile")
    out.together(
        lambda: out.sheets("profiles", lines, order_by=["part", "row_id"]),
        lambda: out.csv("distinct_students", student_counts),
    )
    return profiles


def population_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per year how many rows and students each scholarship eligibility filter removes."""
    stages = [
        F.col("career") == "UGRD",
        *scholarship_conditions(),
        is_none_of("score", ["-"]),
    ]
    applications = read_table(spark, data_dir, "applications")
    return build_filter_funnel(applications, stages, "reporting_year", "student_id")


def admissions_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count applicants, offers and enrollments, with admit and yield rates, by school and year."""
    group_cols = ["high_school", "reporting_year"]
    has_offer = F.col("offer_flag") == 1
    applicants = (
        drop_null_rows(
            filter_undergraduates(read_table(spark, data_dir, "applications")),
            "student_id",
        )
        .groupBy(*group_cols, "student_id")
        .agg(
            F.bool_or(has_offer).alias("has_offer"),
            F.bool_or(has_offer & (F.col("enrollment_flag") == "Y")).alias("came"),
        )
    )
    counts = count_where(
        applicants,
        {"offered": F.col("has_offer"), "enrolled": F.col("came")},
        group_cols,
    )
    return counts.withColumnRenamed("n_rows", "applicants").withColumns(
        {
            "admit_rate": F.try_divide("offered", "applicants"),
            "yield_rate": F.try_divide("enrolled", "offered"),
        }
    )


def enrolled_admits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    term: str = "2025 Fall",
) -> DataFrame:
    """List a term's students with their undergraduate admission and high school, without ids.

    Writes the list and a count of duplicate rows by student and expected graduation term.
    """
    enrollment = read_table(spark, data_dir, "enrollment").filter(
        F.col("term_desc") == term
    )
    admits = current_admits(enrollment, read_table(spark, data_dir, "applications"))
    duplicate_counts = count_duplicates(
        enrollment, ["student_id", "expected_grad_term"]
    )
    out = Outputs(spark, output_dir, "enrolled_admits")
    out.together(
        lambda: out.table("students", admits),
        lambda: out.csv("repeated_rows", duplicate_counts),
    )
    return out.read("students")


def scores_by_major(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Average the SAT scores of bachelor's graduates by major, merging old and new components.

    Writes the means as a wide table with one column per component.
    """
    graduates = read_table(spark, data_dir, "completions").filter(
        F.col("degree_level") == "BACH"
    )
    results = read_table(spark, data_dir, "applications").filter(
        F.col("test_id") == "SAT I"
    )
    means = pin(mean_scores(graduates, results))
    pivoted = wide_lines(means, "major", "component", "mean_score")
    Outputs(spark, output_dir, "scores_by_major").sheets(
        "mean_scores", pivoted, order_by=["part", "major"]
    )
    return means
