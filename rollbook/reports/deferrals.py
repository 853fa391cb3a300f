"""Reports on admitted students who deferred enrollment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions import term_year_gap
from rollbook.operators import (
    assign_pseudonyms,
    count_unique,
    dedupe_by_position,
    drop_null_rows,
    join_lookup,
    join_outer,
    value_counts,
)
from rollbook.plans import pin
from rollbook.reports.outcomes import filter_valid_term_rows
from rollbook.sources import read_table, roster_list
from rollbook.storage import Outputs


def compute_years_deferred(deferrals: DataFrame, enrollment: DataFrame) -> DataFrame:
    """Full outer join deferrals to each student's first enrollment row and compute the years deferred.

    The deferral year comes from the list's file name. The first row is determined by export order,
    so it is not necessarily the earliest term.
    """
    deferral_rows = drop_null_rows(deferrals, "student_id").select(
        "student_id",
        F.col("row_id").alias("deferral_row_id"),
        F.regexp_replace("file_name", r"\.[^.]*\z", "").alias("defer_year"),
        F.col("person_name").alias("listed_name"),
    )
    enrollment_rows = drop_null_rows(enrollment, "student_id").selectExpr(
        "student_id",
        "row_id",
        "term_desc AS start_term",
        "primary_name AS enrolled_name",
    )
    start_terms = pin(
        dedupe_by_position(enrollment_rows, "student_id", "row_id").drop("row_id")
    )
    return join_outer(deferral_rows, start_terms, "student_id").withColumn(
        "defer_time", term_year_gap("defer_year", "start_term")
    )


def get_earliest_terms(enrollment: DataFrame) -> DataFrame:
    """Return each student's earliest valid term as `start_term`."""
    by_student = filter_valid_term_rows(enrollment, "term_desc").groupBy("student_id")
    return by_student.agg(F.min_by("term_desc", "term").alias("start_term"))


def deferral_gaps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the yearly deferral lists to start terms and compute the years deferred.

    Writes the summary, the row count of each list and the number of distinct enrolled names.
    """
    roster = roster_list(read_table(spark, data_dir, "rosters"), "deferrals")
    deferrals = roster.filter(F.col("file_name").endswith(".xlsx"))
    out = Outputs(spark, output_dir, "deferral_gaps")
    out.table(
        "summary",
        compute_years_deferred(deferrals, read_table(spark, data_dir, "enrollment")),
    )
    summary = out.read("summary")
    out.together(
        lambda: out.csv(
            "file_counts", value_counts(deferrals, "file_name", out="n_rows")
        ),
        lambda: out.csv(
            "enrolled_names", count_unique(summary, "enrolled_name", out="n_names")
        ),
    )
    return summary


def masked_deferrals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export pseudonymized graduate deferrals with each student's earliest start term.

    Writes the masked summary and, separately, the real student ids for internal use.
    """
    deferrals = roster_list(read_table(spark, data_dir, "rosters"), "grad_deferrals")
    out = Outputs(spark, output_dir, "masked_deferrals")
    crosswalk = assign_pseudonyms(
        deferrals, "student_id", restricted=out.path("restricted")
    )
    start_terms = get_earliest_terms(read_table(spark, data_dir, "enrollment"))
    students = crosswalk.join(start_terms, "student_id", "left")
    masked = join_lookup(deferrals, students, "student_id").select(
        "name_masked", F.col("detail").alias("deferred_term"), "start_term"
    )
    out.together(
        lambda: out.table("release/summary", masked),
        lambda: out.csv("restricted/student_ids", crosswalk.select("student_id")),
    )
    return out.read("release/summary")
