"""Student outcome reports: graduation, time to degree, retention and major changes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions import flag, term_number
from rollbook.functions.terms import FALL, TERMS_PER_YEAR
from rollbook.operators import (
    count_where,
    dedupe_by_position,
    desc,
    drop_null_rows,
    first_by,
    join_inner,
    join_left,
    pin_first,
    top_groups,
)
from rollbook.sources import read_table, roster_list
from rollbook.storage import Outputs, join_bucketed, read_bucketed, write_bucketed


def filter_valid_term_rows(
    df: DataFrame, term_col: str, *required_cols: str
) -> DataFrame:
    """Add the `term` number and keep rows with a student id, a valid term and non-null `required_cols`."""
    with_term = df.withColumn("term", term_number(term_col))
    return drop_null_rows(with_term, ["student_id", "term", *required_cols])


def flag_graduates(
    students: DataFrame, completions: DataFrame, terms: Sequence[str]
) -> DataFrame:
    """Left join roster students to their degrees and flag bachelor's degrees completed in `terms`."""
    return _with_graduated_flag(
        join_left(
            _listed(students),
            _select_degree_columns(completions),
            "student_id",
            match_nulls=False,
        ),
        terms,
    )


def _listed(students: DataFrame) -> DataFrame:
    return students.selectExpr("row_id AS roster_row_id", "student_id")


def _select_degree_columns(completions: DataFrame) -> DataFrame:
    return completions.selectExpr(
        "row_id AS completion_row_id",
        "student_id",
        "completion_term",
        "degree_level_code",
    )


def _with_graduated_flag(student_degrees: DataFrame, terms: Sequence[str]) -> DataFrame:
    has_graduated = (F.col("degree_level_code") == 1) & F.col("completion_term").isin(
        *terms
    )
    return student_degrees.select(
        "roster_row_id",
        "completion_row_id",
        "student_id",
        "completion_term",
        "degree_level_code",
        flag(has_graduated, "Yes", "No").alias("graduated"),
    )


def compute_degree_durations(
    completions: DataFrame, enrollment: DataFrame
) -> DataFrame:
    """Return each degree with the number of `terms` since the student first enrolled at that level."""
    join_keys = ["student_id", "degree_level"]
    degrees = filter_valid_term_rows(
        completions, "completion_term", "degree_level", "major"
    ).groupBy(*join_keys, "major")
    enrollment_groups = filter_valid_term_rows(
        enrollment, "term_desc", "degree_level"
    ).groupBy(*join_keys)
    spans = join_inner(
        degrees.agg(F.min("term").alias("finish")),
        enrollment_groups.agg(F.min("term").alias("start")),
        join_keys,
    )
    return spans.withColumn("terms", F.col("finish") - F.col("start") + 1).filter(
        "terms > 0"
    )


def get_entering_students(enrollment: DataFrame) -> DataFrame:
    """Return new fall bachelor's entrants with entry `term`, `low_income` and next-fall `returned` flag."""
    term = F.col("term")
    entry_row = F.struct(term, "row_id", "entry_status", "low_income")
    students = (
        filter_valid_term_rows(enrollment, "term_desc")
        .groupBy("student_id")
        .agg(
            F.min(F.when(F.col("degree_level") == "BACH", entry_row)).alias("entry"),
            F.collect_set(F.when(term % TERMS_PER_YEAR == FALL, term)).alias(
                "falls"
            ),  # At most one per year
        )
        .select("student_id", "entry.*", "falls")
    )
    entrants = students.filter(
        (term % TERMS_PER_YEAR == FALL) & (F.col("entry_status") == "New")
    )
    is_retained = F.array_contains("falls", term + TERMS_PER_YEAR).alias("returned")
    return entrants.select("student_id", term, "low_income", is_retained)


def build_status_periods(enrollment: DataFrame) -> DataFrame:
    """Collapse each student's successive enrolled terms with the same level and major into periods."""
    status_cols = ["degree_level", "primary_major"]
    rows = filter_valid_term_rows(enrollment, "term_desc").select(
        "student_id", "term", "term_desc", "row_id", *status_cols
    )
    deduped = dedupe_by_position(rows, ["student_id", "term"], desc("row_id"))
    # Deduplication leaves one row per student and term, so window partitions stay small even for shared ids.
    window = Window.partitionBy("student_id").orderBy("term")
    has_changed = ~F.struct(*status_cols).eqNullSafe(
        F.lag(F.struct(*status_cols)).over(window)
    )
    flagged = deduped.withColumns(
        {"changed": has_changed, "is_last": F.isnull(F.lead("term").over(window))}
    )
    return (
        flagged.withColumn("period_no", F.count_if("changed").over(window).cast("int"))
        .groupBy("student_id", "period_no", *status_cols)
        .agg(
            F.min_by("term_desc", "term").alias("first_term"),
            F.max_by("term_desc", "term").alias("last_term"),
            F.count("*").cast("int").alias("n_terms"),
            F.bool_or("is_last").alias("is_current"),
        )
    )


def graduation_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    terms: Sequence[str] = ("2023 Fall", "2024 Spring"),
) -> DataFrame:
    """Report which students in an external study earned a bachelor's degree in the given terms."""
    students = roster_list(read_table(spark, data_dir, "rosters"), "study_panel")
    out = Outputs(spark, output_dir, "graduation_status")
    out.table(
        "students",
        flag_graduates(students, read_table(spark, data_dir, "completions"), terms),
    )
    return out.read("students")


def bucketed_graduation_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    terms: Sequence[str] = ("2023 Fall", "2024 Spring"),
    roster: str = "study_panel",
    buckets: int = 0,
    refresh: bool = True,
) -> DataFrame:
    """Report graduation status for recurring requests, using rosters and degrees bucketed by student id.

    Writes both tables in `buckets` sorted buckets, by default one per shuffle partition. If `refresh` is
    false, tables from an earlier run are reused, and a request for any roster and terms shuffles only
    skewed keys.
    """
    out = Outputs(spark, output_dir, "bucketed_graduation_status")
    table_names = ("rosters", "completions")
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def write_table(name: str) -> None:
        write_bucketed(
            read_table(spark, data_dir, name), out.path(name), "student_id", buckets
        )

    if refresh:
        out.together(*(partial(write_table, name) for name in table_names))
    rosters, completions = (
        read_bucketed(spark, out.path(name)) for name in table_names
    )
    students = rosters.transform(lambda df: _listed(roster_list(df, roster)))
    return _with_graduated_flag(
        join_bucketed(students, completions.transform(_select_degree_columns), "left"),
        terms,
    )


def time_to_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and median years from first enrollment to degree, by level and major."""
    durations = compute_degree_durations(
        read_table(spark, data_dir, "completions"),
        read_table(spark, data_dir, "enrollment"),
    )
    # The exact median is cheap here: Spark keeps a count per distinct value, and terms are small integers.
    return durations.groupBy("degree_level", "major").agg(
        F.count("*").alias("n_degrees"),
        (F.avg("terms") / TERMS_PER_YEAR).alias("mean_years"),
        (F.median("terms") / TERMS_PER_YEAR).alias("median_years"),
    )


def cohort_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count second-year retention and four- and six-year graduation per entering cohort."""
    degrees = read_table(spark, data_dir, "completions").filter(
        F.col("degree_level") == "BACH"
    )
    graduations = filter_valid_term_rows(degrees, "completion_term").groupBy(
        "student_id"
    )
    students = get_entering_students(read_table(spark, data_dir, "enrollment")).join(
        graduations.agg(F.min("term").alias("graduation")), "student_id", "left"
    )

    def graduated_within(years: int) -> Column:
        return F.col("graduation") < F.col("term") + years * TERMS_PER_YEAR

    outcomes = {
        "retained": F.col("returned"),
        "graduated_4": graduated_within(4),
        "graduated_6": graduated_within(6),
    }
    cohorts = students.withColumn(
        "cohort_year", F.floor(F.col("term") / TERMS_PER_YEAR).cast("int")
    )
    counts = count_where(cohorts, outcomes, ["cohort_year", "low_income"])
    return counts.withColumnRenamed("n_rows", "n_students")


def student_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse term snapshots into each student's periods of unchanged level and major."""
    return build_status_periods(read_table(spark, data_dir, "enrollment"))


def top_major_changes(
    spark: SparkSession, data_dir: str, *, top: int = 20
) -> DataFrame:
    """List the most common transitions from an undergraduate's first major to their latest."""
    enrollment = read_table(spark, data_dir, "enrollment").filter(
        F.col("career") == "UGRD"
    )
    students = filter_valid_term_rows(enrollment, "term_desc", "primary_major").groupBy(
        "student_id"
    )
    transitions = students.agg(
        first_by("primary_major", ["term", "row_id"]).alias("from_major"),
        first_by("primary_major", [desc("term"), desc("row_id")]).alias("to_major"),
    )
    ranked = top_groups(
        transitions.filter("from_major != to_major"), ["from_major", "to_major"], top
    )
    return ranked.select("rank_no", "from_major", "to_major", "n")


def sorted_degree_listing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    major: str = "Ecology",
) -> DataFrame:
    """Export all degrees as one numbered listing, with the major under review first.

    Reading the output files in file name order yields the rows in line number order.
    """
    output_cols = ["row_id", "major", "completion_term", "student_id"]
    degrees = read_table(spark, data_dir, "completions").select(*output_cols)
    sort_keys = ["major", desc("term"), "student_id", "row_id"]
    numbered = pin_first(
        degrees.withColumn("term", term_number("completion_term")),
        "major",
        major,
        sort_keys,
        out="line_no",
    )
    listing = numbered.select("line_no", *output_cols)
    Outputs(spark, output_dir, "sorted_degree_listing").csv("listing", listing)
    return listing
