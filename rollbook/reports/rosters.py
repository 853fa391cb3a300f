"""Reports on manually maintained rosters: residence halls, service programs and student councils."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions import email_key, flag, percent, recode
from rollbook.operators import (
    count_duplicates,
    count_where,
    dedupe_by_position,
    dedupe_by_value,
    desc,
    filter_in,
    join_anti,
    join_left,
    join_semi,
    mark_membership,
    number_rows,
    profile_columns,
    stack_tables,
    value_counts,
    wide_lines,
)
from rollbook.plans import pin
from rollbook.sources import read_table, roster_list
from rollbook.storage import Outputs

HALL_TERMS = ("2024 Fall", "2025 Spring")
HALL_ATTRIBUTES = (
    "race",
    "first_generation",
    "low_income",
    "study_year",
    "academic_year",
)
PROGRAM_ATTRIBUTES = (
    "gender",
    "race",
    "study_year",
    "first_generation",
    "residency",
    "school",
)

# Maps undergraduate year-of-study labels to year numbers.
ACADEMIC_YEARS = {
    "First-Year": "1",
    "Second-Year": "2",
    "Third-Year": "3",
    "Fourth-Year": "4",
}


def find_unmatched_emails(roster: DataFrame, records: DataFrame) -> DataFrame:
    """Return unmatched roster rows; `near_match` flags emails that match once trimmed and lowercased."""
    normalized_email = F.lower(F.trim("email")).alias("loose_email")
    unmatched = join_anti(
        roster.select("row_id", "email", normalized_email),
        records,
        "email",
        match_nulls=False,
    )
    return mark_membership(
        unmatched,
        records.select(normalized_email),
        "loose_email",
        "near_match",
        match_nulls=False,
    ).drop("loose_email")


def build_resident_profile(records: DataFrame, roster: DataFrame) -> DataFrame:
    """Compute counts and percentages of a hall's residents, using each one's highest year of study.

    Years beyond the fourth have no year number and rank highest.
    """
    recoded = records.withColumn("academic_year", recode("study_year", ACADEMIC_YEARS))
    rows = recoded.select("email", "row_id", *HALL_ATTRIBUTES)
    deduped = dedupe_by_value(rows, "email", "academic_year", "row_id", keep="last")
    residents = join_semi(deduped, roster, "email", match_nulls=False)
    return profile_columns(residents, HALL_ATTRIBUTES).select(
        F.col("column_name").alias("attribute"), "category", "n", "pct"
    )


def count_pathways(students: DataFrame, pathways: DataFrame) -> DataFrame:
    """Count choices (`n`) per major (`label`) and pathway; a student with none counts once under null."""
    choices = value_counts(
        pathways.selectExpr("email", "detail AS pathway"), ["email", "pathway"]
    )
    student_pathways = join_left(students, choices, "email", match_nulls=False)
    return student_pathways.groupBy(F.col("major").alias("label"), "pathway").agg(
        F.sum(F.coalesce("n", F.lit(1))).alias("n")
    )


def build_program_profile(students: DataFrame, counts: DataFrame) -> DataFrame:
    """Build the sections of the service program report and union them into one DataFrame."""
    is_major = F.col("column_name") == "major"
    shares = (
        profile_columns(students, [*PROGRAM_ATTRIBUTES, "major"])
        .filter(is_major | F.isnotnull("filled_portion"))
        .select(
            F.col("column_name").alias("section"),
            F.col("category").alias("label"),
            "n",
            F.when(is_major, F.col("pct"))
            .otherwise(F.col("filled_portion"))
            .alias("portion"),
        )
    )
    by_pathway = (
        counts.groupBy(F.col("pathway").alias("label"))
        .agg(F.sum("n").alias("n"))
        .withColumn("portion", percent("n", counts.agg(F.sum("n")).scalar()))
    )
    pathways = number_rows(
        counts.dropna().select("pathway").distinct(), "pathway", "slot"
    )
    slots = F.explode(F.sequence(F.lit(1), F.lit(max(pathways.count(), 1))))
    majors = counts.dropna().select("label").distinct()
    all_pairs = majors.withColumn("slot", slots).join(pathways, "slot").drop("slot")
    crosstab = all_pairs.join(counts, ["label", "pathway"], "left").fillna(0, "n")
    sections = stack_tables(
        {"major_pathway": crosstab, "pathway": by_pathway}, "section"
    )
    return sections.unionByName(shares, allowMissingColumns=True)


def extract_council_emails(rosters: DataFrame) -> DataFrame:
    """Return the `email` of each council row; some source files store it in `computing_id`."""
    return roster_list(rosters, "council").select(
        F.coalesce("computing_id", "email").alias("email")
    )


def roster_missing_emails(
    spark: SparkSession, data_dir: str, *, terms: Sequence[str] = HALL_TERMS
) -> DataFrame:
    """List the people on a hall's roster who have no enrollment record for the year."""
    records = filter_in(read_table(spark, data_dir, "enrollment"), "term_desc", terms)
    return find_unmatched_emails(
        roster_list(read_table(spark, data_dir, "rosters"), "residence"), records
    )


def roster_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    terms: Sequence[str] = HALL_TERMS,
) -> DataFrame:
    """Profile a hall's residents by race, first-generation status, income and year of study.

    Writes one section per attribute, plus the roster emails that have no enrollment record.
    """
    records = filter_in(read_table(spark, data_dir, "enrollment"), "term_desc", terms)
    roster = roster_list(read_table(spark, data_dir, "rosters"), "residence")
    out = Outputs(spark, output_dir, "roster_profile")
    out.together(
        lambda: out.table(
            "profile", build_resident_profile(records, roster), "attribute"
        ),
        lambda: out.csv("missing_emails", find_unmatched_emails(roster, records)),
    )
    return out.read("profile")


def pathway_demographics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    term: str = "2025 Fall",
) -> DataFrame:
    """Profile a service program's students by demographics, major, pathway and major-pathway pair.

    Demographic sections use proportions from 0 to 1; majors and pathways use percentages. Writes the
    major and pathway tables, their crosstab, and a count of pathway rows with a duplicate email.
    """
    rosters = read_table(spark, data_dir, "rosters")
    pathways = roster_list(rosters, "pathways")
    rows = (
        read_table(spark, data_dir, "enrollment")
        .filter(F.col("term_desc") == term)
        .select(
            "email",
            "row_id",
            F.col("primary_major").alias("major"),
            *PROGRAM_ATTRIBUTES,
        )
    )
    deduped = dedupe_by_position(rows, "email", desc("row_id"))
    students = pin(
        join_semi(
            deduped, roster_list(rosters, "participants"), "email", match_nulls=False
        )
    )
    counts = pin(count_pathways(students, pathways))
    report = pin(build_program_profile(students, counts))

    def select_section(name: str) -> DataFrame:
        section_rows = report.filter(F.col("section") == name)
        return section_rows.select(
            F.col("label").alias(name), "n", F.col("portion").alias("percent")
        )

    crosstab = wide_lines(
        counts.withColumnRenamed("label", "major"), "major", "pathway", "n", fill="0"
    )
    out = Outputs(spark, output_dir, "pathway_demographics")
    out.together(
        lambda: out.csv("pathways", select_section("pathway"), [desc("n"), "pathway"]),
        lambda: out.csv("majors", select_section("major"), [desc("n"), "major"]),
        lambda: out.sheets("majors_by_pathway", crosstab, order_by=["part", "major"]),
        lambda: out.csv("repeated_emails", count_duplicates(pathways, "email")),
    )
    return report


def council_membership(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag service program participants who are members of a student council or trustee board.

    Writes the flagged participant list and the member count.
    """
    rosters = read_table(spark, data_dir, "rosters")
    participants = roster_list(rosters, "participants").select("row_id", "email")
    marked = mark_membership(
        participants,
        extract_council_emails(rosters),
        "email",
        "council",
        match_nulls=False,
    )
    out = Outputs(spark, output_dir, "council_membership")
    out.table(
        "participants", marked.withColumn("council", flag("council", "Yes", "No"))
    )
    flagged = out.read("participants")
    out.csv(
        "member_count", count_where(flagged, {"n_members": F.col("council") == "Yes"})
    )
    return flagged


def council_representation(
    spark: SparkSession, data_dir: str, *, term: str = "2025 Spring"
) -> DataFrame:
    """Compare the council membership rates of participants and of all students, by school."""
    rosters = read_table(spark, data_dir, "rosters")
    email = email_key("email").alias("email")
    enrollment = read_table(spark, data_dir, "enrollment").filter(
        F.col("term_desc") == term
    )
    rows = enrollment.select(email, "row_id", "school").dropna(subset="email")
    emails_by_role = {
        "member": extract_council_emails(rosters).select(email),
        "participant": roster_list(rosters, "participants").select(email),
    }
    roles = stack_tables(emails_by_role, "role").groupBy("email")
    roles = roles.agg(
        *(F.bool_or(F.col("role") == role).alias(role) for role in emails_by_role)
    )
    students = dedupe_by_position(rows, "email", desc("row_id")).join(
        roles, "email", "left"
    )
    is_member = F.col("member")
    is_participant = F.col("participant")
    conditions = {
        "n_members": is_member,
        "n_participants": is_participant,
        "n_both": is_member & is_participant,
    }
    school_counts = count_where(students, conditions, "school").withColumnRenamed(
        "n_rows", "n_students"
    )
    return school_counts.withColumns(
        {
            "overall_rate": F.try_divide("n_members", "n_students"),
            "participant_rate": F.try_divide("n_both", "n_participants"),
        }
    )
