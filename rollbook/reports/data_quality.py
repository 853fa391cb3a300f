"""Data quality checks to run on extracts before they are joined or aggregated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions import digest, email_key, holds, term_number
from rollbook.functions.logic import case_when
from rollbook.operators import (
    connected_groups,
    count_duplicates,
    count_where,
    diff_snapshots,
    drop_null_rows,
    join_inner,
    join_lookup,
    join_outer,
    number_within_group,
    profile_columns,
    stack_tables,
)
from rollbook.plans import pin
from rollbook.sources import read_table, roster_list

TABLES_WITH_IDS = (
    "enrollment",
    "applications",
    "completions",
    "aid_records",
    "rosters",
)
SNAPSHOT_COLUMNS = (
    "student_id",
    "career",
    "degree_level",
    "primary_major",
    "study_load",
)


def find_duplicate_rows(
    df: DataFrame, keys: Sequence[str], ignore: Sequence[str]
) -> DataFrame:
    """Return rows with duplicate keys, numbered in `row_id` order, with exact duplicates flagged."""
    hash_fields = [
        field for field in df.schema if field.name not in ("row_id", *ignore)
    ]
    hashed = pin(df.select("row_id", *keys, digest(hash_fields).alias("content")))
    originals = (
        hashed.groupBy("content")
        .agg(F.min("row_id").alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    is_exact_duplicate = holds(F.col("row_id") > F.col("original")).alias("exact_copy")
    flagged = join_lookup(hashed, originals, "content").select(
        "row_id", *keys, is_exact_duplicate
    )
    duplicates = number_within_group(
        flagged, keys, "row_id", "copy_no", "group_size"
    ).filter("group_size > 1")
    return duplicates.select("row_id", *keys, "group_size", "copy_no", "exact_copy")


def resolve_identity_groups(df: DataFrame) -> DataFrame:
    """Link student ids by shared email and label each with its connected component's minimum id and size."""
    id_emails = drop_null_rows(df, "student_id").select(
        "student_id", email_key("email").alias("email")
    )
    id_emails = pin(id_emails.distinct())
    # Link each id to the minimum id with the same email to connect them without generating all pairs.
    shared_emails = (
        id_emails.dropna()
        .groupBy("email")
        .agg(F.min("student_id").alias("target"), F.count("*").alias("users"))
        .filter("users > 1")
    )
    edges = join_inner(id_emails, shared_emails, "email").selectExpr(
        "student_id AS source", "target"
    )
    components = connected_groups(edges).toDF("student_id", "person_id")
    sizes = components.groupBy("person_id").agg((F.count("*") + 1).alias("group_size"))
    members = join_inner(components, sizes, "person_id").unionByName(
        sizes.withColumn("student_id", F.col("person_id"))
    )
    all_students = (
        id_emails.select("student_id").distinct().join(members, "student_id", "left")
    )
    return all_students.select(
        "student_id",
        F.coalesce("person_id", "student_id").alias("person_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the join keys of four extracts for uniqueness and count the duplicates."""
    join_keys = {
        "enrollment": ["student_id", "expected_grad_term"],
        "applications": ["student_id"],
        "completions": ["student_id", "degree_level"],
    }
    audits = {
        name: count_duplicates(read_table(spark, data_dir, name), key)
        for name, key in join_keys.items()
    }
    pathways = roster_list(read_table(spark, data_dir, "rosters"), "pathways")
    return stack_tables(
        {**audits, "pathways": count_duplicates(pathways, "email")}, "source_name"
    )


def duplicate_group_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the enrollment rows that share a student and term, flagging exact duplicates."""
    enrollment = read_table(spark, data_dir, "enrollment")
    return find_duplicate_rows(
        enrollment, ["student_id", "term_desc"], ignore=["loaded_at"]
    )


def enrollment_column_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    skip: Sequence[str] = ("primary_name", "email"),
) -> DataFrame:
    """Build a frequency table for each enrollment string column not listed in `skip`."""
    enrollment = read_table(spark, data_dir, "enrollment")
    string_cols = [
        name
        for name, dtype in enrollment.dtypes
        if dtype == "string" and name not in skip
    ]
    return profile_columns(enrollment, string_cols)


def student_id_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each student id in each extract.

    An orphan is an id that appears in neither enrollment nor applications.
    """
    ids = {
        name: read_table(spark, data_dir, name).select("student_id")
        for name in TABLES_WITH_IDS
    }
    source_conditions = {f"n_{name}": F.col("source") == name for name in ids}
    counts = count_where(
        stack_tables(ids).dropna(), source_conditions, "student_id"
    ).drop("n_rows")
    return counts.withColumn(
        "orphan", F.col("n_enrollment") + F.col("n_applications") == 0
    )


def term_snapshot_diff(
    spark: SparkSession,
    data_dir: str,
    *,
    old: str = "2024 Fall",
    new: str = "2025 Fall",
) -> DataFrame:
    """Compare the enrollment of two terms and label each record gone, persisting or new."""
    enrollment = read_table(spark, data_dir, "enrollment")
    snapshots = (enrollment.filter(F.col("term_desc") == term) for term in (old, new))
    return diff_snapshots(
        *(snapshot.select(*SNAPSHOT_COLUMNS) for snapshot in snapshots)
    )


def enrollment_degree_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outer join enrollment to degrees on student and level to find enrollment after completion.

    Unmatched rows from either table appear once. Rows with a null student id or level never match.
    """
    join_keys = ["student_id", "degree_level"]
    enrollment = read_table(spark, data_dir, "enrollment").selectExpr(
        *join_keys, "row_id AS enrollment_row_id", "term_desc"
    )
    degrees = read_table(spark, data_dir, "completions").selectExpr(
        *join_keys, "row_id AS completion_row_id", "completion_term"
    )
    is_after_completion = term_number("term_desc") > term_number("completion_term")
    findings = [
        (F.isnull("completion_row_id"), "no degree"),
        (F.isnull("enrollment_row_id"), "never enrolled"),
        (is_after_completion, "enrolled after the degree"),
        (~is_after_completion, "in order"),
    ]
    joined = join_outer(enrollment, degrees, join_keys, match_nulls=False)
    return joined.withColumn("finding", case_when(findings, "undated"))


def person_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find student ids that are linked by shared email addresses and may belong to the same person."""
    return resolve_identity_groups(read_table(spark, data_dir, "enrollment"))
