"""Recipes for joining, unioning and comparing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook import operators as ops
from rollbook.reports.aid import AWARD_KEY, split_by_source_system
from rollbook.reports.error_rows import SHEET_KEY, comment, state_id
from rollbook.reports.peers import HOME_INSTITUTION
from rollbook.sources import lookup_list, read_table, roster_list


def split_item_map_editions(item_maps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the item maps by origin into `(existing, incoming)` DataFrames."""
    origin = F.col("origin")
    return item_maps.filter(origin == "existing"), item_maps.filter(
        origin == "incoming"
    )


def graduates_with_high_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join each degree to the high school on the student's first application."""
    degrees = read_table(spark, data_dir, "completions").select(
        "student_id", "row_id", "major"
    )
    by_student = read_table(spark, data_dir, "applications").groupBy("student_id")
    schools = by_student.agg(ops.first_by("high_school", "row_id").alias("high_school"))
    return ops.join_inner(degrees, schools, "student_id", match_nulls=False)


def participants_with_pathways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join service program participants to their chosen pathways on email."""
    rosters = read_table(spark, data_dir, "rosters")
    participants = roster_list(rosters, "participants").select("row_id", "email")
    pathways = (
        roster_list(rosters, "pathways")
        .selectExpr("email", "detail AS pathway")
        .distinct()
    )
    return ops.join_left(participants, pathways, "email", match_nulls=False)


def error_rows_with_student_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each error row's state-issued person ID to a student ID using the crosswalk."""
    errors = read_table(spark, data_dir, "error_rows").select(
        "row_id", state_id().alias("state_id")
    )
    crosswalk = roster_list(read_table(spark, data_dir, "rosters"), "crosswalk")
    id_lookup = crosswalk.groupBy("detail").agg(
        ops.first_by("student_id", "row_id").alias("student_id")
    )
    return ops.join_crosswalk(
        errors, id_lookup, "state_id", "detail", match_nulls=False
    )


def application_and_degree_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outer join each student's first application year to their first degree year."""
    application_years, degree_years = (
        read_table(spark, data_dir, table)
        .groupBy("student_id")
        .agg(F.min("reporting_year").alias("year"))
        for table in ("applications", "completions")
    )
    return ops.join_outer(
        application_years,
        degree_years,
        "student_id",
        ("_applied", "_graduated"),
        unique_keys=True,
    )


def awards_with_match_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an indicator of whether each aid office award has a match in the warehouse."""
    awards, warehouse_records = split_by_source_system(
        read_table(spark, data_dir, "aid_records")
    )
    warehouse_keys = warehouse_records.select(*AWARD_KEY).distinct()
    return ops.join_with_indicator(
        awards.select(*AWARD_KEY, "amount"), warehouse_keys, AWARD_KEY
    )


def applicants_never_enrolled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anti join application rows against enrollment to find applicants who never enrolled."""
    applications = read_table(spark, data_dir, "applications").select(
        "row_id", "student_id"
    )
    return ops.join_anti(
        applications, read_table(spark, data_dir, "enrollment"), "student_id"
    )


def graduates_with_aid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag degrees whose recipient has at least one aid record."""
    degrees = read_table(spark, data_dir, "completions").select("row_id", "student_id")
    records = read_table(spark, data_dir, "aid_records")
    return ops.mark_membership(
        degrees, records, "student_id", "had_aid", match_nulls=False
    )


def unmapped_item_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item types in the aid records that are missing from both item maps."""
    records = read_table(spark, data_dir, "aid_records")
    return ops.check_references(
        records, read_table(spark, data_dir, "item_maps"), "item_type"
    )


def described_aid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each aid record with the first description of its item type, ordered by `row_id`."""
    records = read_table(spark, data_dir, "aid_records")
    item_maps = read_table(spark, data_dir, "item_maps").select(
        "row_id", "item_type", "description"
    )
    return ops.lookup_first(records, item_maps, "item_type", "description", "row_id")


def comments_from_previous_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each error row to the previous version's staff comments for the same person."""
    join_keys = [*SHEET_KEY, "version_no", "state_id"]
    errors = read_table(spark, data_dir, "error_rows").select(
        "row_id",
        *join_keys[:-1],
        state_id().alias("state_id"),
        comment().alias("comments"),
    )
    previous_errors = errors.dropna(subset="state_id").withColumn(
        "version_no", F.col("version_no") + 1
    )
    return ops.carry_annotations(errors, previous_errors, join_keys, "row_id")


def item_maps_side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align existing and incoming keywords by position within each item type, ordered by `row_id`."""
    snapshots = split_item_map_editions(read_table(spark, data_dir, "item_maps"))
    existing, incoming = (
        df.select("item_type", "row_id", "keyword_2") for df in snapshots
    )
    return ops.align_by_position(
        existing,
        incoming,
        "item_type",
        "row_id",
        "row_id",
        suffixes=("_existing", "_incoming"),
    )


def student_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union applications and degrees into a single event table."""
    common_cols = ["row_id", "student_id", "reporting_year"]
    events_by_type = {
        "application": read_table(spark, data_dir, "applications").select(
            *common_cols, "offer_flag"
        ),
        "degree": read_table(spark, data_dir, "completions").select(
            "major", *common_cols
        ),
    }
    return ops.stack_tables(events_by_type, "event")


def known_student_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct student IDs across applications, enrollment and completions."""
    tables = ("applications", "enrollment", "completions")
    return ops.union_keys(
        [read_table(spark, data_dir, table) for table in tables], "student_id"
    )


def distinct_class_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the class sections table."""
    return ops.distinct_rows(read_table(spark, data_dir, "class_sections"))


def unchanged_item_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the existing and incoming item maps have the same rows for each item type."""
    existing, incoming = split_item_map_editions(
        read_table(spark, data_dir, "item_maps")
    )
    return ops.tables_equal(
        existing, incoming, ignore=["row_id", "origin"], by="item_type"
    )


def item_map_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each distinct item map row as removed, unchanged or added in the incoming snapshot."""
    existing, incoming = split_item_map_editions(
        read_table(spark, data_dir, "item_maps")
    )
    return ops.diff_snapshots(existing, incoming, ignore=["row_id", "origin"])


def classes_dropped_and_added(
    spark: SparkSession,
    data_dir: str,
    *,
    old: str = "2024 Fall",
    new: str = "2025 Fall",
) -> DataFrame:
    """Label each class as dropped, continued or added between two terms."""
    sections = read_table(spark, data_dir, "class_sections")
    old_sections, new_sections = (
        sections.filter(F.col("term_desc") == term) for term in (old, new)
    )
    return ops.diff_groups(
        old_sections, new_sections, "class_title", ("dropped", "continued", "added")
    )


def peer_group_members(
    spark: SparkSession, data_dir: str, *, home: str = HOME_INSTITUTION
) -> DataFrame:
    """Split institutions into state peers and non-peers, including the home institution in both."""
    panel = read_table(spark, data_dir, "institution_panel").select(
        "unit_id", "institution_name"
    )
    peers = lookup_list(read_table(spark, data_dir, "lookups"), "state_peer")
    peer_names = peers.selectExpr("label AS institution_name")
    return ops.split_peer_groups(panel, "institution_name", peer_names, home)
