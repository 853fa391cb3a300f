"""Official unduplicated headcounts: each student is counted once, regardless of row count."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook import codes
from rollbook.functions import classify_by_lists, flag, full_time_equivalent
from rollbook.operators import (
    count_by_rules,
    count_where,
    dedupe_by_position,
    desc,
    drop_null_rows,
    filter_population,
    first_populated_group,
    join_anti,
    value_counts,
)
from rollbook.sources import lookup_list, read_table, roster_list

PLAN_FIELDS = ("desc", "level", "degree", "cip")
PLAN_COLUMNS = [f"plan_{field}" for field in PLAN_FIELDS]
CENSUS_DIMENSIONS = ("career", "gender", "race")
RULE_DIMENSIONS = (
    "term_desc",
    "degree_level",
    "gender",
    "race",
    "entry_status",
    "study_load",
)


def reporting_career() -> Column:
    """Map `career` to the two federal reporting careers, treating all non-undergraduates as graduate."""
    return flag(F.col("career") == "UGRD", "UGRD", "GRAD").alias("career")


def with_primary_plan(enrollment: DataFrame) -> DataFrame:
    """Add each row's primary academic plan and degree-seeking status (`seeking`)."""
    plan_groups = {
        group: [f"{group}_{field}" for field in PLAN_FIELDS]
        for group in codes.PLAN_GROUPS
    }
    with_plan = first_populated_group(
        enrollment, plan_groups, PLAN_COLUMNS, "plan_group"
    )
    return with_plan.withColumn(
        "seeking", classify_by_lists("plan_level", codes.SEEKING_LEVELS)
    )


def aid_eligible_headcount(enrollment: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Count degree-seeking, for-credit students per career, omitting those in `excluded_ids`."""
    units = F.col("units_taken")
    eligible = filter_population(
        with_primary_plan(enrollment),
        any_of=[
            (units > 0) & ~F.isnan(units),
            F.col("primary_program").isin(*codes.UNITLESS_PROGRAMS),
            F.col("form_of_study").isin(*codes.UNITLESS_STUDY_FORMS),
        ],
        all_of=[
            F.col("withdraw_cancel").isin(*codes.ATTENDED_STATUSES),
            F.col("audit_only_flag") == "N",
            F.col("seeking") == codes.DEGREE_SEEKING,
        ],
    )
    students = eligible.select(reporting_career(), "student_id").distinct()
    return value_counts(
        join_anti(students, excluded_ids, "student_id"), "career", out="headcount"
    )


def build_census_table(
    enrollment: DataFrame, dimensions: Sequence[str] = CENSUS_DIMENSIONS
) -> DataFrame:
    """Compute headcount and FTE per term for every subset of the dimensions.

    `totalled` is a bitmask of the rolled-up dimensions, with the first as the most significant bit.
    """
    valid_rows = drop_null_rows(enrollment, ["student_id", "term_desc"]).select(
        "student_id", "term_desc", "row_id", "study_load", *dimensions
    )
    students = dedupe_by_position(
        valid_rows, ["student_id", "term_desc"], desc("row_id")
    )
    study_load = F.col("study_load")
    load_conditions = {
        "full_time": study_load == "Full-Time",
        "part_time": study_load == "Part-Time",
    }
    # Pre-aggregate at the finest grain so student rows are not replicated for each grouping set.
    base_counts = count_where(students, load_conditions, by=["term_desc", *dimensions])
    grouping_sets = [
        ["term_desc", *subset]
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    return (
        base_counts.groupingSets(grouping_sets, "term_desc", *dimensions)
        .agg(
            F.grouping_id().cast("int").alias("totalled"),
            F.sum("n_rows").alias("headcount"),
            full_time_equivalent(F.sum("full_time"), F.sum("part_time")).alias("fte"),
        )
        .select("term_desc", "totalled", *dimensions, "headcount", "fte")
    )


def build_rule_table(
    entries: DataFrame, dimensions: Sequence[str] = RULE_DIMENSIONS
) -> DataFrame:
    """Pivot entries of rule (`code`), column (`label`) and allowed value (`detail`) to one row per rule."""
    label = F.col("label")

    def collect_allowed_values(name: str) -> Column:
        # Wrap values in a struct because collect_set would otherwise drop nulls.
        values = F.collect_set(F.when(label == name, F.struct("detail")))["detail"]
        return F.when(F.size(values) > 0, values).alias(name)

    status = flag(F.bool_or(~label.isin(*dimensions)), "not_tracked", "ok").alias(
        "status"
    )
    rules = drop_null_rows(entries, "code").groupBy(F.col("code").alias("rule_code"))
    return rules.agg(status, *map(collect_allowed_values, dimensions))


def primary_plan_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a primary academic plan and degree-seeking status to every enrollment row."""
    with_plan = with_primary_plan(read_table(spark, data_dir, "enrollment"))
    return with_plan.select("row_id", "plan_group", *PLAN_COLUMNS, "seeking")


def unduplicated_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct degree-seeking, for-credit students per career for the federal aid report.

    Dual-enrolled high school students are excluded because they are not eligible for aid.
    """
    high_school_students = roster_list(
        read_table(spark, data_dir, "rosters"), "high_school"
    )
    return aid_eligible_headcount(
        read_table(spark, data_dir, "enrollment"), high_school_students
    )


def headcount_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tabulate headcount and FTE per term, with all subtotals by career, gender and race."""
    return build_census_table(read_table(spark, data_dir, "enrollment"))


def headcounts_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct students matching each population rule defined in `lookups`.

    A rule that references an untracked column gets a null headcount.
    """
    rules = build_rule_table(
        lookup_list(read_table(spark, data_dir, "lookups"), "headcount_rule")
    )
    facts = read_table(spark, data_dir, "enrollment").select(
        "student_id", *RULE_DIMENSIONS
    )
    headcount = F.when(F.col("status") == "ok", F.col("headcount")).alias("headcount")
    return count_by_rules(facts, rules, "student_id").select(
        "rule_code", headcount, "status"
    )
