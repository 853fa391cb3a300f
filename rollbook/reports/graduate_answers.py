"""Compute the student headcounts that answer the graduate survey questions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.codes import GRADUATE_LEVELS, NON_RESIDENT
from rollbook.functions import flag, is_none_of, strip
from rollbook.operators import (
    count_by_rules,
    dedupe_by_position,
    dedupe_by_priority,
    overwrite_where,
    stack_tables,
)
from rollbook.plans import pin, pin_together
from rollbook.reports.question_rules import (
    parse_degree_levels,
    is_country_question,
    contains_any_phrase,
)

POPULATION_COLUMNS = (
    "row_id",
    "student_id",
    "degree_level",
    "gender",
    "race",
    "country",
)

# Phrases that indicate a grand total, and countries whose zero counts are known to be valid.
GRAND_TOTALS = ("total total", "total applications, total")
CONFIRMED_ZEROS = ("saudi arabia", "indonesia")

# Catch-all phrases that appear in place of a country name.
ALL_COUNTRIES = "total international students"
OTHER_COUNTRIES = "countries not listed"


def get_enrolled_students(enrollment: DataFrame) -> DataFrame:
    """Return one row per graduate student, keeping the highest degree level."""
    graduate_rows = _select_graduate_rows(enrollment, "entry_status", "study_load")
    return dedupe_by_priority(
        graduate_rows, "student_id", {"degree_level": GRADUATE_LEVELS}, "row_id"
    )


def build_populations(
    enrollment: DataFrame, completions: DataFrame, applications: DataFrame
) -> DataFrame:
    """Deduplicate and union the enrollment, degrees and admissions datasets.

    Degrees are deduplicated by student and level. Applications are deduplicated by student,
    preferring one that led to enrollment, then the highest level, then one with an offer.
    """
    priorities = {
        "enrollment_flag": ["Y", "N"],
        "degree_level": GRADUATE_LEVELS,
        "offer_flag": [1, 0],
    }
    graduate_applications = _select_graduate_rows(
        applications, "enrollment_flag", "offer_flag"
    )
    datasets = {
        "enrollment": get_enrolled_students(enrollment),
        "degrees": dedupe_by_position(
            _select_graduate_rows(completions), ["student_id", "degree_level"], "row_id"
        ),
        "admissions": dedupe_by_priority(
            graduate_applications, "student_id", priorities, "row_id"
        ),
    }
    return stack_tables(datasets, "dataset")


def answer_enrollment_questions(rules: DataFrame, students: DataFrame) -> DataFrame:
    """Count students from `get_enrolled_students` by entry status, level, study load, race and gender.

    A question whose filters exclude no students is unresolved, unless it asks for the grand total.
    """
    conditions = {
        **_allowed_values(),
        "degree_level": parse_degree_levels(certificates=False),
    }
    filters = rules.withColumns(conditions).select(
        "entry_id", "code", "label", "wording", *conditions
    )
    total_rule = rules.sparkSession.range(1).selectExpr("true AS is_everyone")
    counts = pin(
        count_by_rules(
            _to_fact_table(students),
            filters.unionByName(total_rule, allowMissingColumns=True),
        )
    )
    total_enrolled = counts.filter("is_everyone").first().headcount
    is_resolved = (F.col("headcount") < total_enrolled) | contains_any_phrase(
        "total total"
    )
    return _with_status(
        counts.filter("is_everyone IS NULL"), F.when(is_resolved, F.col("headcount"))
    )


def answer_country_questions(rules: DataFrame, students: DataFrame) -> DataFrame:
    """Count students from `get_enrolled_students` by country. Unmatched countries are usually unresolved."""
    filters = rules.select(
        "entry_id",
        "wording",
        _allowed_values()["entry_status"].alias("entry_status"),
        parse_degree_levels(certificates=False).alias("degree_level"),
        F.when(contains_any_phrase("international"), F.lit([NON_RESIDENT])).alias(
            "race"
        ),
        F.explode(F.array(_singleton_or_empty_array("country"), F.lit(None))).alias(
            "country"
        ),
    )
    counts = count_by_rules(_to_fact_table(students), filters).groupBy(
        "entry_id", "wording"
    )
    counts = counts.agg(
        F.min("headcount").alias("here"), F.max("headcount").alias("anywhere")
    )
    headcount = (
        F.when(contains_any_phrase(OTHER_COUNTRIES), 0)
        .when(F.col("here") > 0, F.col("here"))
        .when(contains_any_phrase(ALL_COUNTRIES), F.col("anywhere"))
        .when(contains_any_phrase(*CONFIRMED_ZEROS), 0)
    )
    return _with_status(counts, headcount)


def answer_questions(rules: DataFrame, students: DataFrame) -> DataFrame:
    """Add `headcount` and `status` to questions of any type, using the output of `build_populations`.

    A question is left unresolved for manual review if its country matches no rows or its filters
    exclude no rows. Both are more likely to indicate unrecognized wording than a valid count.
    """
    conditions = {
        **_allowed_values(),
        "country": F.when(is_country_question(), _singleton_or_empty_array("country")),
        "offer_flag": F.col("offer_flags"),
    }
    # Count each question with all of its filters, and again for variants that skip some or all of them.
    skipped_filters = {
        "asked": [],
        "any_offer": ["offer_flag"],
        "any_country": ["country"],
        "everyone": conditions,
    }
    rules, facts = pin_together(
        rules.withColumns(
            {**conditions, "question_id": F.monotonically_increasing_id()}
        ),
        _to_fact_table(students).select("student_id", "dataset", *conditions),
    )

    def build_variant_filter(name: str) -> Column:
        active_variants = [
            variant
            for variant, skipped in skipped_filters.items()
            if name not in skipped
        ]
        return F.when(F.col("variant").isin(active_variants), F.col(name)).alias(name)

    filters = rules.withColumn(
        "variant", F.explode(F.lit(list(skipped_filters)))
    ).select(
        "question_id",
        "variant",
        F.array("dataset").alias("dataset"),
        *map(build_variant_filter, conditions),
    )
    variant_counts = count_by_rules(
        facts, filters, "student_id", out="people", rows_out="rows"
    )
    counts_map = F.map_from_entries(
        F.collect_list(F.struct("variant", F.struct("people", "rows")))
    )
    counts = variant_counts.groupBy("question_id").agg(counts_map.alias("counts"))
    return _resolve_answers(rules.join(counts, "question_id"))


def _resolve_answers(questions: DataFrame) -> DataFrame:
    counts = F.col("counts")
    country_matched = is_country_question() & (counts["any_offer"]["rows"] > 0)
    country_unmatched = (
        is_country_question() & ~country_matched & ~contains_any_phrase(ALL_COUNTRIES)
    )
    is_other_countries = is_country_question() & contains_any_phrase(OTHER_COUNTRIES)
    selected_counts = F.when(country_matched, counts["asked"]).otherwise(
        counts["any_country"]
    )
    is_resolved = (
        selected_counts["rows"] < counts["everyone"]["rows"]
    ) | contains_any_phrase(*GRAND_TOTALS)
    headcount = (
        F.when(is_other_countries, 0)
        .when(country_unmatched, F.when(contains_any_phrase(*CONFIRMED_ZEROS), 0))
        .when(~F.col("not_tracked") & is_resolved, selected_counts["people"])
    )
    is_untracked = F.col("not_tracked") & ~is_other_countries & ~country_unmatched
    return overwrite_where(
        _with_status(questions, headcount), is_untracked, "status", "not_tracked"
    )


def _select_graduate_rows(df: DataFrame, *extra_cols: str) -> DataFrame:
    graduate_rows = df.filter((F.col("career") == "GRAD") & F.isnotnull("student_id"))
    return graduate_rows.select(*POPULATION_COLUMNS, *extra_cols)


def _to_fact_table(students: DataFrame) -> DataFrame:
    derived_cols = {
        "country": F.lower(strip("country")),
        "resident": is_none_of("race", [NON_RESIDENT]),
    }
    return students.withColumns(derived_cols)


def _singleton_or_empty_array(col_name: str) -> Column:
    """Wrap the column's value in an array. A null gives an empty array, which matches nothing."""
    return F.array_compact(F.array(col_name))


def _allowed_values() -> dict[str, Column]:
    """Return a question's filters as arrays of allowed values, keyed by fact table column."""
    return {
        "entry_status": F.when(F.col("first_time"), F.lit(["New"])),
        "degree_level": F.col("levels"),
        "study_load": F.when(F.isnotnull("study_load"), F.array("study_load")),
        "gender": F.col("genders"),
        "race": F.when(F.col("names_race"), _singleton_or_empty_array("race")),
        "resident": F.when(F.col("residents_only"), F.lit([True])),
    }


def _with_status(answers: DataFrame, headcount: Column) -> DataFrame:
    with_headcount = answers.withColumn("headcount", headcount.cast("long"))
    return with_headcount.withColumn(
        "status", flag(F.isnull("headcount"), "unresolved", "ok")
    )
