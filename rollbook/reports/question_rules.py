"""Parse graduate survey questions into student filter rules.

Phrases are matched as plain substrings, so `non-Hispanic` selects Hispanic students. The result is
an ordinary table, so such a rule can be corrected before counts are computed.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.codes import GENDER_CODES_BY_LABEL, MASTERS_AND_OTHER
from rollbook.functions import normalize_text, split_token
from rollbook.functions.logic import any_holds, case_when
from rollbook.functions.text import replace_phrases
from rollbook.operators import lookup_first
from rollbook.plans import collect_bounded

# Questionnaire keywords: dataset selectors (case-sensitive), attributes not tracked for graduate
# students, and phrases where "other" refers to a degree level rather than a gender.
DATASET_KEYWORDS = {
    "Enrollment": "enrollment",
    "Degree": "degrees",
    "Certificates": "degrees",
    "Admission": "admissions",
    "Applications": "admissions",
}
UNTRACKED_KEYWORDS = ("rural", "disability", "veteran", "first-generation")
LEVEL_PHRASES = {"& other": "", "master's and other": "master's"}

RULE_COLUMNS = (
    "dataset",
    "first_time",
    "levels",
    "study_load",
    "genders",
    "race",
    "residents_only",
    "offer_flags",
    "not_tracked",
)


def contains_any_phrase(*phrases: str) -> Column:
    """Return true if the question's normalized `wording` contains any of the phrases."""
    return any_holds(F.col("wording").contains(phrase) for phrase in phrases)


def intersect_allowed_values(
    constraints: Iterable[tuple[Column, Sequence[Any]]],
) -> Column:
    """Return the sorted intersection of all matching `(condition, values)` pairs, or null if none match."""
    arrays = [
        F.when(condition, F.lit(sorted(values))) for condition, values in constraints
    ]
    first_match = F.coalesce(*arrays)
    return reduce(
        F.array_intersect, (F.coalesce(values, first_match) for values in arrays)
    )


def parse_degree_levels(certificates: bool = True) -> Column:
    """Return a question's degree level filter; null (all levels) if it names both master's and doctoral."""
    has_masters = contains_any_phrase("master")
    has_doctoral = contains_any_phrase("doct")
    constraints = [
        (has_masters, MASTERS_AND_OTHER),
        (has_masters & ~contains_any_phrase("other"), ["MAST"]),
        (has_doctoral, ["DOCT"]),
    ]
    if certificates:
        constraints.append((contains_any_phrase("certificate"), ["CERT"]))
    return F.when(~(has_masters & has_doctoral), intersect_allowed_values(constraints))


def is_country_question() -> Column:
    """Return true for questions with three or more comma-separated parts; the second is the country."""
    return F.regexp_count("wording", F.lit(",")) >= 2


def questions_to_rules(questions: DataFrame, race_keywords: DataFrame) -> DataFrame:
    """Add the dataset and filter conditions parsed from each question's `label`.

    `race_keywords` maps keywords (`code`) to races (`label`); the match with the lowest `entry_id`
    takes precedence. A null condition applies no filter.
    """
    entries = collect_bounded(
        race_keywords.dropna(subset="code"), "the list of race keywords", 1000
    )
    keywords = sorted(entries, key=lambda entry: entry.entry_id)
    label = F.coalesce("label", F.lit(""))
    full_time = contains_any_phrase("full-time")
    part_time = contains_any_phrase("part-time")
    gender_wording = replace_phrases("wording", LEVEL_PHRASES)
    conditions = {
        "dataset": case_when(
            ((label.contains(w), d) for w, d in DATASET_KEYWORDS.items()), "enrollment"
        ),
        "first_time": contains_any_phrase("first-time"),
        "levels": parse_degree_levels(),
        "study_load": F.when(full_time & ~part_time, "Full-Time").when(
            part_time & ~full_time, "Part-Time"
        ),
        "genders": intersect_allowed_values(
            (gender_wording.contains(f" {w}"), g)
            for w, g in GENDER_CODES_BY_LABEL.items()
        ),
        "race": case_when(
            (contains_any_phrase(entry.code), entry.label) for entry in keywords
        ).cast("string"),
        "residents_only": contains_any_phrase("citizens and permanent")
        & ~F.col("names_race"),
        "offer_flags": intersect_allowed_values(
            [
                (contains_any_phrase("offers"), [1]),
                (contains_any_phrase("not accepted"), [0]),
            ]
        ),
        "not_tracked": contains_any_phrase(*UNTRACKED_KEYWORDS),
    }
    return (
        questions.withColumn("wording", normalize_text(label))
        .withColumn(
            "names_race", contains_any_phrase(*(entry.code for entry in keywords))
        )
        .withColumns(conditions)
    )


def with_countries(rules: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add the `country` named in each question, normalized to the student system's spelling."""
    parsed = rules.withColumn(
        "asked", F.when(is_country_question(), split_token("wording", ",", 1))
    )
    alias_lookup = aliases.select("entry_id", "code", F.struct("label").alias("alias"))
    joined = lookup_first(parsed, alias_lookup, ("asked", "code"), "alias", "entry_id")
    country = F.when(F.isnull("alias"), F.col("asked")).otherwise(F.col("alias.label"))
    return joined.withColumn("country", country).drop("asked", "alias")
