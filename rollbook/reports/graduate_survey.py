"""The national graduate survey: about 700 headcounts covering enrollment, degrees and admissions.

`question_rules` parses the question text into rules, and `graduate_answers` computes the
headcounts for all rules at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions import null_if_empty
from rollbook.operators import join_lookup, join_semi
from rollbook.plans import pin
from rollbook.reports.graduate_answers import (
    POPULATION_COLUMNS,
    answer_country_questions,
    answer_enrollment_questions,
    answer_questions,
    get_enrolled_students,
    build_populations,
)
from rollbook.reports.question_rules import (
    RULE_COLUMNS,
    is_country_question,
    questions_to_rules,
    with_countries,
)
from rollbook.sources import csv_records, drive_files, lookup_list, read_table
from rollbook.storage import Outputs

# Template file format: encoding, number of title lines, and record number of the questions.
TEMPLATE_ENCODING = "cp1252"
TEMPLATE_TITLE_LINES = 1
QUESTION_RECORD = 3

ANSWER_COLUMNS = ("entry_id", "headcount", "status")


def parse_template_records(files: DataFrame) -> DataFrame:
    """Parse template files into CSV records."""
    return csv_records(files, TEMPLATE_ENCODING, TEMPLATE_TITLE_LINES)


def extract_template_questions(records: DataFrame) -> DataFrame:
    """Return one row per template and column, with its `field_name` and `question`."""

    def build_question_struct(name: Column, index: Column) -> Column:
        question = null_if_empty(F.get("fields", index))
        return F.struct(
            (index + 1).alias("col_no"),
            name.alias("field_name"),
            question.alias("question"),
        )

    question_records = records.filter(F.col("record_no") == QUESTION_RECORD)
    return question_records.select(
        "file_path", F.inline(F.transform("header", build_question_struct))
    )


def format_answer() -> Column:
    """Format an answer for submission: the count, `-` if unresolved, or blank if not tracked."""
    return F.when(F.col("status") == "unresolved", "-").otherwise(
        F.col("headcount").cast("string")
    )


def build_questionnaire_lines(answers: DataFrame) -> DataFrame:
    """Transpose answers into three lines (code, text and answer) with one column per question."""
    # Collecting into one row is safe: questions come from lookup lists, which do not grow with the data.
    entry = F.struct("entry_id", "code", "label", format_answer().alias("answer"))
    sheet = answers.agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    return sheet.select(
        F.explode(F.array("entries.code", "entries.label", "entries.answer")).alias(
            "cells"
        )
    )


def build_filled_template_lines(records: DataFrame, answers: DataFrame) -> DataFrame:
    """Return each template's records through the question record, followed by a line of answers."""
    entry = F.struct("col_no", format_answer().alias("answer"))
    answer_rows = answers.groupBy("file_path").agg(
        F.sort_array(F.collect_list(entry))["answer"].alias("cells")
    )
    header_rows = join_semi(
        records.filter(F.col("record_no") <= QUESTION_RECORD), answer_rows, "file_path"
    )
    return header_rows.selectExpr(
        "file_path", "fields AS cells", "record_no"
    ).unionByName(answer_rows.withColumn("record_no", F.lit(QUESTION_RECORD + 1)))


def survey_template_questions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    folder: str | None = None,
) -> DataFrame:
    """Read questionnaire templates and unpivot their columns into one row per question.

    Writes a list of the files that could not be read.
    """
    records = parse_template_records(
        drive_files(spark, data_dir, "survey/", ".csv", folder)
    )
    unreadable_files = (
        records.groupBy("file_path", "error")
        .agg(F.count("record_no").alias("records"))
        .filter(F.col("records") < QUESTION_RECORD)
        .select(
            "file_path",
            F.coalesce("error", F.lit("no question record")).alias("reason"),
        )
    )
    Outputs(spark, output_dir, "survey_template_questions").csv(
        "unreadable_files", unreadable_files
    )
    return extract_template_questions(records)


def survey_populations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate graduate enrollment, degrees and admissions using the questionnaire's priorities."""
    return _load_populations(spark, data_dir).select("dataset", *POPULATION_COLUMNS)


def survey_question_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate the questions into a table of population rules that can be reviewed and edited."""
    return _build_rules_from_lookups(read_table(spark, data_dir, "lookups")).select(
        "entry_id", *RULE_COLUMNS
    )


def survey_enrollment_answers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Answer the enrollment questions by entry status, level, study load, race and gender.

    Writes the answers below their questions, with `-` for those unresolved because no rows were excluded.
    """
    rules = _build_rules_from_lookups(read_table(spark, data_dir, "lookups"))
    answers = answer_enrollment_questions(
        rules.filter(F.col("label").contains("Enrollment") & ~is_country_question()),
        get_enrolled_students(read_table(spark, data_dir, "enrollment")),
    )
    Outputs(spark, output_dir, "survey_enrollment_answers").sheets(
        "submission", build_questionnaire_lines(answers)
    )
    return answers.select(*ANSWER_COLUMNS)


def survey_country_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the enrollment questions by country, distinguishing true zeros from unmatched names."""
    lookups = read_table(spark, data_dir, "lookups")
    rules = _build_rules_from_lookups(lookups).filter(
        F.col("label").contains("Enrollment") & is_country_question()
    )
    answers = answer_country_questions(
        with_countries(rules, lookup_list(lookups, "country_alias")),
        get_enrolled_students(read_table(spark, data_dir, "enrollment")),
    )
    return answers.select(*ANSWER_COLUMNS)


def graduate_survey_submission(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Answer the full graduate questionnaire and write the completed submission as CSV.

    In the file, unresolved questions are marked `-` and untracked questions are left blank.
    """
    lookups = read_table(spark, data_dir, "lookups")
    rules = with_countries(
        _build_rules_from_lookups(lookups), lookup_list(lookups, "country_alias")
    )
    answers = pin(answer_questions(rules, _load_populations(spark, data_dir)))
    out = Outputs(spark, output_dir, "graduate_survey_submission")
    out.sheets("submission", build_questionnaire_lines(answers))
    return answers.selectExpr(
        "entry_id",
        "code AS field_name",
        "label AS question",
        "dataset",
        "headcount",
        "status",
    )


def filled_survey_templates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    folder: str | None = None,
) -> DataFrame:
    """Answer the questions in every template file and write each file with its answers appended.

    Questions are deduplicated across templates, so each answer is computed once.
    """
    lookups = read_table(spark, data_dir, "lookups")
    records = pin(
        parse_template_records(drive_files(spark, data_dir, "survey/", ".csv", folder))
    )
    questions = extract_template_questions(records)
    distinct_questions = questions.selectExpr("question AS label").distinct()
    rules = questions_to_rules(distinct_questions, lookup_list(lookups, "race_keyword"))
    rules = with_countries(rules, lookup_list(lookups, "country_alias"))
    counts = answer_questions(
        rules, _load_populations(spark, data_dir)
    ).withColumnRenamed("label", "question")
    answers = pin(join_lookup(questions, counts, "question", ["headcount", "status"]))
    out = Outputs(spark, output_dir, "filled_survey_templates")
    out.sheets(
        "submissions",
        build_filled_template_lines(records, answers),
        "file_path",
        "record_no",
    )
    return answers


def _build_rules_from_lookups(lookups: DataFrame) -> DataFrame:
    return questions_to_rules(
        lookup_list(lookups, "survey_question"), lookup_list(lookups, "race_keyword")
    )


def _load_populations(spark: SparkSession, data_dir: str) -> DataFrame:
    table_names = ("enrollment", "completions", "applications")
    return build_populations(
        *(read_table(spark, data_dir, name) for name in table_names)
    )
