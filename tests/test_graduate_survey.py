import csv
import io

from rollbook.recipes.counting import template_question_rules
from rollbook.reports import graduate_survey as survey
from rollbook.reports.graduate_answers import (
    CONFIRMED_ZEROS,
    GRAND_TOTALS,
    answer_questions,
)
from rollbook.reports.question_rules import questions_to_rules, with_countries
from rollbook.storage import Outputs
from tests.builders import write_files
from tests.by_hand import delivered, sheet_rows
from tests.comparing import assert_rows_equal, read_table_rows

ENTRIES_SCHEMA = "entry_id long, code string, label string"
STUDENTS_SCHEMA = (
    "dataset string, student_id long, entry_status string, degree_level string, study_load string,"
    " gender string, race string, country string, offer_flag int"
)
NON_RESIDENT = "Non-Resident Alien"


def test_answer_questions_handles_each_answer_type(table):
    students_df = table(
        STUDENTS_SCHEMA,
        ("enrollment", 1, "New", "MAST", "Full-Time", "M", "White", None, None),
        (
            "enrollment",
            2,
            "New",
            "DOCT",
            "Full-Time",
            "F",
            NON_RESIDENT,
            " Korea, Republic of",
            None,
        ),
        (
            "enrollment",
            3,
            "Returning",
            "CERT",
            "Part-Time",
            "F",
            "Hispanic",
            None,
            None,
        ),
        ("enrollment", 4, "Returning", "MAST", "Full-Time", "X", None, None, None),
        ("degrees", 1, None, "MAST", None, "M", "White", None, None),
        ("degrees", 1, None, "DOCT", None, "M", "White", None, None),
        ("admissions", 5, None, "DOCT", None, "F", NON_RESIDENT, "Brazil", 0),
        ("admissions", 6, None, "DOCT", None, "F", "White", None, 1),
    )
    expected = {
        "Enrollment: First–time Women": 1,
        "Enrollment: Master’s & Other, Women": 1,
        "Enrollment: Citizens and Permanent Residents": 3,
        "Enrollment: Asian": 0,
        "Enrollment: Total Total": 4,
        "Enrollment: Total": "unresolved",
        "Enrollment: Veteran": "not_tracked",
        "Enrollment, South Korea, Doctoral": 1,
        "Enrollment, Brazil, Doctoral": "unresolved",
        "Enrollment, Indonesia, Doctoral": 0,
        "Enrollment, Countries Not Listed, Veteran": 0,
        "Enrollment, Total International Students, Doctoral": 1,
        "Degrees: Doctoral": 1,
        "Degrees: Total Total": 1,
        "Degrees: Men": "unresolved",
        "Admission Offers": 1,
        "Admission Offers, Brazil, Doctoral": 0,
        "Total Applications, Total": 2,
        None: "unresolved",
    }
    rules_df = questions_to_rules(
        table("label string", *zip(expected)),
        table(
            ENTRIES_SCHEMA,
            (1, "asian", "Asian"),
            (2, "international", NON_RESIDENT),
            (3, None, "White"),
        ),
    )
    aliases_df = table(ENTRIES_SCHEMA, (1, "south korea", "korea, republic of"))
    result_df = answer_questions(with_countries(rules_df, aliases_df), students_df)
    assert {
        r.label: r.headcount if r.status == "ok" else r.status
        for r in result_df.collect()
    } == expected


def test_submission_matches_per_question_reference_implementation(run, rough):
    entries = sorted(
        read_table_rows(rough, "lookups"), key=lambda row: -row["entry_id"]
    )
    aliases = {
        row["code"]: row["label"]
        for row in entries
        if row["list_name"] == "country_alias"
    }
    enrollment_by_id = {
        row["row_id"]: row for row in read_table_rows(rough, "enrollment")
    }
    applications_by_id = {
        row["row_id"]: row for row in read_table_rows(rough, "applications")
    }
    datasets = {"enrollment": [], "degrees": [], "admissions": []}
    for row in run(survey.survey_populations)[0].collect():
        source = {"enrollment": enrollment_by_id, "admissions": applications_by_id}.get(
            row.dataset
        )
        datasets[row.dataset].append(source[row.row_id] if source else row.asDict())
    rules = {
        rule.entry_id: rule for rule in run(survey.survey_question_rules)[0].collect()
    }

    def compute_answer(rule, question):
        filters = {
            "entry_status": ["New"] if rule.first_time else None,
            "degree_level": rule.levels,
            "study_load": rule.study_load and [rule.study_load],
            "gender": rule.genders,
            "race": None if rule.race is None else [rule.race],
        }
        population = datasets[rule.dataset]
        matches = [
            row
            for row in population
            if all(
                allowed is None or row.get(k) in allowed
                for k, allowed in filters.items()
            )
        ]
        matches = [
            row
            for row in matches
            if not (rule.residents_only and row["race"] == NON_RESIDENT)
        ]
        if question.count(",") > 1:
            country = question.split(",")[1].strip()
            country_matches = [
                r
                for r in matches
                if r["country"]
                and r["country"].strip().lower() == aliases.get(country, country)
            ]
            if "countries not listed" in question:
                return 0, "ok"
            if not country_matches and "total international students" not in question:
                return (
                    (0, "ok")
                    if any(c in question for c in CONFIRMED_ZEROS)
                    else (None, "unresolved")
                )
            matches = country_matches or matches
        matches = [
            row
            for row in matches
            if rule.offer_flags is None or row.get("offer_flag") in rule.offer_flags
        ]
        if rule.not_tracked:
            return None, "not_tracked"
        if len(matches) < len(population) or any(
            total in question for total in GRAND_TOTALS
        ):
            return len({row["student_id"] for row in matches}), "ok"
        return None, "unresolved"

    questions = {
        row["entry_id"]: row["label"] or ""
        for row in entries
        if row["list_name"] == "survey_question"
    }
    expected = {
        entry_id: compute_answer(rules[entry_id], label.lower())
        for entry_id, label in questions.items()
    }
    result_df, out = run(survey.graduate_survey_submission)
    assert_rows_equal(
        result_df.select("entry_id", "headcount", "status"),
        [(k, *v) for k, v in expected.items()],
    )

    _, labels, answers = sheet_rows(delivered(out, "submission"))
    placeholders = {"unresolved": "-", "not_tracked": ""}
    assert labels == [questions[entry_id] for entry_id in sorted(questions)]
    assert answers == [
        placeholders.get(status, str(count))
        for _, (count, status) in sorted(expected.items())
    ]


def test_filled_template_appends_same_answers_as_submission(
    spark, run, rough, tmp_path
):
    codes, labels, answers = sheet_rows(
        delivered(run(survey.graduate_survey_submission)[1], "submission")
    )
    body = [["count"] * len(codes), ["required"] * len(codes), labels]
    buffer = io.StringIO()
    csv.writer(buffer).writerows([["title"], codes, *body])
    folder = write_files(
        tmp_path / "in", {"t.csv": buffer.getvalue().encode("cp1252"), "empty.csv": b""}
    )
    out = Outputs(spark, str(tmp_path / "out"), "")
    assert survey.filled_survey_templates(
        spark, rough, out.folder, folder=folder
    ).count() == len(labels)
    [sheet_dir] = delivered(out, "submissions").glob("by_file_path=*")
    assert sheet_rows(sheet_dir) == [*body, answers]


def test_template_and_lookup_questions_parse_to_same_rules(run, rough):
    labels = {
        row["entry_id"]: row["label"] for row in read_table_rows(rough, "lookups")
    }
    lookup_rules = {
        labels[rule.entry_id]: rule[1:]
        for rule in run(survey.survey_question_rules)[0].collect()
    }
    shared_rules = [
        rule
        for rule in run(template_question_rules)[0].collect()
        if rule.label in lookup_rules
    ]
    assert shared_rules and all(
        rule[3:] == lookup_rules[rule.label] for rule in shared_rules
    )
