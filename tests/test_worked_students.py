"""Test student reports against hand-calculated results on small datasets."""

from rollbook.reports import (
    admissions,
    data_quality,
    graduate_survey,
    headcounts,
    outcomes,
    rosters,
)
from rollbook.reports.program_review import program_review_indicators
from rollbook.reports.programs import program_credentials
from rollbook.storage import Outputs
from tests.builders import records
from tests.by_hand import read_exported_csv
from tests.comparing import assert_rows_equal


def test_graduation_status_returns_one_row_per_match_and_never_matches_null_keys(
    spark, made_up
):
    panel = records("student_id", (1,), (1,), (2,), (None,), list_name="study_panel")
    degrees = [(1, "2023 Fall", 1), (1, "2024 Spring", None), (None, "2023 Fall", 1)]
    tables = made_up(
        rosters=panel,
        completions=records("student_id completion_term degree_level_code", *degrees),
    )
    status_df = outcomes.graduation_status(spark, tables).select(
        "roster_row_id", "completion_row_id", "graduated"
    )
    assert_rows_equal(
        status_df,
        [
            (1, 1, "Yes"),
            (1, 2, "No"),
            (2, 1, "Yes"),
            (2, 2, "No"),
            (3, None, "No"),
            (4, None, "No"),
        ],
    )


def test_cohort_is_assigned_from_earliest_entry_row(spark, made_up):
    enrollment = records(
        "student_id term_desc degree_level entry_status low_income",
        (1, "2018 Fall", "BACH", "New", None),
        (1, "2018 Fall", "BACH", "Transfer", "Y"),
        (1, "2019 Fall", "MAST"),
        (2, "2018 Fall", "BACH", "New", None),
        (2, "Fall 2017", "BACH", "New", "Y"),
        (3, "2018 Fall", "BACH", "New", None),
        (3, "2018 Spring", "BACH", "New", None),
        (None, "2018 Fall", "BACH", "New", None),
    )
    degrees = [(1, "2022 Summer"), (1, "2022 Summer"), (2, "2022 Fall")]
    completions = records("student_id completion_term", *degrees, degree_level="BACH")
    cohorts_df = outcomes.cohort_outcomes(
        spark, made_up(enrollment=enrollment, completions=completions)
    )
    assert_rows_equal(cohorts_df, [(2018, None, 2, 1, 1, 2)])


def test_time_to_degree_spans_first_term_to_first_completion(spark, made_up):
    enrollments = [
        (1, "2020 Fall"),
        (1, "2020 Spring"),
        (2, "2020 Fall"),
        (3, "2024 Fall"),
        (None, "2020 Fall"),
    ]
    completions = [
        (1, "2020 Fall"),
        (1, "2025 Fall"),
        (2, "2022 Summer"),
        (3, "2024 Spring"),
        (None, "2024 Fall"),
    ]
    tables = made_up(
        enrollment=records("student_id term_desc", *enrollments, degree_level="BACH"),
        completions=records(
            "student_id completion_term",
            *completions,
            (4, "2024 Fall"),
            degree_level="BACH",
            major="Art",
        ),
    )
    assert_rows_equal(
        outcomes.time_to_degree(spark, tables), [("BACH", "Art", 2, 1.5, 1.5)]
    )


def test_status_period_is_not_split_by_skipped_terms_or_null_majors(spark, made_up):
    rows = [
        ("2020 Spring", None),
        ("2021 Fall", "Law"),
        ("2021 Fall", None),
        ("2022 Spring", "Art"),
        ("-", "Art"),
    ]
    tables = made_up(enrollment=records("term_desc primary_major", *rows, student_id=1))
    expected = [
        (1, 1, None, None, "2020 Spring", "2021 Fall", 2, False),
        (1, 2, None, "Art", "2022 Spring", "2022 Spring", 1, True),
    ]
    assert_rows_equal(outcomes.student_status_history(spark, tables), expected)


def test_enrolled_admits_use_latest_valid_term_and_count_duplicates(
    spark, made_up, tmp_path
):
    rows = [
        (1, "2027 Spring", "a"),
        (1, "2027 Fall", "b"),
        (1, "2027 Fall", "c"),
        (1, "Fall 2030", "d"),
        (None,),
    ]
    applications = [
        (1, None),
        (1, None),
        (1, "North"),
        (1, "South", "GRAD"),
        (None, "East"),
    ]
    tables = made_up(
        enrollment=records(
            "student_id expected_grad_term school", *rows, term_desc="2025 Fall"
        ),
        applications=records(
            "student_id high_school career", *applications, career="UGRD"
        ),
    )
    outputs = Outputs(spark, str(tmp_path / "out"), "")
    admits_df = admissions.enrolled_admits(spark, tables, outputs.folder)
    assert_rows_equal(
        admits_df.select("school", "high_school"), [("b", None), ("b", "North")]
    )
    assert read_exported_csv(outputs, "repeated_rows")[0]["extra_rows"] == "1"


def test_funnels_count_distinct_students_and_handle_nulls_per_stage(spark, made_up):
    rows = [
        (1, 1, "N", "ACT", "COMP", None),
        (1, 0, "Y", "ACT", "COMP", "-"),
        (2, None, "Y", "ACT"),
        (None, 1, "Y"),
    ]
    columns = "student_id offer_flag enrollment_flag test_id test_component score"
    tables = made_up(applications=records(columns, *rows, career="UGRD"))
    assert_rows_equal(
        admissions.admissions_funnel(spark, tables), [(None, None, 2, 1, 0, 0.5, 0.0)]
    )
    expected_stages = [
        (0, 4, 2, 0),
        (1, 4, 2, 0),
        (2, 3, 2, 0),
        (3, 2, 1, 1),
        (4, 1, 1, 0),
    ]
    assert_rows_equal(
        admissions.population_filter_funnel(spark, tables),
        [(None, *stage) for stage in expected_stages],
    )


def test_credentials_match_exact_and_null_codes(spark, made_up):
    programs = [("03.0100", "Soil"), ("03.0100", "Soil"), (None, "Open"), (None, None)]
    lookup_rows = [
        ("accreditor", "3.01", "X"),
        *[("accreditor", None, "Y")] * 2,
        ("licensure", "03.0100", "Meets"),
    ]
    tables = made_up(
        enrollment=records("maj_cip maj_desc", *programs, term_desc="2023 Fall"),
        lookups=records("list_name code label", *lookup_rows),
    )
    credentials_df = program_credentials(spark, tables).select(
        "program_name", "accredited", "prepares_for_licensure"
    )
    assert_rows_equal(
        credentials_df, [("Soil", "N", "Y"), ("Open", "Y", "N"), ("Open", "Y", "N")]
    )


def test_council_members_match_on_email_or_computing_id(spark, made_up):
    students = [("a@x", "Law"), (" A@x ", None), ("b@x", None), ("", "Law")]
    roster_rows = [
        ("council", "b@x", "A@X"),
        ("council", "a@x"),
        ("participants", "b@x"),
        ("participants", ""),
    ]
    tables = made_up(
        enrollment=records("email school", *students, term_desc="2025 Spring"),
        rosters=records("list_name email computing_id", *roster_rows),
    )
    assert_rows_equal(
        rosters.council_representation(spark, tables), [(None, 2, 1, 1, 0, 0.5, 0.0)]
    )


def test_pathway_demographics_handles_high_cardinality_and_counts_duplicate_emails(
    spark, made_up, tmp_path
):
    roster_rows = [
        ("participants", None),
        *(("pathways", f"way {n}") for n in range(10_001)),
    ]
    tables = made_up(
        enrollment=records(
            "email primary_major", ("a@x", "Art"), term_desc="2025 Fall"
        ),
        rosters=records("list_name detail", *roster_rows, email="a@x"),
    )
    outputs = Outputs(spark, str(tmp_path / "out"), "")
    report_df = rosters.pathway_demographics(spark, tables, outputs.folder)
    assert report_df.filter("section = 'major_pathway'").count() == 10_001
    assert read_exported_csv(outputs, "repeated_emails")[0]["extra_rows"] == "10000"


def test_headcounts_use_last_row_per_student(spark, made_up):
    rows = [
        (1, "M", "Full-Time"),
        (1, "F", "Part-Time"),
        (2, None, "Full-Time"),
        (None, "F", "Full-Time"),
    ]
    common_fields = {
        "term_desc": "2024 Fall",
        "primary_major": "Art",
        "degree_level": "BACH",
    }
    tables = made_up(
        enrollment=records("student_id gender study_load", *rows, **common_fields)
    )
    by_gender_df = headcounts.headcount_subtotals(spark, tables).filter(
        "totalled IN (5, 7)"
    )
    expected = [(5, "F", 1, 1 / 3), (5, None, 1, 1.0), (7, None, 2, 4 / 3)]
    assert_rows_equal(
        by_gender_df.select("totalled", "gender", "headcount", "fte"), expected
    )
    assert_rows_equal(
        program_review_indicators(spark, tables).select(
            "headcount", "female", "minority"
        ),
        [(2, 0.5, 0.0)],
    )


def test_audits_group_null_keys_as_duplicates_but_do_not_link_identities_on_null(
    spark, made_up
):
    rows = [
        (None, "a@x", ""),
        (None, "a@x", ""),
        (3, " A@x", "Law"),
        (3, "b@x"),
        (2, "b@x"),
        (5, "a@x"),
        (1, ""),
    ]
    tables = made_up(
        enrollment=records("student_id email school", *rows, (4, "")),
        aid_records=records(
            "student_id", (9,), (9,), (None,), (3,), origin="warehouse"
        ),
    )
    duplicates_df = data_quality.duplicate_group_members(spark, tables).select(
        "row_id", "copy_no", "exact_copy"
    )
    assert_rows_equal(
        duplicates_df, [(1, 1, False), (2, 2, True), (3, 1, False), (4, 2, False)]
    )
    empty_table_audits = [
        (name, 0, 0, 0, 0, True) for name in ("applications", "completions", "pathways")
    ]
    assert_rows_equal(
        data_quality.duplicate_key_audit(spark, tables),
        [("enrollment", 8, 6, 2, 2, False), *empty_table_audits],
    )
    expected_groups = [(1, 1, 1), (2, 2, 3), (3, 2, 3), (4, 4, 1), (5, 2, 3)]
    assert_rows_equal(
        data_quality.person_identity_groups(spark, tables), expected_groups
    )
    inventory_df = data_quality.student_id_inventory(spark, tables).filter(
        "n_aid_records > 0"
    )
    assert_rows_equal(
        inventory_df, [(3, 2, 0, 0, 1, 0, False), (9, 0, 0, 0, 2, 0, True)]
    )
    profile_df = data_quality.enrollment_column_profile(spark, tables).filter(
        "column_name = 'school'"
    )
    assert_rows_equal(
        profile_df.drop("column_name"),
        [("", 2, 25.0, 2 / 3), ("Law", 1, 12.5, 1 / 3), (None, 5, 62.5, None)],
    )


def test_survey_answers_count_students_at_highest_degree_level(spark, made_up):
    rows = [
        (1, "MAST", "F", " KOREA "),
        (1, "DOCT", "M", " KOREA "),
        (2, "CERT", "F"),
        (3, None, None),
        (None, "DOCT"),
    ]
    questions = [
        "Enrollment Doctoral",
        "Enrollment Master’s and other, women",
        "Enrollment total",
        "Enrollment of everyone",
        "Enrollment, South Korea, doctoral",
        "Enrollment, Indonesia, all",
        "Enrollment, Atlantis, all",
        "Enrollment, countries not listed, all",
    ]
    lookup_rows = [
        *(("survey_question", None, text) for text in questions),
        ("country_alias", "south korea", "korea"),
    ]
    tables = made_up(
        enrollment=records(
            "student_id degree_level gender country", *rows, career="GRAD"
        ),
        lookups=records(
            "list_name code label",
            *lookup_rows,
            ("country_alias", "south korea", "later"),
        ),
    )
    expected_enrollment = [
        (1, 1, "ok"),
        (2, 1, "ok"),
        (3, 2, "ok"),
        (4, None, "unresolved"),
    ]
    assert_rows_equal(
        graduate_survey.survey_enrollment_answers(spark, tables), expected_enrollment
    )
    expected_by_country = [
        (5, 1, "ok"),
        (6, 0, "ok"),
        (7, None, "unresolved"),
        (8, 0, "ok"),
    ]
    assert_rows_equal(
        graduate_survey.survey_country_answers(spark, tables), expected_by_country
    )
