"""Test recipes and loads against hand-calculated results on small datasets."""

from datetime import timedelta
from decimal import Decimal

import pytest

from rollbook.models import admit_yield, peer_groups
from rollbook.recipes import counting, extracts, ranking
from rollbook.reports import deferrals, loads
from rollbook.sources import read_table
from tests.builders import NOON, records
from tests.comparing import assert_rows_equal

ONE = Decimal(1)


def test_imbalances_cover_all_years_and_do_not_offset_across_years(spark, made_up):
    rows = [("aid_office", 1, 2016), ("aid_office", 2, 2021), ("warehouse", 2, None)]
    rows += [("aid_office", 3, 2021), ("warehouse", 3, 2021)]
    tables = made_up(
        aid_records=records("origin item_type aid_year", *rows, amount=ONE)
    )
    unbalanced_df = extracts.unbalanced_item_types(spark, tables)
    assert unbalanced_df.columns == ["item_type", "2016", "2021", "no year"]
    assert_rows_equal(unbalanced_df, [(1, ONE, None, None), (2, None, ONE, -ONE)])


def test_additional_majors_exclude_duplicates_and_null_student_ids(spark, made_up):
    rows = [
        (1, "Art"),
        (1, "Art"),
        (1, "Law"),
        (1, "Law"),
        (1, "Soil"),
        (None, "Art"),
        (None, "Law"),
    ]
    tables = made_up(completions=records("student_id major", *rows))
    assert_rows_equal(
        ranking.additional_majors(spark, tables)
        .dropna(subset="status")
        .select("row_id"),
        [(3,), (5,)],
    )
    assert_rows_equal(
        counting.majors_per_degree(spark, tables),
        [(1, None, None, 1, "Art", "Law", "Soil")],
    )


def test_professional_degrees_rank_above_bachelors(spark, made_up):
    rows = [(1, "BACH"), (1, "MD"), (2, "MAST"), (2, "JD"), (3, None), (3, "BACH")]
    highest_df = ranking.highest_degrees(
        spark, made_up(completions=records("student_id degree_level", *rows))
    )
    assert_rows_equal(
        highest_df.select("student_id", "degree_level"),
        [(1, "MD"), (2, "JD"), (3, "BACH")],
    )


def test_pivot_columns_are_inferred_from_data(spark, made_up):
    tables = made_up(
        applications=records(
            "residency aid_offered",
            ("Abroad", 1.0),
            ("Abroad", 2.0),
            high_school="North",
        ),
        completions=records(
            "gender degree_level career",
            ("Q", "NEW", "GRAD"),
            ("Q", "BACH"),
            major="Art",
        ),
        aid_records=records("origin amount", ("archive", ONE), ("archive", None)),
    )
    expected = {
        counting.aid_offered_by_residency: {"high_school": "North", "Abroad": 1.5},
        counting.degrees_by_major_and_gender: {"major": "Art", "Q": 2},
        extracts.graduate_degrees_by_level: {"major": "Art", "NEW": 1},
        counting.aid_systems_side_by_side: {"field": "amount", "archive": 1},
    }
    for job, expected_row in expected.items():
        assert expected_row in [row.asDict() for row in job(spark, tables).collect()]


@pytest.mark.parametrize(
    "job",
    [
        counting.aid_offered_by_residency,
        counting.degrees_by_major_and_gender,
        extracts.graduate_degrees_by_level,
    ],
)
def test_edge_case_pivot_values_produce_unique_column_names(run, job):
    pivoted_df, _ = run(job)
    assert pivoted_df.collect() and len(
        {name.lower() for name in pivoted_df.columns}
    ) == len(pivoted_df.columns)


def test_upsert_applies_corrected_load_with_same_row_count(spark, made_up, tmp_path):
    common_fields = {
        "student_id": 1,
        "term_desc": "2025 Fall",
        "degree_level": "BACH",
        "loaded_at": NOON,
    }
    for row in [("---", NOON), ("Withdrew", NOON + timedelta(microseconds=1))]:
        tables = made_up(
            enrollment=records("withdraw_cancel changed_at", row, **common_fields)
        )
        assert (
            loads.enrollment_upsert(spark, tables, str(tmp_path / "out"))
            .first()
            .withdraw_cancel
            == row[0]
        )


def test_ids_in_pseudonym_order_are_staged_only_in_the_restricted_folder(
    spark, made_up, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        type(spark.range(1)),
        "checkpoint",
        lambda df: pytest.fail("pinned in the shared folder"),
    )
    tables = made_up(rosters=records("student_id", (7,), list_name="grad_deferrals"))
    assert (
        deferrals.masked_deferrals(spark, tables, str(tmp_path / "out"))
        .first()
        .name_masked
        == "Student 1"
    )
    assert list(tmp_path.glob("out/restricted/staged-*"))


def test_large_aid_offer_is_not_flagged_as_unknown(spark, made_up):
    offer = records(
        "aid_offered", (250_000.0,), student_id=1, reporting_year=2425, offer_flag=1
    )
    features = admit_yield.build_admit_features(
        read_table(spark, made_up(applications=offer), "applications")
    ).first()
    assert (features.aid, features.aid_unknown) == (250_000, 0)


def test_clustering_warns_when_explained_variance_is_below_threshold(
    spark, rough, monkeypatch, caplog
):
    monkeypatch.setattr(peer_groups, "ENOUGH_EXPLAINED", 0.999)
    monkeypatch.setattr(peer_groups, "MAX_ATTEMPTS", 1)
    peer_groups.peer_institution_groups(spark, rough, groups=2)
    assert "explains only" in caplog.text
