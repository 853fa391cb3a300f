"""Test aid, class size, panel and error reports against hand-calculated results on small datasets."""

from decimal import Decimal

from rollbook.models.staffing_trend import staffing_ratio_trend
from rollbook.reports import aid, class_sizes, error_audits, item_maps, peers, programs
from rollbook.storage import Outputs
from tests.builders import records
from tests.by_hand import delivered, sheet_rows
from tests.comparing import assert_rows_equal

OFFICE, WAREHOUSE = "aid_office", "warehouse"
AID_COLUMNS = "origin student_id aid_year item_type amount"
ZERO = Decimal(0)
ONE = Decimal(1)
FIVE = Decimal(5)


def test_aid_reconciliation_is_null_safe_and_flags_unknown_students(spark, made_up):
    awards = [
        (1, 2020, 7, ONE),
        *[(1, 2020, 8)] * 2,
        (None, 2020, None),
        (None, 2021, 7),
        (2, 2018, 7),
        (2, 2017, 7),
    ]
    ledger = [(1, 2020, 7, FIVE), (None, 2020, None), (None, 2020, None)]
    rows = [
        *((OFFICE, *row) for row in [*awards, (2, None, 7)]),
        *((WAREHOUSE, *row) for row in ledger),
    ]
    tables = made_up(aid_records=records(AID_COLUMNS, *rows))
    unmatched_df = aid.scholarship_reconciliation(spark, tables).drop(
        "amount", "posted_at"
    )
    assert_rows_equal(
        unmatched_df,
        [*[(1, 2020, 8, True)] * 2, (None, 2021, 7, True), (2, 2018, 7, False)],
    )
    office_only_years = [(year, 0, 1, 0, False) for year in (None, 2017, 2018, 2021)]
    assert_rows_equal(
        aid.aid_sources_equal(spark, tables),
        [(2020, 1, 3, 2, False), *office_only_years],
    )


def test_award_ranks_break_ties_by_id_and_replaced_sections_can_be_empty(
    spark, made_up
):
    rows = [
        (OFFICE, 2, 2017, 7, ONE),
        (OFFICE, 2, 2017, 7, -ONE),
        (OFFICE, 1, 2017),
        (OFFICE, 3, 2017, 7, ONE),
    ]
    rows += [
        (OFFICE, 4, None, 7, FIVE),
        (OFFICE, None, 2024, 7, FIVE),
        (WAREHOUSE, None, 2025),
    ]
    tables = made_up(aid_records=records(AID_COLUMNS, *rows))
    assert_rows_equal(
        aid.ranked_awards(spark, tables).drop("origin", "aid_year"),
        [(3, ONE, 1), (1, ZERO, 2), (2, ZERO, 3)],
    )
    assert_rows_equal(
        aid.replace_report_sections(spark, tables),
        [(None, OFFICE, 1, FIVE), (2025, WAREHOUSE, 1, ZERO)],
    )


def test_charges_use_latest_incoming_flag_and_export_preserves_mappings(spark, made_up):
    flags = [
        ("incoming", 7, "N"),
        ("incoming", 7, "\xa0Y"),
        ("incoming", 7, ""),
        ("existing", 7, "N"),
    ]
    flags += [("existing", 8, "N"), ("existing", None, "Y"), ("existing", 9, None)]
    charges = [
        (WAREHOUSE, 1, 2020, item, amount)
        for item, amount in [(7, ONE), (7, ONE), (8, None), (None, FIVE)]
    ]
    tables = made_up(
        item_maps=records("origin item_type include_tuition", *flags),
        aid_records=records(AID_COLUMNS, *charges),
    )
    assert_rows_equal(
        aid.tuition_charges_by_student(spark, tables), [(1, 2020, 2 * ONE, ZERO, FIVE)]
    )
    exported_df = item_maps.delimited_export_round_trip(spark, tables)
    assert_rows_equal(
        exported_df.select("origin", "item_type", "include_tuition"), flags * 2
    )


def test_class_with_invalid_size_band_counts_only_in_total_and_other_term(
    spark, made_up
):
    before = [
        ("b", "2-9"),
        ("a", "2-9"),
        ("c", "2-9"),
        ("c", "100+"),
        ("d", "9-Feb"),
        ("e", "2-9"),
        (None, "2-9"),
    ]
    after = [
        ("b", "20-29"),
        ("a", "20-29"),
        ("c", "50-99"),
        ("d", "2-9"),
        ("e", None),
        (None, "2-9"),
    ]
    tables = made_up(
        class_sections=records("class_title size_band", *before, term_desc="2024 Fall")
        + records("class_title size_band", *after, term_desc="2025 Fall")
    )
    expected_summary = [
        ("total", 4, 1.0),
        ("grew", 2, 0.5),
        ("shrank", 1, 0.25),
        ("no change", 0, 0.0),
    ]
    assert_rows_equal(
        class_sizes.class_size_change_summary(spark, tables).drop("sentence"),
        expected_summary,
    )
    movement_rows = (
        class_sizes.class_size_net_movement(spark, tables)
        .orderBy("band_rank")
        .collect()
    )
    assert [row.difference for row in movement_rows] == [0, -1, 0, 2, 0, 0, 1, -1]
    movers_df = class_sizes.class_size_top_movers(spark, tables).select(
        "rank_no", "class_title", "band_change"
    )
    assert_rows_equal(movers_df, [(1, "a", 2), (2, "b", 2), (1, "c", -1)])


def test_panel_years_with_nulls_are_incomplete_and_have_no_ratio(spark, made_up):
    metrics = {}
    for year, staff in {2020: 1, 2021: 2, 2023: 4}.items():
        counts = {
            "employees_ft": staff,
            "employees_pt": 0,
            "students_ft": 9,
            "students_pt": 3,
            "students_total": 11,
        }
        metrics |= {f"{name}_{year}": count for name, count in counts.items()}
    panel = [
        {"unit_id": 1, **metrics},
        {"unit_id": 2, **metrics, "students_pt_2020": None},
    ]
    tables = made_up(institution_panel=panel)
    assert_rows_equal(
        staffing_ratio_trend(spark, tables), [(1, 3, 0.1, 0.6), (2, 2, None, None)]
    )
    checks_df = peers.panel_total_checks(spark, tables).filter(
        "population = 'students' AND report_year % 4 = 0"
    )
    assert_rows_equal(
        checks_df.drop("population"), [(2020, 22, 18, 3, 1, 1), (2024, 0, 0, 0, 2, 0)]
    )


def test_error_audits_detect_reopened_errors_and_match_rows_by_position(spark, made_up):
    def make_cells(person_id, *comments):
        return [
            ("SOCSEC1", person_id),
            *(("Comments", comment) for comment in comments),
        ]

    rows = [
        (1, "E", make_cells("A", "first")),
        (1, "E", make_cells("A", None, "second", "third")),
        (1, "E", make_cells(None)),
    ]
    rows += [
        (2, "E", make_cells("B")),
        (2, "E", make_cells("A")),
        (3, " Warnings ", make_cells("A")),
        (4, "E", make_cells("A")),
    ]
    tables = made_up(error_rows=records("version_no sheet cells", *rows, report="r"))
    expected_history = [
        ("A", 1, 4, 3, True, True, "second"),
        ("B", 2, 2, 1, False, False, None),
    ]
    assert_rows_equal(
        error_audits.error_history(spark, tables).drop("report", "sheet"),
        expected_history,
    )
    expected_pairs = [(1, 1, 4, False), (2, 2, 5, True), (3, 3, None, None)]
    assert_rows_equal(
        error_audits.error_rows_by_position(spark, tables).drop("report", "sheet"),
        expected_pairs,
    )


def test_market_table_sums_original_and_revised_values_and_supports_many_columns(
    spark, made_up, tmp_path
):
    def make_header(level, revision_suffix=""):
        return f"Awards total (C2022_A{revision_suffix}  First major  Dance  Level {level:03d})"

    dense_cells = [(make_header(level), 1) for level in range(600)]
    sparse_cells = [
        (make_header(1), 2),
        (make_header(1, "_RV"), 3),
        (make_header(2), None),
        (make_header(599), 4),
    ]
    panel = records(
        "unit_id institution_name program_cells",
        (1, "A", dense_cells),
        (2, "B", sparse_cells),
        (3, "C", []),
    )
    outputs = Outputs(spark, str(tmp_path / "out"), "")
    programs.program_market_tables(
        spark, made_up(institution_panel=panel), outputs.folder, subjects=["Dance"]
    )
    (partition_dir,) = delivered(outputs, "tables").glob("*/*/by_report_year=2022")
    _, top_totals, first_row, second_row, bottom_totals = sheet_rows(partition_dir)
    assert first_row == ["A", *"1" * 600] and second_row == [
        "B",
        "",
        "5",
        *[""] * 597,
        "4",
    ]
    assert top_totals == bottom_totals == ["total", "1", "6", *"1" * 597, "5"]
