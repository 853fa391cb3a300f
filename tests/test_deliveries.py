"""Tests for the outputs that jobs write in addition to their returned DataFrame."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from rollbook.functions.names import MissingColumnsError
from rollbook.reports import (
    admissions,
    class_sizes,
    deferrals,
    error_audits,
    item_maps,
    loads,
    masking,
    outcomes,
    peers,
    programs,
    rosters,
)
from rollbook.sources import read_table
from rollbook.storage import MergeTable, Outputs, read_report
from tests.by_hand import delivered, read_exported_csv, sheet_rows
from tests.comparing import assert_rows_equal, read_table_rows


def read_column_in_file_order(folder, column_name):
    return [
        value
        for part in sorted(folder.glob("part-*"))
        for value in pq.read_table(part)[column_name].to_pylist()
    ]


def test_class_size_matrix_is_pivoted_in_band_order(run):
    matrix_df, out = run(class_sizes.class_size_transitions)
    wide_rows = read_exported_csv(out, "matrix")
    assert (
        [row["from_band"] for row in wide_rows]
        == list(wide_rows[0])[1:]
        == list(class_sizes.SIZE_BANDS)
    )
    assert_rows_equal(
        matrix_df,
        [
            (row["from_band"], band, int(row[band]))
            for row in wide_rows
            for band in list(row)[1:]
        ],
    )
    top_counts = sorted((row.n for row in matrix_df.collect() if row.n), reverse=True)[
        :20
    ]
    assert [
        int(row["n"]) for row in read_exported_csv(out, "top_transitions")
    ] == top_counts


def test_profiles_have_numbered_interests(run, rough):
    profiles_df, out = run(admissions.applicant_profile)
    header, *lines = sheet_rows(delivered(out, "profiles"))
    records = [dict(zip(header, line)) for line in lines]
    interests = [
        (int(row["row_id"]), row.get("interest 1"), row.get("interest 2"))
        for row in records
    ]
    assert_rows_equal(
        interests,
        [
            (row.row_id, *[*row.interests, None, None][:2])
            for row in profiles_df.collect()
        ],
    )
    undergrad_ids = {
        row["student_id"]
        for row in read_table_rows(rough, "applications")
        if row["career"] == "UGRD"
    }
    profile_ids = {row.student_id for row in profiles_df.collect()}
    counts = {
        "before_filter": str(len(undergrad_ids - {None})),
        "after_filter": str(len(profile_ids - {None})),
    }
    assert read_exported_csv(out, "distinct_students") == [counts]


def test_mean_scores_have_a_column_per_component(run):
    means_df, out = run(admissions.scores_by_major)
    rows_by_major = {row["major"]: row for row in read_exported_csv(out, "mean_scores")}
    for row in means_df.filter("component = 'MTSS'").collect():
        assert float(rows_by_major[row.major]["MTSS"]) == pytest.approx(row.mean_score)


def test_degree_listing_is_sorted_across_part_files(spark, rough, tmp_path, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    row_count = outcomes.sorted_degree_listing(spark, rough, str(tmp_path)).count()
    out = Outputs(spark, str(tmp_path), "")
    assert len(list(delivered(out, "listing").glob("part-*"))) > 1
    assert [int(row["line_no"]) for row in read_exported_csv(out, "listing")] == list(
        range(1, row_count + 1)
    )


def test_deferral_gaps_exports_row_and_name_counts(run, rough):
    summary_df, out = run(deferrals.deferral_gaps)
    source_counts = Counter(
        row["file_name"]
        for row in read_table_rows(rough, "rosters")
        if row["list_name"] == "deferrals"
    )
    exported_counts = {
        row["file_name"]: int(row["n_rows"])
        for row in read_exported_csv(out, "file_counts")
    }
    assert exported_counts == {
        name: n for name, n in source_counts.items() if name.endswith(".xlsx")
    }
    names = {row.enrolled_name for row in summary_df.collect()} - {None}
    assert read_exported_csv(out, "enrolled_names") == [{"n_names": str(len(names))}]


def test_real_ids_are_stored_separately_from_masked_releases(run, rough):
    _, out = run(deferrals.masked_deferrals)
    roster_ids = {
        row["student_id"]
        for row in read_table_rows(rough, "rosters")
        if row["list_name"] == "grad_deferrals"
    }
    assert {
        int(row["student_id"])
        for row in read_exported_csv(out, "restricted/student_ids")
    } == roster_ids - {None}
    release_df = run(masking.stable_pseudonyms)[1].read("release/enrollment")
    assert not set(masking.IDENTIFYING_COLUMNS) & set(release_df.columns)
    assert release_df.count() == len(read_table_rows(rough, "enrollment"))


def test_pseudonyms_are_stable_across_batches(spark, table, tmp_path):
    for batch_no, ids in [
        (1, [30, 10, None]),
        (2, [5, 30]),
        (2, [5, 30]),
        (3, [10]),
        (3, [10, 20]),
    ]:
        masking.Crosswalk(spark, str(tmp_path)).extend(
            table("student_id long", *zip(ids)), batch_no
        )
    expected = [
        (10, 1, "Student 1"),
        (30, 1, "Student 2"),
        (5, 2, "Student 3"),
        (20, 3, "Student 4"),
    ]
    assert_rows_equal(masking.Crosswalk(spark, str(tmp_path)).read(), expected)


def test_roster_reports(run):
    _, out = run(rosters.roster_profile)
    assert len(list(delivered(out, "profile").glob("by_attribute=*"))) == len(
        rosters.HALL_ATTRIBUTES
    )
    assert (
        len(read_exported_csv(out, "missing_emails"))
        == run(rosters.roster_missing_emails)[0].count()
    )
    flagged_df, out = run(rosters.council_membership)
    assert (
        int(read_exported_csv(out, "member_count")[0]["n_members"])
        == flagged_df.filter("council = 'Yes'").count()
    )


def test_pathway_crosstab_matches_report_counts(run):
    report_df, out = run(rosters.pathway_demographics)
    crosstab_counts = [
        int(n)
        for row in read_exported_csv(out, "majors_by_pathway")
        for n in list(row.values())[1:]
    ]
    assert_rows_equal(
        report_df.filter("section = 'major_pathway'").select("n"), zip(crosstab_counts)
    )
    counts = [int(row["n"]) for row in read_exported_csv(out, "majors")]
    assert counts == sorted(counts, reverse=True)


def test_peer_ratios_are_sorted_within_partition(run):
    ratios_df, out = run(peers.staff_student_ratios)
    other_count = ratios_df.filter(
        "peer_group = 'other' AND report_year = 2024"
    ).count()
    assert read_column_in_file_order(
        delivered(out, "ratios") / "by_peer_group=other", "list_no"
    ) == list(range(1, other_count + 1))


def test_peer_ratios_raise_on_missing_panel_column(spark, rough, table):
    panel_df = read_table(spark, rough, "institution_panel").drop("undergrad_pt_2021")
    with pytest.raises(MissingColumnsError, match="undergrad_pt_2021"):
        peers.compute_peer_ratios(
            panel_df, table("institution_name string"), "home", peers.PANEL_YEARS
        )


def test_market_tables_have_top_and_bottom_total_rows(run):
    cells_df, out = run(programs.program_market_tables)
    folders = list(
        delivered(out, "tables").glob("by_subject=*/by_measure=*/by_report_year=*")
    )
    assert len(folders) == cells_df.select(*programs.TABLE_KEY).distinct().count()
    for header, top_totals, *body, bottom_totals in map(sheet_rows, folders):
        sums = [
            str(sum(int(row[n] or 0) for row in body)) for n in range(1, len(header))
        ]
        assert top_totals == bottom_totals == ["total", *sums]


def test_merge_item_maps_flags_changes(table):
    existing = [(1, "k", "Y"), (2, "k", "Y"), (3, "k", None)]
    incoming = [
        (1, " k\xa0", "Y"),
        (2, "k2", "Y"),
        (3, "k", "N"),
        (4, "k", "???"),
        (5, "k", "Y"),
    ]
    rows = [("incoming", *row) for row in incoming] + [
        ("existing", *row) for row in existing
    ]
    schema = (
        "row_id long, description string, origin string, item_type long, keyword_2 string,"
        " include_tuition string"
    )
    merged_df = item_maps.merge_item_maps(
        table(schema, *((n, None, *row) for n, row in enumerate(rows)))
    )
    changed = [(2, item_maps.EXPANDED), (3, item_maps.UPDATED), (5, item_maps.NEW)]
    assert_rows_equal(
        merged_df.select("item_type", "status"),
        [(n, item_maps.EXISTING) for n in (1, 2, 3)] + changed,
    )


def test_combined_item_map_is_sorted_by_item_type(run):
    items = read_column_in_file_order(
        delivered(run(item_maps.item_mapping_review)[1], "combined_map"), "item_type"
    )
    assert items == sorted(items, key=lambda item: (item is None, item))


def test_every_error_report_is_marked_pass_or_fail(run, rough):
    unknown_codes_df, out = run(error_audits.unknown_error_codes)
    failed_reports = {row.report for row in unknown_codes_df.collect()}
    expected = {
        r["report"]: "fail" if r["report"] in failed_reports else "pass"
        for r in read_table_rows(rough, "error_rows")
    }
    assert {
        row["report"]: row["verdict"] for row in read_exported_csv(out, "verdicts")
    } == expected


def test_interrupted_upsert_resumes_with_remaining_years(
    spark, run, rough, tmp_path, monkeypatch
):
    original_merge, batch_ids = MergeTable.merge, []

    def fail_on_third_merge(self, batch, batch_id):
        batch_ids.append(batch_id)
        if len(batch_ids) == 3:
            raise InterruptedError
        original_merge(self, batch, batch_id)

    expected = run(loads.enrollment_upsert)[0].collect()
    monkeypatch.setattr(MergeTable, "merge", fail_on_third_merge)
    with pytest.raises(InterruptedError):
        loads.enrollment_upsert(spark, rough, str(tmp_path))
    assert (
        0
        < loads.get_current_records_table(spark, str(tmp_path / "records"))
        .read()
        .count()
        < len(expected)
    )
    assert_rows_equal(loads.enrollment_upsert(spark, rough, str(tmp_path)), expected)
    assert batch_ids == sorted(batch_ids) and len(batch_ids) == len(set(batch_ids)) + 1
    rejected = [
        (r["row_id"],)
        for r in read_table_rows(rough, "enrollment")
        if None in map(r.get, loads.RECORD_KEY)
    ]
    assert_rows_equal(
        read_report(spark, str(tmp_path / "quarantine")).select("row_id"), rejected
    )
