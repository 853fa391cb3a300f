"""Test CSV jobs against the standard library's CSV reader. The edge-case files are synthetic."""

from collections import Counter, defaultdict

import pytest

from rollbook.reports import tracking
from rollbook.reports.graduate_survey import survey_template_questions
from rollbook.storage import Outputs
from tests.builders import write_files
from tests.by_hand import parse_csv_rows, read_exported_csv, drive
from tests.comparing import assert_rows_equal, read_table_rows

EDGE_CASE_RETURNS = {
    "tracking/empty.csv": b"",
    "tracking/latin.csv": b"Found\ncaf\xe9\n",
    "tracking/header only.csv": b"Found,College Name\r\n",
    "tracking/a+b 5%.v2.csv": b'\xef\xbb\xbfCollege Name,Found\n\n"x\r\ny", Y\nshort\n1,2,3\n,\n,\n"cut',
}


@pytest.fixture(scope="module")
def returns(rough, tmp_path_factory):
    """Return a folder of tracking return files and its records as `(path, record_no, fields or None)`."""
    files = {**drive(rough, "tracking/", ".csv"), **EDGE_CASE_RETURNS}
    records = []
    for path, content in files.items():
        try:
            header, *rows = parse_csv_rows(content.decode("utf-8-sig")) or [[]]
        except UnicodeDecodeError:
            continue
        for record_no, row in enumerate(rows, 1):
            fields = tuple(
                dict(zip(header, row)).get(name) or None
                for name in tracking.RETURN_FIELDS
            )
            records.append(
                (path, record_no, fields if len(row) == len(header) else None)
            )
    return write_files(tmp_path_factory.mktemp("drive"), files) + "/tracking", records


def test_tracking_returns_are_unioned_with_source_file_and_record_number(
    spark, rough, returns, tmp_path
):
    folder, records = returns
    expected = []
    for path, record_no, fields in records:
        requester, _, _, college, begin_date = fields or [None] * 5
        expected.append(
            (
                path,
                record_no,
                path.split("/")[-1][:-4],
                bool(fields),
                requester,
                college,
                begin_date,
            )
        )
    assert_rows_equal(
        tracking.csv_folder_stack(spark, rough, str(tmp_path), folder=folder), expected
    )
    file_counts = read_exported_csv(Outputs(spark, str(tmp_path), ""), "file_counts")
    assert Counter(
        {row["file_path"]: int(row["n_records"]) for row in file_counts}
    ) == Counter(r[0] for r in records)
    assert set(EDGE_CASE_RETURNS) <= {row["file_path"] for row in file_counts}


def test_tracking_returns_are_deduplicated_and_malformed_records_quarantined(
    spark, rough, returns, tmp_path
):
    folder, records = returns
    record_counts = Counter(fields for *_, fields in records if fields)
    deduped_df = tracking.tracking_file_unduplication(
        spark, rough, str(tmp_path), folder=folder
    )
    assert_rows_equal(deduped_df, [(*fields, n) for fields, n in record_counts.items()])
    outputs = Outputs(spark, str(tmp_path), "")
    assert len(read_exported_csv(outputs, "unduplicated")) == len(record_counts)
    quarantined = {
        (row.file_path, row.record_no) for row in outputs.read("quarantine").collect()
    }
    assert {row for row in quarantined if row[1]} == {
        (path, n) for path, n, fields in records if not fields
    }
    assert ("tracking/latin.csv", None) in quarantined


def test_destinations_count_distinct_applicants(spark, rough, returns):
    has_offer = defaultdict(bool)
    applicants_by_college = defaultdict(set)
    for row in read_table_rows(rough, "applications"):
        has_offer[row["student_id"]] |= row["offer_flag"] == 1
    for requester, found_flag, college_code, *_ in filter(
        None, (fields for *_, fields in returns[1])
    ):
        if (
            found_flag == "Y"
            and college_code
            and (requester or "").isdigit()
            and int(requester) in has_offer
        ):
            applicants_by_college[college_code].add(int(requester))
    expected = [
        (c, sum(has_offer[s] for s in ids), sum(not has_offer[s] for s in ids))
        for c, ids in applicants_by_college.items()
    ]
    assert expected
    assert_rows_equal(tracking.applicant_destinations(spark, rough), expected)


def test_template_questions_are_read_per_column(spark, rough, tmp_path):
    edge_case_files = {
        "survey/short.csv": b"title\nF1,F2\na,b\n",
        "survey/undefined byte.csv": b"title\nF1\na\nb\n\x81\n",
        "survey/ragged.csv": b'an "open\r\nF1,F2,F3\r\n\r\na\r\nb\r\n" Master\x92s, \x96 caf\xe9\n",\r\n',
    }
    files, expected = {**drive(rough, "survey/", ".csv"), **edge_case_files}, []
    for path, content in files.items():
        try:
            header, _, _, questions, *_ = parse_csv_rows(
                content.decode("cp1252").partition("\n")[2]
            )
        except ValueError:
            continue
        padded_questions = questions + [""] * len(header)
        expected += [
            (path, n + 1, name, padded_questions[n] or None)
            for n, name in enumerate(header)
        ]
    outputs = Outputs(spark, str(tmp_path / "out"), "")
    folder = write_files(tmp_path, files) + "/survey"
    assert_rows_equal(
        survey_template_questions(spark, rough, outputs.folder, folder=folder), expected
    )
    unreadable_paths = {
        row["file_path"] for row in read_exported_csv(outputs, "unreadable_files")
    }
    assert unreadable_paths == set(files) - {row[0] for row in expected}
