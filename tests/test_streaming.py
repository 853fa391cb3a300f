"""Streams give the batch answer whatever the arrival order, and across crashes and restarts."""

from datetime import timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rollbook.statements import load_sql_statement
from rollbook.storage import EditionLog
from rollbook.streaming import aid, downloads, enrollment, follow
from rollbook.streaming.runner import SourceRewrittenError
from tests.builders import NOON
from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    read_table_rows,
)

SOURCES = {
    enrollment.stream_term_headcounts: "enrollment",
    enrollment.stream_current_students: "enrollment",
    enrollment.stream_daily_changes: "enrollment",
    aid.stream_aid_reconciliation: "aid_records",
    downloads.stream_review_readiness: "export_files",
}


@pytest.mark.parametrize("job", SOURCES, ids=lambda job: job.__name__)
def test_a_crash_inside_a_batch_loses_and_repeats_nothing(
    spark, rough, tmp_path, monkeypatch, job
):
    rows = pq.read_table(f"{rough}/{SOURCES[job]}.parquet")
    inbox = tmp_path / f"{SOURCES[job]}.parquet"
    out = str(tmp_path / "out")
    inbox.mkdir()
    pq.write_table(rows[len(rows) // 2 :], inbox / "first.parquet")
    commit, commits = EditionLog.commit, count()

    def crash_after_the_first(*arguments):
        commit(*arguments)
        if next(commits) == 0:
            raise InterruptedError

    monkeypatch.setattr(EditionLog, "commit", crash_after_the_first)
    with pytest.raises(StreamingQueryException):
        job(spark, str(tmp_path), out)
    pq.write_table(rows[: len(rows) // 2], inbox / "second.parquet")
    assert_matches_sql(
        job(spark, str(tmp_path), out), connect_duckdb(rough), load_sql_statement(job)
    )

    (inbox / "first.parquet").write_bytes(
        b"made-up damage: a finished file is not read again"
    )
    assert_matches_sql(
        job(spark, str(tmp_path), out), connect_duckdb(rough), load_sql_statement(job)
    )


def test_a_single_file_may_grow_but_not_lose_rows(spark, rough, tmp_path):
    job = enrollment.stream_term_headcounts
    rows = pq.read_table(f"{rough}/enrollment.parquet")
    for count in (len(rows) // 2, len(rows)):
        pq.write_table(rows[:count], tmp_path / "enrollment.parquet")
        result = job(spark, str(tmp_path), str(tmp_path / "out"), batches=1)
    assert_matches_sql(result, connect_duckdb(rough), load_sql_statement(job))
    pq.write_table(rows[len(rows) // 2 :], tmp_path / "enrollment.parquet")
    with pytest.raises(SourceRewrittenError):
        job(spark, str(tmp_path), str(tmp_path / "out"))


def test_a_ledger_can_follow_a_running_stream(spark, rough, tmp_path):
    ledger = downloads.FolderReadiness(spark, str(tmp_path / "out"))
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    query = follow(
        spark.readStream.schema(ledger.schema).parquet(str(inbox)),
        ledger,
        every="1 second",
    )
    try:
        assert ledger.result().isEmpty()
        (inbox / "files.parquet").hardlink_to(f"{rough}/export_files.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(
        ledger.result(),
        connect_duckdb(rough),
        load_sql_statement(downloads.stream_review_readiness),
    )


def test_rows_without_a_student_are_quarantined(spark, run, rough):
    _, out = run(enrollment.stream_current_students)
    rejected = (
        enrollment.CurrentStudents(spark, out.path("students")).quarantine().read()
    )
    expected = [
        (row["row_id"],)
        for row in read_table_rows(rough, "enrollment")
        if row["student_id"] is None
    ]
    assert_rows_equal(rejected.select("row_id"), expected)


def test_an_award_is_cleared_only_by_a_posting_within_seven_days(
    spark, table, tmp_path
):
    ledger = aid.OpenAwards(spark, str(tmp_path))
    week = timedelta(7)
    tick = timedelta(microseconds=1)

    def batch(origin, *postings):
        return table(
            ledger.schema,
            *((student, 2025, 1, origin, None, at) for student, at in postings),
        )

    ledger.apply(batch("warehouse", (1, NOON), (2, NOON - tick)), 0)
    ledger.apply(
        batch("aid_office", *((student, NOON) for student in (1, 2, 3, 3, 4, None))), 1
    )
    assert_rows_equal(
        ledger.result().select("student_id", "copies"), [(2, 1), (3, 2), (4, 1)]
    )
    ledger.apply(batch("warehouse", (3, NOON + week), (4, NOON + week + tick)), 2)
    assert_rows_equal(ledger.result().select("student_id", "copies"), [(2, 1), (4, 1)])
    assert ledger.quarantine().read().count() == 1


def test_a_change_stops_being_late_when_its_timely_load_turns_up(
    spark, table, tmp_path
):
    ledger = enrollment.DailyChanges(spark, str(tmp_path))
    for batch_id, (hours, late) in enumerate([(49, 1), (48, 0), (900, 0)]):
        load = (
            None,
            "2025 Spring",
            None,
            "Withdrew",
            NOON,
            NOON + timedelta(hours=hours),
        )
        ledger.apply(table(ledger.schema, load), batch_id)
        assert_rows_equal(ledger.result(), [(NOON.date(), 1, 1, late, batch_id)])
