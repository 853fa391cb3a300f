from datetime import datetime
from decimal import Decimal
from itertools import product

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from rollbook import storage
from rollbook.storage import EditionLog, MergeTable
from tests.by_hand import sheet_rows
from tests.comparing import assert_rows_equal

EDGE_CASE_VALUES = [
    None,
    "",
    " ",
    "a\r\nb",
    "\r",
    '"',
    'a"b',
    "\\",
    '\\"',
    "\\N",
    "#x",
    "\t",
    ",",
    "\xa0é ",
    "null",
    "007",
]
SECTIONS_SCHEMA = "section string, n int"


def snapshot_files(directory):
    return {path: path.read_bytes() for path in directory.rglob("*") if path.is_file()}


def inject_failure(df):
    return df.repartition(2).filter(F.isnull(F.assert_true(F.col("n") < 0)))


@pytest.mark.parametrize("sep, header", [(",", True), ("\t", False)])
def test_delimited_round_trip_is_lossless(spark, table, tmp_path, sep, header):
    typed_values = (2**62, Decimal("-0.10"), datetime(2024, 3, 10, 2, 30, 0, 123456))
    rows = [(a, *typed_values, b) for a, b in product(EDGE_CASE_VALUES, repeat=2)]
    source_df = table(
        "a string, n long, amount decimal(12,2), at timestamp_ntz, b string", *rows
    )
    storage.write_delimited(source_df, str(tmp_path / "out"), sep, header)
    assert_rows_equal(
        storage.read_delimited(
            spark, str(tmp_path / "out"), source_df.schema, sep, header
        ),
        rows,
    )


def test_section_names_support_arbitrary_strings(spark, table, tmp_path):
    rows = [
        (name, n)
        for n, name in enumerate([*EDGE_CASE_VALUES, "a/b=c", "..", "x" * 400])
    ]
    path = str(tmp_path / "report [1]")
    storage.write_report(table(SECTIONS_SCHEMA, *rows), path, "section")
    assert_rows_equal(storage.read_report(spark, path), rows)
    assert_rows_equal(storage.read_report(spark, path, {"section": ""}), [("", 1)])
    assert_rows_equal(storage.read_report(spark, path, {"section": None}), [(None, 0)])


def test_replace_sections_does_not_modify_existing_files(spark, table, tmp_path):
    storage.write_report(
        table(SECTIONS_SCHEMA, ("a", 1), ("b", 2), (None, 3), ("d", 4)),
        str(tmp_path),
        "section",
    )
    original_files = snapshot_files(tmp_path)
    for _ in range(2):
        cleared_sections_df = table("section string", (None,))
        storage.replace_sections(
            table(SECTIONS_SCHEMA, ("b", 5), ("c", 6), ("c", 6)),
            str(tmp_path),
            "section",
            cleared_sections_df,
        )
        assert_rows_equal(
            storage.read_report(spark, str(tmp_path)),
            [("a", 1), ("b", 5), ("c", 6), ("c", 6), ("d", 4)],
        )
    storage.replace_sections(
        table(SECTIONS_SCHEMA),
        str(tmp_path),
        "section",
        table("section string", ("c",), ("d",)),
    )
    assert_rows_equal(storage.read_report(spark, str(tmp_path)), [("a", 1), ("b", 5)])
    assert original_files.items() <= snapshot_files(tmp_path).items()


def test_reruns_do_not_accumulate_live_editions(spark, table, tmp_path):
    for n in range(3):
        storage.replace_sections(
            table(SECTIONS_SCHEMA, ("a", n), (None, n)), str(tmp_path), "section"
        )
    assert_rows_equal(storage.read_report(spark, str(tmp_path)), [("a", 2), (None, 2)])
    assert len(EditionLog(spark, str(tmp_path)).live) == 1


@pytest.mark.parametrize("reports", [3, 1001])
def test_each_report_gets_own_partition_regardless_of_cardinality(
    spark, table, tmp_path, reports
):
    reports_df = spark.range(reports).selectExpr(
        "string(id) AS section", "explode(array(1, 2)) AS n"
    )
    storage.write_report(reports_df, str(tmp_path), "section", order_by="n")
    partition_dirs = {part_file.parent.name for part_file in tmp_path.rglob("part-*")}
    assert partition_dirs == {f"by_section={number}" for number in range(reports)}
    storage.replace_sections(
        table(SECTIONS_SCHEMA, ("2", 5)), str(tmp_path), "section", order_by="n"
    )
    assert_rows_equal(
        storage.read_report(spark, str(tmp_path), {"section": "2"}), [("2", 5)]
    )
    assert_rows_equal(
        storage.read_report(spark, str(tmp_path), {"section": "1", "n": 2}), [("1", 2)]
    )


def test_replace_sheets_overwrites_only_specified_reports(spark, table, tmp_path):
    def overwrite_reports(*rows):
        df = table("report string, sheet string, cells array<string>", *rows)
        storage.replace_sheets(
            df, str(tmp_path), ["report", "sheet"], "cells", df.select("report")
        )

    overwrite_reports(
        ("a/é", "one", ["old"]), ("a/é", "two", ["old"]), ("b & c", None, ["stays"])
    )
    overwrite_reports(("a/é", "one", ["new"]))
    contents = storage.binder_contents(spark, str(tmp_path)).collect()
    sheets = {
        (row.report, row.sheet): sheet_rows(tmp_path / row.folder) for row in contents
    }
    assert sheets == {("a/é", "one"): [["new"]], ("b & c", None): [["stays"]]}


def test_failed_write_preserves_last_committed_report(spark, table, tmp_path):
    storage.write_report(table(SECTIONS_SCHEMA, ("a", 1)), str(tmp_path))
    with pytest.raises(SparkRuntimeException):
        storage.write_report(
            inject_failure(table(SECTIONS_SCHEMA, ("b", 2))), str(tmp_path)
        )
    assert_rows_equal(storage.read_report(spark, str(tmp_path)), [("a", 1)])
    storage.write_report(table(SECTIONS_SCHEMA, ("c", 3)), str(tmp_path))
    assert_rows_equal(storage.read_report(spark, str(tmp_path)), [("c", 3)])


def test_conflicting_concurrent_commit_is_rejected(spark, tmp_path):
    first_writer = EditionLog(spark, str(tmp_path))
    second_writer = EditionLog(spark, str(tmp_path))
    first_writer.commit([first_writer.draft()])
    with pytest.raises(FileExistsError):
        second_writer.commit([second_writer.draft()])


def test_write_sheets_preserves_columns_and_row_order_across_part_files(
    table, tmp_path, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    long_sheet = [
        ["h1", "h2"],
        *([text or "", str(n)] for n, text in enumerate(EDGE_CASE_VALUES * 9)),
    ]
    short_sheet = [["only"], [""], [" "]]
    lines = [
        (name, n, cells)
        for name, rows in (("a", long_sheet), ("b", short_sheet))
        for n, cells in enumerate(rows)
    ]
    source_df = table("sheet string, n int, cells array<string>", *reversed(lines))
    storage.write_sheets(source_df, str(tmp_path / "out"), "sheet", "n")
    assert len(list(tmp_path.glob("out/by_sheet=a/part-*"))) > 1
    assert sheet_rows(tmp_path / "out/by_sheet=a") == long_sheet
    assert sheet_rows(tmp_path / "out/by_sheet=b") == short_sheet


def test_merge_table_applies_batches_idempotently_and_compacts_them(
    spark, table, tmp_path
):
    def open_sums_table():
        return MergeTable(
            spark,
            str(tmp_path),
            "k int, n long",
            lambda df: df.groupBy("k").agg(F.sum("n").alias("n")),
        )

    assert open_sums_table().read().isEmpty()
    for batch_id in [0, 1, 1, 2, 3, 4, 0]:
        open_sums_table().merge(table("n long, k int", (1, 7), (1, batch_id)), batch_id)
    with pytest.raises(SparkRuntimeException):
        open_sums_table().merge(inject_failure(table("k int, n long", (7, 1))), 5)
    assert_rows_equal(open_sums_table().read(), [(7, 5), *((k, 1) for k in range(5))])
    assert open_sums_table().merged_batches() == set("01234")
    assert len(EditionLog(spark, str(tmp_path)).live) < 5
