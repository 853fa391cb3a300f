"""Tests for delivery control totals and snapshot comparisons. Some files are corrupted on purpose."""

import math
import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from rollbook import operators as ops
from rollbook import storage
from rollbook.reports.controls import enrollment_restatements
from rollbook.storage.controls import SET_ASIDE
from tests.by_hand import read_exported_csv
from tests.comparing import assert_rows_equal

RECORDS_SCHEMA = "id long, term string, units double, note string, loaded int"


def test_control_totals_are_computed_in_single_write_pass_and_unaffected_by_retry(
    spark, tmp_path
):
    row_counter = spark.sparkContext.accumulator(0)
    path = str(tmp_path)

    def count_rows_and_fail_once(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() == 1
        ):
            raise ConnectionError("made-up loss of a task")

    df = spark.range(0, 1000, 1, 4).selectExpr(
        f"if(id % 10 = 0, NULL, {2**63 - 1} - id) AS id",
        "if(id % 2 = 0, NULL, '') AS note",
        "if(id % 4 = 0, NULL, map('k', double('nan'))) AS more",
    )
    totals = storage.deliver_with_totals(
        df.mapInArrow(count_rows_and_fail_once, df.schema), path, "id"
    )
    ids = [2**63 - 1 - n for n in range(1000) if n % 10]
    assert list(totals.values())[:8] == [
        1000,
        100,
        900,
        400,
        600,
        sum(ids),
        min(ids),
        max(ids),
    ]
    assert row_counter.value == 1000 and storage.recount_delivery(spark, path) == {}
    combined_df = storage.read_delivery(spark, path).union(
        storage.read_delivery(spark, path, SET_ASIDE)
    )
    assert ops.tables_equal(combined_df, df).first().is_equal


def test_recount_reports_mismatched_totals(spark, table, tmp_path):
    storage.deliver_with_totals(
        table("id long, name string", (1, "a"), (2, None)).coalesce(1),
        str(tmp_path),
        "id",
    )
    (part_file,) = tmp_path.glob("*/*/*.parquet")
    duplicate_file = Path(shutil.copy(part_file, part_file.with_name("copy.parquet")))
    mismatches = storage.recount_delivery(spark, str(tmp_path))
    assert (
        mismatches["n_delivered"] == (2, 4)
        and mismatches["id_total"] == (3, 6)
        and "max_id" not in mismatches
    )
    part_file.unlink()
    pq.write_table(pa.table({"id": [1, 2], "name": ["b", None]}), duplicate_file)
    assert list(storage.recount_delivery(spark, str(tmp_path))) == ["checksum"]


def test_empty_delivery_has_control_totals(spark, table, tmp_path):
    totals = storage.deliver_with_totals(table("id long"), str(tmp_path), "id")
    assert list(totals.values()) == [0, 0, 0, 0, 0, 0, None, None, 0]
    assert storage.recount_delivery(spark, str(tmp_path)) == {}


def test_compare_snapshots_reads_only_changed_partitions(spark, table, tmp_path):
    unchanged_rows = [
        (n, term, math.nan, None)
        for n in range(10, 60)
        for term in ("closed", "open", None)
    ]
    old_rows = [
        *unchanged_rows,
        (1, "open", 3.0, "a"),
        (2, "open", 4.0, "a"),
        (3, "open", 0.0, None),
        (4, "open", 1.0, None),
    ]
    new_rows = [
        *unchanged_rows,
        (1, "open", 4.0, "a"),
        (2, "open", 3.0, "b"),
        (3, "open", -0.0, ""),
        (None, "new", 1.0, None),
    ]
    paths = [str(tmp_path / name) for name in ("old", "new")]
    for load_id, (rows, path, n_buckets) in enumerate(
        zip((old_rows, new_rows), paths, (8, 16))
    ):
        snapshot_df = table(RECORDS_SCHEMA, *((*row, load_id) for row in rows))
        storage.write_snapshot(
            snapshot_df, path, ["id", "term"], "loaded", "term", n_buckets
        )

    changes_df, n_partitions, n_unchanged = storage.compare_snapshots(spark, *paths)
    expected = [
        (1, "open", "corrected", ["units"]),
        (2, "open", "corrected", ["note", "units"]),
        (3, "open", "corrected", ["note"]),
        (4, "open", "removed", []),
        (None, "new", "added", []),
    ]
    assert_rows_equal(changes_df.drop("old", "new"), expected)
    scanned_df = spark.read.parquet(*changes_df.inputFiles())
    assert n_partitions == 25 and n_unchanged >= 20 and scanned_df.count() < 80
    assert_rows_equal(scanned_df.select("term").distinct(), [("open",), ("new",)])
    assert storage.Snapshot(spark, paths[1]).read().count() == len(new_rows)

    changes_df, n_partitions, n_unchanged = storage.compare_snapshots(
        spark, paths[0], paths[0]
    )
    assert (
        n_partitions == n_unchanged
        and not changes_df.inputFiles()
        and changes_df.isEmpty()
    )


def test_compare_snapshots_allows_empty_input_and_new_columns_but_rejects_key_change(
    spark, table, tmp_path
):
    tables = {
        "empty": (table("id int, a int"), "id"),
        "old": (table("id int, a int", (1, 5), (2, None)), "id"),
        "new": (table("b int, id int", (5, 1), (None, 2)), "id"),
        "rekeyed": (table("id int, a int"), "a"),
    }
    for name, (df, key) in tables.items():
        storage.write_snapshot(df, str(tmp_path / name), key, buckets=1)

    def get_changes(old_name, new_name):
        comparison = storage.compare_snapshots(
            spark, str(tmp_path / old_name), str(tmp_path / new_name)
        )
        return comparison.changes.drop("old", "new")

    assert_rows_equal(get_changes("empty", "old"), [(1, "added", []), (2, "added", [])])
    assert_rows_equal(get_changes("old", "new"), [(1, "corrected", ["a", "b"])])
    with pytest.raises(ValueError, match="laid out differently"):
        get_changes("old", "rekeyed")


def test_restatements_are_reproducible_from_stored_snapshots(spark, run, made_up):
    result_df, outputs = run(enrollment_restatements)
    (partition_stats,) = read_exported_csv(outputs, "parts")
    assert (
        int(partition_stats["n_parts"]) / 2
        < int(partition_stats["n_unchanged"])
        < int(partition_stats["n_parts"])
    )
    rerun_df = enrollment_restatements(
        spark, made_up(), frozen=outputs.path("frozen"), current=outputs.path("current")
    )
    assert_rows_equal(rerun_df, result_df.collect())
