"""Tests for writing many small sheets and reading them back."""

import pytest
from pyspark import TaskContext

from rollbook.reports.catalog_sheets import read_catalog
from rollbook.storage import delimited, replace_sheets, sheet_files, write_sheets
from tests.by_hand import sheet_rows
from tests.comparing import assert_rows_equal, get_physical_plan


@pytest.fixture
def lines(spark):
    return spark.range(60).selectExpr(
        "nullif(id % 3, 2) AS sheet", "id", "array(string(id), 'é,') AS cells"
    )


def test_sheet_partition_contains_only_its_own_part_files(lines, tmp_path, monkeypatch):
    monkeypatch.setattr(delimited, "RECORDS_PER_FILE", 4)
    write_sheets(lines, str(output_dir := tmp_path / "100% [new]"), "sheet", "id")
    for first_id, partition_value in enumerate(
        ["0", "1", "__HIVE_DEFAULT_PARTITION__"]
    ):
        partition_dir = output_dir / f"by_sheet={partition_value}"
        assert sheet_rows(partition_dir) == [
            [str(n), "é,"] for n in range(first_id, 60, 3)
        ]
        assert set(partition_dir.iterdir()) == set(partition_dir.glob("part-*"))
        assert (
            max(
                len(part_file.read_bytes().splitlines())
                for part_file in partition_dir.iterdir()
            )
            == 4
        )
    with pytest.raises(FileExistsError):
        write_sheets(lines, str(output_dir), "sheet", "id")


def test_task_retry_does_not_duplicate_rows(lines, tmp_path, monkeypatch):
    def fail_first_attempt(
        batches, original_write=sheet_files.write_batches, **options
    ):
        yield from original_write(batches, **options)
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made-up loss of a task")

    monkeypatch.setattr(sheet_files, "write_batches", fail_first_attempt)
    write_sheets(lines, str(tmp_path / "out"), "sheet", "id")
    assert sheet_rows(tmp_path / "out/by_sheet=1") == [
        [str(n), "é,"] for n in range(1, 60, 3)
    ]


def test_read_catalog_does_not_broadcast_lines(spark, table, tmp_path):
    cells = [["Table 1", "Row", "Term"], ["Table 1", "1", "Fall"]]
    schema = "report string, sheet string, n int, cells array<string>"
    lines_df = table(schema, *(("aid", "E1", *line) for line in enumerate(cells)))
    replace_sheets(
        lines_df, str(tmp_path), ["report", "sheet"], "n", lines_df.select("report")
    )
    catalog_df = read_catalog(spark, str(tmp_path))
    assert "Broadcast" not in get_physical_plan(catalog_df)
    assert_rows_equal(catalog_df, [("aid", "E1", 1, [("Term", "Fall")])])
