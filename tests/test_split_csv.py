"""Tests for reading CSV files in byte-range splits, using synthetic edge-case and corrupt files."""

import csv
import io
import random
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from rollbook import sources
from rollbook.reports.loads import large_extract_load
from rollbook.sources.folders import HIDDEN_FILE_MESSAGE
from rollbook.storage import read_report
from tests.builders import cells_from_rows, workbook, write_files
from tests.by_hand import parse_csv_rows
from tests.comparing import assert_rows_equal

ENCODINGS = {"utf-8": "utf-8-sig", "cp1252": "cp1252"}


def to_csv_text(rows):
    buffer = io.StringIO(newline="")
    csv.writer(buffer).writerows(rows)
    return buffer.getvalue()


@pytest.mark.parametrize(
    ("encoding", "split_bytes"), [("utf-8", 1), ("cp1252", 7), ("utf-8", 10_000)]
)
def test_split_records_match_stdlib_on_random_text_for_any_split_size(
    spark, tmp_path, encoding, split_bytes
):
    rng = random.Random(split_bytes)
    alphabet = [*'aé€,,"""\n\r', "\r\n"]
    texts = {
        f"f{n}": "".join(rng.choices(alphabet, k=rng.randint(0, 80)))
        for n in range(300)
    }
    files = {
        name: f'A "title\r\n{text}'.encode(ENCODINGS[encoding])
        for name, text in texts.items()
    }
    listing = sources.list_files(
        spark, write_files(tmp_path, {**files, "empty": b"", "title": b"only"})
    )
    headers_df, records_df = sources.split_records(listing, encoding, 1, split_bytes)
    expected = [
        (name, n, row)
        for name, text in texts.items()
        for n, row in enumerate(parse_csv_rows(text))
    ]
    assert_rows_equal(
        records_df.drop("header", "error"), [row for row in expected if row[1]]
    )
    assert_rows_equal(
        headers_df.select("file_path", F.size("header")),
        [(name, len(row)) for name, n, row in expected if not n],
    )


@pytest.mark.parametrize("encoding", ENCODINGS)
def test_large_file_is_split_across_tasks(spark, tmp_path, encoding):
    rows = [[f"00{n}", f'"Zoë – {n}"\n,\\', "", f" {n} "] for n in range(1, 5001)]
    rows[77][1], rows[78], rows[79] = (
        '1,"x"\r\n' * 9000,
        ["short"],
        [*"long", "surplus"],
    )
    content = ("Title\r\n" + to_csv_text([["ID", "Note", "Note", ""], *rows])).encode(
        ENCODINGS[encoding]
    )
    input_dir = write_files(tmp_path / "in", {"extract.csv": content})
    output_dir = str(tmp_path / "out")
    loaded_df = large_extract_load(
        spark, input_dir, output_dir, encoding=encoding, title_lines=1, split_bytes=4096
    )
    column_names = ["ID", "Note", "Note.1", "Unnamed: 3"]
    expected_cells = [
        [(name, field or None) for name, field in zip(column_names, row + [""] * 3)]
        for row in rows
    ]
    assert_rows_equal(loaded_df, enumerate(expected_cells, 1))

    written_df = read_report(spark, f"{output_dir}/records")
    assert written_df.columns == ["record_no", *column_names, "ragged_fields"]
    assert_rows_equal(
        written_df.select("record_no", "ragged_fields").dropna(),
        [(79, rows[78]), (80, rows[79])],
    )
    assert (
        written_df.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
        < len(rows) / 2
    )


@pytest.mark.parametrize("encoding", ENCODINGS)
def test_file_selection_and_schema_are_consistent_across_encodings(
    spark, tmp_path, encoding
):
    header = "n,,n,n.1,N,day,at\n"
    files = {
        "2024/a.csv": header + "1,é,1.5,true,x,2024-02-29,2024-02-29\n",
        "2025/_late.csv": header + "2,,,,2025-13-01,2025-01-31,2025-01-31 08:30:00\n",
        "2025/notes.txt": "stray",
        "other.csv": "stray\n1",
    }
    input_dir = write_files(
        tmp_path, {name: text.encode(encoding) for name, text in files.items()}
    )
    inferred_df = sources.scan_csv(spark, f"{input_dir}/20*/*.csv", encoding=encoding)
    assert inferred_df.columns == [
        "n",
        "Unnamed: 1",
        "n.1",
        "n.1.1",
        "N (2)",
        "day",
        "at",
    ]
    expected = [
        (1, "é", 1.5, True, "x", date(2024, 2, 29), datetime(2024, 2, 29)),
        (
            2,
            None,
            None,
            None,
            "2025-13-01",
            date(2025, 1, 31),
            datetime(2025, 1, 31, 8, 30),
        ),
    ]
    assert_rows_equal(inferred_df, expected)
    renamed_df = sources.scan_csv(
        spark, f"{input_dir}/2024", "id int, label string, day date", encoding=encoding
    )
    assert_rows_equal(renamed_df, [(1, "é", date(2024, 2, 29))])


def test_scan_csv_raises_on_missing_file_or_wrong_encoding(spark, tmp_path):
    input_dir = write_files(tmp_path, {"a.csv": b"id\n" + b"1\n" * 50 + b"\xff\n"})
    with pytest.raises(FileNotFoundError):
        sources.scan_csv(spark, f"{input_dir}/b.csv")
    with pytest.raises(ValueError, match="single-byte"):
        sources.scan_csv(spark, input_dir, encoding="utf-16")
    with pytest.raises(SparkRuntimeException, match="a.csv: not valid utf-8"):
        sources.scan_csv(spark, input_dir, "id int", split_bytes=10).collect()


@pytest.mark.parametrize("fmt", ["csv", "xlsx"])
def test_scan_folder_assigns_unique_names_to_blank_and_duplicate_headers(
    spark, tmp_path, fmt
):
    rows = [["id", None, "id", "file_stem"], ["1", "2", "3", "4"]]
    content = (
        to_csv_text(rows).encode()
        if fmt == "csv"
        else workbook({"S": cells_from_rows(*rows)})
    )
    row = sources.scan_folder(
        spark, write_files(tmp_path, {f"a.{fmt}": content}), fmt
    ).first()
    expected = {
        "id": "1",
        "Unnamed: 1": "2",
        "id.1": "3",
        "file_stem (2)": "4",
        "file_stem": "a",
    }
    assert expected.items() <= row.asDict().items()


def test_scan_folder_reports_hidden_parquet_files(spark, tmp_path):
    pq.write_table(pa.table({"id": [1]}), tmp_path / "_x.parquet")
    assert_rows_equal(
        sources.scan_folder(spark, str(tmp_path), "parquet"),
        [("_x", HIDDEN_FILE_MESSAGE)],
    )
    pq.write_table(pa.table({"id": [2]}), tmp_path / "y.parquet")
    assert_rows_equal(
        sources.scan_folder(spark, str(tmp_path), "parquet"),
        [(None, "_x", HIDDEN_FILE_MESSAGE), (2, "y", None)],
    )
