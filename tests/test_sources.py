"""Tests for the file readers, using synthetic edge-case and corrupt files."""

import html
import os
import random
from datetime import timedelta, timezone
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import DecimalType, LongType

from rollbook import sources
from rollbook.functions.markup import decode_entities
from rollbook.sources import files as drive
from tests.builders import (
    FILES_SCHEMA,
    NOON,
    PAGES_SCHEMA,
    RawCell,
    cells_from_rows,
    workbook,
    write_files,
)
from tests.by_hand import parse_csv_rows
from tests.comparing import assert_rows_equal

SITE = "https://portal.example/a/"


@pytest.fixture
def files(table):
    return lambda **contents: table(
        FILES_SCHEMA, *((name, NOON, data) for name, data in contents.items())
    )


@pytest.fixture
def page(table):
    return lambda markup: table(PAGES_SCHEMA, (f"{SITE}index", NOON, markup))


def test_csv_records_match_stdlib_on_random_text(files):
    rng = random.Random(5)
    alphabet = ["a", "é", " ", ",", ",", '"', '"', "\n", "\r\n", "\\"]
    texts = {
        f"f{n}": "".join(rng.choices(alphabet, k=rng.randint(0, 25)))
        for n in range(500)
    }
    records_df = sources.csv_records(
        files(**{name: text.encode("utf-8-sig") for name, text in texts.items()})
    )
    expected = [
        (name, parse_csv_rows(text)[0], n, row)
        for name, text in texts.items()
        for n, row in enumerate(parse_csv_rows(text))
        if n
    ]
    assert_rows_equal(records_df.dropna(subset="record_no").drop("error"), expected)


def test_long_field_is_not_truncated(files):
    field = 'x"\n,' * 100_000
    text = 'h\n"' + field.replace('"', '""') + '"'
    assert sources.csv_records(files(f=text.encode())).first().fields == [field]


@pytest.mark.parametrize(
    "encoding, content", [("utf-8", b"h\n\xff"), ("cp1252", b"h\n\x81")]
)
def test_undecodable_file_returns_error_row(files, encoding, content):
    assert_rows_equal(
        sources.csv_records(files(f=content), encoding),
        [("f", None, None, None, f"not valid {encoding}")],
    )


def test_scan_csv(spark, tmp_path):
    legacy_content = "title\r\nid,label\r\n007,Master’s – all\r\n".encode("cp1252")
    write_files(
        tmp_path,
        {"legacy.csv": legacy_content, "plain.csv": b'id,label\n007,"a\n""b"""\n'},
    )
    plain_path = str(tmp_path / "plain.csv")
    legacy_path = str(tmp_path / "legacy.csv")
    assert_rows_equal(sources.scan_csv(spark, plain_path), [(7, 'a\n"b"')])
    assert_rows_equal(
        sources.scan_csv(spark, plain_path, all_strings=True), [("007", 'a\n"b"')]
    )
    assert_rows_equal(
        sources.scan_csv(spark, legacy_path, encoding="cp1252", skip_rows=1),
        [(7, "Master’s – all")],
    )
    assert_rows_equal(
        sources.scan_csv(spark, legacy_path, None, True, "cp1252", 1),
        [("007", "Master’s – all")],
    )
    assert_rows_equal(
        sources.scan_csv(spark, legacy_path, "id int", encoding="cp1252", skip_rows=1),
        [(7,)],
    )


@pytest.mark.parametrize("fmt", ["csv", "xlsx", "parquet"])
def test_scan_folder_unions_files_by_column_name(spark, tmp_path, fmt):
    contents = {
        "low income+100%": [["id", "name"], ["1", "a"]],
        "v1.2": [["extra", "id"], ["x", "2"]],
    }
    for stem, rows in contents.items():
        path = tmp_path / f"{stem}.{fmt}"
        if fmt == "parquet":
            pq.write_table(pa.Table.from_pylist([dict(zip(*rows))]), path)
        else:
            text = "\n".join(map(",".join, rows))
            path.write_bytes(
                text.encode()
                if fmt == "csv"
                else workbook({"S": cells_from_rows(*rows)})
            )
    (tmp_path / "notes.txt").write_text("stray")
    union_df = sources.scan_folder(spark, str(tmp_path), fmt).select(
        "file_stem", "id", "name", "extra"
    )
    assert_rows_equal(
        union_df, [("low income+100%", "1", "a", None), ("v1.2", "2", None, "x")]
    )


def test_ragged_records_parse_consistently_across_encodings(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"a.csv": b"n,share,ok\n1,.5,TRUE\n2\n3,1e3,false,surplus\n"}
    )
    for encoding in ("utf-8", "cp1252"):
        df = sources.scan_csv(spark, input_dir, encoding=encoding)
        assert_rows_equal(df, [(1, 0.5, True), (2, None, None), (3, 1000.0, False)])


def test_scan_folder_keeps_ragged_records_and_reports_unreadable_files(spark, tmp_path):
    input_dir = write_files(
        tmp_path,
        {"a.csv": b"id,name\n1,x\n2\n", "_bad.csv": b"\xff", "cut.xlsx": b"PK"},
    )
    expected = [
        ("1", "x", "a", True, ["1", "x"], None),
        ("2", None, "a", False, ["2"], None),
        (None, None, "_bad", None, None, "not valid utf-8"),
    ]
    assert_rows_equal(sources.scan_folder(spark, input_dir, "csv"), expected)
    assert (
        sources.scan_folder(spark, input_dir, "xlsx")
        .first()
        .read_error.startswith("BadZipFile")
    )


@pytest.mark.parametrize("entries_per_task", [1, 10_000])
def test_scan_files_includes_hidden_and_empty_files_with_modification_time(
    spark, tmp_path, monkeypatch, entries_per_task
):
    monkeypatch.setattr(drive, "ENTRIES_PER_TASK", entries_per_task)
    contents = {
        "_late.csv": b"a",
        "_2024/b.csv": b"b",
        ".c/é 5%/d.csv": b"",
        "e.csv.gz": b"as it is",
    }
    input_dir = write_files(
        tmp_path / "a b%20", {**contents, "_SUCCESS": b"", ".e.crc": b"x"}
    )
    for name in contents:
        os.utime(
            f"{input_dir}/{name}", (0, NOON.replace(tzinfo=timezone.utc).timestamp())
        )
    assert_rows_equal(
        sources.scan_files(spark, input_dir),
        [(name, NOON, data) for name, data in contents.items()],
    )


def test_scan_workbooks_reads_all_cell_types_and_reports_corrupt_files(spark, tmp_path):
    cells = {
        "A1": " padded ",
        "AA1": RawCell(
            't="inlineStr"><is><r><t>ri</t></r><r><t>ch</t></r><rPh><t>no</t></rPh></is>'
        ),
        "B3": RawCell("><f>1/4</f><v>2.5E-1</v>"),
        "C3": False,
        "D3": RawCell('t="e"><v>#N/A</v>'),
        "E3": RawCell('t="str"><f>A1</f><v>result</v>'),
        "F3": "",
    }
    valid_xlsx = workbook({"First": cells, "Empty": {}, "Last": {"A2": 7}})
    corrupt_files = {
        "cut.xlsx": valid_xlsx[:200],
        "a+b 5%/empty.xlsx": b"",
        "bad.xlsx": workbook({"S": {"A1": RawCell("><")}}),
    }
    input_dir = write_files(
        tmp_path / "drive & co",
        {"sub/ok.xlsx": valid_xlsx, "notes.txt": b"x", **corrupt_files},
    )
    expected = [
        (1, 1, 1, "First", "text", " padded "),
        (1, 1, 27, "First", "text", "rich"),
        (1, 3, 2, "First", "number", "2.5E-1"),
        (1, 3, 3, "First", "boolean", "FALSE"),
        (1, 3, 4, "First", "error", "#N/A"),
        (1, 3, 5, "First", "text", "result"),
        (3, 2, 1, "Last", "number", "7"),
    ]
    error_rows = [
        (name, None, None, None, None, "unreadable", None) for name in corrupt_files
    ]
    assert_rows_equal(
        sources.scan_workbooks(spark, input_dir),
        [("sub/ok.xlsx", *row) for row in expected] + error_rows,
    )


def test_sheet_table_applies_schema_by_header_name(files):
    rows = [
        ["banner"],
        ["Amount", "Note", "ID"],
        ["filler"],
        [" 1.50 ", "x", 7],
        [None, "only"],
        [1.005, None, True],
    ]
    files_df = files(
        a=workbook({"Data": cells_from_rows(*rows)}),
        b=workbook({"Data": cells_from_rows([], ["ID"], [], [1])}),
    )
    rows_df = sources.workbook_rows(files_df, "Data")
    schema = {"ID": LongType(), "Amount": DecimalType(12, 2)}
    expected = [
        (4, 7, Decimal("1.50"), [], ["7", " 1.50 "]),
        (6, None, None, ["ID", "Amount"], ["TRUE", "1.005"]),
    ]
    assert_rows_equal(
        sources.sheet_table(rows_df, schema, 2, 1).drop("file_path", "sheet"), expected
    )
    assert sources.sheet_table(rows_df, schema, 2, 1, max_rows=2).count() == 1


def test_sheet_records_skips_overview_sheets_and_fills_blank_headers(files):
    sheets = {
        " Warnings ": cells_from_rows(["a"], ["b"], ["c"]),
        "E1": cells_from_rows(["about"], ["id"], [5, 6]),
        "E2": {"A3": 1},
    }
    rows_df = sources.workbook_rows(files(f=workbook(sheets)))
    records_df = sources.sheet_records(rows_df, 2, ["warnings"], {"about": ("A", 1)})
    expected = [
        ("E1", "id", "5", "about"),
        ("E1", "missing col name", "6", "about"),
        ("E2", "missing col name", "1", None),
    ]
    assert_rows_equal(
        records_df.select("sheet", "header", "content", "about"), expected
    )


def test_decode_entities_matches_stdlib(table):
    texts = [
        "&amp;lt;",
        "&#65;&#x1F600;&#x41",
        "&eacute;&nbsp x",
        "a & b &bogus; &",
        "O&#146;Neil &#150; a&nbspb &#x80;&#129;&#159; &copy=3 &notit; &notin;",
        "&#0;&#xD800;&#99999999999;",
        "",
    ]
    decoded_df = table("text string", *zip(texts)).select(
        "text", decode_entities("text")
    )
    assert dict(decoded_df.collect()) == {text: html.unescape(text) for text in texts}


def test_extract_links_returns_only_valid_anchors(page):
    markup = """<!-- <a href="no"> --><script>w("<a href='no'>")</script><a name=top><area href="no">
        <A data-href="no" title='href="no" >' HREF = 'one?a=1&amp;b=2&copy=3'><p title="<a href=no>">
        <a\nhref=../two><a href="#no"><a href="JavaScript:no()"><img alt="<!--"><a href=../two>"""
    links_df = sources.extract_links(page(markup)).drop("url")
    repeated_url = "https://portal.example/two"
    assert_rows_equal(
        links_df,
        [(1, f"{SITE}one?a=1&b=2&copy=3"), (2, repeated_url), (3, repeated_url)],
    )


def test_extract_embedded_source_uses_only_latest_fetch(table):
    old_fetch = (SITE, NOON, '<iframe src="list?c=old">')
    new_fetch = (SITE, NOON + timedelta(1), '<script src="list?c=new">')
    result_df = sources.extract_embedded_source(
        table(PAGES_SCHEMA, new_fetch, old_fetch, new_fetch), "list", "c"
    )
    assert_rows_equal(result_df, [(SITE, f"{SITE}list?c=new", "new")])


def test_extract_html_table_handles_nested_tables_and_omitted_end_tags(page):
    markup = """<!-- <table><tr><td>draft</table> --><TABLE summary="a > b"><thead><TR><TH>h1<TH>h2</thead>
        <tr class=x><td>&nbsp;0<b>07</b> </td><td>1 < 2 &lt;td&gt;<script>no</script></td><td></td></tr>
        <tr><td>in <table><tr><td>ner</td></tr></table> out</td></tr></table>
        <table><tr><td>second<tr><td>2</table>"""
    first_table_rows = [
        (["h1", "h2"], 1, ["007", "1 < 2 <td>", ""]),
        (["h1", "h2"], 2, ["in ner out"]),
    ]
    assert_rows_equal(
        sources.extract_html_table(page(markup)).drop("url"), first_table_rows
    )
    assert_rows_equal(
        sources.extract_html_table(page(markup), index=1).drop("url"),
        [(["second"], 1, ["2"])],
    )
