"""Simple, unoptimized reference parsers used to validate the Spark file readers."""

from __future__ import annotations

import csv
import io
import re
import zipfile
from collections import defaultdict
from functools import cache
from html.parser import HTMLParser
from pathlib import Path
from urllib.parse import urljoin
from xml.dom import minidom

from rollbook.codes import OVERVIEW_SHEETS
from rollbook.storage import current_folder
from tests.comparing import read_table_rows


def drive(
    folder: str, prefix: str, suffix: str, table: str = "export_files"
) -> dict[str, bytes]:
    """Return `{path: content}` for the files in a file table that match the prefix and suffix."""
    files = {row["file_path"]: row["content"] for row in read_table_rows(folder, table)}
    return {
        path: data
        for path, data in files.items()
        if path.startswith(prefix) and path.endswith(suffix)
    }


def parse_csv_rows(text: str) -> list[list[str]]:
    """Parse CSV text into rows, skipping empty lines."""
    return [row for row in csv.reader(io.StringIO(text, newline="")) if row]


def sheet_rows(folder: Path | str) -> list[list[str]]:
    """Read an exported sheet's rows by concatenating its part files in name order."""
    return parse_csv_rows(
        "".join(
            part.read_bytes().decode() for part in sorted(Path(folder).glob("part-*"))
        )
    )


def delivered(outputs, name: str) -> Path:
    """Return the directory containing the latest version of an output."""
    return Path(current_folder(outputs.spark, outputs.path(name)))


def read_exported_csv(outputs, name: str) -> list[dict[str, str]]:
    """Read the records of a CSV export in file order."""
    parts = [
        parse_csv_rows(part.read_bytes().decode())
        for part in sorted(delivered(outputs, name).glob("part-*"))
    ]
    return [dict(zip(rows[0], row)) for rows in parts for row in rows[1:]]


def read_workbook(
    content: bytes,
) -> dict[str, dict[tuple[int, int], tuple[str, str]]] | None:
    """Return `{sheet: {(row, column): (type, text)}}` in tab order, or None for a corrupt file."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return None

    def find_elements(part, tag):
        return minidom.parseString(archive.read(f"xl/{part}")).getElementsByTagName(tag)

    def get_text(node, tag):
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    has_strings = "xl/sharedStrings.xml" in archive.namelist()
    strings = (
        [get_text(item, "t") for item in find_elements("sharedStrings.xml", "si")]
        if has_strings
        else []
    )
    relationships = find_elements("_rels/workbook.xml.rels", "Relationship")
    parts = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    sheets = {}
    for sheet in find_elements("workbook.xml", "sheet"):
        cells = sheets[sheet.getAttribute("name")] = {}
        for cell in find_elements(parts[sheet.getAttribute("r:id")], "c"):
            letters, row = re.fullmatch(
                r"([A-Z]+)(\d+)", cell.getAttribute("r")
            ).groups()
            col = sum(
                (ord(letter) - 64) * 26**power
                for power, letter in enumerate(reversed(letters))
            )
            cell_type = cell.getAttribute("t")
            raw_value = get_text(cell, "v")
            if cell_type in ("s", "inlineStr", "str"):
                value = "text", (
                    strings[int(raw_value)]
                    if cell_type == "s"
                    else get_text(cell, "t") or raw_value
                )
            elif cell_type == "b":
                value = "boolean", str(raw_value == "1").upper()
            else:
                value = "error" if cell_type == "e" else "number", raw_value
            if value[1]:
                cells[int(row), col] = value
    return sheets


def read_sheet_texts(content: bytes) -> dict[str, dict[int, dict[int, str]]]:
    """Return `{sheet: {row: {column: text}}}`, or an empty dict for a corrupt file."""
    sheets = {}
    for sheet, cells in (read_workbook(content) or {}).items():
        rows = sheets[sheet] = {}
        for (row, col), (_, text) in sorted(cells.items()):
            rows.setdefault(row, {})[col] = text
    return sheets


@cache
def error_reports(folder: str) -> dict[str, dict[int, dict]]:
    """Return `read_sheet_texts` for each readable error workbook, keyed by report and version."""
    reports = defaultdict(dict)
    for path, content in drive(folder, "", "", "error_files").items():
        if (match := re.fullmatch(r"errors/(.+) v([1-9]\d*)\.xlsx", path)) and (
            sheets := read_sheet_texts(content)
        ):
            reports[match[1]][int(match[2])] = sheets
    return reports


def is_error_sheet(name: str) -> bool:
    """Return True unless the sheet is an overview sheet."""
    return name.strip().lower() not in OVERVIEW_SHEETS


def parse_error_records(rows: dict[int, dict[int, str]]):
    """Yield the row number, person key, data fields and comments of each data row."""
    headers = rows.get(3, {})
    key_col = min((col for col in headers if headers[col] == "SOCSEC1"), default=None)
    for row_no in (row_no for row_no in rows if row_no > 3):
        pairs = [(headers.get(col), text) for col, text in rows[row_no].items()]
        comments = [pair for pair in pairs if "comments" in (pair[0] or "").lower()]
        fields = {
            pair for pair in pairs if pair not in comments and pair[0] != "FAKeyint"
        }
        yield row_no, rows[row_no].get(key_col), fields, comments


class Page(HTMLParser):
    """HTML parser that extracts a page's `links`, embedded `sources` and first `table`."""

    def __init__(self, url: str, html: str):
        super().__init__()
        self.url = url
        self.links = []
        self.sources = []
        self.table = []
        self._tables = 0
        self._in_table = False
        self._in_cell = False
        self.feed(html)
        self.table = [[cell.strip() for cell in row] for row in self.table]

    def handle_starttag(self, tag, attrs):
        attrs = dict(attrs)
        if (
            tag == "a"
            and "href" in attrs
            and not attrs["href"].lower().startswith(("#", "javascript"))
        ):
            self.links.append(urljoin(self.url, attrs["href"]))
        if "src" in attrs:
            self.sources.append(urljoin(self.url, attrs["src"]))
        if tag == "table":
            self._tables += 1
            self._in_table = self._tables == 1
        elif self._in_table and tag == "tr":
            self.table.append([])
        elif self._in_table and tag in ("td", "th"):
            self.table[-1].append("")
            self._in_cell = True

    def handle_endtag(self, tag):
        self._in_table &= tag != "table"
        self._in_cell &= tag not in ("td", "th", "tr", "table")

    def handle_data(self, data):
        if self._in_cell and self.cdata_elem is None:
            self.table[-1][-1] += data


def read_saved_pages(folder: str) -> dict[str, Page]:
    """Parse the most recently fetched page for each URL."""
    fetches = sorted(
        read_table_rows(folder, "portal_pages"), key=lambda row: row["fetched_at"]
    )
    return {row["url"]: Page(row["url"], row["html"]) for row in fetches}


def get_query_param(url: str | None, name: str) -> str | None:
    """Return the value of a URL query parameter, or None if it is missing or empty."""
    match = re.search(f"{name}=([^&]*)", url or "")
    return match and match[1] or None
