"""Synthetic test inputs: workbooks, file tables and dirty copies of the source tables."""

from __future__ import annotations

import io
import random
import zipfile
from datetime import datetime
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.parquet as pq

NOON = datetime(2025, 3, 1, 12)
FILES_SCHEMA = "file_path string, modified_at timestamp_ntz, content binary"
PAGES_SCHEMA = "url string, fetched_at timestamp_ntz, html string"

# Non-nullable columns per table. If the first column is an ID, it is also unique.
NON_NULL_COLUMNS = {
    "enrollment": ["row_id", "loaded_at"],
    "applications": ["row_id"],
    "completions": ["row_id"],
    "class_sections": [],
    "aid_records": ["origin"],
    "item_maps": ["row_id", "origin"],
    "rosters": ["row_id", "list_name", "file_name"],
    "institution_panel": ["unit_id", "institution_name"],
    "error_rows": ["row_id", "report", "version_no", "sheet", "cells"],
    "lookups": ["entry_id", "list_name"],
    "portal_pages": ["url", "fetched_at", "html"],
    "export_files": ["file_path", "modified_at", "content"],
    "error_files": ["file_path", "modified_at", "content"],
}
EDGE_CASE_TEXTS = [
    "",
    " ",
    'a "b", c',
    "line\nbreak",
    "x/y=z%",
    "Émile",
    "NULL",
    "back\\slash",
]

_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


class RawCell(str):
    """Raw XML for a cell's attributes and content, written verbatim after its address."""


def workbook(sheets: dict[str, dict[str, object]]) -> bytes:
    """Build an xlsx file from `{sheet: {address: value}}`, numbering worksheet parts in reverse."""
    shared_strings: list[str] = []

    def render_cell(address: str, value: object) -> str:
        if isinstance(value, RawCell):
            return f'<c r="{address}" {value}</c>'
        if isinstance(value, bool):
            return f'<c r="{address}" t="b"><v>{int(value)}</v></c>'
        if isinstance(value, str):
            shared_strings.append(
                f'<si><t xml:space="preserve">{escape(value)}</t></si>'
            )
            return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'
        return f'<c r="{address}"><v>{value}</v></c>'

    buffer = io.BytesIO()
    sheets_xml = ""
    rels_xml = ""
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for index, (name, cells) in enumerate(sheets.items()):
            part, rows = f"worksheets/sheet{len(sheets) - index}.xml", {}
            for address, value in cells.items():
                row_no = int("".join(filter(str.isdigit, address)))
                rows[row_no] = rows.get(row_no, "") + render_cell(address, value)
            rows_xml = "".join(f'<row r="{n}">{rows[n]}</row>' for n in sorted(rows))
            worksheet_xml = f'<worksheet xmlns="{_MAIN_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
            archive.writestr(f"xl/{part}", worksheet_xml)
            sheets_xml += f'<sheet name={quoteattr(name)} r:id="r{index}"/>'
            rels_xml += f'<Relationship Id="r{index}" Type="{_RELATIONSHIPS_NS}/worksheet" Target="{part}"/>'
        rels_xml += f'<Relationship Id="s" Type="{_RELATIONSHIPS_NS}/sharedStrings" Target="/xl/sharedStrings.xml"/>'
        archive.writestr(
            "xl/sharedStrings.xml",
            f'<sst xmlns="{_MAIN_NS}">{"".join(shared_strings)}</sst>',
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels", f"<Relationships>{rels_xml}</Relationships>"
        )
        workbook_xml = f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
        archive.writestr("xl/workbook.xml", workbook_xml)
    return buffer.getvalue()


def cells_from_rows(*rows, first_row: int = 1) -> dict[str, object]:
    """Convert rows of values to `{address: value}`, skipping None values."""
    return {
        f"{chr(ord('A') + col)}{row_no}": value
        for row_no, row in enumerate(rows, first_row)
        for col, value in enumerate(row)
        if value is not None
    }


def records(columns: str, *rows: tuple, **constants: object) -> list[dict]:
    """Build row dicts for `write_tables`, with `row_id` and `entry_id` numbered from 1."""
    numbered_rows = enumerate((dict(zip(columns.split(), row)) for row in rows), 1)
    return [
        {"row_id": n, "entry_id": n, **constants, **row} for n, row in numbered_rows
    ]


def write_files(folder: Path, files: dict[str, bytes]) -> str:
    """Write each file to its relative path under `folder`."""
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def write_tables(schema_dir: Path | str, folder: Path, **tables: list[dict]) -> str:
    """Write every table using the schemas in `schema_dir`. Tables not provided are written empty."""
    for name in NON_NULL_COLUMNS:
        schema = pq.read_schema(Path(schema_dir) / f"{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def write_dirty_tables(source_dir: Path, folder: Path, seed: int = 7) -> None:
    """Copy the tables, injecting duplicates and bad values but preserving non-null and unique constraints."""
    rng = random.Random(seed)
    tables = {}
    for name, non_null_cols in NON_NULL_COLUMNS.items():
        rows = pq.read_table(source_dir / f"{name}.parquet").to_pylist()
        if not name.endswith("_files"):
            primary_key = (
                non_null_cols[0]
                if non_null_cols and non_null_cols[0].endswith("_id")
                else None
            )
            for n, row in enumerate(rng.sample(rows, len(rows) // 12)):
                rows.append(
                    {**row, primary_key: 10**12 + n} if primary_key else dict(row)
                )
        corruption_rate = 0.01 if name == "lookups" else 0.04
        for row in rows:
            if name in ("enrollment", "aid_records") and rng.random() < 1 / 3:
                row["student_id"] = 9_000_000_000
            for field, value in row.items():
                if field not in non_null_cols and rng.random() < corruption_rate:
                    row[field] = _corrupt_value(value, rng)
        rng.shuffle(rows)
        tables[name] = rows
    write_tables(source_dir, folder, **tables)


def _corrupt_value(value: object, rng: random.Random) -> object:
    if rng.random() < 0.5:
        return None
    if isinstance(value, str):
        return rng.choice(
            [*EDGE_CASE_TEXTS, value.upper(), value.lower(), f" {value} "]
        )
    if isinstance(value, float):
        return float("nan")
    return rng.choice([0, -value]) if isinstance(value, int) else value
