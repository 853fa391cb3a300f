"""Parse XLSX workbooks on executors, since Spark has no expression for reading ZIP archives.

This module is pickled by value for the executors, so it must not import the rest of the package.
"""

from __future__ import annotations

import io
import posixpath
import zipfile
from collections.abc import Iterable, Iterator
from xml.etree import ElementTree

import pyarrow as pa

_CELL_TYPE = pa.struct(
    [("col_no", pa.int32()), ("cell_type", pa.string()), ("content", pa.string())]
)
ROW_SCHEMA = pa.schema(
    [
        ("file_path", pa.string()),
        ("sheet_no", pa.int32()),
        ("sheet", pa.string()),
        ("row_no", pa.int32()),
        ("cells", pa.list_(_CELL_TYPE)),
        ("error", pa.string()),
    ]
)
_ROWS_PER_BATCH = 10_000


def decode_batches(
    batches: Iterable[pa.RecordBatch], sheet: str | int | None
) -> Iterator[pa.RecordBatch]:
    """Decode batches of `(file_path, content)` into batches matching `ROW_SCHEMA`."""
    buffer = []
    for batch in batches:
        for path, content in zip(batch["file_path"].to_pylist(), batch["content"]):
            try:
                buffer += [(path, *row, None) for row in _rows(content.as_py(), sheet)]
            except MemoryError:
                raise
            except (
                Exception
            ) as exc:  # Corrupt archives raise many error types; none should fail the load
                buffer.append(
                    (path, None, None, None, [], f"{type(exc).__name__}: {exc}")
                )
            if len(buffer) >= _ROWS_PER_BATCH:
                yield from _to_record_batches(buffer)
                buffer = []
    yield from _to_record_batches(buffer)


def _to_record_batches(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
    for offset in range(0, len(rows), _ROWS_PER_BATCH):
        chunk = pa.array(rows[offset : offset + _ROWS_PER_BATCH], pa.struct(ROW_SCHEMA))
        yield pa.RecordBatch.from_struct_array(chunk)


def _rows(content: bytes, sheet: str | int | None) -> Iterator[tuple]:
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        part_paths, shared_strings = {}, []
        for rel in ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels")):
            part_path = posixpath.normpath(
                posixpath.join("/xl", rel.get("Target"))
            ).lstrip("/")
            part_paths[rel.get("Id")] = part_path
            if rel.get("Type").endswith("/sharedStrings"):
                shared_strings = [
                    _extract_text(item)
                    for item in ElementTree.fromstring(archive.read(part_path))
                ]
        sheet_elems = ElementTree.fromstring(archive.read("xl/workbook.xml")).findall(
            "{*}sheets/{*}sheet"
        )
        selected = [
            (n, elem)
            for n, elem in enumerate(sheet_elems, 1)
            if sheet in (None, n, elem.get("name"))
        ]
        if not selected:
            raise LookupError("no sheets" if sheet is None else f"no sheet {sheet!r}")
        for sheet_no, elem in selected:
            [rel_id] = [value for key, value in elem.items() if key.endswith("}id")]
            with archive.open(part_paths[rel_id]) as sheet_xml:
                for row in list(_parse_sheet_rows(sheet_xml, shared_strings)) or [
                    (None, [])
                ]:
                    yield sheet_no, elem.get("name"), *row


def _parse_sheet_rows(
    sheet_xml: io.BufferedIOBase, shared_strings: list[str]
) -> Iterator[tuple]:
    row_no = 0
    for _, row in ElementTree.iterparse(sheet_xml):
        if not row.tag.endswith("}row"):
            continue
        namespace = row.tag[: -len("row")]
        row_no = int(row.get("r", row_no + 1))
        col_no = 0
        cells = []
        for cell in row.findall(namespace + "c"):
            col_no = column_number(cell.get("r", "").rstrip("0123456789")) or col_no + 1
            cell_type, content = _value(cell, namespace, shared_strings)
            if content:
                cells.append((col_no, cell_type, content))
        if not 0 < row_no < 2**31:
            raise ValueError(f"impossible row number {row_no}")
        if cells:
            yield row_no, cells
        row.clear()


def _value(
    cell: ElementTree.Element, namespace: str, shared_strings: list[str]
) -> tuple[str, str | None]:
    type_code = cell.get("t", "n")
    raw_value = cell.findtext(namespace + "v")
    if type_code == "inlineStr":
        return "text", "".join(map(_extract_text, cell.findall(namespace + "is")))
    if type_code == "s":
        return "text", raw_value and shared_strings[int(raw_value)]
    if type_code == "b":
        return "boolean", raw_value and (
            "TRUE" if raw_value in ("1", "true") else "FALSE"
        )
    return {"n": "number", "e": "error"}.get(type_code, "text"), raw_value


def _extract_text(item: ElementTree.Element) -> str:
    """Extract the string from a plain or rich text element, excluding phonetic runs."""
    if item.tag.endswith("}t"):
        return item.text or ""
    return "".join(
        _extract_text(child) for child in item if child.tag.endswith(("}t", "}r"))
    )


def column_number(letters: str) -> int:
    """Convert Excel column letters to a 1-based index (A is 1, AA is 27)."""
    if len(letters) > 3:
        raise ValueError(f"impossible column {letters!r}")
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number
