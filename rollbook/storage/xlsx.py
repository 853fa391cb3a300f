"""Write XLSX archives from within a task, since Spark has no expression that writes a zip archive.

This module is pickled by value for the executors, so it must not import the rest of the package.
"""

from __future__ import annotations

import posixpath
import zipfile
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from xml.sax.saxutils import quoteattr

import pyarrow as pa
from pyarrow import fs

# Namespaces and media types from the Office Open XML standard.
_SCHEMAS = "http://schemas.openxmlformats.org"
_MAIN = f"{_SCHEMAS}/spreadsheetml/2006/main"
_LINKS = f"{_SCHEMAS}/officeDocument/2006/relationships"
_PACKAGE = f"{_SCHEMAS}/package/2006"
_MEDIA_TYPE = "application/vnd.openxmlformats-{}+xml"
_PROLOG = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'


def write_batches(
    batches: Iterable[pa.RecordBatch], address: str
) -> Iterator[pa.RecordBatch]:
    """Stream sorted (`file_path`, `sheet`, `markup`) rows to XLSX files and yield each path written."""
    filesystem, root = fs.FileSystem.from_uri(address)
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for path, workbook_rows in groupby(rows, itemgetter(0)):
        filesystem.create_dir(posixpath.dirname(f"{root}/{path}"))
        with filesystem.open_output_stream(f"{root}/{path}", compression=None) as file:
            with zipfile.ZipFile(file, "w", zipfile.ZIP_DEFLATED) as archive:
                _write_archive(archive, workbook_rows)
        yield pa.record_batch({"file_path": [path]})


def _write_archive(
    archive: zipfile.ZipFile, rows: Iterable[tuple[str, str, bytes]]
) -> None:
    sheet_names = []
    for name, sheet_rows in groupby(rows, itemgetter(1)):
        sheet_names.append(name)
        with archive.open(f"xl/worksheets/sheet{len(sheet_names)}.xml", "w") as part:
            part.write(f'{_PROLOG}<worksheet xmlns="{_MAIN}"><sheetData>'.encode())
            part.writelines(map(itemgetter(2), sheet_rows))
            part.write(b"</sheetData></worksheet>")
    for name, part_xml in _build_package_parts(sheet_names).items():
        with archive.open(name, "w") as part:
            part.write((_PROLOG + part_xml).encode())


def _build_package_parts(sheet_names: list[str]) -> dict[str, str]:
    """Build the content type, relationship and workbook parts that list and locate the worksheets."""

    def build_relationships(rel_type: str, targets: list[str]) -> str:
        elements = (
            f'<Relationship Id="r{i}" Type="{_LINKS}/{rel_type}" Target="{t}"/>'
            for i, t in enumerate(targets)
        )
        return f'<Relationships xmlns="{_PACKAGE}/relationships">{"".join(elements)}</Relationships>'

    sheet_paths = [f"worksheets/sheet{i + 1}.xml" for i in range(len(sheet_names))]
    sheets_xml = "".join(
        f'<sheet name={quoteattr(s)} sheetId="{i + 1}" r:id="r{i}"/>'
        for i, s in enumerate(sheet_names)
    )
    types_xml = f'<Default Extension="rels" ContentType="{_MEDIA_TYPE.format("package.relationships")}"/>'
    for part, part_type in {
        "workbook.xml": "sheet.main",
        **dict.fromkeys(sheet_paths, "worksheet"),
    }.items():
        media_type = _MEDIA_TYPE.format(f"officedocument.spreadsheetml.{part_type}")
        types_xml += f'<Override PartName="/xl/{part}" ContentType="{media_type}"/>'
    return {
        "[Content_Types].xml": f'<Types xmlns="{_PACKAGE}/content-types">{types_xml}</Types>',
        "_rels/.rels": build_relationships("officeDocument", ["xl/workbook.xml"]),
        "xl/workbook.xml": f'<workbook xmlns="{_MAIN}" xmlns:r="{_LINKS}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": build_relationships("worksheet", sheet_paths),
    }
