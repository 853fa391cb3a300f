"""Read byte ranges inside a task. Spark's built-in sources only read whole files or decoded lines.

This module is pickled by value for the executors, so it must not import the rest of the package.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs

LINES_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "content": pa.binary(),
    }
)
_LINE_BREAK = re.compile(rb"[\r\n]")
_PROBE_BYTES, _BATCH_BYTES = 2**16, 2**23


def read_ranges(
    batches: Iterable[pa.RecordBatch], address: str
) -> Iterator[pa.RecordBatch]:
    """Append a `content` column with the bytes in [`start`, `end`) of each row's `file_path`."""
    filesystem, root = fs.FileSystem.from_uri(address)
    for batch in batches:
        contents, buffered_bytes = [], 0
        for rows_read, row in enumerate(
            batch.select(["file_path", "start", "end"]).to_pylist(), 1
        ):
            with filesystem.open_input_file(f"{root}/{row['file_path']}") as file:
                contents.append(file.read_at(row["end"] - row["start"], row["start"]))
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= _BATCH_BYTES or rows_read == len(batch):
                yield batch[rows_read - len(contents) : rows_read].append_column(
                    "content", pa.array(contents)
                )
                contents, buffered_bytes = [], 0


def read_lines(
    batches: Iterable[pa.RecordBatch], address: str, mark: bytes, skip_lines: int
) -> Iterator[pa.RecordBatch]:
    """Read the complete lines starting in each range, skipping a file's BOM (`mark`) and first `skip_lines`."""
    filesystem, root = fs.FileSystem.from_uri(address)
    for row in (row for batch in batches for row in batch.to_pylist()):
        with filesystem.open_input_file(f"{root}/{row['file_path']}") as file:
            start = _find_start_offset(file, mark, skip_lines)
            if start < row["start"]:
                start = _find_next_line_offset(file, row["start"] - 1, row["end"])
            if start < row["end"]:
                end = _find_next_line_offset(file, row["end"] - 1, file.size())
                record = row["file_path"], start, end, file.read_at(end - start, start)
                yield pa.record_batch([[value] for value in record], LINES_SCHEMA)


def _find_start_offset(file: pa.NativeFile, mark: bytes, skip_lines: int) -> int:
    offset = len(mark) if file.read_at(len(mark), 0) == mark else 0
    for _ in range(skip_lines):
        offset = _find_next_line_offset(file, offset, file.size())
        offset += file.read_at(2, offset - 1) == b"\r\n"
    return offset


def _find_next_line_offset(file: pa.NativeFile, place: int, limit: int) -> int:
    """Return the offset just after the first CR or LF in [`place`, `limit`), or `limit` if there is none."""
    for start in range(place, limit, _PROBE_BYTES):
        if match := _LINE_BREAK.search(
            file.read_at(min(_PROBE_BYTES, limit - start), start)
        ):
            return start + match.end()
    return limit
