"""Writing the files of many small sheets inside a task.

This module is sent to the executors by value, so it must not import the rest of the package.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext

_BUFFER_BYTES = 2**16


def write_batches(
    batches: Iterable[pa.RecordBatch], address: str, lines_per_file: int
) -> Iterator[pa.RecordBatch]:
    """Stream rows of `folder` and `line`, sorted by folder, into this task's files, and count those.

    A file gets its name only when it is whole. The name depends on the partition and not on the attempt,
    so a repeated task leaves no line twice.
    """
    system, top = fs.FileSystem.from_uri(address)
    task, n_files = TaskContext.get(), 0
    chunks = (
        [values.to_numpy(zero_copy_only=False) for values in batch.columns]
        for batch in batches
    )
    rows = (row for chunk in chunks for row in zip(*chunk))
    for folder, sheet in groupby(rows, itemgetter(0)):
        system.create_dir(f"{top}/{folder}")
        lines = map(itemgetter(1), sheet)
        draft = f"{top}/{folder}/_draft-{task.taskAttemptId()}"
        for number, first in enumerate(lines):
            with system.open_output_stream(
                draft, compression=None, buffer_size=_BUFFER_BYTES
            ) as file:
                file.write(first)
                file.writelines(islice(lines, lines_per_file - 1))
            system.move(
                draft, f"{top}/{folder}/part-{task.partitionId():05d}.c{number:03d}.txt"
            )
            n_files += 1
    yield pa.record_batch({"n_files": [n_files]})
