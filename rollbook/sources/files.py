"""Read a shared drive as a table with one row per file: `file_path`, `modified_at` and `content`."""

from __future__ import annotations

import codecs
import posixpath
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fnmatch import fnmatchcase
from functools import cached_property, partial

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

from rollbook.functions.names import Names
from rollbook.operators import join_left
from rollbook.plans import literal_table, pin
from rollbook.sources import byte_ranges
from rollbook.sources.tables import read_table
from rollbook.storage.filesystem import Location

cloudpickle.register_pickle_by_value(byte_ranges)

# After listing this many entries, a task returns its pending folders so they can be redistributed.
ENTRIES_PER_TASK = 10_000

_BYTES_PER_TASK = 64 * 2**20
_WRITER_METADATA_GLOBS = ("_SUCCESS", ".*.crc")
_ENTRY_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "is_folder": pa.bool_(),
        "size": pa.int64(),
        "time": pa.timestamp("us", "UTC"),
    }
)


@dataclass(frozen=True)
class FileListing:
    """The `files` under the base URI `address`, each with its relative `file_path`, `size` and `time`."""

    address: str
    files: DataFrame

    @cached_property
    def tasks(self) -> int:
        """The number of partitions to use when reading the files."""
        total_bytes = self.files.agg(F.sum("size")).first()[0] or 0
        return max(
            self.files.sparkSession.sparkContext.defaultParallelism,
            total_bytes // _BYTES_PER_TASK,
        )

    def read(self, ranges: DataFrame) -> DataFrame:
        """Append a `content` column with the bytes in [`start`, `end`) of each row's `file_path`."""
        schema = StructType([*ranges.schema, StructField("content", BinaryType())])
        reader = partial(byte_ranges.read_ranges, address=self.address)
        return ranges.repartition(self.tasks, "file_path", "start").mapInArrow(
            reader, schema
        )

    def line_ranges(self, size: int, skip_lines: int, encoding: str) -> DataFrame:
        """Read text files in line-aligned splits of about `size` bytes, with `start`, `end` and `content`.

        Skips each file's UTF-8 byte order mark and first `skip_lines` lines.
        """
        start_offsets = self.files.where("size > 0").withColumn(
            "start", F.expr(f"explode(sequence(0, size - 1, {size}))")
        )
        ranges = start_offsets.selectExpr(
            "file_path", "start", f"least(start + {size}, size) AS end"
        )
        bom = codecs.BOM_UTF8 if codecs.lookup(encoding).name == "utf-8" else b""
        reader = partial(
            byte_ranges.read_lines,
            address=self.address,
            mark=bom,
            skip_lines=skip_lines,
        )
        schema = from_arrow_schema(byte_ranges.LINES_SCHEMA)
        return ranges.repartition(self.tasks, "file_path", "start").mapInArrow(
            reader, schema
        )


def list_files(
    spark: SparkSession, path: str, glob: str = "*", folders: DataFrame | None = None
) -> FileListing:
    """Recursively list files whose names match `glob`. `path` is a folder, a file or a pattern with `*?[`.

    `folders` is a single-column DataFrame of relative paths that limits the search. Spark's file source
    skips empty files and names starting with `_` or `.`, so tasks list and read files through Arrow instead.
    Only the marker and checksum files written by Spark are skipped.
    """
    base = root = Location(spark, path)
    while not base.is_folder():
        base = base.parent()
    start_path = root.plain_path()[len(base.plain_path()) :].lstrip("/")
    pattern = []
    if not root.exists():
        if not set(start_path) & set("*?["):
            raise FileNotFoundError(f"{path} does not exist")
        start_path, pattern = "", start_path.split("/")
    if folders is None:
        folders = literal_table(spark, [(start_path,)], "file_path string")
    return FileListing(
        base.uri(), _build_listing(folders.toDF("file_path"), base.uri(), glob, pattern)
    )


def scan_files(
    spark: SparkSession, path: str, glob: str = "*", folders: DataFrame | None = None
) -> DataFrame:
    """Read the full content of each file found by `list_files`."""
    listing = list_files(spark, path, glob, folders)
    base_uri = listing.address

    @F.arrow_udf("binary")
    def read_content(paths: pa.Array) -> pa.Array:
        filesystem, root = fs.FileSystem.from_uri(base_uri)
        contents = []
        for rel_path in paths.to_pylist():
            with filesystem.open_input_stream(
                f"{root}/{rel_path}", compression=None
            ) as stream:
                contents.append(stream.read())
        return pa.array(contents, pa.binary())

    return listing.files.repartition(listing.tasks, "file_path").select(
        "file_path",
        F.col("time").cast("timestamp_ntz").alias("modified_at"),
        read_content("file_path").alias("content"),
    )


def drive_files(
    spark: SparkSession,
    data_dir: str,
    prefix: str,
    suffix: str,
    folder: str | None = None,
    table: str = "export_files",
) -> DataFrame:
    """Return the files in a drive's `table` whose paths match `prefix` and `suffix`.

    If `folder` is given, read from that folder instead and prepend `prefix` to each relative path.
    """
    if folder is None:
        return read_table(spark, data_dir, table).where(path_matches(prefix, suffix))
    files = scan_files(spark, folder, f"*{suffix}")
    return files.withColumn("file_path", F.concat(F.lit(prefix), "file_path"))


def path_matches(prefix: str, suffix: str) -> Column:
    """Return true where `file_path` starts with `prefix` and ends with `suffix`."""
    return F.col("file_path").startswith(prefix) & F.col("file_path").endswith(suffix)


def complete_manifest(df: DataFrame, manifest: DataFrame, keys: Names) -> DataFrame:
    """Return the rows of the extracts in `manifest`, with one null placeholder row per missing extract."""
    return join_left(manifest, df, keys)


def _build_listing(
    folders: DataFrame, address: str, glob: str, pattern: Sequence[str]
) -> DataFrame:
    """List the files under `folders` in parallel. `pattern` holds one glob per leading path segment."""
    max_entries = ENTRIES_PER_TASK

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(address)
        root = root.rstrip("/")
        pending = [path for batch in batches for path in batch["file_path"].to_pylist()]
        matches = []
        n_listed = 0
        while pending and n_listed < max_entries:
            info = filesystem.get_file_info(posixpath.join(root, pending.pop()))
            entries = (
                [info]
                if info.is_file
                else filesystem.get_file_info(fs.FileSelector(info.path))
            )
            n_listed += len(entries)
            for entry in entries:
                rel_path, name = entry.path[len(root) + 1 :], entry.base_name
                segments = rel_path.split("/")
                is_metadata = any(fnmatchcase(name, g) for g in _WRITER_METADATA_GLOBS)
                if not all(map(fnmatchcase, segments, pattern)):
                    continue
                if entry.type == fs.FileType.Directory:
                    pending.append(rel_path)
                elif (
                    fnmatchcase(name, glob)
                    and len(segments) >= len(pattern)
                    and not is_metadata
                ):
                    matches.append(
                        (rel_path, False, entry.size, entry.mtime_ns // 1000)
                    )
        yield pa.RecordBatch.from_struct_array(
            pa.array(matches, pa.struct(_ENTRY_SCHEMA))
        )
        yield pa.RecordBatch.from_struct_array(
            pa.array(
                [(path, True, 0, None) for path in pending], pa.struct(_ENTRY_SCHEMA)
            )
        )

    n_partitions = folders.sparkSession.sparkContext.defaultParallelism
    files = None
    while files is None or not folders.isEmpty():
        entries = pin(
            folders.repartition(n_partitions, "file_path").mapInArrow(
                walk, from_arrow_schema(_ENTRY_SCHEMA)
            )
        )
        files = entries if files is None else files.union(entries)
        folders = entries.where("is_folder")
    return files.where("NOT is_folder")
