"""Splittable reader for CSV files of any size.

Files are split into byte ranges that end on a line break. A break may fall inside a quoted field, which a
task cannot detect from its own range. Each range is therefore scanned speculatively in both states: starting
at a record boundary and starting inside quotes. A prefix scan over these small summaries resolves the actual
state, and the offset and number of each range's first record. Ranges are aligned to those offsets and parsed.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.functions.names import once
from rollbook.plans import pin
from rollbook.sources.delimited import (
    RECORD_PATTERN,
    decode_content,
    fields_of,
    build_typed_table,
    unique_headers,
)
from rollbook.sources.files import FileListing, list_files

SPLIT_BYTES = 8 * 2**20


class SplitFiles(NamedTuple):
    """Parsed CSV files: each file's `header`, and the `records` in the format of `csv_records`."""

    headers: DataFrame
    records: DataFrame


def split_records(
    listing: FileListing,
    encoding: str = "utf-8",
    skip_lines: int = 0,
    split_bytes: int = SPLIT_BYTES,
) -> SplitFiles:
    """Read the listed files in ranges of about `split_bytes`, naming columns with `unique_headers`.

    Only a single record has to fit in a task's memory. A range that cannot be decoded produces one row
    with an `error` instead of its records.
    """
    text = decode_content(F.col("content"), encoding)
    ranges = pin(
        _compute_record_ranges(listing.line_ranges(split_bytes, skip_lines, encoding))
    )
    raw_headers = listing.read(
        ranges.filter("n_before = 0").selectExpr(
            "file_path", "start", "first_end AS end"
        )
    )
    header = unique_headers(once(F.regexp_extract(text, RECORD_PATTERN, 0), fields_of))
    headers = pin(raw_headers.select("file_path", header.alias("header")))
    records = (
        listing.read(ranges.drop("first_end").join(headers, "file_path"))
        .withColumn("records", F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 0))
        .withColumn("error", F.when(F.isnull("records"), f"not valid {encoding}"))
        .select("*", F.posexplode_outer("records").alias("place", "record"))
        .withColumn("record_no", F.col("n_before") + F.col("place"))
        .filter("record_no IS DISTINCT FROM 0")
        .select(
            "file_path",
            "header",
            "record_no",
            fields_of(F.col("record")).alias("fields"),
            "error",
        )
    )
    return SplitFiles(headers, records)


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    all_strings: bool = False,
    encoding: str = "utf-8",
    skip_rows: int = 0,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read a CSV file, directory or glob, skipping the first `skip_rows` lines of each file.

    Columns are matched across files by header, and blank or duplicate headers get unique names. Types are
    inferred unless `schema` or `all_strings` is set; see `build_typed_table`. Compressed files are not
    splittable and must be decompressed first.
    """
    headers, records = split_records(
        list_files(spark, path), encoding, skip_rows, split_bytes
    )
    return build_typed_table(records, headers, schema, all_strings)


def _compute_record_ranges(line_ranges: DataFrame) -> DataFrame:
    """Align each range's `start` and `end` to record boundaries.

    `n_before` counts the preceding records, and `first_end` is the end offset of the range's first record.
    """
    # Decode one character per byte so lengths are in bytes. Multibyte characters never contain a quote,
    # comma or line break byte.
    text = F.decode("content", "ISO-8859-1")
    range_stats = line_ranges.select(
        "file_path",
        "start",
        "end",
        _compute_record_stats(text).alias("fresh"),
        _compute_record_stats(F.concat(F.lit('"'), text)).alias("resumed"),
        F.length(F.regexp_extract(text, rf"\A[\r\n]*+{RECORD_PATTERN}", 0)).alias(
            "first_size"
        ),
    )
    file_window = Window.partitionBy("file_path").orderBy(
        "start"
    )  # Only one small row per range
    # Each range preserves, toggles or resets the quote state (a reset ends in the same state regardless of
    # how it starts). The current state is therefore the parity of the toggles since the last reset.
    reset_count = F.count_if(F.col("fresh.is_open") == F.col("resumed.is_open")).over(
        file_window
    )
    reset_window = Window.partitionBy("file_path", "alike").orderBy("start")
    starts_in_quotes = F.lag("is_open", default=False).over(file_window)
    full_file_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    aligned = (
        range_stats.withColumn("alike", reset_count)
        .withColumn("is_open", F.count_if("fresh.is_open").over(reset_window) % 2 == 1)
        .withColumns(
            {
                "resumes": starts_in_quotes,
                "file_end": F.max("end").over(full_file_window),
            }
        )
        .withColumn("n", F.expr("if(resumes, resumed.n_records - 1, fresh.n_records)"))
        .withColumn("start", F.expr("if(resumes, start + resumed.lead - 1, start)"))
        .filter("n > 0")
        .withColumn("end", F.coalesce(F.lead("start").over(file_window), "file_end"))
    )
    return aligned.select(
        "file_path",
        "start",
        "end",
        (F.sum("n").over(file_window) - F.col("n")).alias("n_before"),
        F.expr("if(n > 1, start + first_size, end) AS first_end"),
    )


def _compute_record_stats(text: Column) -> Column:
    """Return the record count, the first record's length, and whether the text ends inside quotes."""

    def summarize(records: Column) -> Column:
        last_record = F.coalesce(F.try_element_at(records, F.lit(-1)), F.lit(""))
        return F.struct(
            F.size(records).alias("n_records"),
            F.length(F.get(records, 0)).alias("lead"),
            (last_record.endswith("\n") | last_record.endswith("\r")).alias("is_open"),
        )

    return once(F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 0), summarize)
