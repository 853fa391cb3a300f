"""Delimited text exports for users and agencies that cannot read Parquet."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.functions import is_filled
from rollbook.functions.logic import any_holds
from rollbook.functions.names import Names
from rollbook.functions.urls import percent_decoded
from rollbook.operators.sort_keys import Order, sort_columns
from rollbook.plans.workspace import escaped
from rollbook.storage import sheet_files
from rollbook.storage.filesystem import Location
from rollbook.storage.layout import (
    prepare_partitioned_write,
    partition_dir_key,
    partition_path_from_labels,
)

cloudpickle.register_pickle_by_value(sheet_files)

# Multiline CSV is not splittable on read, so cap the size of each file.
RECORDS_PER_FILE = 1_000_000

_LOSSLESS_CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_delimited(
    df: DataFrame, path: str, sep: str = ",", header: bool = True, order_by: Order = ()
) -> None:
    """Export `df` to a new directory. Nulls are written as empty fields, and empty strings are quoted."""
    output_df, _ = prepare_partitioned_write(df, (), order_by)
    writer = output_df.write.options(
        **_LOSSLESS_CSV_OPTIONS, maxRecordsPerFile=RECORDS_PER_FILE
    )
    writer.csv(path, sep=sep, header=header)


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    sep: str = ",",
    header: bool = True,
) -> DataFrame:
    """Read files written by `write_delimited`."""
    # The reader parses any string equal to `nullValue` as null. A sentinel that cannot occur in the
    # data ensures that only unquoted empty fields become null.
    reader = spark.read.options(**_LOSSLESS_CSV_OPTIONS, nullValue=uuid.uuid4().hex)
    return reader.csv(
        escaped(path), schema, sep=sep, header=header, multiLine=True, mode="FAILFAST"
    )


def write_sheets(
    lines: DataFrame, path: str, sheet_by: Names = (), order_by: Order = ()
) -> None:
    """Export CSV sheets with different schemas in a single pass, one directory per sheet.

    Each row of `lines` holds one CSV line, headers included, in the string array `cells`. A sheet
    may span several files; concatenate them in filename order to reconstruct it.
    """
    output_df, partition_cols = prepare_partitioned_write(
        lines, sheet_by, order_by, keep_order=True
    )
    text = output_df.select(
        *partition_cols, format_csv_line(F.col("cells")).alias("value")
    )
    if (
        partition_cols
        and sort_columns(order_by)
        and Location(lines.sparkSession, path).uri().startswith("file:")
    ):
        _write_to_drive(text, partition_cols, path)
    else:
        text.write.option("maxRecordsPerFile", RECORDS_PER_FILE).partitionBy(
            *partition_cols
        ).text(path)


def count_sheet_lines(
    spark: SparkSession, paths: Sequence[str], sheet_col: str
) -> DataFrame:
    """Count the lines (`n_lines`) of each sheet written by `write_sheets`, grouped by partition value."""
    reader = spark.read.options(
        **_LOSSLESS_CSV_OPTIONS, multiLine=True, recursiveFileLookup=True
    )
    lines = reader.csv([escaped(path) for path in paths], "first_cell string").select(
        "_metadata.file_path"
    )
    sheet = percent_decoded(
        F.regexp_extract(
            "file_path", f"/{partition_dir_key(sheet_col)}=([^/]+)/[^/]+$", 1
        )
    )
    counts_by_file = lines.groupBy("file_path").count()
    return counts_by_file.groupBy(sheet.alias(sheet_col)).agg(
        F.sum("count").alias("n_lines")
    )


def format_csv_line(cells: Column) -> Column:
    """Format a string array as a CSV record, quoting fields only where required."""

    def needs_quoting(text: Column) -> Column:
        return any_holds(text.contains(char) for char in ',"\r\n')

    def format_field(cell: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(cell, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(needs_quoting(cell), quoted).otherwise(cell)

    def join_fields(fields: Column) -> Column:
        return F.array_join(fields, ",", null_replacement="")

    content = F.concat_ws("", cells)
    return (
        F.when(needs_quoting(content), join_fields(F.transform(cells, format_field)))
        .when((F.size(cells) > 1) | is_filled(content), join_fields(cells))
        .otherwise(
            F.concat(F.lit('"'), content, F.lit('"'))
        )  # Quote blank lines so readers don't skip them
    )


def _write_to_drive(text: DataFrame, folders: Sequence[str], path: str) -> None:
    """Write each task's range of lines directly to the partition directories on a mounted drive.

    On local filesystems, Spark's writer may spawn a process per file and directory to set permissions, and
    then commits the output in a single thread. For small sheets, this overhead dominates the write time.
    """
    target = Location(text.sparkSession, path)
    if target.exists():
        raise FileExistsError(f"{path} already exists")
    line = F.concat("value", F.lit("\n")).cast("binary")
    write_partition = partial(
        sheet_files.write_batches, address=target.uri(), lines_per_file=RECORDS_PER_FILE
    )
    output_df = text.select(
        partition_path_from_labels(folders).alias("folder"), line.alias("line")
    )
    output_df.mapInArrow(write_partition, "n_files long").count()
    Location(text.sparkSession, f"{path}/_SUCCESS").create_text("")
