"""Read a folder of extracts into a single DataFrame."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions import path_stem
from rollbook.functions.urls import percent_decoded
from rollbook.operators import join_inner
from rollbook.plans import pin
from rollbook.sources.delimited import (
    resolve_header_names,
    is_well_formed,
    named_fields,
    unique_headers,
)
from rollbook.sources.files import list_files, scan_files
from rollbook.sources.splits import split_records
from rollbook.sources.workbooks import get_cell, unreadable_files, workbook_rows

HIDDEN_FILE_MESSAGE = "Spark reads no Parquet file under a name that starts with _ or ."


def scan_folder(
    spark: SparkSession,
    folder: str,
    fmt: Literal["csv", "xlsx", "parquet"],
    tag_col: str = "file_stem",
) -> DataFrame:
    """Union the files of one format by column name, tagging each row with its file's stem.

    CSV files and the first sheet of each workbook are read as string columns named by `unique_headers`. An
    unreadable file yields one row with a `read_error`. CSV records also include `raw_fields` and a
    `well_formed` flag that is true when the field count matches the header.
    """
    readers = {
        "csv": _read_csv_files,
        "xlsx": _read_workbooks,
        "parquet": _read_parquet_files,
    }
    if fmt not in readers:
        raise ValueError(f"unknown format {fmt!r}")
    return readers[fmt](spark, folder, tag_col)


def _read_csv_files(spark: SparkSession, folder: str, tag_col: str) -> DataFrame:
    headers, records = split_records(list_files(spark, folder, "*.csv"))
    metadata_cols = {
        tag_col: path_stem("file_path"),
        "well_formed": is_well_formed(),
        "raw_fields": F.col("fields"),
        "read_error": F.col("error"),
    }
    fields = named_fields(
        resolve_header_names(headers, list(metadata_cols)), keep_ragged=True
    )
    return records.select(
        *fields, *(col.alias(name) for name, col in metadata_cols.items())
    )


def _read_workbooks(spark: SparkSession, folder: str, tag_col: str) -> DataFrame:
    rows = pin(workbook_rows(scan_files(spark, folder, "*.xlsx"), sheet=1))
    sheets = rows.dropna(subset="row_no").groupBy("file_path")
    header_rows = sheets.agg(
        F.expr("max(if(row_no = 1, cells, NULL)) AS top"),
        F.expr("max(array_max(cells.col_no)) AS n"),
    )
    raw_names = F.transform(
        F.sequence(F.lit(1), "n"), lambda col_no: get_cell(col_no, "top")["content"]
    )
    headers = pin(
        header_rows.select("file_path", unique_headers(raw_names).alias("header"))
    )
    names = resolve_header_names(headers, [tag_col, "read_error"])
    tag = path_stem("file_path").alias(tag_col)
    cells = [
        get_cell(F.array_position("header", header))["content"].alias(name)
        for header, name in names.items()
    ]
    data_rows = join_inner(rows.filter("row_no > 1"), headers, "file_path").select(
        *cells, tag
    )
    error_rows = unreadable_files(rows).select(tag, F.col("reason").alias("read_error"))
    return data_rows.unionByName(error_rows, allowMissingColumns=True)


def _read_parquet_files(spark: SparkSession, folder: str, tag_col: str) -> DataFrame:
    files = list_files(spark, folder, "*.parquet").files
    is_hidden = F.col("file_path").rlike(r"(\A|/)(\.|_[^/=]*+(/|\z))")
    error_rows = files.filter(is_hidden).select(
        path_stem("file_path").alias(tag_col),
        F.lit(HIDDEN_FILE_MESSAGE).alias("read_error"),
    )
    if files.filter(~is_hidden).isEmpty():
        return error_rows
    rows = spark.read.parquet(
        folder, mergeSchema=True, pathGlobFilter="*.parquet", recursiveFileLookup=True
    )
    tag = path_stem(percent_decoded(F.col("_metadata.file_name"))).alias(tag_col)
    return rows.select("*", tag).unionByName(error_rows, allowMissingColumns=True)
