"""Readers for the office's Parquet tables, which share one data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(table_path(data_dir, name))


def lookup_list(lookups: DataFrame, name: str) -> DataFrame:
    """Filter `lookups` to the named code list."""
    return lookups.filter(F.col("list_name") == name).drop("list_name")


def roster_list(rosters: DataFrame, *names: str) -> DataFrame:
    """Filter the manually maintained `rosters` to the named lists."""
    return rosters.filter(F.col("list_name").isin(*names)).drop("list_name")
