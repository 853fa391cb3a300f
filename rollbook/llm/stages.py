"""Helpers for the intermediate tables used by corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollbook.plans import scratch_folder

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Write `df` to shared storage as compressed Parquet, partitioned by `partition_cols`, and read it back.

    The materialised table survives executor loss, so Spark is told to clean up its shuffle files immediately.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, "corpus")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.partitionBy(*partition_cols).parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    while name in map(str.lower, df.columns):
        name = f"_{name}"
    return name
