"""Partitioning and sort order of output directories and files."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType

from rollbook.functions.names import Names, column, to_name_list
from rollbook.operators.sort_keys import Order, sort_columns

_SAFE_CHARS = "A-Za-z0-9 &+._-"
_MAX_LABEL_LENGTH = 100
_NULL_LABEL = "__HIVE_DEFAULT_PARTITION__"


def partition_dir_key(name: str) -> str:
    """Return the partition directory key for a column, such as `by_sheet` in `by_sheet=...`."""
    return "by_" + re.sub(r"\W", "_", name, flags=re.ASCII)


def encode_partition_value(value: Column, dtype: DataType) -> Column:
    """Encode a value for a directory name. Unsafe or long strings are sanitized and get a hash suffix."""
    if isinstance(dtype, IntegralType):
        return value
    text = value.cast("string")
    sanitized = F.substring(
        F.regexp_replace(text, f"[^{_SAFE_CHARS}]", "_"), 1, _MAX_LABEL_LENGTH
    )
    hashed = F.concat(sanitized, F.lit("~"), F.hex(F.xxhash64(text)))
    return F.when(
        text.rlike(rf"\A[{_SAFE_CHARS}]{{1,{_MAX_LABEL_LENGTH}}}+\z"), text
    ).otherwise(hashed)


def build_partition_path(df: DataFrame, partition_by: Names) -> Column:
    """Build the relative path of each row's partition directory."""

    def build_segment(name: str) -> Column:
        return _partition_dir_name(
            partition_dir_key(name),
            encode_partition_value(column(name), df.schema[name].dataType),
        )

    return F.concat_ws("/", *map(build_segment, to_name_list(partition_by)))


def partition_path_from_labels(partition_cols: Sequence[str]) -> Column:
    """Build the same path as `build_partition_path` from the columns added by `prepare_partitioned_write`."""
    return F.concat_ws(
        "/", *(_partition_dir_name(name, column(name)) for name in partition_cols)
    )


def prepare_partitioned_write(
    df: DataFrame, partition_by: Names, order_by: Order, keep_order: bool = False
) -> tuple[DataFrame, list[str]]:
    """Return the DataFrame to write and the names of the partition columns added to it.

    The source columns stay in the files, since directory names cannot represent every string. With
    `order_by`, rows are range-partitioned: a large directory is written by many tasks, and reading
    its files in filename order gives sorted rows. Without it there is no shuffle, and `keep_order`
    preserves the existing row order within each directory.
    """
    source_cols = to_name_list(partition_by)
    sort_cols = sort_columns(order_by)
    output_df = df
    if sort_cols and source_cols:
        # Creating a directory has a fixed cost, so set the partition count to prevent coalescing.
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        output_df = df.repartitionByRange(
            num_partitions, *sort_columns(source_cols), *sort_cols
        )
    elif sort_cols:
        output_df = df.repartitionByRange(*sort_cols)
    partition_cols = [partition_dir_key(name) for name in source_cols]
    for name, partition_col in zip(source_cols, partition_cols):
        output_df = output_df.withColumn(
            partition_col,
            encode_partition_value(column(name), df.schema[name].dataType),
        )
    if sort_cols:
        output_df = output_df.sortWithinPartitions(*partition_cols, *sort_cols)
    elif partition_cols and keep_order:
        indexed_df = output_df.withColumn("_place", F.monotonically_increasing_id())
        output_df = indexed_df.sortWithinPartitions(*partition_cols, "_place").drop(
            "_place"
        )
    return output_df, partition_cols


def _partition_dir_name(key: str, value: Column) -> Column:
    return F.concat(
        F.lit(f"{key}="), F.coalesce(value.cast("string"), F.lit(_NULL_LABEL))
    )
