"""Size checks for tables expected to be small, such as lookup tables, templates and pivot values."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollbook.functions.names import ColumnLike, column

MAX_LIST_ENTRIES = 100_000
MAX_WIDE_COLUMNS = 10_000
MAX_BROADCAST_BYTES = 32 * 2**20


class TooManyRowsError(ValueError):
    """Raised when a table used to configure a job exceeds its size limit."""


def collect_bounded(
    df: DataFrame, description: str, limit: int = MAX_LIST_ENTRIES
) -> list[Row]:
    """Collect all rows to the driver. Exceeding `limit` raises `TooManyRowsError` instead of truncating."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise TooManyRowsError(f"{description} has more than {limit:,} entries")
    return rows


def domain_of(
    df: DataFrame, col: ColumnLike, limit: int = MAX_WIDE_COLUMNS
) -> list[Any]:
    """Return the sorted, distinct, non-null values of a pivot column."""
    values = df.select(column(col).alias("value")).dropna().distinct()
    return sorted(
        row.value for row in collect_bounded(values, "the list of headers", limit)
    )


def measured(df: DataFrame, limit: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Eagerly measure a join input and hint a broadcast join if it is small, or a sort-merge join otherwise.

    Spark's size estimate is unreliable after an aggregation or explode. Call `pin` on expensive inputs first.
    """
    return df.hint("broadcast" if fits_broadcast(df, limit) else "merge")


def fits_broadcast(df: DataFrame, limit: int = MAX_BROADCAST_BYTES) -> bool:
    """Return whether the JSON-serialized rows total at most `limit` bytes."""
    return get_size_in_bytes(df) <= limit


def get_size_in_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the rows serialized as JSON."""
    return df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from local rows, with a size known to the optimizer."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = pa.array(
        [tuple(row) for row in rows], pa.struct(to_arrow_schema(struct_type))
    )
    return spark.createDataFrame(pa.Table.from_struct_array(records), struct_type)
