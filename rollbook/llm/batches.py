"""Helpers for running array kernels over a table in slices that fit in the CPU cache."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollbook.llm.arrays import sizes_to_offsets

SLICE_BYTES = 2**19
SLICE_ROWS = 512

Columns = Mapping[str, Any]


def slice_by_size(sizes: np.ndarray, max_size: int, max_rows: int) -> Iterator[slice]:
    """Yield contiguous row slices within both limits. A row larger than `max_size` gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        end_by_size = (
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1
        )
        end = min(max(end_by_size, start + 1), start + max_rows)
        yield slice(start, end)
        start = end


def slice_texts(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return contiguous slices of about `max_bytes` each, without splitting any text."""
    return slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes, SLICE_ROWS
    )


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with exactly `schema` from lists, NumPy arrays or Arrow arrays."""
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema=schema
    )


def to_arrow_table(columns: Columns, schema: pa.Schema) -> pa.Table:
    """Like `to_record_batch`, for functions that must return an Arrow table."""
    return pa.Table.from_batches([to_record_batch(columns, schema)])


def with_kernel_columns(
    docs: DataFrame,
    kernel: Callable[..., Columns],
    schema: str,
    *extra_cols: str | Column,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in `schema` by applying `kernel` to slices of `text` and `extra_cols`.

    Existing columns with the same names are replaced. Only the kernel's input columns leave the JVM.
    """
    output_schema = ddl_to_arrow_schema(schema)

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            inputs = batch.flatten()
            slices = slice_texts(inputs[0], max_bytes)
            outputs = [
                kernel(*(values[row_slice] for values in inputs))
                for row_slice in slices
            ]
            yield pa.concat_arrays(
                [
                    to_record_batch(output, output_schema).to_struct_array()
                    for output in outputs
                ]
            )

    kernel_udf = F.arrow_udf(apply_kernel, StructType.fromDDL(schema))
    result = kernel_udf(F.struct(_valid_utf8_text(), *extra_cols))
    replaced_cols = [
        name for name in docs.columns if name.lower() in output_schema.names
    ]
    # Wrap the UDF in a generator so that a downstream filter does not evaluate the kernel a second time.
    return docs.select("*", F.inline(F.array(result))).drop(
        *(docs[name] for name in replaced_cols)
    )


def map_slices(
    docs: DataFrame, kernel: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply `kernel` to each slice of a DataFrame with a `text` column and return the output rows."""
    output_schema = ddl_to_arrow_schema(schema)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_texts(batch["text"]):
                yield to_record_batch(kernel(batch[row_slice]), output_schema)

    return docs.withColumn("text", _valid_utf8_text()).mapInArrow(apply_kernel, schema)


def sum_slices(
    docs: DataFrame,
    kernel: Callable[[pa.RecordBatch], Columns],
    key_schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Sum the per-slice counts `n` from `kernel`, grouped by the columns in the DDL string `key_schema`."""
    schema = f"{key_schema}, n long"
    output_schema = ddl_to_arrow_schema(schema)
    key_cols = output_schema.names[:-1]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        outputs = (
            kernel(batch[row_slice])
            for batch in batches
            for row_slice in slice_texts(batch["text"], max_bytes)
        )
        for counts in coalesce_batches(
            (to_record_batch(output, output_schema) for output in outputs), 2**20
        ):
            yield from _sum_counts(counts, key_cols).to_batches(2**16)

    partial_sums = docs.withColumn("text", _valid_utf8_text()).mapInArrow(
        aggregate_partition, schema
    )
    return partial_sums.groupBy(*key_cols).agg(F.sum("n").alias("n"))


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Merge consecutive batches so that all but the last have at least `min_rows` rows."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= min_rows:
            merged = pa.concat_batches(buffer)
            buffer = []
            buffered_rows = 0
            yield merged
    if buffered_rows:
        yield pa.concat_batches(buffer)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by a numeric key to about `target_rows` each, keeping every key in one batch."""
    remainder = []
    for batch in coalesce_batches(batches, target_rows):
        batch = pa.concat_batches([*remainder, batch])
        keys = batch[key].to_numpy()
        last_key_start = int(np.searchsorted(keys, keys[-1]))
        if last_key_start:
            yield batch[:last_key_start]
        remainder = [batch[last_key_start:]]
    yield from remainder


def _valid_utf8_text() -> Column:
    """Return the `text` column with replacement characters in place of invalid UTF-8 bytes."""
    return F.make_valid_utf8(F.col("text").cast("string"))


def _sum_counts(counts: pa.RecordBatch, keys: Sequence[str]) -> pa.Table:
    sums = pa.table(counts).group_by(keys, use_threads=False).aggregate([("n", "sum")])
    return sums.select([*keys, "n_sum"]).rename_columns([*keys, "n"])
