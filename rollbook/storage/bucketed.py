"""Tables bucketed and sorted by a single join key, so joins on that key avoid a shuffle.

Each bucket is read by one task, so a skewed key, such as a placeholder id on a third of the rows, would
cause a straggler in every join. Rows with hot or null keys are therefore stored unbucketed. Joins shuffle
only the hot keys, using salting.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.functions import holds
from rollbook.functions.names import column, quoted
from rollbook.operators import salted_join, value_counts
from rollbook.operators.skew import MIN_CELL_SIZE
from rollbook.plans import collect_bounded, run_together
from rollbook.storage.editions import EditionLog, read_parquet


@dataclass(frozen=True)
class BucketedTable:
    """A table split into rows bucketed by `key` (`buckets`) and rows with null or hot keys (`apart`)."""

    key: str
    buckets: DataFrame
    apart: DataFrame
    hot_keys: tuple[int | str, ...]

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> BucketedTable:
        """Apply `func` to both parts. To preserve bucketing, only filter rows or change non-key columns."""
        return replace(self, buckets=func(self.buckets), apart=func(self.apart))

    def rows(self) -> DataFrame:
        """Return the union of the bucketed and unbucketed rows."""
        return self.buckets.unionByName(self.apart)


def write_bucketed(df: DataFrame, path: str, key: str, num_buckets: int) -> None:
    """Write `df` bucketed by a string or integer key. Tables to be joined need the same `num_buckets`."""
    counts = value_counts(df, key, drop_nulls=True, out="_n")
    threshold = counts.agg(
        F.greatest(F.sum("_n") / num_buckets, F.lit(MIN_CELL_SIZE))
    ).scalar()
    hot_keys = [
        row[0]
        for row in collect_bounded(
            counts.filter(F.col("_n") > threshold), "the hot keys", num_buckets
        )
    ]
    log = EditionLog(df.sparkSession, path)
    name = f"rollbook_{uuid.uuid4().hex}"
    version = log.draft(
        schema=df.schema.jsonValue(),
        name=name,
        key=key,
        buckets=num_buckets,
        hot_keys=hot_keys,
    )
    version_dir = log.folder(version)
    is_bucketed = holds(column(key).isNotNull() & ~column(key).isin(*hot_keys))
    # Spark skips the sort in a sort-merge join only if each bucket is a single file.
    writer = (
        df.filter(is_bucketed)
        .repartition(num_buckets, column(key))
        .write.bucketBy(num_buckets, key)
        .sortBy(key)
    )
    run_together(
        df.sparkSession,
        lambda: writer.saveAsTable(name, "parquet", path=f"{version_dir}/buckets"),
        lambda: df.filter(~is_bucketed).write.parquet(f"{version_dir}/apart"),
    )
    log.commit([version])


def read_bucketed(spark: SparkSession, path: str) -> BucketedTable:
    """Read the latest table at `path`. The manifest holds the bucket spec, so no shared catalog is needed."""
    log = EditionLog(spark, path)
    if not log.live:
        raise FileNotFoundError(f"no table has been written to {path}")
    metadata = log.live[-1].notes
    version_dir = log.folder(log.live[-1])
    schema = StructType.fromJson(metadata["schema"])
    key = quoted(metadata["key"])
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quoted(metadata['name'])} ({schema.toDDL()}) USING parquet"
        f" CLUSTERED BY ({key}) SORTED BY ({key}) INTO {metadata['buckets']:d} BUCKETS LOCATION :folder",
        {"folder": f"{version_dir}/buckets"},
    )
    unbucketed_df = read_parquet(spark, schema, f"{version_dir}/apart")
    return BucketedTable(
        metadata["key"],
        spark.table(metadata["name"]),
        unbucketed_df,
        tuple(metadata["hot_keys"]),
    )


def join_bucketed(
    left: BucketedTable, right: BucketedTable, how: Literal["inner", "left"] = "inner"
) -> DataFrame:
    """Join two tables on their bucket key. Null keys never match, and other column names must not overlap."""
    if left.key != right.key:
        raise ValueError(f"the tables are bucketed by {left.key} and by {right.key}")
    hot_keys = sorted({*left.hot_keys, *right.hot_keys})
    key = column(left.key)
    is_hot = key.isin(*hot_keys)
    joined = left.buckets.filter(~is_hot).join(
        right.buckets.hint("merge"), [left.key], how
    )
    if hot_keys:
        hot_dfs = (table.rows().filter(is_hot) for table in (left, right))
        joined = joined.unionByName(salted_join(*hot_dfs, left.key, how))
    if how == "left":
        joined = joined.unionByName(
            left.apart.filter(key.isNull()), allowMissingColumns=True
        )
    return joined
