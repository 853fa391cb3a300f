"""A keyed table that merges incremental batches with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollbook.functions.names import columns
from rollbook.plans import literal_table
from rollbook.storage.editions import EditionLog, read_parquet
from rollbook.storage.filesystem import Location

MAX_VERSIONS = 32


class MergeTable:
    """A merge-on-read table that combines rows with the same key.

    `combine` reduces its input to one row per key, such as the latest record or a sum. It must be
    commutative and associative, so the result does not depend on row order or batching.

    To avoid rewriting a large table for every small batch, batches are stored as deltas and merged
    with the base table on read. Once the deltas are as large as the base they are compacted into
    it, which keeps the total bytes written proportional to the total input.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        combine: Callable[[DataFrame], DataFrame],
        cluster_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.combine = combine
        self.cluster_by = cluster_by

    def merged_batches(self) -> set[str]:
        """Return the ids of all committed batches as strings."""
        return set(EditionLog(self.spark, self.path).done)

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch. Key filters are pushed down to the file scan."""
        log = EditionLog(self.spark, self.path)
        return (
            self.combine(self._stored(log)) if len(log.live) > 1 else self._stored(log)
        )

    def merge(self, batch: DataFrame, batch_id: int | str) -> None:
        """Merge a batch atomically, skipping it if `batch_id` has already been committed."""
        log = EditionLog(self.spark, self.path)
        if str(batch_id) in log.done:
            return
        df, retained_versions = batch.select(*columns(self.schema.names)), log.live
        sizes = [version.notes["bytes"] for version in retained_versions]
        if len(sizes) >= MAX_VERSIONS or (
            len(sizes) > 2 and sum(sizes[1:]) >= sizes[0]
        ):
            df, retained_versions = df.union(self._stored(log)), []
        df = self.combine(df)
        if self.cluster_by:
            df = df.sortWithinPartitions(self.cluster_by)
        version = log.draft()
        df.write.parquet(log.folder(version))
        version.notes["bytes"] = Location(self.spark, log.folder(version)).size()
        log.commit([*retained_versions, version], {str(batch_id): True})

    def _stored(self, log: EditionLog) -> DataFrame:
        if not log.live:
            return literal_table(self.spark, [], self.schema)
        return read_parquet(self.spark, self.schema, *map(log.folder, log.live))
