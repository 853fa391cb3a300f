"""Table snapshots that can be diffed without reading unchanged partitions.

Records are partitioned by section (for example, term) and then bucketed by a hash of their key. A checksum
tree is stored alongside them, with a node for each bucket, each section and the whole table. A checksum is
the sum of its records' SHA-256 hashes, so it is order-independent and a parent's is the sum of its children's.

    <version>/records/in_section=17/in_bucket=3/part-....parquet
    <version>/digests/part-....parquet
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.functions import digest
from rollbook.functions.names import Names, column, columns, to_name_list
from rollbook.operators import join_outer, join_semi
from rollbook.plans import collect_bounded, literal_table, pin
from rollbook.storage.editions import EditionLog, read_parquet

ADDED = "added"
REMOVED = "removed"
CORRECTED = "corrected"

# Sections are hashed into at most this many directories, which bounds the partition count.
SECTION_FOLDERS = 1024

_PARTITION_COLS = ["in_section", "in_bucket"]
_CHECKSUM_COLS = [f"sum_{lane}" for lane in range(4)]
_TREE_SCHEMA = f"in_section int, in_bucket int, n_records long, {', '.join(f'{c} decimal(38,0)' for c in _CHECKSUM_COLS)}"


class Comparison(NamedTuple):
    """The changed records, the total partition count and the number of partitions skipped as unchanged."""

    changes: DataFrame
    n_parts: int
    n_unchanged: int


def write_snapshot(
    df: DataFrame,
    path: str,
    key_cols: Names,
    ignore: Names = (),
    section_by: Names = (),
    buckets: int = 64,
) -> None:
    """Write a snapshot of a table that is unique on `key_cols`. Comparisons skip the `ignore` columns.

    Set `section_by` to the key columns by which changes tend to cluster. Each task writes whole buckets, so
    use enough to keep each within a few gigabytes. Power-of-two bucket counts are compatible with each other.
    """
    key_cols = to_name_list(key_cols)
    ignored_cols = set(to_name_list(ignore))
    if not set(to_name_list(section_by)) <= set(key_cols) or ignored_cols & set(
        key_cols
    ):
        raise ValueError(
            "sections must be part of the key, and no key column can be ignored"
        )
    compared_cols = sorted(set(df.columns) - ignored_cols)
    log = EditionLog(df.sparkSession, path)
    layout = {
        "key": key_cols,
        "section_by": to_name_list(section_by),
        "ignore": sorted(ignored_cols),
    }
    version = log.draft(schema=df.schema.jsonValue(), layout=layout, buckets=buckets)

    def hash_bucket(names: Names, n_buckets: int) -> Column:
        return F.pmod(
            F.hash(digest(df.schema[name] for name in to_name_list(names))),
            F.lit(n_buckets),
        )

    partition_exprs = {
        "in_section": hash_bucket(section_by, SECTION_FOLDERS),
        "in_bucket": hash_bucket(key_cols, buckets),
    }
    bucketed_df = df.withColumns(partition_exprs)
    folder = log.folder(version)
    n_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucketed_df.repartition(n_tasks, *_PARTITION_COLS).write.partitionBy(
        *_PARTITION_COLS
    ).parquet(f"{folder}/records")

    # Compute checksums from the written files so that they reflect what was actually stored.
    content = F.concat(
        F.lit(repr(compared_cols).encode()),
        digest(df.schema[name] for name in compared_cols),
    )
    hashed_df = read_parquet(
        df.sparkSession, bucketed_df.schema, f"{folder}/records"
    ).select(*_PARTITION_COLS, F.sha2(content, 256).alias("hash"))
    lanes = [
        F.conv(F.substring("hash", 16 * i + 1, 16), 16, 10).cast("decimal(38,0)")
        for i in range(4)
    ]
    leaves_df = hashed_df.groupBy(*_PARTITION_COLS).agg(
        F.count("*").alias("n_records"),
        *(F.sum(lane).alias(name) for lane, name in zip(lanes, _CHECKSUM_COLS)),
    )
    leaves_df.rollup(*_PARTITION_COLS).agg(*_sum_checksums()).write.parquet(
        f"{folder}/digests"
    )
    log.commit([version])


def compare_snapshots(spark: SparkSession, old_path: str, new_path: str) -> Comparison:
    """Find added, removed and corrected records, reading only the partitions whose checksums differ.

    Each change has the key, its `status`, the `old` and `new` records and the sorted `changed_columns`. Nulls
    compare equal, as do NaNs, and a column missing from one snapshot is treated as null on that side.
    """
    old = Snapshot(spark, old_path)
    new = Snapshot(spark, new_path)
    if old.layout != new.layout:
        raise ValueError(
            f"the snapshots are laid out differently: {old.layout} and {new.layout}"
        )
    buckets = math.gcd(old.buckets, new.buckets)
    key_cols = old.layout["key"]
    changed_sections_df = _compare_nodes(
        old.sections(), new.sections(), ["in_section"]
    ).filter("differs")
    candidate_dfs = [
        join_semi(side.parts(buckets), changed_sections_df, "in_section")
        for side in (old, new)
    ]
    changed_partitions_df = pin(
        _compare_nodes(*candidate_dfs, _PARTITION_COLS).filter("differs")
    )
    n_partitions = (
        old.parts(buckets)
        .union(new.parts(buckets))
        .select(*_PARTITION_COLS)
        .distinct()
        .count()
    )

    def read_records(side: Snapshot, other: Snapshot, alias: str) -> DataFrame:
        missing_cols = {
            f.name: F.lit(None).cast(f.dataType)
            for f in other.schema
            if f.name not in side.schema.names
        }
        return (
            side.read(changed_partitions_df, buckets)
            .withColumns(missing_cols)
            .select(*columns(key_cols), F.struct("*").alias(alias))
        )

    value_cols = sorted(
        {*old.schema.names, *new.schema.names} - {*key_cols, *old.layout["ignore"]}
    )
    before, after = F.col("old"), F.col("new")
    status = (
        F.when(before.isNull(), ADDED)
        .when(after.isNull(), REMOVED)
        .otherwise(CORRECTED)
    )
    changed_cols = [
        F.when((status == CORRECTED) & ~before[c].eqNullSafe(after[c]), c)
        for c in value_cols
    ]
    changes_df = (
        join_outer(
            read_records(old, new, "old"),
            read_records(new, old, "new"),
            key_cols,
            unique_keys=True,
        )
        .withColumn("status", status)
        .withColumn(
            "changed_columns",
            F.array_compact(F.array(*changed_cols)).cast("array<string>"),
        )
        .filter((F.col("status") != CORRECTED) | (F.size("changed_columns") > 0))
    )
    return Comparison(
        changes_df, n_partitions, n_partitions - changed_partitions_df.count()
    )


class Snapshot:
    """Reader for the latest snapshot stored at a path."""

    def __init__(self, spark: SparkSession, path: str):
        log = EditionLog(spark, path)
        if not log.live:
            raise FileNotFoundError(f"no snapshot has been written to {path}")
        metadata = log.live[-1].notes
        self._spark = spark
        self._folder = log.folder(log.live[-1])
        self.schema = StructType.fromJson(metadata["schema"])
        self.layout = metadata["layout"]
        self.buckets: int = metadata["buckets"]
        self.digests = read_parquet(
            spark, StructType.fromDDL(_TREE_SCHEMA), f"{self._folder}/digests"
        )

    def sections(self) -> DataFrame:
        """Return the checksum of each section."""
        return self.digests.filter("in_section IS NOT NULL AND in_bucket IS NULL").drop(
            "in_bucket"
        )

    def parts(self, buckets: int) -> DataFrame:
        """Return partition checksums rolled up to `buckets`, which must divide the stored bucket count."""
        leaves_df = self.digests.dropna().withColumn(
            "in_bucket", F.col("in_bucket") % buckets
        )
        return leaves_df.groupBy(*_PARTITION_COLS).agg(*_sum_checksums())

    def read(
        self, partitions_df: DataFrame | None = None, buckets: int | None = None
    ) -> DataFrame:
        """Read all records, or a subset of `parts(buckets)` without listing or opening other partitions."""
        leaves_df = self.digests.dropna().withColumn("folder", F.col("in_bucket"))
        if partitions_df is not None:
            coalesced_bucket = F.col("folder") % (buckets or self.buckets)
            leaves_df = join_semi(
                leaves_df.withColumn("in_bucket", coalesced_bucket),
                partitions_df,
                _PARTITION_COLS,
            )
        selected = collect_bounded(
            leaves_df.select("in_section", "folder"),
            "the list of parts",
            SECTION_FOLDERS * self.buckets,
        )
        if not selected:
            return literal_table(self._spark, [], self.schema)
        paths = (
            f"{self._folder}/records/in_section={section}/in_bucket={bucket}"
            for section, bucket in selected
        )
        return read_parquet(self._spark, self.schema, *paths)


def _sum_checksums() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("n_records", *_CHECKSUM_COLS)]


def _compare_nodes(
    old_df: DataFrame, new_df: DataFrame, node_keys: Sequence[str]
) -> DataFrame:
    """Set `differs` for each tree node that is missing from one side or has mismatched checksums."""
    checksum = F.struct("n_records", *_CHECKSUM_COLS)
    differs = (F.count("*") == 1) | (F.min(checksum) != F.max(checksum))
    return (
        old_df.union(new_df)
        .groupBy(*map(column, node_keys))
        .agg(differs.alias("differs"))
    )
