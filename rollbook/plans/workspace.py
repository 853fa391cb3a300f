"""Checkpointing, staging and caching of intermediate results, tolerant of executor failure."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it on the SparkContext if needed.

    It must be accessible to all executors. Only local mode falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that the cluster shares"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="rollbook-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_folder(
    spark: SparkSession, prefix: str, base_dir: str | None = None
) -> str:
    """Return a unique path under `base_dir`, which defaults to the checkpoint directory."""
    return f"{(base_dir or get_checkpoint_dir(spark)).rstrip('/')}/{prefix}-{uuid.uuid4().hex[:12]}"


def pin(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df`, preserving its partitioning and ordering."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def staged(df: DataFrame, base_dir: str | None = None) -> DataFrame:
    """Materialize `df` as Parquet and read it back, for use in iterative self-joins.

    A checkpointed DataFrame inherits its plan's size estimate. Each self-join squares that
    estimate, until computing the statistic itself stalls the job. Parquet files report their
    actual size. `base_dir` overrides the checkpoint directory, e.g. to restrict access.
    """
    staging_dir = scratch_folder(df.sparkSession, "staged", base_dir)
    df.write.parquet(staging_dir)
    return df.sparkSession.read.schema(df.schema).parquet(escaped(staging_dir))


def escaped(path: str) -> str:
    """Escape glob metacharacters so that Spark reads `path` literally."""
    return "".join(f"\\{char}" if char in "\\*?[]{}" else char for char in path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` for the duration of a `with` block. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
