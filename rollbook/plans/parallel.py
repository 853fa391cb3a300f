"""Increase parallelism by repartitioning inputs and running Spark actions concurrently."""

from __future__ import annotations

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.names import columns
from rollbook.plans.workspace import pin, get_checkpoint_dir

Result = TypeVar("Result")


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to parallelize expensive decoding when the input has fewer splits than there are cores.

    Inputs with many files or large files are already read in parallel and are not shuffled, so this never
    reduces the number of tasks.
    """
    spark, files = df.sparkSession, df.inputFiles()
    parallelism = spark.sparkContext.defaultParallelism
    if len(files) >= parallelism:
        return df
    n_splits = (
        sum(_count_input_splits(spark, file) for file in files)
        if files
        else df._jdf.rdd().getNumPartitions()
    )
    return (
        df if n_splits >= parallelism else df.repartition(parallelism, *columns(keys))
    )


def run_together(spark: SparkSession, *actions: Callable[[], Result]) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def pin_together(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently with `pin`."""
    get_checkpoint_dir(dfs[0].sparkSession)
    return run_together(dfs[0].sparkSession, *(partial(pin, df) for df in dfs))


def _count_input_splits(spark: SparkSession, uri: str) -> int:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
        getattr(spark._jvm, "java.net.URI")(uri)
    )
    session_state = spark._jsparkSession.sessionState()
    file_size = (
        path.getFileSystem(session_state.newHadoopConf()).getFileStatus(path).getLen()
    )
    return math.ceil(file_size / session_state.conf().filesMaxPartitionBytes())
