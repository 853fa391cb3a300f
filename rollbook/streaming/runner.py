"""Run streaming queries into ledgers, the stateful `foreachBatch` sinks that persist their results."""

from __future__ import annotations

from abc import ABC, abstractmethod
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rollbook.plans import pin
from rollbook.sources.tables import read_table, table_path
from rollbook.storage import EditionLog, MergeTable, current_folder, new_edition
from rollbook.storage.editions import read_parquet
from rollbook.storage.filesystem import Location

MAX_LISTED_VALUES = 250


class SourceRewrittenError(ValueError):
    """Raised when already processed source rows were updated or deleted; a ledger cannot retract them."""


class Ledger(ABC):
    """A result stored under `folder` and updated incrementally from rows with the declared `schema`."""

    schema: str

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch. Must be idempotent, because Spark may replay it after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last completed batch."""

    def quarantine(self) -> MergeTable:
        """Return the table of rejected rows."""
        return MergeTable(
            self.spark, f"{self.folder}/quarantine", self.schema, lambda df: df
        )


def follow(
    stream_df: DataFrame, ledger: Ledger, every: str | None = None
) -> StreamingQuery:
    """Start streaming into a ledger, using `every` as the trigger interval or `availableNow` if unset."""
    writer = stream_df.writeStream.foreachBatch(ledger.apply)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", f"{ledger.folder}/progress").start()


def catch_up(
    ledger: Ledger, data_dir: str, table: str, n_batches: int = 3
) -> DataFrame:
    """Stream a table's unprocessed files into the ledger and return its result.

    A directory table is streamed in place, so later calls process only new files. A single-file table
    is first split into staging files for `n_batches` micro-batches; later calls process only appended
    rows and raise `SourceRewrittenError` if existing rows were updated or deleted.
    """
    spark = ledger.spark
    source_path = table_path(data_dir, table)
    if not Location(spark, source_path).is_folder():
        source_path = _populate_inbox(
            ledger, read_table(spark, data_dir, table), n_batches
        )
    reader = spark.readStream.schema(ledger.schema)
    n_files = len(spark.read.schema(ledger.schema).parquet(source_path).inputFiles())
    stream_df = reader.option(
        "maxFilesPerTrigger", max(ceil(n_files / n_batches), 1)
    ).parquet(source_path)
    follow(stream_df, ledger).awaitTermination()
    return ledger.result()


def build_pruning_filter(batch_df: DataFrame, col_name: str) -> Column:
    """Build a predicate that skips reading stored rows the batch cannot affect.

    Uses an IN list of the batch's distinct `col_name` values, or their min/max range if there are too many.
    """
    values = batch_df.select(col_name).distinct().limit(MAX_LISTED_VALUES + 1).collect()
    if len(values) <= MAX_LISTED_VALUES:
        return F.col(col_name).isin([row[col_name] for row in values])
    min_value, max_value = batch_df.agg(F.min(col_name), F.max(col_name)).first()
    return F.col(col_name).between(min_value, max_value)


def _populate_inbox(ledger: Ledger, source_df: DataFrame, n_batches: int) -> str:
    """Copy the source rows to a staging directory and return its path. Reruns append only new rows."""
    path = f"{ledger.folder}/inbox"
    projected_df = source_df.select(*StructType.fromDDL(ledger.schema).names)
    if not EditionLog(ledger.spark, path).live:
        with new_edition(ledger.spark, path) as folder:
            projected_df.write.option(
                "maxRecordsPerFile", ceil(source_df.count() / n_batches)
            ).parquet(folder)
        return folder
    folder = current_folder(ledger.spark, path)
    staged_df = read_parquet(ledger.spark, projected_df.schema, folder)
    if not staged_df.exceptAll(projected_df).isEmpty():
        raise SourceRewrittenError(
            f"rows already counted in {ledger.folder} have changed or gone; start anew"
        )
    new_rows_df = pin(projected_df.exceptAll(staged_df))
    if not new_rows_df.isEmpty():
        new_rows_df.write.parquet(folder, mode="append")
    return folder
