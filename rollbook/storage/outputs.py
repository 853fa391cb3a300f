"""The output directory that a job writes its results to."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.names import Names
from rollbook.operators.sort_keys import Order
from rollbook.plans import run_together, scratch_folder
from rollbook.storage.binders import replace_sheets
from rollbook.storage.delimited import write_delimited, write_sheets
from rollbook.storage.editions import new_edition
from rollbook.storage.reports import read_report, replace_sections, write_report
from rollbook.storage.workbooks import replace_workbooks

logger = logging.getLogger(__name__)


class Outputs:
    """Named job outputs under `folder`, which defaults to a new path in the shared scratch directory.

    Rewriting an output replaces it for readers; the previous version is retained in the history.
    """

    def __init__(self, spark: SparkSession, folder: str | None, job_name: str):
        self.spark = spark
        self.folder = (folder or scratch_folder(spark, job_name)).rstrip("/")
        logger.info("%s delivers to %s", job_name, self.folder)

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def table(
        self, name: str, df: DataFrame, partition_by: Names = (), order_by: Order = ()
    ) -> None:
        """Write a Parquet report."""
        write_report(df, self.path(name), partition_by, order_by)

    def sections(
        self,
        name: str,
        df: DataFrame,
        partition_by: Names,
        sections: DataFrame | None = None,
        order_by: Order = (),
    ) -> None:
        """Overwrite selected partitions of a Parquet report, leaving the rest unchanged."""
        replace_sections(df, self.path(name), partition_by, sections, order_by)

    def read(self, name: str) -> DataFrame:
        """Read a previously written Parquet report."""
        return read_report(self.spark, self.path(name))

    def csv(
        self,
        name: str,
        df: DataFrame,
        order_by: Order = (),
        sep: str = ",",
        header: bool = True,
    ) -> str:
        """Write delimited text files and return their directory."""
        with new_edition(self.spark, self.path(name)) as folder:
            write_delimited(df, folder, sep, header, order_by)
        return folder

    def sheets(
        self, name: str, lines_df: DataFrame, sheet_by: Names = (), order_by: Order = ()
    ) -> str:
        """Write CSV sheets with differing columns and return their directory."""
        with new_edition(self.spark, self.path(name)) as folder:
            write_sheets(lines_df, folder, sheet_by, order_by)
        return folder

    def binder(
        self,
        name: str,
        lines_df: DataFrame,
        sheet_by: Names,
        order_by: Order,
        sections: DataFrame,
    ) -> None:
        """Overwrite the CSV sheets of selected reports, leaving the rest unchanged."""
        replace_sheets(lines_df, self.path(name), sheet_by, order_by, sections)

    def workbooks(self, name: str, rows_df: DataFrame, workbook_keys: Names) -> None:
        """Upsert workbooks by `workbook_keys`, leaving the others in this output unchanged."""
        replace_workbooks(rows_df, self.path(name), workbook_keys)

    def together(self, *write_fns: Callable[[], object]) -> None:
        """Run independent writes concurrently."""
        run_together(self.spark, *write_fns)
