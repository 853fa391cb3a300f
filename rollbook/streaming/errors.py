"""Track each report's open errors and their assignees from the stream of error workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.codes import OVERVIEW_SHEETS
from rollbook.plans import pin
from rollbook.reports.error_rows import SHEET_KEY
from rollbook.reports.error_workbooks import (
    extract_sheet_assignments,
    parse_versioned_paths,
)
from rollbook.reports.loads import ERROR_HEADER_ROW
from rollbook.sources import unreadable_files, workbook_rows
from rollbook.sources.workbooks import is_data_sheet
from rollbook.storage import MergeTable, Outputs
from rollbook.streaming.runner import Ledger, catch_up


class OpenErrors(Ledger):
    """Track the row count and assignee per report and sheet, each from the highest version that has it.

    Both are max aggregates, so arrival order does not matter. Overview sheets are stored with a null name,
    because a version with no error sheets must still close all errors.
    """

    schema = "file_path string, modified_at timestamp_ntz, content binary"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.sheets = MergeTable(
            spark,
            f"{self.folder}/sheets",
            "report string, sheet string, latest struct<version_no int, n_rows long>,"
            " assignment struct<version_no int, height int, assigned_to string>",
            lambda df: df.groupBy(*SHEET_KEY).agg(
                *(F.max(c).alias(c) for c in ("latest", "assignment"))
            ),
        )

    def quarantine(self) -> MergeTable:
        return MergeTable(
            self.spark,
            f"{self.folder}/quarantine",
            "file_path string, reason string",
            lambda df: df,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        rows_df = pin(workbook_rows(parse_versioned_paths(batch_df)))
        error_sheet = F.when(
            is_data_sheet("sheet", OVERVIEW_SHEETS), F.col("sheet")
        ).alias("sheet")
        n_rows = F.count_if(F.col("row_no") > ERROR_HEADER_ROW).alias("n_rows")
        by_sheet = parse_versioned_paths(rows_df.filter("error IS NULL")).groupBy(
            "report", error_sheet, "version_no"
        )
        row_counts_df = by_sheet.agg(F.struct("version_no", n_rows).alias("latest"))
        assignments_df = extract_sheet_assignments(rows_df).selectExpr(
            *SHEET_KEY,
            "struct(version_no, -row_no AS height, assigned_to) AS assignment",
        )
        self.quarantine().merge(unreadable_files(rows_df), batch_id)
        self.sheets.merge(
            row_counts_df.unionByName(assignments_df, allowMissingColumns=True),
            batch_id,
        )

    def result(self) -> DataFrame:
        max_version = F.max("latest.version_no").over(
            Window.partitionBy("report")
        )  # One row per sheet name
        sheets_df = (
            self.sheets.read()
            .withColumn("version_no", max_version)
            .dropna(subset=["sheet", "latest"])
        )
        n_open = "if(latest.version_no = version_no, latest.n_rows, 0) AS n_open"
        return sheets_df.selectExpr(
            *SHEET_KEY, "version_no", n_open, "assignment.assigned_to"
        )


def stream_open_errors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = 3,
) -> DataFrame:
    """Maintain a worklist of open errors and their assignees as workbook versions arrive."""
    ledger = OpenErrors(
        spark, Outputs(spark, output_dir, "stream_open_errors").path("worklist")
    )
    return catch_up(ledger, data_dir, "error_files", batches)
