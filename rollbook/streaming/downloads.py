"""Track the completeness of program review folders from the stream of files landing on the drive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.codes import DOCTORAL_CATEGORIES, REVIEW_CATEGORIES
from rollbook.reports.program_review import expected_categories, parse_extract_paths
from rollbook.storage import MergeTable, Outputs
from rollbook.streaming.runner import Ledger, catch_up

CATEGORIES = [*REVIEW_CATEGORIES, *DOCTORAL_CATEGORIES]


class FolderReadiness(Ledger):
    """Track when each folder's expected extracts arrived and which are still missing."""

    schema = "file_path string, modified_at timestamp_ntz, content binary"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.folders = MergeTable(
            spark,
            f"{self.folder}/folders",
            "folder string, expected array<string>, arrived_at array<timestamp_ntz>",
            self._arrivals,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        def get_arrival_time(category: Column) -> Column:
            has_arrived = (F.col("category") == category) & (F.length("content") > 0)
            return F.when(has_arrived, F.col("modified_at"))

        files_df = parse_extract_paths(batch_df).select(
            F.regexp_replace("file_path", r"/[^/]*\z", "").alias("folder"),
            expected_categories().alias("expected"),
            F.transform(expected_categories(), get_arrival_time).alias("arrived_at"),
        )
        self.folders.merge(files_df, batch_id)

    def result(self) -> DataFrame:
        missing = F.filter("expected", lambda _, i: F.isnull(F.get("arrived_at", i)))
        return self.folders.read().select(
            "folder",
            F.size(F.array_compact("arrived_at")).alias("n_arrived"),
            missing.alias("missing"),
            F.when(F.size(missing) == 0, F.array_max("arrived_at")).alias("ready_at"),
        )

    @staticmethod
    def _arrivals(df: DataFrame) -> DataFrame:
        latest_arrivals = [
            F.max(F.get("arrived_at", i)) for i in range(len(CATEGORIES))
        ]
        return df.groupBy("folder", "expected").agg(
            F.array(*latest_arrivals).alias("arrived_at")
        )


def stream_review_readiness(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = 3,
) -> DataFrame:
    """Track program review downloads as they arrive and report which folders are missing extracts."""
    ledger = FolderReadiness(
        spark, Outputs(spark, output_dir, "stream_review_readiness").path("readiness")
    )
    return catch_up(ledger, data_dir, "export_files", batches)
