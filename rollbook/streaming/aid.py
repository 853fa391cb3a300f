"""Reconcile the stream of both systems' postings to find awards missing from the warehouse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.logic import any_holds
from rollbook.operators import join_inner
from rollbook.plans import run_together
from rollbook.reports.aid import AWARD_KEY, split_by_source_system
from rollbook.storage import MergeTable, Outputs
from rollbook.streaming.runner import Ledger, catch_up, build_pruning_filter

GRACE_DAYS = 7


class OpenAwards(Ledger):
    """Track awards with no matching warehouse posting in the seven days after they were posted.

    Postings are bucketed by week. An award is matched if the last warehouse posting in its week is at or
    after it, or the first in the next week is within the grace period. The state therefore needs only two
    timestamps per key and week, and awards are never joined to individual postings.
    """

    _key = "student_id long, aid_year int, item_type long"
    schema = f"{_key}, origin string, amount decimal(12,2), posted_at timestamp_ntz"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.postings = MergeTable(
            spark,
            f"{self.folder}/postings",
            f"{self._key}, week long, last_at timestamp_ntz, next_at timestamp_ntz",
            self._weekly_bounds,
            cluster_by="week",
        )
        self.open = MergeTable(
            spark,
            f"{self.folder}/open",
            f"{self._key}, week long, posted_at timestamp_ntz, copies long",
            self._balances,
            cluster_by="week",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        is_incomplete = any_holds(map(F.isnull, [*AWARD_KEY, "posted_at"]))
        week = F.col("week")
        posted_at = F.col("posted_at")
        valid_df = batch_df.filter(~is_incomplete).withColumn(
            "week", _week_index(posted_at)
        )
        awards_df, warehouse_df = split_by_source_system(valid_df)
        bounds_df = warehouse_df.withColumn("last_at", posted_at).unionByName(
            warehouse_df.withColumns({"week": week - 1, "next_at": posted_at}),
            allowMissingColumns=True,
        )
        affected_weeks_df = valid_df.select(
            F.explode(F.array(week - 1, week)).alias("week")
        )
        *_, week_filter = run_together(
            self.spark,
            lambda: self.quarantine().merge(batch_df.filter(is_incomplete), batch_id),
            lambda: self.postings.merge(bounds_df, batch_id),
            lambda: build_pruning_filter(affected_weeks_df, "week"),
        )
        new_awards_df = awards_df.select(
            *AWARD_KEY, week, posted_at, F.lit(1).alias("copies")
        )
        pending_df = self.open.read().filter(week_filter).unionByName(new_awards_df)
        deadline = posted_at + F.expr(f"INTERVAL {GRACE_DAYS * 24} HOURS")
        retractions_df = (
            join_inner(
                pending_df,
                self.postings.read().filter(week_filter),
                [*AWARD_KEY, "week"],
            )
            .filter((F.col("last_at") >= posted_at) | (F.col("next_at") <= deadline))
            .select(*AWARD_KEY, week, posted_at, (-F.col("copies")).alias("copies"))
        )
        self.open.merge(new_awards_df.unionByName(retractions_df), batch_id)

    def result(self) -> DataFrame:
        return self.open.read().drop("week")

    @staticmethod
    def _weekly_bounds(df: DataFrame) -> DataFrame:
        by_week = df.groupBy(*AWARD_KEY, "week")
        return by_week.agg(
            F.max("last_at").alias("last_at"), F.min("next_at").alias("next_at")
        )

    @staticmethod
    def _balances(df: DataFrame) -> DataFrame:
        """Sum `copies` per award and drop matched awards, whose retractions bring the total to zero."""
        by_award = df.groupBy(*AWARD_KEY, "week", "posted_at")
        return by_award.agg(F.sum("copies").alias("copies")).filter("copies != 0")


def _week_index(timestamp: Column) -> Column:
    return F.floor(F.unix_date(F.to_date(timestamp)) / GRACE_DAYS)


def stream_aid_reconciliation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = 3,
) -> DataFrame:
    """Stream both systems' postings and return the awards not posted to the warehouse within seven days."""
    ledger = OpenAwards(
        spark, Outputs(spark, output_dir, "stream_aid_reconciliation").path("awards")
    )
    return catch_up(ledger, data_dir, "aid_records", batches)
