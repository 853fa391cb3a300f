"""Headcounts, current records and daily change counts from the stream of enrollment loads."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.codes import ATTENDED_STATUSES
from rollbook.functions import holds
from rollbook.operators import (
    desc,
    drop_null_rows,
    first_by,
    join_anti,
    join_lookup,
    value_counts,
)
from rollbook.plans import pin, run_together
from rollbook.reports.headcounts import reporting_career
from rollbook.storage import MergeTable, Outputs
from rollbook.streaming.runner import Ledger, catch_up, build_pruning_filter

LATENESS_THRESHOLD = "INTERVAL 48 HOURS"


def make_sum_combiner(keys: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Return a combiner that groups by `keys` and sums all other columns."""

    def combine(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            *(F.sum(c).alias(c) for c in df.columns if c not in keys)
        )

    return combine


class TermHeadcounts(Ledger):
    """Maintain exact distinct student counts per term and career."""

    schema = (
        "student_id long, term_desc string, career string, withdraw_cancel string,"
        " audit_only_flag string"
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        group_schema = "term_desc string, career string"
        self.students = MergeTable(
            spark,
            f"{self.folder}/students",
            f"{group_schema}, student_id long",
            lambda df: df,
            cluster_by="term_desc",
        )
        self.headcounts = MergeTable(
            spark,
            f"{self.folder}/headcounts",
            f"{group_schema}, headcount long",
            make_sum_combiner(["term_desc", "career"]),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        is_eligible = F.col("withdraw_cancel").isin(*ATTENDED_STATUSES) & (
            F.col("audit_only_flag") == "N"
        )
        students_df = (
            batch_df.filter(is_eligible)
            .select("student_id", "term_desc", reporting_career())
            .dropna()
        )
        existing_df = self.students.read().filter(
            build_pruning_filter(students_df, "term_desc")
        )
        new_students_df = pin(
            join_anti(students_df.distinct(), existing_df, students_df.columns)
        )
        # Merge counts first: if the job fails between the merges, a replay finds the same new students.
        self.headcounts.merge(
            value_counts(new_students_df, ["term_desc", "career"], out="headcount"),
            batch_id,
        )
        self.students.merge(new_students_df, batch_id)

    def result(self) -> DataFrame:
        return self.headcounts.read()


class CurrentStudents(Ledger):
    """Maintain the most recently changed record and the total row count for each student."""

    schema = (
        "student_id long, row_id long, term_desc string, degree_level string,"
        " primary_major string, expected_grad_term string, changed_at timestamp_ntz"
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.students = MergeTable(
            spark,
            f"{self.folder}/students",
            f"{self.schema}, n_rows long",
            self._newest,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = drop_null_rows(batch_df, "student_id").withColumn("n_rows", F.lit(1))
        run_together(
            self.spark,
            lambda: self.students.merge(valid_df, batch_id),
            lambda: self.quarantine().merge(
                batch_df.filter(F.isnull("student_id")), batch_id
            ),
        )

    def result(self) -> DataFrame:
        return self.students.read()

    @staticmethod
    def _newest(df: DataFrame) -> DataFrame:
        record = F.struct(*df.drop("student_id", "n_rows").columns)
        latest_record = first_by(record, [desc("changed_at"), desc("row_id")]).alias(
            "newest"
        )
        students_df = df.groupBy("student_id").agg(
            latest_record, F.sum("n_rows").alias("n_rows")
        )
        return students_df.select("student_id", "newest.*", "n_rows")


class DailyChanges(Ledger):
    """Count changes by event date, detecting redelivered duplicates however late they arrive."""

    _change = (
        "student_id long, term_desc string, degree_level string, withdraw_cancel string,"
        " changed_at timestamp_ntz"
    )
    _key = [
        "student_id",
        "term_desc",
        "degree_level",
        "withdraw_cancel",
        "changed_at",
        "change_day",
    ]
    schema = f"{_change}, loaded_at timestamp_ntz"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.changes = MergeTable(
            spark,
            f"{self.folder}/changes",
            f"{self._change}, change_day date, late boolean",
            lambda df: df.groupBy(*self._key).agg(F.bool_and("late").alias("late")),
            cluster_by="change_day",
        )
        self.days = MergeTable(
            spark,
            f"{self.folder}/days",
            "change_day date, n_changes long, n_withdrawals long, n_late long, n_redelivered long",
            make_sum_combiner(["change_day"]),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = drop_null_rows(batch_df, "changed_at").withColumn(
            "change_day", F.to_date("changed_at")
        )
        is_late = F.col("loaded_at") > F.col("changed_at") + F.expr(LATENESS_THRESHOLD)
        incoming_df = valid_df.groupBy(*self._key).agg(
            F.bool_and(is_late).alias("late"), F.count("*").alias("rows")
        )
        existing_df = self.changes.read().filter(
            build_pruning_filter(valid_df, "change_day")
        )
        joined_df = pin(
            join_lookup(
                incoming_df,
                existing_df.withColumnRenamed("late", "was_late"),
                self._key,
            )
        )
        is_new = F.isnull("was_late")
        # A change marked late is reclassified if a duplicate with an on-time load timestamp arrives.
        is_no_longer_late = holds(F.col("was_late") & ~F.col("late"))
        deltas_df = joined_df.groupBy("change_day").agg(
            F.count_if(is_new).alias("n_changes"),
            F.count_if(is_new & (F.col("withdraw_cancel") == "Withdrew")).alias(
                "n_withdrawals"
            ),
            (F.count_if(is_new & F.col("late")) - F.count_if(is_no_longer_late)).alias(
                "n_late"
            ),
            (F.sum("rows") - F.count_if(is_new)).alias("n_redelivered"),
        )
        # Merge counts first: if the job fails between the merges, a replay finds the same new changes.
        self.days.merge(deltas_df, batch_id)
        self.changes.merge(joined_df.filter(is_new | is_no_longer_late), batch_id)

    def result(self) -> DataFrame:
        return self.days.read()


def stream_term_headcounts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = 3,
) -> DataFrame:
    """Update unduplicated term headcounts incrementally as enrollment loads arrive."""
    ledger = TermHeadcounts(
        spark, Outputs(spark, output_dir, "stream_term_headcounts").path("headcounts")
    )
    return catch_up(ledger, data_dir, "enrollment", batches)


def stream_current_students(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = 3,
) -> DataFrame:
    """Maintain one current record per student from enrollment changes that may arrive late."""
    ledger = CurrentStudents(
        spark, Outputs(spark, output_dir, "stream_current_students").path("students")
    )
    return catch_up(ledger, data_dir, "enrollment", batches)


def stream_daily_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = 3,
) -> DataFrame:
    """Count deduplicated enrollment changes and withdrawals by event date."""
    ledger = DailyChanges(
        spark, Outputs(spark, output_dir, "stream_daily_changes").path("changes")
    )
    return catch_up(ledger, data_dir, "enrollment", batches)
