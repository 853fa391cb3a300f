"""Audit controls for exports: control totals for recipients and changes since a frozen snapshot."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators import dedupe_by_position, desc
from rollbook.plans import literal_table, run_together
from rollbook.reports.loads import RECORD_KEY
from rollbook.sources import read_table
from rollbook.storage import (
    Outputs,
    compare_snapshots,
    deliver_with_totals,
    write_snapshot,
)

STUDENT_EXTRACTS = ("enrollment", "applications", "completions", "aid_records")
# These columns hold ingestion metadata rather than business data.
LOAD_METADATA_COLUMNS = ("row_id", "changed_at", "loaded_at")

_ROWS_PER_BUCKET = 10_000_000
_CONTROL_TOTAL_TYPES = {
    "n_read": "long",
    "n_set_aside": "long",
    "n_delivered": "long",
    "n_incomplete": "long",
    "n_null_cells": "long",
    "id_total": "decimal(38,0)",
    "min_id": "long",
    "max_id": "long",
}


def store_enrollment(rows: DataFrame, path: str) -> None:
    """Snapshot the latest row per enrollment key, partitioned by term as corrections cluster in recent terms."""
    n_buckets = 2 ** max(2, (rows.count() // _ROWS_PER_BUCKET).bit_length())
    latest = dedupe_by_position(rows, RECORD_KEY, [desc("changed_at"), desc("row_id")])
    write_snapshot(
        latest, path, RECORD_KEY, LOAD_METADATA_COLUMNS, "term_desc", n_buckets
    )


def enrollment_restatements(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cut_off: str = "2025-11-01 00:00:00",
    frozen: str | None = None,
    current: str | None = None,
) -> DataFrame:
    """List the enrollment records added or corrected since the frozen reporting snapshot.

    Writes one snapshot of the rows loaded before `cut_off` and one of all rows, unless `frozen` or `current`
    gives the path of an existing one. Only the partitions that differ are read back. Also writes the
    total and unchanged partition counts.
    """
    rows = read_table(spark, data_dir, "enrollment")
    out = Outputs(spark, output_dir, "enrollment_restatements")
    before_cut_off = rows.filter(
        F.col("loaded_at") < F.lit(cut_off).cast(rows.schema["loaded_at"].dataType)
    )
    snapshots = {"frozen": (frozen, before_cut_off), "current": (current, rows)}
    out.together(
        *(
            partial(store_enrollment, df, out.path(name))
            for name, (path, df) in snapshots.items()
            if not path
        )
    )
    changes, *counts = compare_snapshots(
        spark, frozen or out.path("frozen"), current or out.path("current")
    )
    out.csv("parts", literal_table(spark, [counts], "n_parts long, n_unchanged long"))
    return changes.selectExpr(
        *RECORD_KEY,
        "status",
        "old.row_id AS old_row_id",
        "new.row_id AS new_row_id",
        "changed_columns",
    )


def delivery_control_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    extracts: Sequence[str] = STUDENT_EXTRACTS,
) -> DataFrame:
    """Export the student extracts with control totals, quarantining rows without a student id.

    Each table is read once. The recipient validates an export with `storage.recount_delivery`.
    """
    out = Outputs(spark, output_dir, "delivery_control_totals")

    def export(name: str) -> list:
        totals = deliver_with_totals(
            read_table(spark, data_dir, name), out.path(name), "student_id"
        )
        return [name, *map(totals.get, _CONTROL_TOTAL_TYPES)]

    schema = ", ".join(
        ["source_name string", *map(" ".join, _CONTROL_TOTAL_TYPES.items())]
    )
    return literal_table(
        spark,
        run_together(spark, *(partial(export, name) for name in extracts)),
        schema,
    )
