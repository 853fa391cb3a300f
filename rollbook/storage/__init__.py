"""Append-only output storage. Each write publishes a new version (edition) to readers."""

from rollbook.storage.binders import binder_contents, replace_sheets
from rollbook.storage.bucketed import join_bucketed, read_bucketed, write_bucketed
from rollbook.storage.controls import (
    deliver_with_totals,
    read_delivery,
    recount_delivery,
)
from rollbook.storage.delimited import (
    count_sheet_lines,
    read_delimited,
    write_delimited,
    write_sheets,
)
from rollbook.storage.editions import EditionLog, current_folder, new_edition
from rollbook.storage.merge_table import MergeTable
from rollbook.storage.outputs import Outputs
from rollbook.storage.reports import read_report, replace_sections, write_report
from rollbook.storage.snapshots import Snapshot, compare_snapshots, write_snapshot
from rollbook.storage.workbooks import write_workbooks

__all__ = [
    "EditionLog",
    "MergeTable",
    "Outputs",
    "Snapshot",
    "binder_contents",
    "compare_snapshots",
    "count_sheet_lines",
    "current_folder",
    "deliver_with_totals",
    "join_bucketed",
    "new_edition",
    "read_bucketed",
    "read_delimited",
    "read_delivery",
    "read_report",
    "recount_delivery",
    "replace_sections",
    "replace_sheets",
    "write_bucketed",
    "write_delimited",
    "write_report",
    "write_sheets",
    "write_snapshot",
    "write_workbooks",
]
