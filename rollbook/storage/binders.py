"""Binders: collections of CSV sheets for manual review and annotation, replaceable per report.

Each export writes its sheets to a new directory. An index table tracks the path of the current
version of every sheet.

    <path>/contents/...
    <path>/sheets-5f0c9a1e22b4/by_report=.../by_sheet=.../part-...
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.names import Names, columns
from rollbook.operators.sort_keys import Order
from rollbook.plans import pin
from rollbook.storage.delimited import write_sheets
from rollbook.storage.layout import build_partition_path
from rollbook.storage.reports import read_report, replace_sections


def replace_sheets(
    lines: DataFrame, path: str, sheet_by: Names, order_by: Order, sections: DataFrame
) -> None:
    """Write `lines` with `write_sheets`, replacing all sheets that match a row of `sections`."""
    lines = pin(lines)
    export_dir = f"sheets-{uuid.uuid4().hex[:12]}"
    write_sheets(lines, f"{path}/{export_dir}", sheet_by, order_by)
    sheet_dir = F.concat(F.lit(f"{export_dir}/"), build_partition_path(lines, sheet_by))
    index_df = (
        lines.select(*columns(sheet_by)).distinct().withColumn("folder", sheet_dir)
    )
    replace_sections(index_df, f"{path}/contents", (), sections)


def binder_contents(spark: SparkSession, path: str) -> DataFrame:
    """Return each current sheet with its `folder`, or each workbook with its `file`, relative to `path`."""
    return read_report(spark, f"{path}/contents")
