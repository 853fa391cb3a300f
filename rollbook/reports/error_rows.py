"""Helpers for the state agency's error workbook rows, each an array of `cells` (header and content)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.codes import OVERVIEW_SHEETS, STATE_ID_HEADER, VOLATILE_HEADER
from rollbook.functions import holds
from rollbook.sources.workbooks import is_data_sheet

SHEET_KEY = ["report", "sheet"]


def filter_error_sheets(rows: DataFrame) -> DataFrame:
    """Keep rows from sheets named after an error code, excluding overview sheets."""
    return rows.filter(is_data_sheet("sheet", OVERVIEW_SHEETS))


def state_id_cell() -> Column:
    """Return the row's first cell with the state ID header, or null if there is none."""
    return F.get(F.filter("cells", lambda cell: cell["header"] == STATE_ID_HEADER), 0)


def state_id() -> Column:
    """Return the row's state-assigned person ID."""
    return state_id_cell()["content"]


def comments() -> Column:
    """Return the staff comments: non-null cells whose header contains `comments`."""
    return F.filter(
        "cells",
        lambda cell: F.isnotnull(cell["content"]) & is_comment_header(cell["header"]),
    )


def comment() -> Column:
    """Return the text of the row's first staff comment."""
    return F.get(comments(), 0)["content"]


def facts() -> Column:
    """Return the row's error detail cells, deduplicated and sorted so column order is ignored."""

    def is_error_detail(cell: Column) -> Column:
        is_excluded = cell["header"].eqNullSafe(VOLATILE_HEADER) | is_comment_header(
            cell["header"]
        )
        return F.isnotnull(cell["content"]) & ~is_excluded

    return F.sort_array(F.array_distinct(F.filter("cells", is_error_detail)))


def is_comment_header(header: Column) -> Column:
    """Check whether a header belongs to a staff comment column."""
    return holds(F.lower(header).contains("comments"))
