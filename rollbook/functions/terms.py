"""Helpers for academic terms such as `2024 Fall` and reporting year codes such as 1920."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.codes import SEASONS
from rollbook.functions.logic import recode
from rollbook.functions.names import ColumnLike, column

TERMS_PER_YEAR = len(SEASONS)
FALL = SEASONS.index("Fall")


def extract_leading_year(col: ColumnLike) -> Column:
    """Return the four-digit year at the start of a label, or null if there is none."""
    text = column(col)
    return F.when(text.rlike(r"\A[0-9]{4}"), F.substring(text, 1, 4).try_cast("int"))


def term_number(col: ColumnLike) -> Column:
    """Return a sequence number that increases by one per term, or null for an invalid label.

    Sorting the labels as strings would put `2023 Fall` before `2023 Spring`.
    """
    season_indices = {f" {season}": index for index, season in enumerate(SEASONS)}
    return extract_leading_year(col) * TERMS_PER_YEAR + recode(
        F.substr(column(col), F.lit(5)), season_indices
    )


def is_fall(col: ColumnLike) -> Column:
    """Return true for a valid fall term label."""
    return column(col).rlike(r"\A[0-9]{4} Fall\z")


def term_year_gap(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the calendar years from `start` to `end`, or null unless both labels start with a year."""
    return extract_leading_year(end) - extract_leading_year(start)


def academic_year(col: ColumnLike, form: Literal["label", "code"] = "label") -> Column:
    """Format a code like 1920 as the label `19-20`, or extract the code from text like `AY2019-20`."""
    if form == "label":
        digits = F.when(
            column(col).between(0, 9999), F.lpad(column(col).cast("string"), 4, "0")
        )
        return F.overlay(digits, F.lit("-"), 3, 0)
    if form == "code":
        year_range = F.regexp_extract(column(col), r"([0-9]{2}-[0-9]{2})(?![0-9])", 1)
        return F.replace(year_range, F.lit("-")).try_cast("int")
    raise ValueError(f"form must be 'label' or 'code', not {form!r}")
