"""Helpers for source column names that contain spaces, dots and punctuation."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnLike = Column | str
Names = str | Sequence[str]


class MissingColumnsError(ValueError):
    """Raised when a table is missing columns required by a job or template."""

    def __init__(self, table_label: str, missing: Sequence[str | None]):
        super().__init__(f"{table_label} lacks the columns {list(missing)}")
        self.missing = list(missing)


def quoted(name: str) -> str:
    """Return the name as a backtick-quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(value: ColumnLike) -> Column:
    """Convert a name to a Column, treating dots literally rather than as nested field access."""
    return F.col(quoted(value)) if isinstance(value, str) else value


def to_name_list(names: Names) -> list[str]:
    """Normalize a single name or a sequence of names to a list."""
    return [names] if isinstance(names, str) else list(names)


def columns(names: Names) -> list[Column]:
    """Return a Column for each name, treating dots literally."""
    return [column(name) for name in to_name_list(names)]


def require_columns(
    df: DataFrame, names: Iterable[str], table_label: str = "the table"
) -> None:
    """Raise `MissingColumnsError` if `df` is missing any of the given columns (case-sensitive)."""
    existing_names = set(df.columns)
    if missing := [name for name in names if name not in existing_names]:
        raise MissingColumnsError(table_label, missing)


def require_distinct(names: Iterable[str]) -> None:
    """Raise `ValueError` on duplicate names, ignoring case as Spark does when resolving columns."""
    counts = Counter(name.lower() for name in names)
    if duplicates := sorted(name for name, count in counts.items() if count > 1):
        raise ValueError(f"column names must differ by more than case: {duplicates}")


def disambiguate_names(names: Iterable[str]) -> list[str]:
    """Make data-derived column names unique by appending `(2)`, `(3)`, etc. to case-insensitive duplicates."""
    unique_names: dict[str, str] = {}
    for name in names:
        candidate, suffix = name, 1
        while candidate.lower() in unique_names:
            suffix += 1
            candidate = f"{name} ({suffix})"
        unique_names[candidate.lower()] = candidate
    return list(unique_names.values())


def once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating an expensive `value` only once even if `func` reuses it."""
    return F.transform(F.array(value), lambda item: func(item))[0]
