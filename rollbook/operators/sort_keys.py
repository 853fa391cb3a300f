"""Sort key helpers. By default, nulls sort last in both directions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.names import ColumnLike, column


@dataclass(frozen=True, eq=False)
class SortKey:
    """A sort expression with its direction and null ordering."""

    value: Column
    descending: bool = False
    nulls_first: bool = False

    def reversed(self) -> SortKey:
        """Return a key with the opposite direction and null ordering."""
        return SortKey(self.value, not self.descending, not self.nulls_first)

    def sort_column(self) -> Column:
        """Convert the key to a column expression for `orderBy`."""
        value = self.value
        if self.descending:
            return (
                value.desc_nulls_first()
                if self.nulls_first
                else value.desc_nulls_last()
            )
        return value.asc_nulls_first() if self.nulls_first else value.asc_nulls_last()


Order = ColumnLike | SortKey | Sequence[ColumnLike | SortKey]


def asc(col: ColumnLike, nulls_first: bool = False) -> SortKey:
    """Create an ascending sort key. This is the default for plain columns in a sort order."""
    return SortKey(column(col), False, nulls_first)


def desc(col: ColumnLike, nulls_first: bool = False) -> SortKey:
    """Create a descending sort key."""
    return SortKey(column(col), True, nulls_first)


def flatten_sort_keys(*orders: Order) -> list[SortKey]:
    """Flatten sort orders into a single list of keys, preserving precedence."""
    keys = []
    for order in orders:
        items = [order] if isinstance(order, (str, Column, SortKey)) else order
        keys += [item if isinstance(item, SortKey) else asc(item) for item in items]
    return keys


def sort_columns(*orders: Order) -> list[Column]:
    """Convert sort orders to column expressions for `orderBy`."""
    return [key.sort_column() for key in flatten_sort_keys(*orders)]


def has_uniform_direction(order_by: Order) -> bool:
    """Return whether all keys sort in the same direction."""
    return len({key.descending for key in flatten_sort_keys(order_by)}) == 1


def first_by(value: ColumnLike, order_by: Order) -> Column:
    """Aggregate to the `value` of the group's first row by `order_by`. All keys must share one direction.

    Ties are broken by `value`, so the result is deterministic regardless of partitioning.
    """
    keys = flatten_sort_keys(order_by)
    if not has_uniform_direction(keys):
        raise ValueError("first_by needs sort keys that all ascend or all descend")
    fields = []
    for key in keys:
        # Struct comparison treats null as lowest; a leading isNull flag makes it highest.
        if key.nulls_first == key.descending:
            fields.append(key.value.isNull())
        fields.append(key.value)
    agg_func = F.max if keys[0].descending else F.min
    return agg_func(F.struct(*fields, column(value).alias("_value")))["_value"]
