"""Reshape tables between long and wide formats.

Pivot operators accept a list of pivot values. If it is omitted, they collect the values in one
extra pass over the data and raise an error if there are too many to use as DataFrame columns.
Reports write their wide tables with `wide_lines`, which has no such limit.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions import names
from rollbook.functions.logic import any_holds
from rollbook.functions.names import Names, columns, to_name_list
from rollbook.operators.dedupe import columns_except
from rollbook.operators.equijoin import equijoin
from rollbook.operators.filters import drop_null_rows
from rollbook.operators.numbering import number_rows
from rollbook.plans import TooManyRowsError, domain_of, literal_table

MAX_NUMBERED_COLUMNS = 1000


def pivot_mean(
    df: DataFrame,
    index: Names,
    pivot_col: str,
    value_col: str,
    values: Sequence[Any] | None = None,
    keep_empty: bool = False,
) -> DataFrame:
    """Group by `index`, pivot on `pivot_col` and compute the mean of `value_col`.

    All-null rows, and all-null categories inferred from the data, are kept only if `keep_empty` is set.
    """
    valid_df = drop_null_rows(
        df, [*to_name_list(index), pivot_col, *([] if keep_empty else [value_col])]
    )
    wide_df = _pivot(valid_df, index, pivot_col, values, F.avg(names.column(value_col)))
    means = columns(wide_df.columns[len(to_name_list(index)) :])
    return (
        wide_df
        if keep_empty
        else wide_df.filter(any_holds(mean.isNotNull() for mean in means))
    )


def crosstab_counts(
    df: DataFrame,
    index_col: str,
    pivot_col: str,
    values: Sequence[Any] | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Cross-tabulate two columns, filling empty cells with 0. Rows with a null label are excluded."""
    count = F.sum(names.column(weight) if weight else F.lit(1))
    wide_df = _pivot(
        drop_null_rows(df, [index_col, pivot_col]), index_col, pivot_col, values, count
    )
    return wide_df.fillna(0, [names.quoted(name) for name in wide_df.columns[1:]])


def collapse_repeats(
    df: DataFrame, value_col: str, order_by: str, out: str
) -> DataFrame:
    """Collect non-null `value_col` values into an array sorted by `order_by`, grouping by all other columns."""
    position = names.column(order_by)
    item = names.column(value_col)
    entries = F.collect_list(
        F.when(item.isNotNull(), F.struct(position, item.alias("item")))
    )
    return df.groupBy(*columns(columns_except(df, [value_col, order_by]))).agg(
        F.min(position).alias(order_by), F.sort_array(entries)["item"].alias(out)
    )


def numbered_columns(
    df: DataFrame, array_col: str, label: str, width: int | None = None
) -> DataFrame:
    """Expand an array into columns `label 1` to `label n`, where n is the maximum array length.

    Setting `width` fixes n and adds a `label more` array for any remaining elements. Raises
    `TooManyRowsError` if n exceeds `MAX_NUMBERED_COLUMNS`; `numbered_lines` has no such limit.
    """
    items = names.column(array_col)
    n_cols = width or df.agg(F.max(F.size(items))).first()[0] or 0
    if n_cols > MAX_NUMBERED_COLUMNS:
        raise TooManyRowsError(
            f"{label} would take {n_cols:,} columns; give a width, or use numbered_lines"
        )
    output_cols = {f"{label} {i + 1}": F.get(items, i) for i in range(n_cols)}
    if width:
        output_cols[f"{label} more"] = F.slice(items, width + 1, F.size(items))
    return df.withColumns(output_cols).drop(array_col)


def numbered_lines(
    df: DataFrame, array_col: str, label: str, keep: Names = ()
) -> DataFrame:
    """Return the `numbered_columns` layout as sheet rows in a `cells` array, plus the `keep` columns.

    Sorting by `part` puts the header first. Rows are not padded, so a long array widens only its
    own row and the header.
    """
    id_cols = columns_except(df, [array_col])
    items = F.coalesce(names.column(array_col), F.array())
    placeholders = F.array_repeat(F.lit(0), F.zeroifnull(F.max(F.size(items))))
    item_headers = F.transform(
        placeholders, lambda _, i: F.concat(F.lit(f"{label} "), i + 1)
    )
    header = df.agg(
        F.lit(0).alias("part"), F.concat(F.lit(id_cols), item_headers).alias("cells")
    )
    cells = F.concat(
        F.array(*(c.cast("string") for c in columns(id_cols))),
        items.cast("array<string>"),
    )
    body = df.select(*columns(keep), F.lit(1).alias("part"), cells.alias("cells"))
    return body.unionByName(header, allowMissingColumns=True)


def fill_sparse_row(entries: Column, width: Column, fill: str | None = None) -> Column:
    """Expand sparse `(slot, text)` entries to `width` strings. Slots must be 1-based, unique and ascending."""
    fill_value = F.lit(fill).cast("string")

    def to_dense(sparse: Column) -> Column:
        def pad_entry(entry: Column, i: Column) -> Column:
            gap = entry["slot"] - F.zeroifnull(F.get(sparse, i - 1)["slot"]) - 1
            return F.concat(F.array_repeat(fill_value, gap), F.array(entry["text"]))

        n_trailing = width - F.zeroifnull(F.array_max(sparse["slot"]))
        return F.concat(
            F.flatten(F.transform(sparse, pad_entry)),
            F.array_repeat(fill_value, n_trailing.cast("int")),
        )

    return names.once(entries, to_dense)


def wide_lines(
    df: DataFrame, index: str, pivot_col: str, value_col: str, fill: str | None = None
) -> DataFrame:
    """Pivot into sheet rows held in a `cells` array. The input must be unique on `index` and `pivot_col`.

    Sorting by `part` and `index` puts the header first. Rows with a null label are excluded.
    """
    long_df = drop_null_rows(df, [index, pivot_col])
    pivot_key = names.column(pivot_col)
    slots = number_rows(long_df.select(pivot_key).distinct(), pivot_col, "slot")
    slots = slots.withColumn("slot", F.col("slot").cast("int"))

    def collect_entries(text: Column) -> Column:
        return F.sort_array(
            F.collect_list(F.struct("slot", text.cast("string").alias("text")))
        )

    header = slots.agg(
        F.array_prepend(collect_entries(pivot_key)["text"], index).alias("cells")
    )
    cells = fill_sparse_row(
        collect_entries(names.column(value_col)), F.lit(slots.count()), fill
    )
    grouped = equijoin(long_df, slots, pivot_col).groupBy(names.column(index))
    body = grouped.agg(
        F.array_prepend(cells, names.column(index).cast("string")).alias("cells")
    )
    return body.withColumn("part", F.lit(1)).unionByName(
        header.withColumn("part", F.lit(0)), allowMissingColumns=True
    )


def spread_repeats(
    df: DataFrame, value_col: str, order_by: str, width: int | None = None
) -> DataFrame:
    """Merge rows that differ only in `value_col` and `order_by` into one row with numbered value columns."""
    return numbered_columns(
        collapse_repeats(df, value_col, order_by, "_items"), "_items", value_col, width
    )


def transpose_table(
    df: DataFrame,
    index_col: str,
    values: Sequence[Any] | None = None,
    out: str = "field",
) -> DataFrame:
    """Transpose rows and columns. Values of `index_col` become column names and must be unique."""
    long_df = df.unpivot(columns(index_col), None, out, "_value")
    return _pivot(
        long_df,
        out,
        index_col,
        values,
        single_value_or_fail("_value", f"{index_col} repeats"),
    )


def unpivot_years(
    df: DataFrame, id_cols: Names, pattern: str, value_col: str = "value"
) -> DataFrame:
    """Unpivot the columns whose names match `pattern`, keeping null values.

    Each named capture group becomes a column: an integer if the group name ends in `year`,
    otherwise a string.
    """
    regex = re.compile(pattern)
    label_types = {
        group: "int" if group.endswith("year") else "string"
        for group in regex.groupindex
    }
    labels = {
        name: [
            int(match[group]) if dtype == "int" else match[group]
            for group, dtype in label_types.items()
        ]
        for name in df.columns
        if (match := regex.fullmatch(name))
    }
    return _unpivot_labelled(df, id_cols, labels, label_types, value_col).drop("header")


def split_column_families(
    df: DataFrame,
    id_cols: Names,
    families: Mapping[str, Mapping[str, str]],
    value_col: str = "value",
) -> DataFrame:
    """Unpivot a wide table, deriving dimensions from keywords in each column name (kept in `header`).

    `families` maps each dimension to `{keyword: label}`; the first matching keyword sets the label.
    Columns that do not match a keyword for every dimension are excluded.
    """
    labels = {}
    for name in columns_except(df, to_name_list(id_cols)):
        matched_labels = [
            next(
                (label for keyword, label in keywords.items() if keyword in name), None
            )
            for keywords in families.values()
        ]
        if None not in matched_labels:
            labels[name] = matched_labels
    return _unpivot_labelled(
        df, id_cols, labels, dict.fromkeys(families, "string"), value_col
    )


def single_value_or_fail(col: str, error_message: str) -> Column:
    """Aggregate a single-row group to its value, failing the job if the group has multiple rows."""
    value = F.max(names.column(col))
    return F.when(F.count(F.lit(1)) > 1, F.raise_error(error_message)).otherwise(value)


def _pivot(
    df: DataFrame,
    index: Names,
    pivot_col: str,
    values: Sequence[Any] | None,
    agg_expr: Column,
) -> DataFrame:
    values = domain_of(df, pivot_col) if values is None else list(values)
    if not values:
        return df.select(*columns(index)).distinct()
    wide_df = (
        df.groupBy(*columns(index)).pivot(names.quoted(pivot_col), values).agg(agg_expr)
    )
    return wide_df.toDF(*names.disambiguate_names(wide_df.columns))


def _unpivot_labelled(
    df: DataFrame,
    id_cols: Names,
    labels: Mapping[str, Sequence[Any]],
    label_types: Mapping[str, str],
    value_col: str,
) -> DataFrame:
    if not labels:
        raise ValueError("no column name matches")
    schema = ", ".join(
        ["header string", *(f"{names.quoted(k)} {v}" for k, v in label_types.items())]
    )
    labels_df = literal_table(
        df.sparkSession, ([k, *v] for k, v in labels.items()), schema
    )
    long_df = df.unpivot(columns(id_cols), columns(list(labels)), "header", value_col)
    return long_df.join(
        F.broadcast(labels_df), "header"
    ).select(  # Safe to broadcast: one row per column
        *columns([*to_name_list(id_cols), *label_types, "header", value_col])
    )
