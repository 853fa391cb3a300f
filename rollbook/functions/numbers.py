"""Numeric parsing, rounding and ratio helpers for reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegralType

from rollbook.functions.names import ColumnLike, column

PLAIN_DECIMAL = r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z"


def to_numeric(
    col: ColumnLike, dtype: str | DataType = "double", strict: bool = False
) -> Column:
    """Cast to a numeric type. Invalid values and NaN become null, or fail the job if `strict` is set."""
    value = column(col)
    number = value.try_cast(dtype)
    number = F.when(~F.isnan(number), number)
    if not strict:
        return number
    cast_error = F.raise_error(F.concat(F.lit("not a number: "), value.cast("string")))
    return F.when(value.isNotNull() & number.isNull(), cast_error).otherwise(number)


def plain_number(col: ColumnLike) -> Column:
    """Parse a plain decimal string such as ` 27 ` or `-3.5`; return null for `-`, `1e3`, `NaN`, etc."""
    text = column(col)
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))


def exact_cast(col: ColumnLike, dtype: IntegralType | DecimalType) -> Column:
    """Cast a numeric string, allowing scientific notation; return null unless the cast is lossless."""
    text = F.trim(column(col))
    scale = dtype.scale if isinstance(dtype, DecimalType) else 0
    digits = F.regexp_replace(text, r"[eE].*|[^0-9]", "")
    significant_digits = F.length(F.rtrim(digits, F.lit("0")))
    exponent = F.coalesce(
        F.regexp_extract(text, r"[eE](.*)", 1).try_cast("double"), F.lit(0)
    )
    decimal_places = F.length(F.regexp_extract(text, r"\.([0-9]*)", 1))
    required_scale = decimal_places - (F.length(digits) - significant_digits) - exponent
    number = text.try_cast(DecimalType(38, scale)).try_cast(dtype)
    is_plain_within_scale = text.rlike(rf"\A[+-]?[0-9]++(\.[0-9]{{0,{scale}}})?\z")
    return F.when(
        is_plain_within_scale | (significant_digits == 0) | (required_scale <= scale),
        number,
    )


def round_half_even(col: ColumnLike, digits: int = 2) -> Column:
    """Scale the double, round half to even and scale back, so 0.125 rounds to 0.12.

    This matches the rounding used in previous years' filings. `bround` uses the decimal
    representation instead and gives different results for values such as 1.015.
    """
    factor = 10.0**digits
    return F.rint(column(col) * factor) / factor


def rounded_ratio(
    numerator: ColumnLike, denominator: ColumnLike, digits: int = 2
) -> Column:
    """Return the rounded ratio, or null if the denominator is 0."""
    return round_half_even(F.try_divide(column(numerator), column(denominator)), digits)


def percent(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Return the ratio as a percentage (0-100 scale), rounded to two decimal places."""
    return round_half_even(F.try_divide(column(numerator), column(denominator)) * 100)


def full_time_equivalent(
    full_time: ColumnLike, part_time: ColumnLike, divisor: float = 3
) -> Column:
    """Compute FTE as `full_time + part_time / divisor`; return null if either headcount is null."""
    return column(full_time) + column(part_time) / divisor


def total(col: ColumnLike) -> Column:
    """Sum the column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(column(col)), F.lit(0))
