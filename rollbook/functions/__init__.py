"""Column expressions that use only built-in Spark functions, with no Python UDFs."""

from rollbook.functions.digests import digest
from rollbook.functions.logic import (
    classify_by_keywords,
    classify_by_lists,
    flag,
    holds,
    is_none_of,
    ordinal_rank,
    recode,
)
from rollbook.functions.names import column
from rollbook.functions.numbers import (
    exact_cast,
    full_time_equivalent,
    percent,
    plain_number,
    round_half_even,
    rounded_ratio,
    to_numeric,
    total,
)
from rollbook.functions.terms import academic_year, is_fall, term_number, term_year_gap
from rollbook.functions.text import (
    concat_key,
    email_key,
    extract_pattern,
    format_summary,
    is_filled,
    normalize_text,
    null_if_empty,
    path_stem,
    split_token,
    strip,
)

__all__ = [
    "academic_year",
    "classify_by_keywords",
    "classify_by_lists",
    "column",
    "concat_key",
    "digest",
    "email_key",
    "exact_cast",
    "extract_pattern",
    "flag",
    "format_summary",
    "full_time_equivalent",
    "holds",
    "is_fall",
    "is_filled",
    "is_none_of",
    "normalize_text",
    "null_if_empty",
    "ordinal_rank",
    "path_stem",
    "percent",
    "plain_number",
    "recode",
    "round_half_even",
    "rounded_ratio",
    "split_token",
    "strip",
    "term_number",
    "term_year_gap",
    "to_numeric",
    "total",
]
