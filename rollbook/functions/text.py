"""String cleaning and formatting helpers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.logic import holds
from rollbook.functions.names import ColumnLike, column

# Characters with the Unicode White_Space property. Excludes four control characters that `isspace` accepts.
WHITE_SPACE = "".join(
    char
    for char in map(chr, range(0x3001))
    if char.isspace() and char not in "\x1c\x1d\x1e\x1f"
)


def strip(col: ColumnLike) -> Column:
    """Remove leading and trailing whitespace. Spark's `trim` would leave tabs and non-breaking spaces."""
    return F.btrim(column(col), F.lit(WHITE_SPACE))


def null_if_empty(col: ColumnLike) -> Column:
    """Convert empty strings to null."""
    return F.nullif(column(col), F.lit(""))


def is_filled(col: ColumnLike) -> Column:
    """Return true unless the string is null, empty or whitespace-only."""
    return holds(column(col).rlike(r"(?U)\S"))


def normalize_text(
    col: ColumnLike, replacements: Mapping[str, str] | None = None
) -> Column:
    """Trim, lowercase, convert en dashes and curly apostrophes to ASCII, then apply `replacements`."""
    return replace_phrases(
        F.translate(F.lower(strip(col)), "–’", "-'"), replacements or {}
    )


def replace_phrases(col: ColumnLike, replacements: Mapping[str, str]) -> Column:
    """Apply literal string replacements in order."""
    text = column(col)
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def email_key(col: ColumnLike) -> Column:
    """Trim and lowercase an email address for use as a join key; return null if it is empty."""
    return null_if_empty(F.lower(F.trim(column(col))))


def concat_key(cols: Sequence[ColumnLike], sep: str = " ") -> Column:
    """Concatenate columns into a composite key; return null if any part is null."""
    parts = [part for col in cols for part in (F.lit(sep), column(col).cast("string"))]
    return F.concat(*parts[1:])


def extract_pattern(col: ColumnLike, regex: str, group: int = 1) -> Column:
    """Return a capture group from the first match, or null if there is no match or the group is empty."""
    return null_if_empty(F.regexp_extract(column(col), regex, group))


def split_token(col: ColumnLike, sep: str, index: int) -> Column:
    """Split on `sep` and return the trimmed token at Python-style `index`, or null if out of range."""
    tokens = F.split(column(col), "".join(rf"\x{{{ord(char):x}}}" for char in sep))
    return strip(F.try_element_at(tokens, F.lit(index + 1 if index >= 0 else index)))


def text_after(col: ColumnLike, marker: str) -> Column:
    """Return the substring after the first `marker`, or null if it is not found."""
    text = column(col)
    return F.when(
        text.contains(marker), F.substr(text, F.instr(text, marker) + len(marker))
    )


def path_stem(col: ColumnLike) -> Column:
    """Return the file name without its directory or final extension."""
    return F.regexp_replace(F.substring_index(column(col), "/", -1), r"\.[^.]*\z", "")


def format_summary(
    template: str, cols: Mapping[str, ColumnLike] | None = None
) -> Column:
    """Render a template such as `"{n:,} classes grew ({share:.1%})"`.

    Placeholders are looked up in `cols`, falling back to column names. Supported format specs are
    `,` for thousands separators and `.<digits>%` for percentages. Nulls are rendered as `n/a`.
    """
    parts = []
    for literal, field, spec, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if field is not None:
            value = column((cols or {}).get(field, field))
            parts.append(F.coalesce(_format_value(value, spec), F.lit("n/a")))
    return F.concat(*parts)


def _format_value(value: Column, spec: str) -> Column:
    if not spec:
        return value.cast("string")
    if spec == ",":
        return F.format_number(value, 0)
    if spec[0] == "." and spec[-1] == "%":
        return F.concat(F.format_number(value * 100, int(spec[1:-1])), F.lit("%"))
    raise ValueError(f"unsupported format {spec!r}")
