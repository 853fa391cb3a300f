"""Parse CSV files with varying columns, column order and encodings.

Spark's CSV reader matches columns across files by position and does not expose a record's
position in its file. These functions parse the files with built-in expressions instead, in
parallel across files, and keep each record with its own file's header. `splits` does the
same within a single large file.
"""

from __future__ import annotations

import codecs
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.functions import null_if_empty
from rollbook.functions.logic import case_when
from rollbook.functions.names import disambiguate_names
from rollbook.plans import collect_bounded, pin, spread
from rollbook.plans.bounds import MAX_WIDE_COLUMNS

_QUOTED = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED}"?+)?+[^,\r\n]*+'
RECORD_PATTERN = rf"(?![\r\n]|\z){_FIELD}(?:,{_FIELD})*+"

_INTEGER = r"\A[+-]?[0-9]++\z"
_DOUBLE = r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"
_DAY = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?"
_DATETIME_PATTERNS = {
    "date": rf"\A{_DAY}\z",
    "local time": rf"\A{_DAY}({_TIME})?\z",
    "zoned time": rf"\A{_DAY}{_TIME}(Z|[+-][0-9:]{{2,5}})\z",
}
_SPARK_TYPES = {
    "integer": "long",
    "double": "double",
    "boolean": "boolean",
    "date": "date",
    "local time": "timestamp_ntz",
    "zoned time": "timestamp_ltz",
}


def csv_records(
    files: DataFrame,
    encoding: str = "utf-8",
    skip_lines: int = 0,
    rename: Callable[[Column], Column] = lambda header: header,
) -> DataFrame:
    """Parse files into one row per record: `file_path`, `header`, 1-based `record_no`, `fields` and `error`.

    Blank lines are skipped. A file with no records yields one row with a null `record_no`, plus
    an `error` if it could not be decoded. `rename` is applied to each file's header.
    """
    records = F.col("records")
    return (
        spread(files, "file_path")
        .select("file_path", _split_records(encoding, skip_lines).alias("records"))
        .withColumns(
            {
                "header": rename(fields_of(F.get(records, 0))),
                "error": F.when(records.isNull(), f"not valid {encoding}"),
            }
        )
        .select(
            "file_path",
            "header",
            "error",
            F.posexplode_outer(F.slice(records, 2, F.size(records))).alias(
                "place", "record"
            ),
        )
        .select(
            "file_path",
            "header",
            (F.col("place") + 1).cast("long").alias("record_no"),
            fields_of(F.col("record")).alias("fields"),
            "error",
        )
    )


def parse_csv_lines(files: DataFrame) -> DataFrame:
    """Return `file_path` and `cells` for every record of UTF-8 files that have no single header row."""
    records = F.coalesce(
        _split_records("utf-8", 0),
        F.raise_error(F.concat("file_path", F.lit(": not valid utf-8"))),
    )
    lines = files.select("file_path", F.explode(records).alias("record"))
    return lines.select("file_path", fields_of(F.col("record")).alias("cells"))


def is_well_formed() -> Column:
    """Return true for `csv_records` rows that have as many fields as their header."""
    return F.array_size("fields") == F.array_size("header")


def rejected_records(records: DataFrame) -> DataFrame:
    """The ragged records and undecodable files among `csv_records`, each with its `reason`."""
    reason = F.coalesce("error", F.when(~is_well_formed(), "ragged record")).alias(
        "reason"
    )
    return records.select("file_path", "record_no", reason, "fields").dropna(
        subset="reason"
    )


def named_fields(names: Mapping[str, str], keep_ragged: bool = False) -> list[Column]:
    """Extract fields from `csv_records` rows, given a mapping of headers to column names.

    A field is null if it is empty, its file lacks the header, or its record is ragged (unless `keep_ragged`).
    """
    fields = (
        F.col("fields") if keep_ragged else F.when(is_well_formed(), F.col("fields"))
    )
    return [
        null_if_empty(
            F.get(fields, (F.array_position("header", header) - 1).cast("int"))
        ).alias(name)
        for header, name in names.items()
    ]


def unique_headers(header: Column) -> Column:
    """Make headers unique: a blank at 0-based index 4 becomes `Unnamed: 4`, a second `Term` becomes `Term.1`."""

    def append_unique_name(acc: Column, raw_name: Column) -> Column:
        name = F.coalesce(
            null_if_empty(raw_name), F.format_string("Unnamed: %d", F.size(acc))
        )
        candidates = F.transform(
            acc, lambda _, index: F.format_string("%s.%d", name, index + 1)
        )
        unique_name = F.when(
            F.array_contains(acc, name), F.array_except(candidates, acc)[0]
        ).otherwise(name)
        return F.concat(acc, F.array(unique_name))

    return F.aggregate(header, F.array().cast("array<string>"), append_unique_name)


def resolve_header_names(
    headers: DataFrame, reserved: Sequence[str] = ()
) -> dict[str, str]:
    """Map the values of the `header` array column, in order, to unique column names not in `reserved`."""
    positions = headers.select(F.posexplode("header").alias("place", "name")).filter(
        "name != ''"
    )
    min_positions = (
        positions.groupBy("name")
        .agg(F.min("place").alias("place"))
        .select("place", "name")
    )
    raw_names = [
        name
        for _, name in sorted(
            collect_bounded(min_positions, "the header", MAX_WIDE_COLUMNS)
        )
    ]
    return dict(
        zip(raw_names, disambiguate_names([*reserved, *raw_names])[len(reserved) :])
    )


def column_types(
    records: DataFrame,
    by: Sequence[str],
    keep_ragged: bool = False,
    dates: bool = False,
) -> DataFrame:
    """Infer the narrowest type that fits all `csv_records` values, by `file_path`, `col_no` or `header`.

    Returns `inferred_type`, `n_values`, `n_empty` and `loses_zeros` (a numeric cast would drop leading zeros).
    With `dates`, ISO dates and timestamps are also inferred.
    """
    fields = (
        F.col("fields") if keep_ragged else F.when(is_well_formed(), F.col("fields"))
    )
    pairs = F.zip_with(
        "header",
        F.coalesce(fields, F.array()),
        lambda name, field: F.array(name, field),
    )
    cells = records.select(
        "file_path", F.posexplode(pairs).alias("place", "pair")
    ).selectExpr(
        "file_path",
        "place + 1 AS col_no",
        "pair[0] AS header",
        "trim(pair[1]) AS value",
    )
    value = null_if_empty("value")
    type_checks = {
        "integer": F.when(
            value.isNotNull(),
            value.rlike(_INTEGER) & value.try_cast("long").isNotNull(),
        ),
        "double": value.rlike(_DOUBLE),
        "boolean": value.rlike(r"(?i)\A(true|false)\z"),
    }
    for name, pattern in _DATETIME_PATTERNS.items() if dates else ():
        is_valid = value.rlike(pattern) & value.try_cast(_SPARK_TYPES[name]).isNotNull()
        type_checks[name] = F.when(value.isNotNull(), is_valid)
    inferred_type = case_when(
        [
            (F.count(value) == 0, "empty"),
            *((F.bool_and(type_checks[name]), name) for name in type_checks),
        ],
        "text",
    )
    return (
        cells.dropna(subset="header")
        .groupBy(*by)
        .agg(
            inferred_type.alias("inferred_type"),
            F.count(value).alias("n_values"),
            F.count_if(F.col("value") == "").alias("n_empty"),
            (
                inferred_type.isin("integer", "double")
                & F.bool_or(value.rlike(r"\A[+-]?0[0-9]"))
            ).alias("loses_zeros"),
        )
    )


def build_typed_table(
    records: DataFrame,
    headers: DataFrame,
    schema: StructType | str | None = None,
    all_strings: bool = False,
) -> DataFrame:
    """Build one table from records with `unique_headers`, using the given schema or inferring one.

    Columns in `schema` are matched by name, or by position if no file has that name. As in Spark's CSV
    reader, short records are padded with nulls and extra fields are dropped. A file that
    cannot be decoded fails the job.
    """
    names = resolve_header_names(headers)
    if schema is None:
        inferred = column_types(records, ["header"], keep_ragged=True, dates=True)
        type_rows = [] if all_strings else inferred.collect()
        types = {row.header: _SPARK_TYPES.get(row.inferred_type) for row in type_rows}
        raw_cols = dict(zip(names, named_fields(names, keep_ragged=True)))
    else:
        struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        source_names, names = names, {name: name for name in struct.names}
        types = {field.name: field.dataType for field in struct}
        raw_cols = {
            name: (
                col
                if name in source_names
                else _get_unmapped_field(index, struct.names)
            )
            for index, (name, col) in enumerate(
                zip(names, named_fields(names, keep_ragged=True))
            )
        }
    decode_error = F.raise_error(F.concat_ws(": ", "file_path", "error"))
    rows = records.filter(
        F.when(F.isnull("error"), F.isnotnull("record_no")).otherwise(decode_error)
    )
    return rows.select(
        *(
            col.try_cast(types.get(header) or "string").alias(names[header])
            for header, col in raw_cols.items()
        )
    )


def typed_records(
    files: DataFrame,
    encoding: str = "utf-8",
    skip_lines: int = 0,
    schema: StructType | str | None = None,
    all_strings: bool = False,
) -> DataFrame:
    """Parse CSV like `scan_csv`, but from a DataFrame with one row per file."""
    records = pin(csv_records(files, encoding, skip_lines, unique_headers))
    return build_typed_table(
        records, records.select("header").distinct(), schema, all_strings
    )


def decode_content(content: Column, encoding: str) -> Column:
    """Decode file content from UTF-8 or a single-byte encoding, returning null if it is invalid."""
    if codecs.lookup(encoding).name == "utf-8":
        return F.try_validate_utf8(content.cast("string"))
    if not all(
        codecs.getincrementaldecoder(encoding)("replace").decode(bytes([b]))
        for b in range(256)
    ):
        raise ValueError(f"{encoding} is neither UTF-8 nor a single-byte encoding")
    charmap = {
        chr(byte): bytes([byte]).decode(encoding, "ignore") for byte in range(256)
    }
    undefined = "".join(
        rf"\x{ord(raw):02x}" for raw, char in charmap.items() if not char
    )
    replacements = {raw: char for raw, char in charmap.items() if char and char != raw}
    latin1_text = F.decode(content, "ISO-8859-1")
    text = F.translate(
        latin1_text, "".join(replacements), "".join(replacements.values())
    )
    return F.when(~latin1_text.rlike(f"[{undefined}]"), text) if undefined else text


def fields_of(record: Column) -> Column:
    """Split a CSV record into unquoted fields."""

    def unquote(field: Column) -> Column:
        quoted, suffix = (
            F.regexp_extract(field, rf'\A"({_QUOTED})"?+([^,]*)', n) for n in (1, 2)
        )
        unescaped = F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), suffix)
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})")
    )
    return F.when(record.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(record, ",")
    )


def _get_unmapped_field(index: int, mapped_names: Sequence[str]) -> Column:
    return F.when(
        ~F.get("header", index).isin(*mapped_names),
        null_if_empty(F.get("fields", index)),
    )


def _split_records(encoding: str, skip_lines: int) -> Column:
    preamble = rf"\A\x{{FEFF}}?+(?:[^\r\n]*+\r?+\n?+){{{skip_lines}}}"
    text = F.regexp_replace(decode_content(F.col("content"), encoding), preamble, "")
    return F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 0)
