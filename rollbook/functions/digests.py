"""Row hashes for comparing wide rows without shuffling all their columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from rollbook.functions.names import quoted

# Types where a plain string cast would distinguish equal values (0.0 and -0.0) or lose information.
_TO_STRING_SQL = {
    "float": "string({} + 0)",
    "double": "string({} + 0)",
    "timestamp": "string(unix_micros({}))",
    "binary": "hex({})",
    "array": "to_json({})",
    "struct": "to_json({})",
    "map": "to_json(sort_array(map_entries({})))",
}


def digest(fields: Iterable[StructField]) -> Column:
    """Return a null-safe SHA-256 hash of the given columns. Nulls and empty strings hash differently."""
    exprs = [
        _TO_STRING_SQL.get(f.dataType.typeName(), "string({})").format(quoted(f.name))
        for f in fields
    ]
    return F.unhex(F.sha2(F.to_json(F.expr(f"array({', '.join(exprs)})")), 256))
