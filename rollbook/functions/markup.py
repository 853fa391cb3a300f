"""Extract links and tables from saved HTML using built-in Spark expressions.

Markup inside comments, scripts, style sheets and attribute values is ignored. Tag and attribute names
are case-insensitive, values may use any quoting style, and cell and row closing tags are optional.
"""

from __future__ import annotations

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.names import ColumnLike, column, once
from rollbook.functions.text import strip

# Possessive quantifiers prevent backtracking on long or malformed pages.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_COMMENT = r"<!--.*?(?:-->|\z)"
_SCRIPT = rf"<(script|style)(?=[\s/>]){_ATTRIBUTES}>.*?(?:</\1\s*>|\z)"
_TAG_WITH_ATTRIBUTES = rf"(</?[a-z][^\s/>]*+)[\s/]{_ATTRIBUTES}(>)"
_TOKEN = rf"(?is)(?=<)(?:{_COMMENT}|{_SCRIPT}|{_TAG_WITH_ATTRIBUTES})"
_ENTITY = r"\A&(#[0-9]++;?|#[xX][0-9a-fA-F]++;?|[A-Za-z][A-Za-z0-9]*+(?:;|(?!=)))"

# Spark map lookups are linear scans, so put the most common entities before the rest of the HTML5 list.
_NAMED_ENTITIES = json.dumps(
    dict.fromkeys(["amp;", "nbsp;", "quot;", "lt;", "gt;"]) | html5
)
_LEGACY_NAMES = sorted(
    (name for name in html5 if not name.endswith(";")), key=len, reverse=True
)
_LEGACY_ENTITY = rf"\A&({'|'.join(_LEGACY_NAMES)})"

# Browsers decode numeric entities 128 to 159 as Windows-1252, not as control characters.
_WINDOWS_CHARACTERS = {
    chr(n): bytes([n]).decode("cp1252", "ignore") or chr(n) for n in range(128, 160)
}
_REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"

# HTML fragment roles: in the target table, in a table nested inside it, or outside it.
_OWN, _NESTED, _OUTSIDE = "o", "n", "-"


def decode_entities(col: ColumnLike, in_attribute: bool = False) -> Column:
    """Decode named and numeric HTML entities, leaving unknown ones unchanged.

    Outside attributes, legacy entities such as `&nbsp` are decoded even when followed by letters.
    """
    patterns = [_ENTITY] if in_attribute else [_ENTITY, _LEGACY_ENTITY]

    def decode_fragment(fragment: Column) -> Column:
        def replace_entity(entity: Column) -> Column:
            return F.concat(
                _decode_entity(entity), F.substr(fragment, F.length(entity) + 2)
            )

        entities = F.array(
            *(F.regexp_extract(fragment, pattern, 1) for pattern in patterns)
        )
        return F.coalesce(
            F.get(F.array_compact(F.transform(entities, replace_entity)), 0), fragment
        )

    return once(
        column(col),
        lambda text: F.when(
            text.contains("&"),
            F.array_join(F.transform(F.split(text, "(?=&)"), decode_fragment), ""),
        ).otherwise(text),
    )


def extract_tags_with_attributes(html: ColumnLike) -> Column:
    """Return the HTML tokens that `extract_attribute_values` searches, in document order."""
    return F.regexp_extract_all(column(html), F.lit(_TOKEN), 0)


def extract_attribute_values(
    tags: ColumnLike, attribute: str, element: str | None = None
) -> Column:
    """Return the decoded values of `attribute`, optionally restricted to one element type."""
    assignment = rf"{attribute}\s*+="
    pattern = (
        rf"(?is)\A<{element or '[a-z][a-z0-9:-]*+'}(?=[\s/])"
        rf"(?:[\s/]*+(?!{assignment})[^\s/>=]++(?:\s*+=\s*+{_VALUE})?+)*+"
        rf"""[\s/]*+{assignment}\s*+["']?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+)"""
    )
    matches = F.transform(
        column(tags), lambda tag: F.regexp_extract_all(tag, F.lit(pattern))
    )
    return F.transform(
        F.flatten(matches),
        lambda value: strip(decode_entities(value, in_attribute=True)),
    )


def extract_table_rows(html: ColumnLike, index: int = 0) -> Column:
    """Return the HTML of each row in the table at zero-based `index`.

    Nested tables are not counted; their text is included in the enclosing cell.
    """
    cleaned_html = F.regexp_replace(
        column(html), _TOKEN, "$2$3"
    )  # Strip attributes from tags

    def extract_content(fragment: Column, role: Column) -> Column:
        return F.when(role == _OWN, fragment).when(
            role == _NESTED, _strip_tags(fragment)
        )

    table_html = once(
        F.split(cleaned_html, "(?i)(?=</?table>)"),
        lambda fragments: F.array_join(
            F.zip_with(
                fragments, _classify_table_fragments(fragments, index), extract_content
            ),
            "",
        ),
    )
    return F.filter(F.split(table_html, "(?i)<tr>"), lambda _, position: position > 0)


def cell_texts(row: ColumnLike) -> Column:
    """Return the trimmed, decoded text of each cell in a row from `extract_table_rows`."""
    cells = F.regexp_extract_all(
        column(row), F.lit(r"(?is)<t[dh]>(.*?)(?=</?t[dhr]>|\z)")
    )
    return F.transform(cells, lambda cell: strip(decode_entities(_strip_tags(cell))))


def _classify_table_fragments(fragments: Column, index: int) -> Column:
    """Return each fragment's role relative to table `index`, given HTML split at every table tag."""

    def make_state(depth: Column, table_index: Column, roles: Column) -> Column:
        return F.struct(
            depth.alias("depth"), table_index.alias("number"), roles.alias("roles")
        )

    def update_state(acc: Column, fragment: Column) -> Column:
        is_start_tag = fragment.rlike(r"(?i)\A<table>")
        is_end_tag = fragment.rlike(r"(?i)\A</table>")
        depth = F.greatest(
            acc["depth"] + is_start_tag.cast("int") - is_end_tag.cast("int"), F.lit(0)
        )
        table_index = acc["number"] + (is_start_tag & (acc["depth"] == 0)).cast("int")
        role = (
            F.when((table_index != index) | (depth == 0), _OUTSIDE)
            .when(depth == 1, _OWN)
            .otherwise(_NESTED)
        )
        return make_state(depth, table_index, F.concat(acc["roles"], role))

    return F.split(
        F.aggregate(
            fragments, make_state(F.lit(0), F.lit(-1), F.lit("")), update_state
        )["roles"],
        "",
    )


def _strip_tags(markup: Column) -> Column:
    return F.regexp_replace(markup, r"</?[A-Za-z][^<>]*+>", "")


def _decode_entity(entity: Column) -> Column:
    digits = F.regexp_extract(entity, "[0-9a-fA-F]+", 0)
    hex_code = F.when(entity.rlike("[xX]"), digits).otherwise(
        F.hex(digits.try_cast("int"))
    )
    hex_code = F.lower(F.ltrim(hex_code, F.lit("0")))
    is_code_point = hex_code.rlike(r"\A(?!d[89a-f]..\z)(.{1,5}|10.{4})\z")
    char = F.decode(F.unhex(F.lpad(hex_code, 8, "0")), "UTF-32")
    mapped_char = F.translate(
        char, "".join(_WINDOWS_CHARACTERS), "".join(_WINDOWS_CHARACTERS.values())
    )
    numeric = F.when(is_code_point, mapped_char)
    named = F.try_element_at(
        F.from_json(F.lit(_NAMED_ENTITIES), "map<string,string>"), entity
    )
    return F.when(
        entity.startswith("#"), numeric.otherwise(_REPLACEMENT_CHARACTER)
    ).when(entity != "", named)
