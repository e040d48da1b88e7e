"""Column expressions over JSON payloads held as text.

Payloads are parsed into Spark's VARIANT type, which keeps every digit of a number and matches field
names case-sensitively. Everything here stays in the JVM and inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON white space: space, tab, line feed and carriage return.
BLANK_PATTERN = r"^[ \t\r\n]*$"
LINE_BREAK_PATTERN = r"\r?\n"

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def field_path(*names: str) -> str:
    """Variant path for nested object fields, quoting names that are not plain identifiers."""
    parts = ["$"]
    for name in names:
        if _IDENT.match(name):
            parts.append("." + name)
        else:
            parts.append("['" + name.replace("\\", "\\\\").replace("'", "\\'") + "']")
    return "".join(parts)


def is_blank(text: Column) -> Column:
    """True when the text is null or holds only JSON white space."""
    return text.isNull() | text.rlike(BLANK_PATTERN)


def strict_json(text: Column) -> tuple[Column, Column]:
    """Parse text holding exactly one strict JSON value: returns ``(value, well_formed)``.

    Spark's parser rejects truncated text, a byte-order mark and objects with a repeated key, but it
    stops after the first value and ignores whatever follows. So the text is parsed inside ``[text]``
    and inside ``[text,0]``: the first must hold one element and the second two elements ending in 0.
    Both hold only when white space alone surrounds a single value; a closing bracket smuggled into the
    text ends both arrays at the same place and breaks the second count.
    """
    one = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    two = F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]")))
    well_formed = (
        one.isNotNull()
        & F.try_variant_get(one, "$[0]", "variant").isNotNull()
        & F.try_variant_get(one, "$[1]", "variant").isNull()
        & F.coalesce(F.try_variant_get(two, "$[1]", "int") == 0, F.lit(False))
        & F.try_variant_get(two, "$[2]", "variant").isNull()
    )
    return F.try_variant_get(one, "$[0]", "variant"), well_formed


def records_at(value: Column, path: str, require_array: bool) -> Column:
    """The records a parsed body holds at ``path`` as ``array<variant>``, or null when it holds none.

    An array gives its elements. Without ``require_array`` a single object counts as one record.
    """
    arr = F.try_variant_get(value, path, "array<variant>")
    if require_array:
        return arr
    node = F.try_variant_get(value, path, "variant")
    is_object = F.schema_of_variant(node).startswith("OBJECT")
    return F.coalesce(arr, F.when(is_object, F.array(node)))


def kind(node: Column) -> Column:
    """The variant type name of a value, e.g. STRING, BIGINT, DECIMAL(6,6), OBJECT<...>; null if absent."""
    return F.schema_of_variant(node)


def get(rec: Column, *names: str) -> Column:
    """A nested field as a variant, null when absent."""
    return F.try_variant_get(rec, field_path(*names), "variant")


def text(rec: Column, *names: str) -> Column:
    """A field that is a JSON string, exactly as stored; null for any other type or when absent."""
    node = get(rec, *names)
    return F.when(kind(node) == "STRING", F.try_variant_get(node, "$", "string"))


def as_text(rec: Column, *names: str) -> Column:
    """A field rendered as text: strings as stored, integers in plain decimal, null for JSON null."""
    return F.try_variant_get(rec, field_path(*names), "string")


def _numeric_or_text(node: Column) -> Column:
    k = kind(node)
    return k.startswith("DECIMAL") | k.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT", "STRING")


def _readable(node: Column) -> Column:
    """True for JSON numbers and for text that writes a decimal number, which NaN, Infinity and 1d do not."""
    text = F.try_variant_get(node, "$", "string")
    return _numeric_or_text(node) & ((kind(node) != "STRING") | text.rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"))


def number(rec: Column, *names: str, dtype: str = "double") -> Column:
    """A JSON number, or text holding one, converted to ``dtype``; null otherwise (booleans included)."""
    node = get(rec, *names)
    return F.when(_readable(node), F.try_variant_get(node, "$", dtype))


def integer(rec: Column, *names: str, dtype: str = "bigint") -> Column:
    """A JSON number or numeric text holding a whole number, as ``dtype``; null for fractions and others."""
    node = get(rec, *names)
    text = F.try_variant_get(node, "$", "string")
    written = F.regexp_extract(text, r"^\s*([+-]?[0-9]+)(\.0*)?\s*$", 1)
    exact = F.try_variant_get(node, "$", "decimal(38,8)")
    powers = F.when(text.rlike("[eE]") & (exact == F.floor(exact)), exact.cast("decimal(38,0)"))
    return F.when(_readable(node), F.coalesce(F.nullif(written, F.lit("")).try_cast("decimal(38,0)"), powers)).try_cast(dtype)


def is_json_integer(node: Column) -> Column:
    """True when the value is a JSON integer (not a fraction, not text)."""
    return kind(node).isin("BIGINT", "INT", "SMALLINT", "TINYINT")
