"""Strict parsing of JSON Lines records with an unknown schema."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfscope.functions.binding import let

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING = r'"((?:[^"\\]++|\\.)*+"?)'
STRING_TAG = "s"


def parse_object(line: Column) -> Column:
    """Parse ``line`` into a map, or return null unless it is exactly one complete JSON object.

    String values are decoded; other values remain JSON text. Use :func:`tag_strings` to distinguish the two.

    Spark stops parsing after the first value, so it would accept ``{"a": 1} trailing text``. To reject this,
    the line is wrapped in an array and followed by a sentinel that must parse as the second element.
    The sentinel is the line's own hash, which is very unlikely to appear in the line.
    """
    sentinel = F.xxhash64(line).cast("string")
    wrapped_json = F.concat(F.lit("["), line, F.lit(',{"'), sentinel, F.lit('":""}]'))
    # Most malformed lines are truncated. Checking for that is much cheaper than a parser exception.
    has_closing_brace = F.btrim(line, F.lit(" \t\r\n")).endswith("}")
    return let(
        F.from_json(
            F.when(has_closing_brace, wrapped_json),
            "array<map<string, string>>",
            _STRICT_JSON_OPTIONS,
        ),
        lambda parsed: F.when(
            F.get(F.map_keys(F.get(parsed, 1)), 0) == sentinel, F.get(parsed, 0)
        ),
    )


def tag_strings(line: Column) -> Column:
    """Prefix every JSON key and string value with ``STRING_TAG``. This does not affect whether the JSON is valid.

    After parsing, the first character of each value identifies its type, at any nesting depth.
    """
    return F.regexp_replace(line, _STRING, f'"{STRING_TAG}$1')


def untag(value: Column) -> Column:
    """Strip the ``STRING_TAG`` prefix, if present, from a key or value of tagged JSON."""
    return F.when(value.startswith(STRING_TAG), F.substr(value, F.lit(2))).otherwise(
        value
    )
