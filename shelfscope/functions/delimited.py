"""Parse CSV or TSV text stored in a column into records and cells.

Spark's CSV reader requires the same header for all input, and ``from_csv`` requires the column count up front.
These expressions require neither, so files with different schemas can be parsed in a single stage.

A double quote opens a quoted cell only at the start of a cell. Anywhere else, or if it is never closed,
it is treated as a literal character.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# All quantifiers are possessive to avoid deep recursion and backtracking on long cells.
_QUOTED = r'"(?:[^"]++|"")*+"'
_BLANK_LINES = r"(?: *+\r?\n)*+"


def _record_pattern(separator: str) -> str:
    sep = re.escape(separator)
    cell = rf"(?:{_QUOTED})?+(?:[^{sep}\r\n]++|\r(?!\n))*+"
    return rf"({cell}(?:{sep}{cell})*+)(?:\r?\n|\z)"


def is_blank(line: Column) -> Column:
    """Return whether ``line`` is null, empty or only spaces. Tabs are separators, so they do not count as blank."""
    return line.isNull() | (F.ltrim(line) == "")


def split_lines(text: Column) -> Column:
    """Split ``text`` on LF or CRLF and drop blank lines."""
    return F.filter(F.split(text, r"\r?\n"), lambda line: ~is_blank(line))


def split_records(text: Column, separator: str) -> Column:
    """Split ``text`` into non-blank records. A line break inside a quoted cell does not end the record."""
    records = F.regexp_extract_all(text, F.lit(_record_pattern(separator)), 1)
    return F.filter(records, lambda record: ~is_blank(record))


def first_record(text: Column, separator: str) -> Column:
    """Return the first record that :func:`split_records` would yield, or null, without scanning the remaining text."""
    pattern = rf"\A{_BLANK_LINES}(?! *+\z){_record_pattern(separator)}"
    return F.get(F.regexp_extract_all(text, F.lit(pattern), 1), 0)


def split_cells(record: Column, separator: str) -> Column:
    """Split ``record`` into cells, removing quoting but preserving whitespace."""
    sep = re.escape(separator)
    cells = F.regexp_extract_all(
        F.concat(record, F.lit(separator)),
        F.lit(f"((?:{_QUOTED})?+[^{sep}]*+){sep}"),
        1,
    )
    return F.when(record.contains('"'), F.transform(cells, _unquote)).otherwise(
        F.split(record, sep)
    )


def has_broken_quoting(record: Column, separator: str) -> Column:
    """Return whether ``record`` contains a double quote that is not part of a properly quoted cell."""
    sep = re.escape(separator)
    cell = f'(?:{_QUOTED}|[^"{sep}]*+)'
    return record.contains('"') & ~record.rlike(rf"\A{cell}(?:{sep}{cell})*+\z")


def cell_at(cells: Column, index: Column | int) -> Column:
    """Return the cell at the zero-based ``index``, or null if it is empty or missing."""
    cell = F.get(cells, index)
    return F.when(cell != "", cell)


def _unquote(cell: Column) -> Column:
    inner_text = cell.substr(F.lit(2), F.length(cell) - 2)
    is_quoted = cell.startswith('"') & cell.rlike(rf"\A{_QUOTED}\z")
    return F.when(is_quoted, F.replace(inner_text, F.lit('""'), F.lit('"'))).otherwise(
        cell
    )
