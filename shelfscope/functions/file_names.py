"""Path parsing and file format detection."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Supported file extensions, and the separator for each delimited format.
FILE_TYPES = ("csv", "json", "txt")
SEPARATORS = {"csv": ",", "txt": "\t"}


def base_name(path: Column) -> Column:
    """Return the text after the last slash, or all of ``path`` if it has no slash."""
    return F.substring_index(path, "/", -1)


def suffix(path: Column) -> Column:
    """Return the text after the last dot (or all of ``path`` if it has no dot) in lowercase."""
    return F.lower(F.substring_index(path, ".", -1))


def supported_type(path: Column) -> Column:
    """Return the ``FILE_TYPES`` entry matching the extension of ``path`` (case-insensitive), or null."""
    return F.coalesce(
        *(F.when(path.rlike(rf"(?i)\.{ext}\z"), ext) for ext in FILE_TYPES)
    )


def dispatch_by_separator(
    file_type: Column, build_expr: Callable[[str], Column]
) -> Column:
    """Apply ``build_expr`` to the separator for each row's ``file_type``. Return null for non-delimited formats."""
    return F.coalesce(
        *(
            F.when(file_type == ext, build_expr(separator))
            for ext, separator in SEPARATORS.items()
        )
    )
