"""Type inference by aggregation: each value maps to a type flag, and ``bit_or`` combines a column's flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfscope.functions.json_lines import STRING_TAG
from shelfscope.functions.numbers import free_text_to_number, to_integer

NO_VALUE = 0
INTEGER = 1
DOUBLE = 2
BOOLEAN = 4
ARRAY = 8
OBJECT = 16
STRING = 32

NUMERIC_TYPES = ("integer", "double")


def infer_cell_kind(cell: Column) -> Column:
    """Infer the type flag of a cell of delimited text. Null and empty cells map to ``NO_VALUE``."""
    return (
        F.when(cell.isNull() | (cell == ""), NO_VALUE)
        .when(to_integer(cell).isNotNull(), INTEGER)
        .when(free_text_to_number(cell).isNotNull(), DOUBLE)
        .otherwise(STRING)
    )


def json_kind(value: Column) -> Column:
    """Infer the type flag of a tagged JSON value. Numbers written without a fraction or exponent are integers."""
    return (
        F.when(value.isNull(), NO_VALUE)
        .when(value.startswith(STRING_TAG), STRING)
        .when(value.isin("true", "false"), BOOLEAN)
        .when(value.startswith("["), ARRAY)
        .when(value.startswith("{"), OBJECT)
        .when(value.rlike(r"\A-?[0-9]++\z"), INTEGER)
        .otherwise(DOUBLE)
    )


def resolve_type_name(type_flags: Column) -> Column:
    """Return the narrowest type covering ``type_flags``, or ``string`` if they are incompatible or none is set."""
    return (
        F.when(type_flags == INTEGER, "integer")
        .when(type_flags.isin(DOUBLE, INTEGER | DOUBLE), "double")
        .when(type_flags == BOOLEAN, "boolean")
        .when(type_flags == ARRAY, "array")
        .when(type_flags == OBJECT, "object")
        .otherwise("string")
    )
