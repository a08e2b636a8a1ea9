"""Parse and validate numeric values in dirty text data."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"\A[+-]?[0-9]++\z"
# Matches every string that Spark can cast to double, with few false positives.
_NUMBER_LIKE = (
    r"(?i)\A[\x00-\x20]*+[+-]?(?:[0-9.][0-9a-fpx.+-]*+|nan|inf|infinity)[\x00-\x20]*+\z"
)


def to_number(value: Column) -> Column:
    """Cast ``value`` to double, or return null if it is not numeric. NaN and infinities are accepted."""
    return value.try_cast("double")


def free_text_to_number(text: Column) -> Column:
    """Like :func:`to_number`, for mostly non-numeric text. A regex pre-check is much cheaper than a failed cast."""
    return F.when(text.rlike(_NUMBER_LIKE), to_number(text))


def to_integer(text: Column) -> Column:
    """Cast ``text`` to bigint if it is optionally signed ASCII digits, has no whitespace and fits in 64 bits."""
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def is_finite(number: Column) -> Column:
    """Return whether ``number`` is finite, or null for null. NaN gives false, as Spark orders it above all numbers."""
    return F.abs(number) < math.inf


def finite_or_null(number: Column) -> Column:
    """Return ``number`` if it is finite, otherwise null."""
    return F.when(is_finite(number), number)


def finite_positive_or_null(number: Column) -> Column:
    """Return ``number`` if it is finite and positive, otherwise null. A rating of zero means "not rated"."""
    return F.when((number > 0) & (number < math.inf), number)


def clamp(number: Column, low: Column, high: Column) -> Column:
    """Clamp a non-null ``number`` to the range ``[low, high]``."""
    return F.greatest(low, F.least(high, number))


def double_array(values: Iterable[float]) -> Column:
    """Build an array literal from non-empty ``values``. Sent as one string; ``lit`` makes a Py4J call per element."""
    return F.split(F.lit(",".join(repr(float(value)) for value in values)), ",").cast(
        "array<double>"
    )
