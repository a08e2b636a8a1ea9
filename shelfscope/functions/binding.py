"""Helpers that evaluate an expensive expression once per row, no matter how often it is referenced."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once."""
    return F.transform(F.array(value), body)[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` so downstream filters reuse it instead of recomputing it. Use in ``withColumn``.

    Predicate pushdown through a projection inlines the projected expression into the filter, once per reference.
    The filter is not pushed below a generator.
    """
    return F.explode_outer(F.array(value))
