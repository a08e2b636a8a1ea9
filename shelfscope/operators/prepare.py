"""Validation and cleaning of raw data for profiling and model fitting."""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType

from shelfscope.errors import MissingColumnError
from shelfscope.functions.numbers import is_finite, to_number


def quoted_col(name: str) -> Column:
    """Return the top-level column ``name``, escaping any dots or backticks that came from a file header."""
    return F.col("`" + name.replace("`", "``") + "`")


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``MissingColumnError`` unless ``df`` has all of ``names``, ignoring case."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in names if name.lower() not in present]
    if missing:
        raise MissingColumnError(
            f"Missing column(s): {', '.join(missing)}. The table has: {', '.join(df.columns)}."
        )


def column_as_double(df: DataFrame, name: str) -> Column:
    """Cast column ``name`` to double. Dates, arrays and similar types from schema inference become null."""
    value = quoted_col(name)
    is_castable = isinstance(
        df.select(value).schema[0].dataType, (NumericType, StringType, BooleanType)
    )
    return to_number(value if is_castable else value.cast("string"))


def coerce_numeric(df: DataFrame, column_map: Mapping[str, str]) -> DataFrame:
    """Add a double column for each source-to-target pair in ``column_map``. Non-numeric values become null."""
    require_columns(df, column_map)
    return df.withColumns(
        {target: column_as_double(df, source) for source, target in column_map.items()}
    )


def deduplicate_messages(
    df: DataFrame, id_col: str, columns: Sequence[str]
) -> DataFrame:
    """Select ``id_col`` and ``columns`` and deduplicate, assuming redelivered messages are exact duplicates."""
    return df.select(id_col, *columns).distinct()


def is_complete(measures: Sequence[str]) -> Column:
    """Check that none of ``measures`` is null or NaN. Zero and infinite values are allowed."""
    return functools.reduce(
        operator.and_,
        (
            quoted_col(name).isNotNull() & ~F.isnan(quoted_col(name))
            for name in measures
        ),
    )


def is_usable(measures: Sequence[str]) -> Column:
    """Check that all ``measures`` are finite, as the models require."""
    return functools.reduce(
        operator.and_, (is_finite(quoted_col(name)) for name in measures)
    )


def has_basket(text_col: str, keep_empty: bool = False) -> Column:
    """Check that ``text_col`` is eligible for pattern mining. Values are not trimmed, so whitespace always passes."""
    return (
        quoted_col(text_col).isNotNull()
        if keep_empty
        else quoted_col(text_col).cast("string") != ""
    )


def drop_incomplete_rows(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    return df.filter(is_complete(measures))


def filter_usable_rows(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    return df.filter(is_usable(measures))


def filter_positive_rows(df: DataFrame, measure: str) -> DataFrame:
    """Keep rows where ``measure`` is greater than zero, which in Spark's ordering includes infinity and NaN."""
    return df.filter(quoted_col(measure) > 0)
