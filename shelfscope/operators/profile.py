"""Table- and column-level profiling statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
)

from shelfscope.functions.formatting import format_fixed, format_count
from shelfscope.functions.numbers import (
    finite_or_null,
    finite_positive_or_null,
    is_finite,
    free_text_to_number,
    to_number,
)
from shelfscope.operators.groups import join_group_values, union_all
from shelfscope.operators.prepare import quoted_col

# Report the bounds of the five-star scale when there are no valid ratings.
FALLBACK_RANGE = (0.0, 5.0)
SIZE_METRIC = "Dataset Size (MB)"

_LONG_TEXT_BYTES = 128


def positive_range(
    measure: Column, name: str, fallback: tuple[float, float] = FALLBACK_RANGE
) -> list[Column]:
    """Return ``min_<name>`` and ``max_<name>`` aggregates over finite positive values, defaulting to ``fallback``."""
    valid_value = finite_positive_or_null(measure)
    return [
        F.coalesce(F.min(valid_value), F.lit(fallback[0])).alias(f"min_{name}"),
        F.coalesce(F.max(valid_value), F.lit(fallback[1])).alias(f"max_{name}"),
    ]


def pooled_range(name: str) -> list[Column]:
    """Return :func:`positive_range` aggregates that merge nullable partial ``min_<name>`` and ``max_<name>`` values."""
    return [
        positive_range(F.col(f"min_{name}"), name)[0],
        positive_range(F.col(f"max_{name}"), name)[1],
    ]


def type_class(numeric_count: Column, total_count: Column) -> Column:
    """Classify a table by whether none, all or some of its columns are numeric."""
    return (
        F.when(numeric_count == 0, "Text")
        .when(numeric_count == total_count, "Numeric")
        .otherwise("Numeric & Text")
    )


def schema_profile(df: DataFrame, added_columns: int = 0) -> dict[str, Column]:
    """Return ``data_types`` for the source columns and ``total_columns``, which includes those added at load time."""
    num_numeric = sum(isinstance(field.dataType, NumericType) for field in df.schema)
    num_cols = len(df.columns)
    return {
        "data_types": type_class(F.lit(num_numeric), F.lit(num_cols)),
        "total_columns": F.lit(num_cols + added_columns),
    }


def summary_entries(measure_label: str) -> Column:
    """Build an array of formatted (metric, value) structs in report order, omitting the size if it is unknown.

    Reads ``size_mb``, ``data_types``, ``min_measure``, ``max_measure``, ``total_rows`` and ``total_columns``.
    """
    values = {
        SIZE_METRIC: format_fixed(F.col("size_mb"), 2),
        "Data Types": F.col("data_types"),
        f"Min {measure_label}": format_fixed(F.col("min_measure"), 1),
        f"Max {measure_label}": format_fixed(F.col("max_measure"), 1),
        "Total Rows": format_count(F.col("total_rows")),
        "Total Columns": F.col("total_columns").cast("string"),
    }
    entries = [
        F.struct(F.lit(metric).alias("metric"), value.alias("value"))
        for metric, value in values.items()
    ]
    return F.filter(F.array(*entries), lambda entry: entry.value.isNotNull())


def describe(
    df: DataFrame,
    measure: str,
    measure_label: str = "Rating",
    derived: Sequence[str] = (),
    size: DataFrame | None = None,
    fallback: tuple[float, float] = FALLBACK_RANGE,
) -> DataFrame:
    """Summarize a table in one pass, returning ``position``, ``metric`` and ``value``.

    The first row is the ``size`` from ``dataset_size``, if provided and known. Columns ``derived`` at load time are
    included in the column count but excluded from the data type classification.
    """
    stats = df.agg(
        F.count("*").alias("total_rows"),
        *positive_range(quoted_col(measure), "measure", fallback),
    )
    stats = (
        stats.withColumn("size_mb", F.lit(None).cast("double"))
        if size is None
        else join_group_values(stats, size)
    )
    stats = stats.withColumns(schema_profile(df.drop(*derived), len(derived)))
    entries = stats.select(F.posexplode(summary_entries(measure_label)))
    return entries.select((F.col("pos") + 1).alias("position"), "col.*")


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute ``type_class``, ``nulls`` and exact ``distinct_values`` for each column.

    String columns also get ``empties``, ``numbers`` (finite only) and ``max_length``. Value counts for all columns
    are computed in one shuffle, so each distinct short string is inspected only once. Long strings are inspected
    map-side and replaced by their SHA-256 digest before the shuffle.
    """
    fields = df.schema.fields
    cells = df.select(
        F.posexplode(F.array(*map(_cell_text, fields))).alias("position", "value")
    )
    value = F.col("value")
    stats = F.struct(
        F.length(value).alias("length"),
        is_finite(free_text_to_number(value)).alias("is_number"),
    )
    is_long = F.octet_length(value) > _LONG_TEXT_BYTES
    value_key = F.when(is_long, F.sha2(value, 256)).otherwise(value).alias("value")
    counts = cells.groupBy(
        "position", value_key, F.when(is_long, stats).alias("facts")
    ).agg(F.count("*").alias("rows"))
    positions = df.sparkSession.range(len(fields), numPartitions=1).select(
        F.col("id").cast("int").alias("position")
    )

    def count_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("rows"))), F.lit(0))

    def lookup_by_position(values: list) -> Column:
        return F.lit(values)[F.col("position")]

    is_string = lookup_by_position(
        [isinstance(field.dataType, StringType) for field in fields]
    )
    numeric_flag = lookup_by_position(
        [int(isinstance(field.dataType, NumericType)) for field in fields]
    )
    return (
        union_all([counts.withColumn("facts", F.coalesce("facts", stats)), positions])
        .groupBy("position")
        .agg(
            lookup_by_position(df.columns).alias("column_name"),
            type_class(numeric_flag, F.lit(1)).alias("type_class"),
            count_where(value.isNull()).alias("nulls"),
            F.count(value).alias("distinct_values"),
            F.when(is_string, count_where(value == "")).alias("empties"),
            F.when(is_string, count_where(F.col("facts.is_number"))).alias("numbers"),
            F.when(is_string, F.max("facts.length")).alias("max_length"),
        )
        .drop("position")
    )


def find_coercion_failures(
    df: DataFrame, columns: Sequence[str], id_col: str
) -> DataFrame:
    """Find non-null values in ``columns`` that do not parse as finite numbers.

    Returns ``column_name``, ``raw_value``, ``reason``, ``occurrences`` and the minimum ``id_col`` as ``example``.
    """
    string_df = df.select(
        id_col, *(quoted_col(name).cast("string").alias(name) for name in columns)
    )
    raw = F.col("raw_value")
    parsed = to_number(raw)
    reason = (
        F.when(~raw.rlike(r"[^\x00-\x20]"), "blank")
        .when(parsed.isNull(), "unparsable")
        .when(F.isnan(parsed), "nan")
        .otherwise("infinite")
    )
    return (
        string_df.unpivot(id_col, None, "column_name", "raw_value")
        .filter(raw.isNotNull() & finite_or_null(parsed).isNull())
        .groupBy("column_name", "raw_value")
        .agg(
            reason.alias("reason"),
            F.count("*").alias("occurrences"),
            F.min(id_col).alias("example"),
        )
    )


def _cell_text(field: StructField) -> Column:
    """Serialize a column to canonical strings that are equal if and only if the original values are equal."""
    value = quoted_col(field.name)
    if isinstance(field.dataType, (FloatType, DoubleType)):
        return F.when(value == 0, "0.0").otherwise(value.cast("string"))
    return (
        value.cast("string")
        if isinstance(field.dataType, AtomicType)
        else F.to_json(value)
    )
