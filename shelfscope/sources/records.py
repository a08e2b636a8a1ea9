"""Parse and profile CSV, tab-separated and JSON Lines records whose schema is not known in advance.

Each input row has the ``file_type``, the ``header`` cells of a delimited file, the raw ``line``, and
``is_record``, which is false for header lines.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.delimited import cell_at, split_cells
from shelfscope.functions.file_names import dispatch_by_separator
from shelfscope.functions.json_lines import parse_object, tag_strings, untag
from shelfscope.functions.value_kinds import (
    NO_VALUE,
    NUMERIC_TYPES,
    infer_cell_kind,
    json_kind,
    resolve_type_name,
)
from shelfscope.operators.profile import pooled_range, type_class

# Loading adds numeric copies of the measure and feature columns, which reports include in the column count.
DERIVED_COLUMN_COUNT = 2


def parse_records(
    lines_df: DataFrame,
    passthrough_cols: Sequence[str],
    columns_by_alias: Mapping[str, str],
) -> DataFrame:
    """Parse each line into column ``names`` and value ``kinds``, retaining ``passthrough_cols`` and ``is_record``.

    ``columns_by_alias`` maps output aliases to source columns to extract as text (first case-insensitive match).
    A JSON line that is not a complete object has no columns. Parsing needed only by unselected columns is pruned.
    """
    file_type, line, header, cells, fields = map(
        F.col, ("file_type", "line", "header", "cells", "fields")
    )
    is_json = file_type == "json"
    parsed_df = (
        lines_df.withColumn(
            "cells",
            F.when(
                F.col("is_record"),
                dispatch_by_separator(file_type, lambda sep: split_cells(line, sep)),
            ),
        )
        .withColumn("tagged", F.when(is_json, tag_strings(line)))
        .withColumn("fields", F.when(is_json, parse_object(F.col("tagged"))))
        .withColumn("names", F.coalesce(header, F.transform(F.map_keys(fields), untag)))
        .withColumn("folded", normalize_column_names(F.col("names")))
    )

    def extract_value(name: str) -> Column:
        index = (F.array_position("folded", name.lower()) - 1).cast("int")
        return F.when(is_json, untag(F.get(F.map_values(fields), index))).otherwise(
            cell_at(cells, index)
        )

    kinds = F.when(is_json, F.transform(F.map_values(fields), json_kind)).otherwise(
        F.transform(header, lambda _, index: infer_cell_kind(F.get(cells, index)))
    )
    value_cols = (
        extract_value(name).alias(alias) for alias, name in columns_by_alias.items()
    )
    return parsed_df.select(
        *passthrough_cols, "is_record", "names", kinds.alias("kinds"), *value_cols
    )


def infer_column_types(parsed_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the ``inferred_type`` and non-missing value count (``filled``) per dataset and ``column_name``."""
    cells_df = parsed_df.select(
        *group_cols,
        F.inline(F.arrays_zip("names", "kinds")).alias("column_name", "kind"),
    )
    return cells_df.groupBy(*group_cols, "column_name").agg(
        resolve_type_name(F.bit_or("kind")).alias("inferred_type"),
        F.count_if(F.col("kind") != NO_VALUE).alias("filled"),
    )


def profile_data_sets(
    parsed_df: DataFrame, group_cols: Sequence[str], rating: Column
) -> DataFrame:
    """Return each dataset's ``data_types``, ``rating`` range, ``total_rows``, ``total_columns`` and column ``names``.

    ``parsed_df`` must include ``file_type``. Delimited columns are counted by position and JSON keys by name. Cells
    are aggregated by column and then by dataset, in a single pass.
    """
    exploded_cells = F.posexplode_outer(F.arrays_zip("names", "kinds"))
    cells_df = parsed_df.select(
        *group_cols, "file_type", "is_record", rating.alias("rating"), exploded_cells
    )
    position = F.when(F.col("file_type") != "json", F.col("pos"))
    column_stats_df = cells_df.groupBy(
        *group_cols, F.col("col.names").alias("name"), position
    ).agg(
        F.bit_or("col.kinds").alias("kinds"),
        # Count each record once: at its first cell, or under a null column name if it has no cells.
        F.count_if(F.col("is_record") & (F.coalesce("pos", F.lit(0)) == 0)).alias(
            "records"
        ),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )
    return column_stats_df.groupBy(*group_cols).agg(
        type_class(
            F.count_if(resolve_type_name(F.col("kinds")).isin(*NUMERIC_TYPES)),
            F.count("name"),
        ).alias("data_types"),
        *pooled_range("rating"),
        F.sum("records").alias("total_rows"),
        (F.count("name") + DERIVED_COLUMN_COUNT).cast("int").alias("total_columns"),
        F.collect_set("name").alias("names"),
    )


def normalize_column_names(names: Column) -> Column:
    """Lowercase column names for case-insensitive comparison."""
    return F.transform(names, lambda name: F.lower(name))
