"""Bulk listing exports, stored as a table of ``file_name``, ``line_no`` and ``raw_line``.

Records never span lines and the schema is fixed, so lines are parsed without a shuffle regardless of file size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.binding import evaluate_once
from shelfscope.functions.delimited import (
    cell_at,
    has_broken_quoting,
    is_blank,
    split_cells,
)
from shelfscope.functions.file_names import (
    SEPARATORS,
    dispatch_by_separator,
    suffix,
    supported_type,
)
from shelfscope.functions.json_lines import parse_object
from shelfscope.functions.numbers import to_integer, to_number
from shelfscope.sources.files import BYTES_PER_MB, list_files
from shelfscope.sources.line_files import SOURCE_FILE
from shelfscope.sources.sinks import replace_files

# Column order of a delimited line. JSON lines use the same names as keys.
EXPORT_COLUMNS = (
    "id",
    "title",
    "developer",
    "category",
    "rating",
    "reviews_count",
    "pricing_hint",
)
# Columns derived from nested fields, which only JSON lines have.
NESTED_COLUMNS = ("support_site", "language_count", "plan_count", "max_price")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``file_type`` and ``is_record``, which flags non-blank, non-header lines in supported files."""
    file_type = F.col("file_type")
    is_header = file_type.isin(*SEPARATORS) & (F.col("line_no") == 1)
    with_file_type = lines.withColumn(
        "file_type", evaluate_once(supported_type(F.col("file_name")))
    )
    return with_file_type.withColumn(
        "is_record", file_type.isNotNull() & ~is_header & ~is_blank(F.col("raw_line"))
    )


def parse_lines(classified: DataFrame) -> DataFrame:
    """Add ``EXPORT_COLUMNS``, ``NESTED_COLUMNS``, ``rating_num``, ``reviews_num`` and ``is_malformed``.

    A delimited line is malformed if it has invalid quoting, the wrong number of cells or a non-integer id; its
    available cells are still returned. A JSON line that is not a single complete object is malformed, and its
    parsed values are null.
    """
    file_type, line, cells, fields = map(
        F.col, ("file_type", "raw_line", "cells", "fields")
    )
    is_json = file_type == "json"
    with_cells = classified.withColumn(
        "cells",
        evaluate_once(
            dispatch_by_separator(file_type, lambda sep: split_cells(line, sep))
        ),
    )
    parsed = with_cells.withColumn(
        "fields", evaluate_once(F.when(is_json, parse_object(line)))
    )

    values = {
        name: F.when(is_json, fields[name]).otherwise(cell_at(cells, index))
        for index, name in enumerate(EXPORT_COLUMNS)
    }
    raw_id = F.col("id")
    is_bad_record = (
        (F.size(cells) != len(EXPORT_COLUMNS))
        | (raw_id.isNotNull() & to_integer(raw_id).isNull())
        | dispatch_by_separator(file_type, lambda sep: has_broken_quoting(line, sep))
    )
    return (
        parsed.withColumns(values)
        .withColumns(
            {
                "id": to_integer(raw_id),
                **dict(zip(NESTED_COLUMNS, _nested_values(fields))),
                "rating_num": to_number(F.col("rating")),
                "reviews_num": to_number(F.col("reviews_count")),
                "is_malformed": F.when(is_json, fields.isNull()).otherwise(
                    is_bad_record
                ),
            }
        )
        .drop("cells", "fields")
    )


def measure_file_sizes(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write the lines as uncompressed text, and report ``files``, ``size_bytes`` and ``size_mb`` per ``file_type``.

    Output is partitioned by file type and each task writes its own part file, which avoids a shuffle and a
    single-task bottleneck on large exports. Partition values are hashed because a suffix can contain any text.
    """
    with_file_type = lines.withColumn("file_type", suffix(F.col("file_name")))
    with_type_key = with_file_type.withColumn(
        "type_key", F.concat(F.lit("t"), F.sha2("file_type", 256))
    )
    output_lines = with_type_key.select(
        "type_key", F.coalesce("raw_line", F.lit("")).alias("line")
    )
    replace_files(
        output_lines, output_dir, "text", partition_by="type_key", compression="none"
    )

    type_key = F.regexp_extract("path", r"/type_key=(\w+)/[^/]+\z", 1).alias("type_key")
    sizes = (
        list_files(lines.sparkSession, output_dir)
        .groupBy(type_key)
        .agg(F.sum("length").alias("size_bytes"))
    )
    file_counts = with_type_key.groupBy("type_key", "file_type").agg(
        F.count_distinct("file_name").alias("files")
    )
    return file_counts.join(sizes, "type_key").select(
        "file_type",
        "files",
        "size_bytes",
        (F.col("size_bytes") / BYTES_PER_MB).alias("size_mb"),
    )


def write_as_files(lines: DataFrame, output_dir: str) -> None:
    """Write the lines in order as uncompressed text, partitioned by a hash of the export file's path.

    Lines are range-partitioned so that multiple tasks can write a large export file in parallel.
    """

    def repartition_and_sort(df: DataFrame) -> DataFrame:
        sort_columns = [SOURCE_FILE, "line_no"]
        return (
            df.repartitionByRange(*sort_columns)
            .sortWithinPartitions(*sort_columns)
            .drop("line_no")
        )

    source_key = F.concat(F.lit("f"), F.sha2("file_name", 256)).alias(SOURCE_FILE)
    output_lines = lines.select(
        source_key, "line_no", F.coalesce("raw_line", F.lit("")).alias("line")
    )
    replace_files(
        output_lines,
        output_dir,
        "text",
        partition_by=SOURCE_FILE,
        arrange=repartition_and_sort,
        compression="none",
    )


def _nested_values(fields: Column) -> list[Column]:
    support = F.from_json(fields["support"], "site string, languages array<string>")
    plans = F.from_json(fields["plans"], "array<struct<price double>>")
    return [
        support.site,
        F.array_size(support.languages),
        F.array_size(plans),
        F.array_max(plans.price),
    ]
