"""Read datasets with one record per line as plain text, so that files of any size can be split across tasks."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions.delimited import is_blank, split_cells
from shelfscope.functions.file_names import SEPARATORS
from shelfscope.sources.files import infer_file_type, list_files

# The part files in a "<SOURCE_FILE>=..." partition, in name order, form one logical file with a single header.
SOURCE_FILE = "source_file"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the non-blank lines of a file, directory or glob as input for ``parse_records``.

    The format is inferred from the extension. All files in a delimited dataset must start with the same header.
    One occurrence per file is treated as the header; any repeats are treated as data records.
    """
    file_type = infer_file_type(path)
    line = F.col("line")
    lines_df = _non_blank_lines(spark, path).withColumn("is_record", F.lit(True))
    header = F.lit(None).cast("array<string>")
    first_line = _first_line(spark, path) if file_type in SEPARATORS else None
    if first_line is not None:
        header = split_cells(F.lit(first_line), SEPARATORS[file_type])
        header_counts_df = (
            lines_df.filter(line == first_line).groupBy(SOURCE_FILE, "line").count()
        )
        headers_df = header_counts_df.select(
            SOURCE_FILE, "line", F.explode(F.sequence(F.lit(1), "count")).alias("copy")
        )
        lines_df = lines_df.filter(line != first_line).union(
            headers_df.withColumn("copy", F.col("copy") > 1)
        )
    return lines_df.select(
        F.lit(file_type).alias("file_type"), header.alias("header"), "line", "is_record"
    )


def _non_blank_lines(spark: SparkSession, path: str) -> DataFrame:
    text_df = spark.read.text(path, lineSep="\n")
    source_file = F.col(
        SOURCE_FILE if SOURCE_FILE in text_df.columns else "_metadata.file_path"
    )
    lines_df = text_df.select(
        source_file.alias(SOURCE_FILE), F.rtrim("value", F.lit("\r")).alias("line")
    )
    return lines_df.filter(~is_blank(F.col("line")))


def _first_line(spark: SparkSession, path: str) -> str | None:
    first_file = (
        list_files(spark, path)
        .filter(F.col("length") > 0)
        .agg(F.min("path"))
        .first()[0]
    )
    # Escape special characters because Spark treats every path as a glob.
    first_row = (
        first_file
        and _non_blank_lines(
            spark, re.sub(r"[][{}*?\\]", r"\\\g<0>", first_file)
        ).first()
    )
    return first_row and first_row.line
