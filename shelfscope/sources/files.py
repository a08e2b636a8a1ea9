"""Read and write CSV, tab-separated and JSON Lines datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfscope import filesystem
from shelfscope.errors import UnsupportedFormatError
from shelfscope.functions.file_names import FILE_TYPES, SEPARATORS
from shelfscope.operators.groups import empty_table
from shelfscope.sources.sinks import replace_files

BYTES_PER_MB = 1024 * 1024

# Use RFC 4180 quoting. By default, Spark treats backslash and NUL as escape characters and trims values on write.
_DELIMITED_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# An explicit lineSep stops the reader from normalizing line endings inside quoted values.
_WRITE_OPTIONS = {"lineSep": "\n", **_TIMESTAMP_OPTIONS}


def infer_file_type(path: str) -> str:
    """Infer the file type from the extension of ``path``, ignoring case."""
    for file_type in FILE_TYPES:
        if path.rstrip("/").lower().endswith(f".{file_type}"):
            return file_type
    raise UnsupportedFormatError(
        f"Cannot tell the format of {path}: its name must end in .csv, .json or .txt."
    )


def _format_and_options(
    file_type: str, multi_line: bool = True
) -> tuple[str, dict[str, str | bool]]:
    if file_type not in FILE_TYPES:
        raise UnsupportedFormatError(
            f"Unknown file type {file_type!r}: use one of {', '.join(FILE_TYPES)}."
        )
    if file_type == "json":
        return "json", {}
    return "csv", {
        **_DELIMITED_OPTIONS,
        "sep": SEPARATORS[file_type],
        "multiLine": multi_line,
    }


def read_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    file_type: str | None = None,
    multi_line: bool = True,
    **options: str | bool,
) -> DataFrame:
    """Read a file, directory or glob, inferring the format from its extension unless ``file_type`` is given.

    Without ``schema``, types are inferred in an extra pass. Quoted values may span lines, so each delimited file is
    read by a single task; pass ``multi_line=False`` to let Spark split large files that have no multiline values.
    Additional ``options`` are passed to Spark's reader.
    """
    file_format, defaults = _format_and_options(
        file_type or infer_file_type(path), multi_line
    )
    return spark.read.load(
        path,
        file_format,
        schema,
        **{**defaults, "inferSchema": schema is None, **options},
    )


def land_files(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` in the format given by its extension, and read it back.

    Existing output is overwritten. All values round-trip, except that delimited text cannot distinguish an empty
    string from null.
    """
    file_format, options = _format_and_options(infer_file_type(path))
    replace_files(df, path, file_format, **options, **_WRITE_OPTIONS)
    return read_files(df.sparkSession, path, df.schema, **_WRITE_OPTIONS)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``path``, ``length`` and partition columns of each file in a dataset without reading its content."""
    return (
        spark.read.format("binaryFile").load(path).drop("content", "modificationTime")
    )


def dataset_size(spark: SparkSession, path: str) -> DataFrame:
    """Return a dataset's total file size as a single ``size_mb`` row, or no rows if nothing matches ``path``."""
    if not filesystem.has_glob_matches(spark, path):
        return empty_table(spark, "size_mb double")
    return list_files(spark, path).agg(
        (F.coalesce(F.sum("length"), F.lit(0)) / BYTES_PER_MB).alias("size_mb")
    )
