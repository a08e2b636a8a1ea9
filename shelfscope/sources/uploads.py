"""Validate and parse uploaded files, stored as a table of ``upload_id``, ``file_path`` and ``file_text``.

Files may differ in format and in column names, order and case. All of them are parsed in a single scan:
each file is split into records, its header is attached to every record, and cells are then looked up by name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.binding import let, evaluate_once
from shelfscope.functions.delimited import (
    first_record,
    split_cells,
    split_lines,
    split_records,
)
from shelfscope.functions.file_names import dispatch_by_separator, supported_type
from shelfscope.functions.json_lines import parse_object
from shelfscope.functions.numbers import finite_positive_or_null, to_number
from shelfscope.sources.files import BYTES_PER_MB
from shelfscope.sources.records import (
    normalize_column_names,
    parse_records,
    profile_data_sets,
)
from shelfscope.workspace import materialize

# Loading a file requires the measure columns; full analysis also requires the developer column.
MEASURE_COLUMNS = ("rating", "reviews_count")
REQUIRED_COLUMNS = ("developer", *MEASURE_COLUMNS)

OK = "ok"
NO_DEVELOPER = "no_developer"
UNLOADABLE = "unloadable"
UNSUPPORTED = "unsupported_format"

_CHUNK_LINES = 1024


def inspect_files(uploads_df: DataFrame) -> DataFrame:
    """Add each file's ``file_type``, ``size_mb``, ``missing_columns``, ``status``, ``is_loadable`` and ``reason``.

    Only the header of a delimited file is parsed. A JSON file is parsed until all required keys have been found.
    """
    file_type = F.col("file_type")
    text = F.col("file_text")
    missing = F.col("missing")
    required = F.lit(list(REQUIRED_COLUMNS))

    def find_missing_columns(expected: Column, names: Column) -> Column:
        return F.coalesce(
            F.array_except(expected, normalize_column_names(names)), expected
        )

    def find_missing_keys(expected: Column, line: Column) -> Column:
        return F.when(
            F.size(expected) > 0,
            find_missing_columns(expected, F.map_keys(parse_object(line))),
        ).otherwise(expected)

    missing_keys = F.aggregate(
        split_lines(F.coalesce(text, F.lit(""))), required, find_missing_keys
    )
    missing_expr = F.when(file_type == "json", missing_keys).when(
        file_type.isNotNull(), find_missing_columns(required, _parse_header())
    )
    status = (
        F.when(file_type.isNull(), UNSUPPORTED)
        .when(F.arrays_overlap(missing, F.lit(list(MEASURE_COLUMNS))), UNLOADABLE)
        .when(F.size(missing) > 0, NO_DEVELOPER)
        .otherwise(OK)
    )
    missing_columns = F.when(
        F.size(missing) > 0, F.array_join(F.sort_array(missing), ",")
    )
    reason = (
        F.when(file_type.isNull(), "The name does not end in .csv, .json or .txt.")
        .when(text.isNull(), "The transfer failed.")
        .otherwise(F.concat(F.lit("Missing column(s): "), missing_columns))
    )
    return (
        _with_file_type(uploads_df)
        .withColumn("missing", evaluate_once(missing_expr))
        .withColumns(
            {
                "size_mb": F.octet_length(text) / BYTES_PER_MB,
                "missing_columns": missing_columns,
                "status": status,
                "is_loadable": status.isin(OK, NO_DEVELOPER),
                "reason": reason,
            }
        )
        .drop("missing")
    )


def materialize_inspection(files_df: DataFrame, with_text: Column) -> DataFrame:
    """Materialize the output of :func:`inspect_files`, retaining ``file_text`` only where ``with_text`` is true."""
    return materialize(
        files_df.withColumn("file_text", F.when(with_text, F.col("file_text")))
    )


def parse_files(
    uploads_df: DataFrame,
    keep: Sequence[str] = (),
    only: Column | None = None,
    keep_once: Sequence[str] = (),
) -> DataFrame:
    """Apply ``parse_records`` to all supported files, or those matching ``only``, in a single scan.

    Each row also has its file's ``upload_id``, ``file_type`` and ``keep`` columns, and its own ``developer``,
    ``pricing_hint``, ``rating_num`` and ``reviews_num``. Every file, even an unparsed one, has exactly one
    row flagged ``is_first``, and only that row has the ``keep_once`` columns populated.

    Lines are rebalanced in chunks before parsing to avoid task skew from large files.
    """
    file_type = F.col("file_type")
    text = F.col("file_text")
    line = F.col("line")
    records = F.when(file_type == "json", split_lines(text)).otherwise(
        dispatch_by_separator(
            file_type, lambda separator: split_records(text, separator)
        )
    )

    def split_into_chunks(lines: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.array_size(lines), F.lit(1)), F.lit(_CHUNK_LINES)
        )
        return F.transform(starts, lambda start: F.slice(lines, start, _CHUNK_LINES))

    file_cols = ["upload_id", "file_type", *keep]
    chunks = F.posexplode_outer(
        let(records if only is None else F.when(only, records), split_into_chunks)
    )
    chunks_df = (
        _with_file_type(uploads_df)
        .withColumn("header", evaluate_once(_parse_header()))
        .select(*file_cols, *keep_once, "header", chunks)
    )
    is_first_chunk = F.col("pos") == 0
    rebalanced_df = chunks_df.withColumns(
        {name: F.when(is_first_chunk, F.col(name)) for name in keep_once}
    ).hint("rebalance")
    lines_df = rebalanced_df.select(
        *file_cols,
        *keep_once,
        "header",
        "pos",
        F.posexplode_outer("col").alias("place", "line"),
    )
    is_first = is_first_chunk & (F.coalesce("place", F.lit(0)) == 0)
    flags = {
        "is_first": is_first,
        "is_record": line.isNotNull() & ((file_type == "json") | ~is_first),
    }
    flagged_df = lines_df.withColumns(
        flags | {name: F.when(is_first, F.col(name)) for name in keep_once}
    )
    measures = dict(zip(("rating_num", "reviews_num"), MEASURE_COLUMNS))
    columns_by_alias = {
        "developer": "developer",
        "pricing_hint": "pricing_hint",
        **measures,
    }
    parsed_df = parse_records(
        flagged_df, [*file_cols, *keep_once, "is_first"], columns_by_alias
    )
    return parsed_df.withColumns({name: to_number(F.col(name)) for name in measures})


def select_records(parsed_df: DataFrame) -> DataFrame:
    """Filter the output of :func:`parse_files` to data records and select the columns used for analysis."""
    return parsed_df.filter("is_record").select(
        "upload_id", "developer", "pricing_hint", "rating_num", "reviews_num"
    )


def profile_files(parsed_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return ``data_types``, ``min_rating``, ``max_rating``, ``total_rows`` and ``total_columns`` per parsed file."""
    return profile_data_sets(
        parsed_df, group_cols, finite_positive_or_null(F.col("rating_num"))
    ).drop("names")


def _with_file_type(uploads_df: DataFrame) -> DataFrame:
    return uploads_df.withColumn(
        "file_type", evaluate_once(supported_type(F.col("file_path")))
    )


def _parse_header() -> Column:
    """Return the header cells of a delimited file, or null for JSON files and files with no records."""

    def split_header(separator: str) -> Column:
        return let(
            first_record(F.col("file_text"), separator),
            lambda record: split_cells(record, separator),
        )

    return dispatch_by_separator(F.col("file_type"), split_header)
