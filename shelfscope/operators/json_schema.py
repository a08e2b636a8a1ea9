"""Nested schema inference for JSON records, with a non-null count for each field."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.binding import let, evaluate_once
from shelfscope.functions.json_lines import parse_object, tag_strings, untag
from shelfscope.functions.value_kinds import NO_VALUE, json_kind, resolve_type_name
from shelfscope.operators.prepare import quoted_col
from shelfscope.workspace import materialize

_DEPTHS_PER_PASS = 3
# Path segment for array elements. It cannot collide with an object key because keys are tagged.
_ELEMENTS = "[]"


def infer_nested_schema(df: DataFrame, line_col: str) -> DataFrame:
    """Infer ``field_path``, ``inferred_type`` and ``records`` from the lines that are complete JSON objects.

    A path joins keys with ``.`` and appends ``[]`` for array elements. ``records`` counts the lines with a non-null
    value at the path. Paths nested under a mixed-type field are omitted because that field is read as a string.

    Each pass expands a few nesting levels and pre-aggregates to one row per path before the shuffle. More deeply
    nested objects and arrays are deferred to the next pass, so there is no depth limit.
    """
    members = let(
        tag_strings(quoted_col(line_col)),
        lambda tagged: F.map_entries(parse_object(tagged)),
    )
    records = df.select(
        evaluate_once(members).alias("members"),
        F.array().cast("array<string>").alias("steps"),
    )
    path_counts = _count_paths(
        _explode_members(
            records.withColumns({"kinds": F.lit(None).cast("int"), "lines": F.lit(1)})
        )
    )
    while not path_counts.filter(F.size("containers") > 0).isEmpty():
        path_counts = _count_paths(path_counts)

    non_null_count = F.sum(
        F.when(F.col("kinds") != NO_VALUE, F.col("lines")).otherwise(0)
    )
    fields = materialize(
        path_counts.groupBy("steps").agg(
            resolve_type_name(F.bit_or("kinds")).alias("inferred_type"),
            non_null_count.alias("records"),
        )
    )
    string_fields = fields.filter(F.col("inferred_type") == "string").select(
        F.col("steps").alias("ancestor")
    )
    ancestors = F.transform("steps", lambda _, depth: F.slice("steps", 1, depth))
    excluded_paths = fields.select(
        "steps", F.explode(ancestors).alias("ancestor")
    ).join(string_fields, "ancestor", "semi")
    segments = F.transform(
        "steps",
        lambda key: F.when(key == _ELEMENTS, key).otherwise(
            F.concat(F.lit("."), untag(key))
        ),
    )
    path = F.substr(F.array_join(segments, ""), F.lit(2))
    return fields.join(excluded_paths, "steps", "anti").select(
        path.alias("field_path"), "inferred_type", "records"
    )


def _count_paths(paths: DataFrame) -> DataFrame:
    """Expand ``_DEPTHS_PER_PASS`` more nesting levels and aggregate the line counts.

    Each row holds a path, its line count (``lines``), its type bitmask (``kinds``) and its unexpanded ``containers``.
    """

    def parse_members(container: Column) -> Column:
        elements = F.transform(
            F.from_json(container, "array<string>"),
            lambda value: F.struct(F.lit(_ELEMENTS).alias("key"), value.alias("value")),
        )
        fields = F.map_entries(F.from_json(container, "map<string, string>"))
        return F.when(container.startswith("["), elements).otherwise(fields)

    for _ in range(_DEPTHS_PER_PASS):
        paths = _explode_members(
            paths.withColumn(
                "members", F.flatten(F.transform("containers", parse_members))
            )
        )
    return materialize(
        paths.groupBy("steps", "kinds", "containers")
        .agg(F.sum("lines").alias("lines"))
        .dropna()
    )


def _explode_members(paths: DataFrame) -> DataFrame:
    """Emit each row with its ``containers`` cleared, plus a child row for each distinct key in its ``members``.

    All of a line's values at one path stay in one row, so lines can be counted without shuffling line IDs.
    """

    def build_child(key: Column, values: Column) -> Column:
        type_mask = F.aggregate(
            values, F.lit(NO_VALUE), lambda acc, value: acc.bitwiseOR(json_kind(value))
        )
        containers = F.filter(
            values, lambda value: value.startswith("{") | value.startswith("[")
        )
        child_path = F.array_append("steps", key)
        return F.struct(
            child_path.alias("steps"),
            type_mask.alias("kinds"),
            containers.alias("containers"),
        )

    def build_child_for_key(key: Column) -> Column:
        return let(
            F.filter("members", lambda member: member.key == key).value,
            lambda values: build_child(key, values),
        )

    parent = F.struct(
        "steps", "kinds", F.array().cast("array<string>").alias("containers")
    )
    children = F.transform(F.array_distinct("members.key"), build_child_for_key)
    return paths.select("lines", F.inline_outer(F.concat(F.array(parent), children)))
