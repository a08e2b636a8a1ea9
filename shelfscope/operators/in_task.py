"""Helpers for running Python functions on executors, over Arrow batches or groups of bounded size."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import shelfscope

# Pickle the few functions that run in tasks by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(shelfscope)

Group = Mapping[str, np.ndarray]
Solve = Callable[[Group], Mapping[str, Sequence]]


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Mapping[str, Iterable]], schema: str
) -> DataFrame:
    """Apply ``func`` to each non-empty Arrow batch. The columns it returns must match ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(func(batch), schema=arrow_schema)
            for batch in filter(len, batches)
        )

    return df.mapInArrow(process_partition, schema)


def apply_per_group(
    df: DataFrame, by: Sequence[str], columns: Sequence[str], func: Solve, schema: str
) -> DataFrame:
    """Apply ``func`` to the ``columns`` of each group. Returns ``by`` and the output columns defined by ``schema``.

    The caller must bound the group size. Unlike ``applyInPandas``, this sends many groups to Python per batch,
    which matters when most groups have only a few rows.
    """
    return apply_per_partition_group(
        df.repartition(*by) if by else df.repartition(1), by, columns, func, schema
    )


def apply_per_partition_group(
    df: DataFrame, by: Sequence[str], columns: Sequence[str], func: Solve, schema: str
) -> DataFrame:
    """Like :func:`apply_per_group`, but without the shuffle: a group is processed separately in each partition."""
    keys = list(by)
    result_schema = StructType(
        [*df.select(*keys).schema, *StructType.fromDDL(schema)]
    ).toNullable()
    arrow_schema = to_arrow_schema(result_schema)
    output_cols = arrow_schema.names[len(keys) :]

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table, group_starts in align_batches_to_groups(batches, keys):
            input_arrays = {name: table[name].to_numpy() for name in columns}
            output_values = {name: [] for name in output_cols}
            key_indices = []
            for start, end in itertools.pairwise([*group_starts, table.num_rows]):
                result = func(
                    {name: column[start:end] for name, column in input_arrays.items()}
                )
                key_indices += [start] * len(result[output_cols[0]])
                for name in output_cols:
                    output_values[name].extend(result[name])
            key_values = {
                key: table[key].take(pa.array(key_indices, pa.int64())) for key in keys
            }
            yield from pa.table(
                key_values | output_values, schema=arrow_schema
            ).to_batches()

    input_df = df.select(*dict.fromkeys([*keys, *columns]))
    return (input_df.sortWithinPartitions(*keys) if keys else input_df).mapInArrow(
        process_partition, result_schema
    )


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.Table, list[int]]]:
    """Rechunk batches sorted by ``keys`` at group boundaries, yielding each table with its group start offsets."""
    pending_batches: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*pending_batches, batch]).combine_chunks()
        key_changed = np.zeros(table.num_rows - 1, dtype=bool)
        for key in keys:
            codes = (
                table[key]
                .combine_chunks()
                .dictionary_encode(null_encoding="encode")
                .indices
            )
            key_changed |= np.diff(codes.to_numpy()) != 0
        *group_starts, last_group_start = [
            0,
            *(np.flatnonzero(key_changed) + 1).tolist(),
        ]
        if group_starts:
            yield table.slice(0, last_group_start), group_starts
        pending_batches = table.slice(last_group_start).to_batches()
    if pending_batches:
        yield pa.Table.from_batches(pending_batches), [0]
