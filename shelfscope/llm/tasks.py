"""Run vectorized code inside Spark tasks, in chunks small enough to keep Python worker memory bounded."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from shelfscope.operators.in_task import align_batches_to_groups

CHUNK_BYTES = 256 * 1024

# Fixed overhead added to each row's text size, which caps the number of rows in a chunk of short texts.
_ROW_BYTES = 256

Columns = Mapping[str, Sequence | np.ndarray | pa.Array]


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield (row slice, texts) chunks of about ``chunk_bytes`` without splitting a text. Nulls become empty strings."""
    texts = texts.fill_null("")
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    chunk_starts = np.flatnonzero(np.diff(cumulative_bytes // chunk_bytes, prepend=-1))
    for start, end in itertools.pairwise([*chunk_starts.tolist(), len(texts)]):
        yield slice(start, end), texts[start:end].cast(pa.string())


def map_text_chunks(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array | list],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to chunks of a text column in an Arrow UDF. It must return one value per text."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def compute_batch(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(func(chunk), arrow_type)
            for _, chunk in iter_text_chunks(texts, chunk_bytes)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return F.arrow_udf(compute_batch, spark_type)(text)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the record batches of each partition. It must yield columns that match ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def compute_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(columns, schema=arrow_schema) for columns in func(batches)
        )

    return df.mapInArrow(compute_partition, schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group and return the combined rows. The caller must ensure group sizes are bounded.

    Multiple groups are sent to Python per batch, which keeps the overhead low when there are many small groups.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def compute_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table, group_starts in align_batches_to_groups(batches, keys):
            bounds = itertools.pairwise([*group_starts, table.num_rows])
            results = [
                pa.table(func(table[start:end]), schema=arrow_schema)
                for start, end in bounds
            ]
            yield from pa.concat_tables(results).combine_chunks().to_batches()

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(compute_partition, schema)
    )
