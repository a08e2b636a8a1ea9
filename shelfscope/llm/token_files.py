"""Read and write a tokenized corpus as flat files that a training job can memory-map.

The corpus is range-partitioned into shards by ``doc_id``. All numbers are little-endian, and no file has a header::

    <stem>.tokens    concatenated token ids of the shard's documents: uint16 if all ids fit, otherwise uint32
    <stem>.offsets   uint64: each document's start offset in the shard's tokens, followed by the final end offset
    <stem>.docs      int64: each doc_id; documents with a null id come last and have no entry
    manifest/        Parquet, one row per shard: shard, stem, token_bytes, documents, tokens, plus first_document
                     and first_token, the cumulative document and token counts of all earlier shards

Each task attempt writes under a unique stem, and the manifest lists only the attempts that Spark accepted. A lost
executor can therefore leave orphaned files, but never a partially written shard in the corpus. Writing the manifest
commits the corpus.
"""

from __future__ import annotations

import itertools
import re
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscope import filesystem
from shelfscope.errors import StorageError
from shelfscope.llm.arrays import to_binaries
from shelfscope.llm.tasks import Columns, map_partitions, iter_text_chunks
from shelfscope.llm.tokenizing import ENCODE_BYTES, TOKEN_ID, SharedTokenizer
from shelfscope.sources.sinks import SUCCESS_MARKER_OPTIONS

_OFFSET = np.dtype("<u8")
_DOC_ID = np.dtype("<i8")
_TOKENS_PER_BATCH = 1 << 20
_TOKENS_PER_READER = 1 << 26


def write_token_files(
    docs: DataFrame,
    tokenizer: SharedTokenizer,
    folder: str,
    n_shards: int | None = None,
) -> None:
    """Tokenize every document and write the corpus to ``folder`` in ascending ``doc_id`` order.

    ``n_shards`` defaults to the session's shuffle settings. The text is shuffled once, and each task streams its
    range to disk. A null or empty text is encoded as just the end token. Every row is written: rows with the same
    id are ordered by text hash, and null ids come last. Other columns are ignored, and empty input produces an
    empty manifest. Raises ``StorageError`` if ``folder`` already contains a corpus.
    """
    spark = docs.sparkSession
    if filesystem.is_write_complete(spark, f"{folder}/manifest"):
        raise StorageError(f"{folder} already holds token files.")
    folder = filesystem.qualify_path(spark, folder)
    token_dtype = np.dtype("<u2" if tokenizer.greatest_id < 2**16 else "<u4")

    def write_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        chunks = (
            (batch["doc_id"][row_slice], texts)
            for batch in batches
            for row_slice, texts in iter_text_chunks(batch["text"], ENCODE_BYTES)
        )
        first_chunk = next(chunks, None)
        if first_chunk is None:
            return
        shard_id = TaskContext.get().partitionId()
        stem = f"shard-{shard_id:06d}-{uuid.uuid4().hex}"
        n_docs = 0
        n_tokens = 0
        arrow_fs, path = _resolve_filesystem(folder)
        arrow_fs.create_dir(path)
        with (
            arrow_fs.open_output_stream(f"{path}/{stem}.tokens") as token_file,
            arrow_fs.open_output_stream(f"{path}/{stem}.offsets") as offset_file,
            arrow_fs.open_output_stream(f"{path}/{stem}.docs") as id_file,
        ):
            offset_file.write(np.zeros(1, _OFFSET))
            for doc_ids, texts in itertools.chain([first_chunk], chunks):
                ids, offsets = tokenizer.encode(texts)
                token_file.write(ids.astype(token_dtype))
                offset_file.write((n_tokens + offsets[1:]).astype(_OFFSET))
                id_file.write(doc_ids.drop_null().to_numpy().astype(_DOC_ID))
                n_docs, n_tokens = n_docs + len(texts), n_tokens + len(ids)
        yield {
            "shard": [shard_id],
            "stem": [stem],
            "documents": [n_docs],
            "tokens": [n_tokens],
        }

    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    sharded = docs.select("doc_id", "text").repartitionByRange(
        *([n_shards] if n_shards else []), *sort_keys
    )
    shard_stats = map_partitions(
        sharded.sortWithinPartitions(*sort_keys),
        write_shard,
        "shard int, stem string, documents long, tokens long",
    )
    window = Window.orderBy("shard")
    shard_offsets = {
        f"first_{unit}": F.sum(f"{unit}s").over(window) - F.col(f"{unit}s")
        for unit in ("document", "token")
    }
    manifest = shard_stats.withColumns(
        {"token_bytes": F.lit(token_dtype.itemsize), **shard_offsets}
    )
    manifest.write.options(**SUCCESS_MARKER_OPTIONS).parquet(
        f"{folder}/manifest", mode="append"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, its corpus-wide ``start`` offset, ``n_tokens``, and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers, regardless of their width on disk.
    """
    folder = filesystem.qualify_path(spark, folder)

    def read_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _read_shard(
                    folder, shard["stem"], shard["token_bytes"], shard["first_token"]
                )

    manifest = spark.read.parquet(f"{folder}/manifest")
    total_tokens = manifest.agg(F.sum("tokens")).first()[0] or 0
    n_partitions = max(
        total_tokens // _TOKENS_PER_READER, spark.sparkContext.defaultParallelism
    )
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_partitions(
        manifest.repartitionById(n_partitions, F.col("shard") % n_partitions),
        read_shards,
        schema,
    )


def _read_shard(
    folder: str, stem: str, token_bytes: int, first_token: int
) -> Iterator[Columns]:
    arrow_fs, path = _resolve_filesystem(folder)
    # Memory-map locally mounted files. Object stores cannot be memory-mapped, so use range reads for the same slices.
    open_file = (
        pa.memory_map
        if isinstance(arrow_fs, fs.LocalFileSystem)
        else arrow_fs.open_input_file
    )
    with (
        open_file(f"{path}/{stem}.tokens") as token_file,
        open_file(f"{path}/{stem}.offsets") as offset_file,
        open_file(f"{path}/{stem}.docs") as id_file,
    ):
        offsets = np.frombuffer(offset_file.read_buffer(), _OFFSET)
        non_null_ids = pa.array(np.frombuffer(id_file.read_buffer(), _DOC_ID))
        doc_ids = pa.concat_arrays(
            [
                non_null_ids,
                pa.nulls(len(offsets) - 1 - len(non_null_ids), non_null_ids.type),
            ]
        )
        batch_starts = np.flatnonzero(
            np.diff(offsets[1:].astype(np.int64) // _TOKENS_PER_BATCH, prepend=-1)
        )
        for start, end in itertools.pairwise([*batch_starts.tolist(), len(doc_ids)]):
            bounds = offsets[start : end + 1].astype(np.int64)
            token_file.seek(bounds[0] * token_bytes)
            ids = np.frombuffer(
                token_file.read_buffer((bounds[-1] - bounds[0]) * token_bytes),
                f"<u{token_bytes}",
            )
            yield {
                "doc_id": doc_ids[start:end],
                "start": first_token + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "ids": to_binaries(ids.astype(TOKEN_ID), bounds - bounds[0]),
            }


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", uri)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
