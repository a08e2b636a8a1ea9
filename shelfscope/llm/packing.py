"""Pack documents into training sequences using best-fit vector bin packing.

A sequence is a bin with three capacities: tokens, documents, and attention cost. Attention does not cross document
boundaries, so its cost is the sum of the squared document lengths.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    to_binaries,
)
from shelfscope.llm.tasks import Columns, map_groups, map_partitions, iter_text_chunks
from shelfscope.llm.tokenizing import ENCODE_BYTES, SharedTokenizer
from shelfscope.workspace import materialize


@dataclass(frozen=True)
class PackingRules:
    """Sequence capacities and the heuristic for choosing among the sequences that can fit a piece.

    ``max_attention`` defaults to the cost of a single document that fills the sequence. ``weights`` set the relative
    importance of the three capacities in the heuristic. ``residual_norm`` picks the sequence left with the least
    remaining capacity, and packs tightest. ``dot_product`` picks the one whose remaining capacity best aligns with
    the piece, and balances the load.
    """

    max_tokens: int = 2048
    max_documents: int = 256
    max_attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.002, 0.002)
    choice: Literal["residual_norm", "dot_product"] = "residual_norm"

    def __post_init__(self) -> None:
        if min(self.capacities) < 1 or self.choice not in (
            "residual_norm",
            "dot_product",
        ):
            raise ValueError(
                f"Capacities must be positive, and the choice residual_norm or dot_product: {self}"
            )

    @property
    def capacities(self) -> tuple[int, int, int]:
        attention = (
            self.max_tokens**2 if self.max_attention is None else self.max_attention
        )
        return self.max_tokens, self.max_documents, attention


def split_into_pieces(
    docs: DataFrame, tokenizer: SharedTokenizer, max_tokens: int = 2048
) -> DataFrame:
    """Tokenize documents, splitting long ones so that every piece except the first has ``max_tokens`` tokens.

    Returns ``doc_id``, zero-based ``piece``, ``start`` within the document, ``length``, and ``ids`` as little-endian
    unsigned 32-bit integers. A null or empty text yields one piece containing the end token. Each row is treated as
    a separate document, even if its id is null or duplicated. Other columns are ignored.
    """

    def split_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row_slice, texts in iter_text_chunks(batch["text"], ENCODE_BYTES):
                ids, offsets = tokenizer.encode(texts)
                piece_offsets = lengths_to_offsets(-(-np.diff(offsets) // max_tokens))
                doc_indices = offsets_to_row_indices(piece_offsets)
                piece_indices = np.arange(len(doc_indices))
                ends = (
                    offsets[doc_indices + 1]
                    - (piece_offsets[doc_indices + 1] - 1 - piece_indices) * max_tokens
                )
                bounds = np.concatenate([[0], ends])
                yield {
                    "doc_id": batch["doc_id"][row_slice].take(doc_indices),
                    "piece": piece_indices - piece_offsets[doc_indices],
                    "start": bounds[:-1] - offsets[doc_indices],
                    "length": np.diff(bounds),
                    "ids": to_binaries(ids, bounds),
                }

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_partitions(docs.select("doc_id", "text"), split_partition, schema)


def pack_pieces(
    pieces: DataFrame, rules: PackingRules = PackingRules(), shard_pieces: int = 8192
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence, replacing those columns if present.

    Only ``length`` is required. Other columns are carried through the shuffle, so drop the token ids if you only
    need the placement. Pieces are hash-partitioned by content into shards of about ``shard_pieces``, each packed
    longest first. Each shard therefore has the corpus's length distribution and wastes at most part of one extra
    sequence. The result is independent of input partitioning: ties are broken by hash, then by earliest sequence.

    Duplicate rows are all packed, and a null length counts as 0. A piece that exceeds a capacity by itself gets its
    own sequence. Empty input returns no rows.
    """
    pieces = pieces.drop("sequence_id", "offset")
    piece_counts = materialize(
        pieces.select(F.struct("*").alias("piece")).groupBy("piece").count()
    )
    n_shards = math.ceil(
        (piece_counts.agg(F.sum("count")).first()[0] or 1) / shard_pieces
    )
    numbered = piece_counts.select(
        "piece", F.explode(F.sequence(F.lit(1), "count")).alias("copy")
    )
    row_hash = F.xxhash64("piece", "copy")
    length = F.coalesce(F.col("piece.length"), F.lit(0)).cast("long")
    sharded = numbered.select(
        "piece",
        length.alias("length"),
        row_hash.alias("lot"),
        F.pmod(row_hash, n_shards).alias("shard"),
    )

    def pack_shard(shard: pa.Table) -> Columns:
        shard = shard.sort_by([("length", "descending"), ("lot", "ascending")])
        bins, offsets = best_fit_decreasing(shard["length"].to_numpy(), rules)
        return {
            "piece": shard["piece"],
            "sequence_id": bins * n_shards + shard["shard"][0].as_py(),
            "offset": offsets,
        }

    schema = f"{piece_counts.select('piece').schema.toNullable().toDDL()}, sequence_id long, offset long"
    return map_groups(sharded, ["shard"], pack_shard, schema).select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of packed pieces into one row per sequence: ``sequence_id``, ``ids`` and ``lengths``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    sequences = packed.groupBy("sequence_id").agg(pieces.alias("pieces"))
    return sequences.select(
        "sequence_id", ids.alias("ids"), F.col("pieces.length").alias("lengths")
    )


def best_fit_decreasing(
    lengths: np.ndarray, rules: PackingRules
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's zero-based bin and its offset in that bin. ``lengths`` must be sorted descending."""
    capacity = np.array(rules.capacities, float)
    scaled_weights = np.square(np.array(rules.weights) / capacity)
    demands = np.column_stack(
        [lengths, np.ones(len(lengths)), np.square(lengths, dtype=float)]
    )
    bins = np.arange(len(lengths))
    offsets = np.zeros(len(lengths), np.int64)
    residual = np.repeat(capacity[:, None], len(lengths), axis=1)

    # Pieces longer than half a sequence cannot share a bin with each other, and full bins need not be checked again.
    n_bins = np.count_nonzero(2 * lengths > rules.max_tokens)
    n_full = np.count_nonzero(lengths >= rules.max_tokens)
    residual[:, :n_bins] -= demands[:n_bins].T
    for piece in range(n_bins, len(lengths)):
        demand = demands[piece]
        feasible = n_full + np.flatnonzero(
            (residual[:, n_full:n_bins] >= demand[:, None]).all(axis=0)
        )
        if not len(feasible):
            best_bin, n_bins = n_bins, n_bins + 1
        elif rules.choice == "dot_product":
            best_bin = feasible[
                np.argmax((scaled_weights * demand) @ residual.take(feasible, axis=1))
            ]
        else:
            best_bin = feasible[
                np.argmin(
                    scaled_weights
                    @ np.square(residual.take(feasible, axis=1) - demand[:, None])
                )
            ]
        bins[piece], offsets[piece] = best_bin, rules.max_tokens - residual[0, best_bin]
        residual[:, best_bin] -= demand
    return bins, offsets
