"""Tests for tokenization, sequence packing and token files, using whole-text encoding as the reference."""

import functools
import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer, pre_tokenizers

from shelfscope.errors import StorageError
from shelfscope.llm import jobs, tokenizing
from shelfscope.llm.packing import (
    PackingRules,
    assemble_sequences,
    best_fit_decreasing,
    split_into_pieces,
    pack_pieces,
)
from shelfscope.llm.token_files import read_token_files, write_token_files
from shelfscope.llm.tokenizing import SharedTokenizer, get_tokenizer_path
from tests.brute_force import group_by
from tests.helpers import make_df, read_table_rows, collect_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, generate_text

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
ROWS = [
    *EDGE_CASE_ROWS,
    (7, generate_text(0, 30_000)),
    *((doc_id, generate_text(doc_id, doc_id % 40)) for doc_id in range(100, 300)),
]


@functools.cache
def library(name):
    return Tokenizer.from_file(get_tokenizer_path(name))


def encode_with_reference(text, name, end_id):
    return [*library(name).encode(text or "", add_special_tokens=False).ids, end_id]


def ids_to_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def make_edge_case_texts(count):
    rng = random.Random(count)
    special_chars = "\x00\x1c\x85\xa0\u0301\u030c\u0338\u2003\u2029\u3000\U0001f680"
    fragments = [
        *"   \n\n\t\r.,!'\"=<|aAsJ09éßΣİ中あ",
        *special_chars,
        "'ll",
        " Word",
        "<|endoftext|>",
        "<|EndOfText|>",
    ]
    return ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(count)]


def assert_encoding_matches(tokenizer, reference_tokenizer, texts):
    ids, offsets = tokenizer.encode(pa.array(texts))
    expected = [
        [
            *reference_tokenizer.encode(text, add_special_tokens=False).ids,
            tokenizer.end_id,
        ]
        for text in texts
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_word_cache_preserves_token_ids_during_eviction(spark, monkeypatch, name):
    monkeypatch.setattr(tokenizing, "_CACHE_BYTES", 100_000)
    tokenizer = SharedTokenizer(spark, get_tokenizer_path(name), end_id=3)

    for texts in (
        make_edge_case_texts(4000),
        [""],
        make_edge_case_texts(3000),
        make_edge_case_texts(4000),
    ):
        assert_encoding_matches(tokenizer, library(name), texts)


def test_unknown_tokenizer_falls_back_to_whole_text_encoding(spark, tmp_path):
    custom_tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTES))
    custom_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    custom_tokenizer.save(str(tmp_path / "other.json"))

    assert_encoding_matches(
        SharedTokenizer(spark, get_tokenizer_path("other.json", tmp_path), 0),
        custom_tokenizer,
        make_edge_case_texts(300),
    )


def expected_pieces(rows, max_tokens):
    for doc_id, text in rows:
        ids = encode_with_reference(text, BYTES, 0)
        ends = sorted(range(len(ids), 0, -max_tokens))
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece_index, start, end - start, ids_to_bytes(ids[start:end])


def assert_valid_packing(pieces, rules):
    sequences = group_by(pieces, "sequence_id")
    for sequence_pieces in sequences.values():
        offsets, lengths = np.array(
            sorted((row["offset"], row["length"]) for row in sequence_pieces)
        ).T
        assert offsets.tolist() == (lengths.cumsum() - lengths).tolist()
        used_capacity = lengths.sum(), len(lengths), np.square(lengths).sum()
        assert len(sequence_pieces) == 1 or all(
            np.less_equal(used_capacity, rules.capacities)
        )
    return len(sequences)


@pytest.mark.parametrize("choice", ["residual_norm", "dot_product"])
def test_bin_selection_matches_brute_force_under_all_constraints(choice):
    rules = PackingRules(
        64, max_documents=4, max_attention=1024, weights=(1.0, 0.5, 0.25), choice=choice
    )
    lengths = np.sort(np.random.default_rng(0).geometric(0.07, 400).clip(max=70))[::-1]
    scale, residuals, expected = np.divide(rules.weights, rules.capacities), [], []
    for length in lengths:
        demand = np.array([length, 1, length**2])
        feasible_bins = {
            bin_id: residual
            for bin_id, residual in enumerate(residuals)
            if all(residual >= demand)
        }
        if choice == "dot_product":
            costs = {
                bin_id: -(residual * scale) @ (demand * scale)
                for bin_id, residual in feasible_bins.items()
            }
        else:
            costs = {
                bin_id: sum(((residual - demand) * scale) ** 2)
                for bin_id, residual in feasible_bins.items()
            }
        best_bin = min(costs, key=costs.get, default=len(residuals))
        residuals += [np.array(rules.capacities)] * (not costs)
        expected.append((best_bin, 64 - residuals[best_bin][0]))
        residuals[best_bin] -= demand

    assert list(zip(*best_fit_decreasing(lengths, rules))) == expected


def test_packs_all_edge_case_pieces_within_capacity_limits(spark):
    rules = PackingRules(max_tokens=64, max_documents=3, max_attention=3000)
    pieces_df = split_into_pieces(
        make_documents(spark, ROWS),
        SharedTokenizer(spark, get_tokenizer_path(BYTES), 0),
        64,
    )

    packed_df = pack_pieces(pieces_df, rules, shard_pieces=300)

    rows = packed_df.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert Counter(row[:5] for row in rows) == Counter(expected_pieces(ROWS, 64))
    assert assert_valid_packing(rows, rules) == len(sequences)
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids) for row in rows
    )


def test_packing_is_partition_independent_and_spreads_duplicates_across_shards(spark):
    rows = (
        [(doc_id, doc_id % 50) for doc_id in range(600)]
        + [(0, 7)] * 300
        + [(None, None)]
    )
    pieces_df = make_documents(spark, rows, "doc_id long, length long")

    first, second = (
        pack_pieces(
            pieces_df.repartition(n), PackingRules(64), shard_pieces=100
        ).collect()
        for n in (1, 5)
    )

    assert Counter(first) == Counter(second)
    assert Counter(row[:2] for row in first) == Counter(rows)
    assert len({row.sequence_id % 10 for row in first if row[:2] == (0, 7)}) == 10
    assert pack_pieces(make_df(spark, "length long", [])).collect() == []


def test_sample_packing_is_near_optimal(spark, sample_dir):
    rows = jobs.packed_pieces(spark, sample_dir).collect()

    docs = [
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(sample_dir, "documents")
    ]
    assert {row[:5] for row in rows} == {
        (*piece, zlib.crc32(ids)) for *piece, ids in expected_pieces(docs, 2048)
    }
    assert assert_valid_packing(rows, PackingRules()) <= 1.005 * math.ceil(
        sum(row.length for row in rows) / 2048
    )


@pytest.mark.parametrize(("end_id", "token_type"), [(1, "<u2"), (70_000, "<u4")])
def test_token_files_round_trip_in_document_order(spark, tmp_path, end_id, token_type):
    output_dir = tmp_path / "a corpus"
    write_token_files(
        make_documents(spark, ROWS),
        SharedTokenizer(spark, get_tokenizer_path(WORDS), end_id),
        str(output_dir),
        5,
    )
    # Simulate a partial file left by a failed task attempt.
    (output_dir / "shard-000001-lost.tokens").write_bytes(b"torn")

    loaded_rows = sorted(
        read_token_files(spark, str(output_dir)).collect(), key=lambda row: row.start
    )

    assert [row.doc_id for row in loaded_rows] == sorted(
        (doc_id for doc_id, _ in ROWS), key=lambda doc_id: (doc_id is None, doc_id or 0)
    )
    expected = [
        (doc_id, ids_to_bytes(encode_with_reference(text, WORDS, end_id)))
        for doc_id, text in ROWS
    ]
    assert Counter((row.doc_id, row.ids) for row in loaded_rows) == Counter(expected)
    assert [row.start for row in loaded_rows] == [
        0,
        *np.cumsum([row.n_tokens for row in loaded_rows[:-1]]),
    ]
    shards = pq.read_table(output_dir / "manifest").to_pylist()
    assert len(shards) == 5
    for shard in shards:
        tokens = np.memmap(output_dir / f"{shard['stem']}.tokens", token_type, "r")
        offsets = np.memmap(output_dir / f"{shard['stem']}.offsets", "<u8", "r")
        shard_rows = loaded_rows[shard["first_document"] :][: shard["documents"]]
        assert ids_to_bytes(tokens) == b"".join(row.ids for row in shard_rows)
        assert (offsets + shard["first_token"]).tolist() == [
            shard_rows[0].start,
            *(row.start + row.n_tokens for row in shard_rows),
        ]


def test_empty_corpus_round_trips_and_overwrite_is_rejected(spark, tmp_path):
    tokenizer = SharedTokenizer(spark, get_tokenizer_path(WORDS), 1)
    write_token_files(make_documents(spark, []), tokenizer, str(tmp_path))

    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(StorageError):
        write_token_files(make_documents(spark, ROWS), tokenizer, str(tmp_path))


def test_sample_round_trips_through_token_files(spark, sample_dir):
    expected, start = [], 0
    for doc in sorted(
        read_table_rows(sample_dir, "documents"), key=lambda doc: doc["doc_id"]
    ):
        ids = encode_with_reference(doc["text"], WORDS, 1)
        expected.append((doc["doc_id"], start, len(ids), zlib.crc32(ids_to_bytes(ids))))
        start += len(ids)

    assert sorted(collect_tuples(jobs.stored_tokens(spark, sample_dir))) == expected
