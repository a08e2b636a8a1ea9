"""Tests comparing language identification n-gram counts with a pure Python reference. All texts are synthetic."""

import sys
import tracemalloc
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from shelfscope.llm import language
from shelfscope.llm.tasks import iter_text_chunks
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_ROWS, make_documents, generate_text

DOCS_WITH_LANGUAGE_SCHEMA = f"{DOCS_SCHEMA}, lang string"
ROWS = [
    *EDGE_CASE_ROWS,
    (7, "a"),
    (8, "a"),
    (9, "É, b"),
    (10, "Да \U00020000"),
    (11, generate_text(0, 300)),
]
NGRAM_PARAMS = pytest.mark.parametrize(
    ("max_order", "bucket_bits"), [(4, 17), (1, 1), (7, 20)]
)


def hashed_ngrams(text, max_order, bucket_bits):
    words = "".join(
        character if character.isalpha() else " " for character in (text or "").lower()
    ).split()
    normalized = f" {' '.join(words)} " if words else ""
    bucket_counts = Counter()
    for start in range(len(normalized)):
        hash_value = 0
        for character in normalized[start : start + max_order]:
            hash_value = (
                ((hash_value ^ (hash_value >> 15)) + ord(character))
                * 0x9E3779B1
                % 2**32
            )
            bucket_counts[hash_value >> (32 - bucket_bits)] += 1
    return bucket_counts


@NGRAM_PARAMS
def test_training_counts_all_ngrams_in_edge_case_rows_without_crossing_text_boundaries(
    spark, max_order, bucket_bits
):
    rows = [(*row, ("aa", "bb")[i % 2]) for i, row in enumerate(ROWS * 2)] + [
        (1, "no label", None),
        (2, None, "cc"),
    ]

    model = language.fit_languages(
        make_documents(spark, rows, DOCS_WITH_LANGUAGE_SCHEMA),
        max_order,
        bucket_bits,
        smoothing=1,
    )

    counts = np.ones((3, 2**bucket_bits))
    for lang_index, model_lang in enumerate(model.languages):
        bucket_counts = sum(
            (
                hashed_ngrams(text, max_order, bucket_bits)
                for _, text, lang in rows
                if lang == model_lang
            ),
            Counter(),
        )
        counts[lang_index, list(bucket_counts)] += list(bucket_counts.values())
    assert model.languages == ("aa", "bb", "cc")
    assert np.array_equal(
        model.log_likelihoods,
        np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32),
    )


def test_training_does_not_compute_per_text_ngram_counts(spark, monkeypatch):
    def fail_if_called(*_):
        raise AssertionError("Training needs only the counts per language.")

    monkeypatch.setattr(language, "_ngram_counts", fail_if_called)

    assert language.fit_languages(
        make_documents(spark, [(1, "kalo mi", "aa")], DOCS_WITH_LANGUAGE_SCHEMA)
    ).languages == ("aa",)


@NGRAM_PARAMS
@pytest.mark.parametrize(
    "texts",
    [[text for _, text in ROWS] * 2, [None, "", "42"], ["a"], ["a", "", "b"] * 1000],
    ids=["odd", "letterless", "one letter", "full chunks"],
)
def test_per_text_ngram_counts_match_reference(texts, max_order, bucket_bits):
    for row_slice, chunk in iter_text_chunks(pa.array(texts)):
        actual = [Counter() for _ in chunk]
        for row_index, bucket, count in zip(
            *language._ngram_counts(chunk, max_order, bucket_bits)
        ):
            actual[row_index][bucket] += count

        assert actual == [
            hashed_ngrams(text, max_order, bucket_bits) for text in texts[row_slice]
        ]


def test_long_text_ngrams_are_counted_without_copying():
    texts = pa.array([generate_text(0, 100_000)])

    tracemalloc.start()
    try:
        ngrams = language._ngram_counts(texts, max_order=4, bucket_bits=17)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()

    assert peak_bytes < 2 * np.dtype(np.uint32).itemsize * ngrams.counts.sum()


def test_non_letters_are_replaced_with_spaces_across_all_code_points():
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)

    actual = language._blank_non_letters(code_points)

    assert np.array_equal(
        actual,
        [
            code_point if chr(code_point).isalpha() else ord(" ")
            for code_point in code_points.tolist()
        ],
    )


def test_repeated_characters_are_classified_once(monkeypatch):
    isalpha_spy = Mock(wraps=np.char.isalpha)
    monkeypatch.setattr(np.char, "isalpha", isalpha_spy)

    language._ngram_counts(
        pa.array(["да, ab " * 100] * 10), max_order=4, bucket_bits=17
    )

    assert sum(len(call.args[0]) for call in isalpha_spy.call_args_list) == len(
        set("да, ab ")
    )
