"""Held-out accuracy tests for the language and toxicity classifiers. The insults are synthetic test data."""

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from shelfscope.llm import jobs
from shelfscope.llm.documents import sample_labelled_documents
from shelfscope.llm.language import (
    fit_languages,
    filter_by_language_score,
    predict_language,
)
from shelfscope.llm.toxicity import FtrlSettings, fit_toxicity, toxicity_score
from tests.helpers import assert_same_rows, make_df, read_table_rows, collect_tuples
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_ROWS, make_documents, generate_text

LABELS_SCHEMA = "doc_id long, label int"
DOCS_WITH_LANGUAGE_SCHEMA = f"{DOCS_SCHEMA}, lang string"
SYLLABLES = {
    "aa": ("ka", "lo", "mi"),
    "bb": ("ka", "lu", "mé"),
    "cc": ("да", "中", "文"),
}
TRAINING_ROWS = [
    (doc_id, generate_text(doc_id, 20, syllables), lang)
    for lang, syllables in SYLLABLES.items()
    for doc_id in range(5)
]


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def count_ngrams(text):
    normalized = " {} ".format(" ".join(re.findall(r"[^\W\d_]+", text.lower())))
    return Counter(
        normalized[start : start + order]
        for order in (1, 2, 3)
        for start in range(len(normalized) - order + 1)
    )


def test_language_scores_match_unhashed_naive_bayes(spark):
    texts = [
        "KA",
        "lo, lu!",
        "mÉ ka",
        "中",
        "Да-ka",
        generate_text(9, 60_000, SYLLABLES["bb"]),
    ]
    model = fit_languages(
        make_documents(spark, TRAINING_ROWS, DOCS_WITH_LANGUAGE_SCHEMA),
        max_order=3,
        bucket_bits=20,
        smoothing=0.1,
    )

    predictions = make_documents(spark, enumerate(texts)).select(
        "doc_id", predict_language(spark, model).alias("guess")
    )

    def predict_naive_bayes(text):
        log_scores = {}
        for lang in SYLLABLES:
            counts = sum(
                (count_ngrams(row[1]) for row in TRAINING_ROWS if row[2] == lang),
                Counter(),
            )
            total = counts.total() + 0.1 * 2**20
            log_scores[lang] = (
                sum(
                    n * math.log((counts[ngram] + 0.1) / total)
                    for ngram, n in ngrams_by_text[text].items()
                )
                / 3
            )
        best_lang = max(log_scores, key=log_scores.get)
        log_scores["unknown"] = (
            math.log(0.01 * len(SYLLABLES))
            - ngrams_by_text[text].total() * math.log(2**20) / 3
        )
        return best_lang, 1 / sum(
            math.exp(value - log_scores[best_lang]) for value in log_scores.values()
        )

    ngrams_by_text = {text: count_ngrams(text) for text in texts}
    expected = [
        (doc_id, *predict_naive_bayes(text)) for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(
        collect_tuples(predictions.select("doc_id", "guess.*")),
        expected,
        tolerance=1e-4,
    )


def test_texts_without_letters_are_undetermined_and_ties_resolve_to_first_language(
    spark,
):
    rows = [(*row, lang) for row in EDGE_CASE_ROWS for lang in ("zz", "aa", None)]
    docs = make_documents(spark, rows, DOCS_WITH_LANGUAGE_SCHEMA)

    predictions = docs.select(
        "text", predict_language(spark, fit_languages(docs))
    ).collect()

    assert len(predictions) == len(rows)
    for text, prediction in predictions:
        has_letter = any(map(str.isalpha, text or ""))
        assert tuple(prediction) == (
            ("aa", pytest.approx(0.5, abs=1e-3)) if has_letter else ("und", 0.0)
        )


@pytest.mark.parametrize("training", [TRAINING_ROWS, []], ids=["trained", "untrained"])
def test_language_filter_keeps_identified_rows_unchanged(spark, training):
    model = fit_languages(make_documents(spark, training, DOCS_WITH_LANGUAGE_SCHEMA))
    docs = make_documents(
        spark,
        [
            (1, "lomi milo"),
            (1, "lomi milo"),
            (None, "lumé"),
            (2, "x"),
            (3, "42"),
            (4, None),
        ],
    )

    filtered = filter_by_language_score(docs, model)

    assert filtered.columns == docs.columns
    assert Counter(row.doc_id for row in filtered.collect()) == Counter(
        [1, 1, None] + [2] * (not training)
    )
    assert filter_by_language_score(make_documents(spark, []), model).collect() == []


def test_fit_languages_raises_when_model_exceeds_broadcast_limit(spark, limits):
    limits(broadcast_bytes=2 * 4 * 2**17)

    with pytest.raises(ValueError, match="More than 2 languages"):
        fit_languages(make_documents(spark, TRAINING_ROWS, DOCS_WITH_LANGUAGE_SCHEMA))


def test_held_out_language_accuracy_on_sample_data(spark, sample_dir):
    docs = {row["doc_id"]: row for row in read_table_rows(sample_dir, "documents")}

    rows = jobs.document_languages(spark, sample_dir).collect()

    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: is_held_out(doc_id) for doc_id in docs
    }
    eval_rows = [
        row
        for row in rows
        if row.held_out and docs[row.doc_id]["lang"] and docs[row.doc_id]["text"]
    ]
    assert (
        np.mean([row.lang_pred == docs[row.doc_id]["lang"] for row in eval_rows]) > 0.98
    )


def test_language_filter_drops_gibberish_and_unseen_scripts_but_keeps_sample_data(
    spark, sample_dir
):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").filter("text != ''")
    noise = "".join(random.Random(0).choices("bcdfghjklmpqvwxz ", k=400))
    model = fit_languages(docs)

    assert (
        filter_by_language_score(
            make_documents(
                spark, [(1, noise), (2, generate_text(0, 50, SYLLABLES["cc"]))]
            ),
            model,
        ).collect()
        == []
    )
    assert filter_by_language_score(docs, model).count() > 0.995 * docs.count()


def make_post(doc_id):
    """Generate a synthetic post. Every fourth id contains a toxic unigram, bigram or skip-gram."""
    rng = random.Random(doc_id)
    toxic_phrases = [
        "Snarfbag!",
        "soggy turnip",
        f"go w{rng.random()}".replace(".", "") + " yourself",
    ]
    clean_phrases = ["turnip soggy", "yourself go", "soggy", "turnip", "go", "yourself"]
    return f"{generate_text(doc_id, 8)} {rng.choice(clean_phrases if doc_id % 4 else toxic_phrases)} {generate_text(-doc_id, 8)}"


def test_toxicity_model_learns_sparse_ngram_and_skip_gram_weights_regardless_of_partitioning(
    spark,
):
    docs = make_documents(
        spark, [(doc_id, make_post(doc_id)) for doc_id in range(3000)]
    )
    labels = make_df(
        spark, LABELS_SCHEMA, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(2400)]
    )
    settings = FtrlSettings(shard_bytes=300_000, epochs=5)

    model = fit_toxicity(docs, labels, settings)

    scores = (
        docs.filter("doc_id >= 2400")
        .select("doc_id", toxicity_score(spark, model))
        .collect()
    )
    assert (
        np.mean([(score >= 0.7) == (doc_id % 4 == 0) for doc_id, score in scores])
        > 0.99
    )
    assert len(model.weights) < 1000
    assert np.array_equal(
        fit_toxicity(docs.repartition(5), labels, settings).weights, model.weights
    )


def test_detects_unseen_insult_variants_in_short_and_long_texts(spark):
    posts = [
        (
            doc_id,
            f"{generate_text(doc_id, 30)} {'' if doc_id % 4 else f'snarfbag{doc_id}'}",
        )
        for doc_id in range(1200)
    ]
    labels = make_df(
        spark, LABELS_SCHEMA, [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in posts]
    )
    unseen_texts = [
        "Snarfbaggery!",
        f"{generate_text(-1, 20_000)} snarfbags",
        "snarl",
        generate_text(-1, 20_000),
    ]

    score = toxicity_score(spark, fit_toxicity(make_documents(spark, posts), labels))

    predictions = make_documents(spark, enumerate(unseen_texts)).select(
        "doc_id", score >= 0.7
    )
    assert dict(predictions.collect()) == {0: True, 1: True, 2: False, 3: False}


@pytest.mark.parametrize(
    "labels",
    [[], [(1, 1)], [(4, 0), (5, 1), (5, 0), (6, None), (None, 1), (2, 7), (99, 1)]],
)
def test_toxicity_scoring_handles_edge_case_rows_and_labels(spark, labels):
    docs = make_documents(spark, [*EDGE_CASE_ROWS, (7, generate_text(0, 200_000))])

    score = toxicity_score(
        spark, fit_toxicity(docs, make_df(spark, LABELS_SCHEMA, labels))
    )

    scores = docs.select(docs.text.substr(1, 9), score).collect()
    assert len(scores) == len(EDGE_CASE_ROWS) + 1
    assert all(0 <= value <= 1 and (labels or value == 0.5) for _, value in scores)
    assert dict(scores)[None] == dict(scores)[""]
    assert make_documents(spark, []).select(score).collect() == []


def test_training_sample_is_capped_per_label(spark):
    labels = make_df(
        spark, LABELS_SCHEMA, [(doc_id, int(doc_id < 7)) for doc_id in range(2000)]
    )
    docs = make_documents(spark, [(doc_id, "text") for doc_id in range(2000)] * 2)

    sample = sample_labelled_documents(docs, labels, (0, 1), rows_per_label=50)

    assert Counter(row.label for row in sample.collect()) == {0: 50, 1: 7}


def test_held_out_toxicity_recall_and_false_positive_rate(spark, sample_dir):
    data_dir = os.path.join(os.path.dirname(sample_dir), "sf0.1")
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(data_dir, "labels")
    }

    rows = jobs.toxicity_scores(spark, data_dir).collect()

    assert all(
        row.held_out == is_held_out(row.doc_id) and row.predicted == (row.score >= 0.7)
        for row in rows
    )
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert confusion_matrix[1, 1] > 0.8 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] < 0.01 * (
        confusion_matrix[0, 1] + confusion_matrix[0, 0]
    )
