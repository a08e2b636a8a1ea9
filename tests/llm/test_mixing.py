"""Tests for resampling documents to target domain weights."""

import re
from collections import Counter

import numpy as np
import pytest

from shelfscope.llm import jobs
from shelfscope.llm.mixing import Mixture, fit_rates, mix_documents, plan_mixture
from tests.helpers import make_df, read_table_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, generate_text

LABELS_SCHEMA = "doc_id long, label string"
MEMBERS_SCHEMA = "rows long, n_tokens long, posteriors array<double>"


def compute_totals_and_rates(spark, token_counts, posteriors, *fit_args):
    members_df = make_df(
        spark,
        MEMBERS_SCHEMA,
        [(1, int(n), p.tolist()) for n, p in zip(token_counts, posteriors)],
    )
    rows = fit_rates(members_df, *fit_args).collect()
    totals = (
        sum(row.rate * row.n_tokens * np.array(row.posteriors) for row in rows)
        / token_counts.sum()
    )
    return totals, np.array([row.rate for row in rows])


def test_rates_meet_targets_with_soft_membership_and_active_bounds(spark):
    rng = np.random.default_rng(0)
    token_counts = rng.integers(1, 500, 600)
    posteriors = rng.dirichlet([2, 0.7, 0.5], 600)

    totals, rates = compute_totals_and_rates(
        spark, token_counts, posteriors, [4, 3, 3], 1.0, 3.0
    )

    assert totals == pytest.approx([0.4, 0.3, 0.3], abs=1e-3)
    assert (rates.min(), rates.max()) == (0.0, 3.0)


def test_infeasible_target_is_capped_without_affecting_other_domains(spark):
    posteriors = np.array([[1.0, 0.0]] * 9 + [[0.0, 1.0]])

    totals, _ = compute_totals_and_rates(
        spark, np.full(10, 7), posteriors, [1, 1], 1.0, 2.0
    )

    assert totals == pytest.approx([0.5, 0.2])


def test_downsamples_common_domain_and_upsamples_rare_domain(spark):
    rare_syllables = ("zu", "xi", "qo")
    rows = [
        (
            doc_id,
            (
                generate_text(doc_id, 60, rare_syllables)
                if doc_id % 10 == 0
                else generate_text(doc_id, 60)
            ),
        )
        for doc_id in range(400)
    ]
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, "rare" if doc_id % 10 == 0 else "hot") for doc_id in range(100)],
    )
    docs_df = make_documents(spark, rows)

    mixed_df = mix_documents(
        docs_df, labels_df, Mixture({"hot": 0.7, "rare": 0.3, "unlabelled": 5.0})
    )

    copy_counts = Counter(row.doc_id for row in mixed_df.collect())
    assert mixed_df.columns == docs_df.columns
    assert {copy_counts[doc_id] for doc_id in range(0, 400, 10)} == {3}
    assert sum(
        count for doc_id, count in copy_counts.items() if doc_id % 10
    ) == pytest.approx(280, abs=25)


def test_plan_covers_edge_cases_and_long_texts(spark):
    docs_df = make_documents(spark, [*EDGE_CASE_ROWS, (7, generate_text(0, 100_000))])
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [(4, "a"), (4, "a"), (7, "b"), (None, "a"), (5, None), (6, "other")],
    )

    plan = plan_mixture(docs_df, labels_df, Mixture({"a": 1.0, "b": 1.0})).collect()

    assert sum(row.rows for row in plan) == len(EDGE_CASE_ROWS) + 1
    assert {(row.doc_id, row.n_tokens) for row in plan} >= {
        (1, 0),
        (2, 0),
        (3, 0),
        (5, 4),
        (7, 100_000),
        (None, 5),
    }
    assert all(0 <= row.rate <= 4 and abs(row.copies - row.rate) < 1 for row in plan)
    assert [sum(row.posteriors.values()) for row in plan] == pytest.approx(
        [1.0] * len(plan)
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_sampling_rate_is_uniform_without_labels(spark, rows):
    mixed_df = mix_documents(
        make_documents(spark, rows),
        make_df(spark, LABELS_SCHEMA, []),
        Mixture({"a": 1.0}, budget=2.0),
    )

    assert Counter((row.doc_id, row.text) for row in mixed_df.collect()) == Counter(
        rows * 2
    )


@pytest.mark.parametrize(
    "weights", [{}, {"a": 0.0}, {"a": 1.0, "b": -1.0}, {"a": float("nan")}]
)
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        Mixture(weights)


def test_sample_mixture_matches_weights_without_python_udfs(spark, sample_dir, capsys):
    rates_df = jobs.mixture_rates(spark, sample_dir)
    rows = rates_df.collect()
    docs_by_id = {
        row["doc_id"]: row for row in read_table_rows(sample_dir, "documents")
    }

    token_counts = {
        doc_id: len((doc["text"] or "").encode().split())
        for doc_id, doc in docs_by_id.items()
    }
    assert {row.doc_id: row.n_tokens for row in rows} == token_counts
    for domain, weight in jobs.DOMAIN_WEIGHTS.items():
        expected_tokens = sum(
            row.rate * row.n_tokens * row[f"p_{domain}"] for row in rows
        )
        assert expected_tokens / sum(token_counts.values()) == pytest.approx(
            weight, abs=1e-3
        )
    high_quality_rows = [
        row
        for row in rows
        if row.p_low_quality < 0.5 and row.n_tokens and docs_by_id[row.doc_id]["lang"]
    ]
    assert (
        np.mean(
            [
                row[f"p_{docs_by_id[row.doc_id]['lang']}"] > 0.5
                for row in high_quality_rows
            ]
        )
        > 0.97
    )
    rates_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
