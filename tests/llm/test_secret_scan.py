"""Tests for secret scanning and its trigram index. All credentials are fake."""

import hashlib
import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfscope.llm import jobs
from shelfscope.llm.secret_scan import BASE_RULES, FORMAT_RULES, Rule, find_secrets
from shelfscope.llm.trigrams import ANY_TEXT, TrigramIndex, build_trigram_query
from tests.helpers import assert_same_rows, read_table_rows, collect_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, generate_text

HEX = "0123456789abcdef" * 2

TEXTS = st.lists(
    st.sampled_from(["a", "b", "B", "ab", "abc", "cAb", "é", " "]), max_size=7
).map("".join)
ATOMS = st.sampled_from(
    [
        "a",
        "B",
        "ab",
        "abc",
        "cAb",
        "é",
        "[ab]",
        "[a-c]",
        "[^a]",
        ".",
        r"\w",
        r"(?:\b)",
        "(?!ab)",
    ]
)
PATTERNS = st.recursive(
    ATOMS,
    lambda subpatterns: st.builds(
        str.format,
        st.sampled_from(
            [
                "{}{}",
                "{}{}",
                "(?:{}|{})",
                "({})?{}",
                "{}(?:{})+",
                "(?:{}){{2}}{}",
                "(?i:{}){}",
                "({})*{}",
            ]
        ),
        subpatterns,
        subpatterns,
    ),
    max_leaves=6,
)


def find_base_spans(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text)
        if len(match[2]) >= 8
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 16
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(PATTERNS, st.lists(TEXTS, min_size=20))
def test_index_candidates_include_all_regex_matches(pattern, texts):
    query = build_trigram_query(pattern)

    candidates = TrigramIndex(pa.array(texts), query.trigrams()).candidates(query)

    assert {
        row_index
        for row_index, text in enumerate(texts)
        if re.search(pattern, text, re.ASCII)
    } <= set(candidates.tolist())


def test_index_intersects_postings_and_respects_text_boundaries():
    query = build_trigram_query(r"(?i)api_?key\s*=|secret")
    texts = pa.array(
        [
            "an APIKEY",
            "api",
            "key",
            "a key to the api",
            "",
            "top secret",
            "api_key",
            "secr",
            "et",
        ]
    )

    assert TrigramIndex(texts, query.trigrams()).candidates(query).tolist() == [0, 5, 6]


def test_only_rule_without_required_trigrams_needs_full_scan():
    assert [
        rule.kind
        for rule in BASE_RULES + FORMAT_RULES
        if build_trigram_query(rule.pattern) == ANY_TEXT
    ] == ["hex"]


def test_spans_match_full_scan_on_edge_cases_and_long_texts(spark):
    texts = [
        f'\U0001f680 é Token" = "{HEX}" {HEX[1:]} AKIA{"A" * 11} AKIA{"B" * 12}',
        "passwd=1234567 token=token: abcdefghij API_KEY:12345678 ſecret=12345678",
        f"{generate_text(0, 500_000)} secret='made-up-value'",
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts), *enumerate(texts)]

    results = make_documents(spark, rows).select("text", find_secrets("text")).collect()

    assert len(results) == len(rows)
    assert all(
        list(map(tuple, spans)) == find_base_spans(text or "")
        for text, spans in results
    )
    assert sum(len(spans) for _, spans in results) == 10
    assert make_documents(spark, []).select(find_secrets("text")).collect() == []


def test_detects_secrets_with_format_rules_and_custom_rule(spark):
    samples = {
        "private_key": "-----BEGIN FAKE PRIVATE KEY-----",
        "web_token": f"eyJ{'a' * 8}.eyJ{'b' * 8}.{'c' * 8}",
        "bearer": f"Authorization: Bearer {'x' * 16}",
        "url_password": "postgres://user:made-up@",
        "github_token": f"ghp_{'X' * 36}",
        "slack_token": f"xoxb-{'X' * 10}",
        "stripe_key": f"sk_live_{'X' * 16}",
        "google_key": f"AIza{'X' * 35}",
        "own": "clé-1234",
    }
    docs_df = make_documents(
        spark, [(0, f"see {sample} here") for sample in samples.values()]
    )

    spans_df = docs_df.select(
        find_secrets("text", [*FORMAT_RULES, Rule("own", r"clé-\d+")]).alias("spans")
    )

    expected = [(kind, 4, 4 + len(sample)) for kind, sample in samples.items()]
    assert_same_rows(collect_tuples(spans_df.selectExpr("inline(spans)")), expected)


def test_sample_matches_full_scan(spark, sample_dir):
    def build_expected_row(doc):
        spans = find_base_spans(doc["text"] or "")
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        return (
            doc["doc_id"],
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    assert_same_rows(
        collect_tuples(jobs.secret_spans(spark, sample_dir)),
        map(build_expected_row, read_table_rows(sample_dir, "documents")),
    )
