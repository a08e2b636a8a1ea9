"""Scan texts for credentials, using a trigram index to skip most rules for most texts.

The index is partitioned by document: each task indexes its texts one segment at a time, so postings are co-located
with their texts, no shuffle is needed, and a frequent trigram cannot become a hot key.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column

from shelfscope.llm.tasks import map_text_chunks
from shelfscope.llm.trigrams import TrigramIndex, build_trigram_query

SEGMENT_BYTES = 2 * 1024**2


@dataclass(frozen=True)
class Rule:
    """A rule reporting leftmost non-overlapping ``pattern`` matches whose ``group`` is at least ``min_length`` long.

    Patterns are Python regexes compiled with ``re.ASCII``, so character classes and case folding are ASCII-only.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0


# Values assigned to sensitive names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
        2,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)

# The published formats of other common credentials.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN (?:[A-Z]{2,10} )?PRIVATE KEY(?: BLOCK)?-----"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("bearer", r"(?i)\bauthorization: *bearer +[\w.~+/-]{16,}=*"),
    Rule(
        "url_password",
        r"\b(?:https?|ftp|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s:/@]+:[^\s/@]{4,}@",
    ),
    Rule("github_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("google_key", r"\bAIza[\w-]{35}"),
)


def find_secrets(
    text: Column | str = "text", rules: Sequence[Rule] = BASE_RULES + FORMAT_RULES
) -> Column:
    """Return all matches of ``rules`` in the full text as an array of ``kind``, ``start`` and ``end`` structs.

    Each span covers the entire match, in zero-based code points with an exclusive end. Spans are sorted by start,
    then by rule order; spans from different rules may overlap. A null or empty text has no matches. Each rule runs
    only on texts that match its trigram query, or on all texts if it has no required trigram.
    """
    compiled_rules = [
        (rule, re.compile(rule.pattern, re.ASCII), build_trigram_query(rule.pattern))
        for rule in rules
    ]
    trigrams = set().union(*(query.trigrams() for _, _, query in compiled_rules))

    def scan_segment(texts: pa.Array) -> list[list[tuple[str, int, int]]]:
        index = TrigramIndex(texts, trigrams)
        spans = [[] for _ in range(len(texts))]
        for rule, regex, query in compiled_rules:
            for row in index.candidates(query).tolist():
                for match in regex.finditer(texts[row].as_py()):
                    if len(match[rule.group] or "") >= rule.min_length:
                        spans[row].append((rule.kind, *match.span()))
        return [sorted(row_spans, key=lambda span: span[1]) for row_spans in spans]

    return map_text_chunks(
        text,
        scan_segment,
        "array<struct<kind string, start long, end long>>",
        SEGMENT_BYTES,
    )
