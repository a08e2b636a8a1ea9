"""Extract the main text of web pages using wrapper induction over pages from the same host."""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.dom import Block, Node, Outline, parse_outline
from shelfscope.llm.tasks import Columns, map_groups, map_text_chunks
from shelfscope.llm.wrappers import Wrapper
from shelfscope.operators.groups import join_group_values_adaptive


def extract_main_text(pages: DataFrame, cohort_pages: int = 64) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and article ``text``, with one block per line in document order.

    Each host's pages are hash-partitioned into cohorts of about ``cohort_pages``, and each cohort induces its own
    wrapper from all of its pages. This uses every page and avoids skew from very large hosts. Pages are parsed
    before the shuffle, so no markup or scripts are shuffled.

    Every input row produces an output row, including duplicates and null ids; other columns are ignored. The text
    is empty if ``html`` is null or empty, or has no article. If ``url`` is null or has no host, or the page is its
    host's only one, there are no pages to compare with and extraction relies on its own markup and text.
    """
    cohort_counts = pages.groupBy(_host()).agg(
        F.ceil(F.count("*") / cohort_pages).alias("cohorts")
    )
    parsed = pages.select(
        F.col("page_id").cast("long"),
        "url",
        _host(),
        F.xxhash64("page_id", "url", "html").alias("lot"),
        map_text_chunks("html", _serialize_outlines, "string").alias("outline"),
    )
    with_cohort_counts = join_group_values_adaptive(
        parsed, cohort_counts.filter(F.col("cohorts") > 1), ["host"]
    )
    salted = with_cohort_counts.withColumn(
        "cohort", F.pmod("lot", F.coalesce("cohorts", F.lit(1)))
    )
    return map_groups(
        salted,
        ["host", "cohort"],
        _extract_cohort,
        "page_id long, url string, text string",
    )


def _host() -> Column:
    host = F.regexp_extract(
        "url", r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#]*@)?([^/?#:]*)", 1
    )
    return F.coalesce(F.lower(host), F.lit("")).alias("host")


def _serialize_outlines(pages: pa.Array) -> list[str]:
    return [
        json.dumps(parse_outline(page), ensure_ascii=False, separators=(",", ":"))
        for page in pages.to_pylist()
    ]


def _deserialize_outline(serialized: str) -> Outline:
    nodes, blocks = json.loads(serialized)
    return Outline(
        [Node(tuple(label), *rest) for label, *rest in nodes],
        list(map(Block._make, blocks)),
    )


def _extract_cohort(cohort: pa.Table) -> Columns:
    cohort = cohort.sort_by("lot")
    outlines = list(map(_deserialize_outline, cohort["outline"].to_pylist()))
    sites = (
        [outlines] if cohort["host"][0].as_py() else [[outline] for outline in outlines]
    )
    texts = [text for site in sites for text in Wrapper(site).main_texts()]
    return {"page_id": cohort["page_id"], "url": cohort["url"], "text": texts}
