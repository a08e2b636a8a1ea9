"""Five-stage pipeline that transforms raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory. Each result is
written to Parquet and read back, so losing an executor recomputes at most part of one stage. All stages except the
last return a subset of their input rows unchanged, including any extra columns. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope.llm.exact_dedup import drop_exact_duplicates
from shelfscope.llm.jobs import DOMAIN_WEIGHTS, load_domain_labels, pack_documents
from shelfscope.llm.language import fit_languages, filter_by_language_score
from shelfscope.llm.mixing import Mixture, mix_documents
from shelfscope.llm.near_dedup import drop_near_duplicates
from shelfscope.llm.shingles import Similarity
from shelfscope.sources.sinks import replace_table
from shelfscope.sources.tables import repartition_if_small
from shelfscope.workspace import Workspace

# Mixing runs right after deduplication, so it reaches the target weights by downsampling only, never upsampling.
MIXTURE = Mixture(DOMAIN_WEIGHTS, budget=0.7, max_rate=1.0)


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on ``lang`` and drop documents with low confidence or no letters.

    A null ``lang`` or ``doc_id`` does not disqualify a row. Duplicate rows are kept or dropped together.
    """
    docs = repartition_if_small(docs)
    return filter_by_language_score(docs, fit_languages(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the smallest ID (nulls last). Null text is treated as empty."""
    return drop_exact_duplicates(repartition_if_small(docs))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID per near-duplicate cluster (80% similarity on 5-word shingles) and all wordless texts."""
    return drop_near_duplicates(
        repartition_if_small(docs), Similarity(shingle_words=5, percent=80)
    )


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so each domain's expected token share matches its weight. Domains are learned from ``labels``.

    Null or empty text is sampled like an average document. Duplicate rows are kept or dropped together.
    """
    return mix_documents(
        repartition_if_small(docs), load_domain_labels(spark, sf_dir), MIXTURE
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every chunk of every row into 2,048-token sequences. Null or empty text yields only the EOS token."""
    return pack_documents(repartition_if_small(docs))


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, base_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, write each result to ``output/<stage>``, and return the final result."""
    workspace = Workspace.at(spark, base_dir)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = replace_table(stage(spark, docs, sf_dir), workspace.output(name))
    return docs
