"""Jobs that run each corpus operator on its full table, ``<data_dir>/<name>.parquet``, with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.exact_dedup import find_exact_duplicates
from shelfscope.llm.language import fit_languages, predict_language
from shelfscope.llm.main_text import extract_main_text
from shelfscope.llm.mixing import Mixture, plan_mixture
from shelfscope.llm.near_dedup import find_near_duplicates
from shelfscope.llm.packing import PackingRules, split_into_pieces, pack_pieces
from shelfscope.llm.secret_scan import BASE_RULES, find_secrets
from shelfscope.llm.shingles import Similarity
from shelfscope.llm.token_files import read_token_files, write_token_files
from shelfscope.llm.tokenizing import SharedTokenizer, get_tokenizer_path
from shelfscope.llm.top_k import quantize, top_inner_products
from shelfscope.llm.toxicity import fit_toxicity, toxicity_score
from shelfscope.sources.tables import read_table, repartition_if_small
from shelfscope.workspace import Workspace, materialize

LOW_QUALITY = "low_quality"
DOMAIN_WEIGHTS = {"en": 0.50, "de": 0.17, "fr": 0.17, "es": 0.11, LOW_QUALITY: 0.05}
TOXIC_SCORE = 0.7


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's article as plain text, removing site boilerplate, ads and comments."""
    texts = extract_main_text(
        repartition_if_small(read_table(spark, data_dir, "pages"))
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def mixture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates for a corpus-sized training mixture that matches ``DOMAIN_WEIGHTS``."""
    plan = plan_mixture(
        _load_documents(spark, data_dir),
        load_domain_labels(spark, data_dir),
        Mixture(DOMAIN_WEIGHTS),
    )
    probs = (
        F.coalesce(F.try_element_at("posteriors", F.lit(domain)), F.lit(0.0))
        for domain in DOMAIN_WEIGHTS
    )
    posterior_columns = (
        prob.alias(f"p_{domain}") for domain, prob in zip(DOMAIN_WEIGHTS, probs)
    )
    return plan.select("doc_id", "n_tokens", *posterior_columns, "rate", "copies")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans as ``kind:start:end``, with counts and a digest for the base rules."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    scanned = _load_documents(spark, data_dir).select(
        "doc_id", find_secrets("text").alias("found")
    )
    return scanned.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, using a model trained without the ``held_out`` split's labels."""
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~_is_holdout())
        .select("doc_id", F.col("toxic").alias("label"))
    )
    score = toxicity_score(
        spark, fit_toxicity(read_table(spark, data_dir, "documents"), labels)
    )
    scored = _load_documents(spark, data_dir).select(
        "doc_id", _is_holdout().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 5 nearest neighbours by inner product for every 50th embedding, excluding itself."""
    vectors = materialize(quantize(read_table(spark, data_dir, "embeddings")))
    return top_inner_products(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using a model trained without the ``held_out`` split."""
    docs = _load_documents(spark, data_dir)
    prediction = predict_language(spark, fit_languages(docs.filter(~_is_holdout())))
    scored = docs.select(
        "doc_id", _is_holdout().alias("held_out"), prediction.alias("guess")
    )
    return scored.select(
        "doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), "guess.score"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token training sequences and return the position of each piece."""
    return pack_documents(_load_documents(spark, data_dir), tokenizer_dir)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document with the same text after whitespace normalization."""
    return find_exact_duplicates(_load_documents(spark, data_dir)).drop("text_hash")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to its cluster's canonical document, linking at 80% Jaccard similarity of word bigrams."""
    return find_near_duplicates(
        _load_documents(spark, data_dir), Similarity(shingle_words=2, percent=80)
    ).drop("text_hash")


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    base_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files to ``output/tokens`` and return each document's location and checksum.

    Existing output is never overwritten, as a training job may have it memory-mapped; use a new ``base_dir``.
    """
    output_dir = Workspace.at(spark, base_dir).output("tokens")
    tokenizer = SharedTokenizer(
        spark, get_tokenizer_path("word_bpe_49k.json", tokenizer_dir), end_id=1
    )
    write_token_files(read_table(spark, data_dir, "documents"), tokenizer, output_dir)
    return (
        read_token_files(spark, output_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


JOBS = {
    job.__name__: job
    for job in (
        page_texts,
        secret_spans,
        toxicity_scores,
        document_languages,
        exact_duplicates,
        near_duplicates,
        nearest_vectors,
        mixture_rates,
        packed_pieces,
        stored_tokens,
    )
}


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` with the default rules, replacing token ids with a per-piece checksum to avoid shuffling them."""
    rules = PackingRules()
    tokenizer = SharedTokenizer(
        docs.sparkSession,
        get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir),
        end_id=0,
    )
    pieces = split_into_pieces(docs, tokenizer, rules.max_tokens)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), rules
    )


def load_domain_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the domain of each quality-labelled document: its language if high quality, else ``low_quality``."""
    languages = read_table(spark, data_dir, "documents").select("doc_id", "lang")
    label = F.when(F.col("quality") == 1, F.col("lang")).when(
        F.col("quality") == 0, LOW_QUALITY
    )
    quality_labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    return quality_labels.join(languages, "doc_id").select(
        "doc_id", label.alias("label")
    )


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "documents"))


def _is_holdout() -> Column:
    """Flag the holdout split: the third of the documents excluded from training and used to measure accuracy."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
