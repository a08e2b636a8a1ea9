"""Helpers for keying, sampling, filtering and replicating documents, implemented entirely in Spark SQL.

A document table has ``doc_id`` and ``text`` columns. IDs should be unique, but this is not required: decisions are
joined on the composite key (``doc_id``, ``text_hash``), so a duplicate or null ID never matches a different text.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.operators.groups import null_safe_join, union_all
from shelfscope.workspace import materialize

DOC_KEY_COLUMNS = ("doc_id", "text_hash")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def build_doc_key() -> list[Column]:
    """Build the expressions that compute ``DOC_KEY_COLUMNS`` from a document table."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ]


def uniform_draw(seed: int, *columns: Column | str) -> Column:
    """Hash ``seed`` and ``columns`` to a pseudorandom value in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(2**53)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, classes: Collection, rows_per_label: int
) -> DataFrame:
    """Hash-sample up to ``rows_per_label`` documents per class, returning ``doc_id``, ``label`` and ``text``.

    ``labels`` has ``doc_id`` and ``label`` columns; rows with a null ID or a label outside ``classes`` are ignored.
    IDs are deduplicated by taking the maximum label and the minimum text.
    """
    label = F.col("label")
    sample_key = uniform_draw(0, "doc_id")
    valid = (
        labels.filter(label.isin(list(classes)))
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
        .dropna()
    )
    # Pre-sample each label down to about twice the target size, regardless of its frequency.
    is_candidate = sample_key * F.col("count") < 2 * rows_per_label + 100
    candidates = materialize(
        valid.join(F.broadcast(valid.groupBy(label).count()), "label").filter(
            is_candidate
        )
    )
    samples = (
        candidates.filter(label == name)
        .orderBy(sample_key, "doc_id")
        .limit(rows_per_label)
        for name in classes
    )
    sampled_labels = union_all(samples).select("doc_id", "label")
    sampled_docs = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return sampled_docs.groupBy("doc_id", "label").agg(F.min("text").alias("text"))


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` flagged as ``kept`` in ``decisions``, preserving all columns.

    ``decisions`` has one row per row of ``docs``. Retained rows are deduplicated by ID and text.
    """
    by_key = decisions.groupBy(*DOC_KEY_COLUMNS).agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("rows")
    )
    dropped_or_dup_keys = materialize(
        by_key.filter(~F.col("kept") | (F.col("rows") > 1))
    )
    keyed_docs = _nest_rows_with_key(docs)
    dup_keys = dropped_or_dup_keys.filter("kept")
    result = null_safe_join(keyed_docs, dropped_or_dup_keys, DOC_KEY_COLUMNS, "anti")
    if not dup_keys.isEmpty():
        min_row = F.min_by("row", F.to_json("row")).alias("row")
        result = result.unionByName(
            null_safe_join(keyed_docs, dup_keys, DOC_KEY_COLUMNS, "semi")
            .groupBy(*DOC_KEY_COLUMNS)
            .agg(min_row)
        )
    return result.select("row.*")


def repeat_documents(docs: DataFrame, sampling_plan: DataFrame) -> DataFrame:
    """Emit each row of ``docs`` ``copies`` times according to ``sampling_plan``, which has one row per ID and text."""
    copy_counts = sampling_plan.filter(F.col("copies") > 0).select(
        *DOC_KEY_COLUMNS, "copies"
    )
    docs_with_counts = null_safe_join(
        _nest_rows_with_key(docs), copy_counts, DOC_KEY_COLUMNS
    )
    return docs_with_counts.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    ).select("row.*")


def _nest_rows_with_key(docs: DataFrame) -> DataFrame:
    """Select the document key and nest the original row in a struct to avoid column name collisions."""
    return docs.select(*build_doc_key(), F.struct("*").alias("row"))
