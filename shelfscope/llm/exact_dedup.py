"""Exact deduplication in pure Spark SQL, using an extendible hash index on shared storage.

1. Size the directory from a histogram of the keys, so that each bucket fits in one task.
2. Shuffle each text once, to the task that owns its key range. Entries with the same key form a hash chain with
   one link per distinct text. Equality is always decided by comparing bytes, never by hash alone.
3. Each task writes its key range to the index. Entries reference their document instead of storing its text.
4. Splitting cannot separate duplicates of one text, so a bucket that remains oversized is spread over overflow
   pages, one per task. Their links store one copy of the text, which is used to merge them when the index is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscope.functions.binding import evaluate_once
from shelfscope.llm.documents import (
    DOC_KEY_COLUMNS,
    build_doc_key,
    filter_kept_documents,
    text_or_empty,
)
from shelfscope.llm.hash_directory import KEY_BITS, plan_buckets, route_to_owners
from shelfscope.workspace import Workspace

_ENTRY_BYTES = 64
_INDEX_SCHEMA = (
    "owner int, key long, link int, doc_id long, text_hash long, text_sha256 string, is_head boolean, "
    "keep_id long, group_size long, content string, overflows boolean"
)


def find_exact_duplicates(docs: DataFrame, index_dir: str | None = None) -> DataFrame:
    """Index ``docs`` in ``index_dir`` (default: a new shared directory) and load it with :func:`read_index`."""
    index_dir = index_dir or Workspace.at(docs.sparkSession, None).state("text_index")
    build_index(docs, index_dir)
    return read_index(docs.sparkSession, index_dir)


def drop_exact_duplicates(docs: DataFrame, index_dir: str | None = None) -> DataFrame:
    """Deduplicate ``docs`` by text, keeping the row with the smallest ``doc_id``. All columns are preserved."""
    return filter_kept_documents(docs, find_exact_duplicates(docs, index_dir))


def build_index(
    docs: DataFrame,
    index_dir: str,
    bucket_bytes: int | None = None,
    key_bits: int = KEY_BITS,
) -> None:
    """Write the index of ``docs`` to ``index_dir``, which must not exist. Only ``doc_id`` and ``text`` are used.

    Texts are compared after collapsing each run of ASCII whitespace to one space; null is treated as empty.
    Each task receives up to ``bucket_bytes`` of text, which defaults to ``spark.sql.files.maxPartitionBytes``.
    Lowering ``key_bits`` lengthens the hash chains but does not change the result.
    """
    bucket_bytes = bucket_bytes or docs.sparkSession._jconf.filesMaxPartitionBytes()
    # The pattern skips single spaces, which avoids most replacements.
    normalized_text = F.regexp_replace(
        text_or_empty(), r"[\t-\r][ \t-\r]*| [ \t-\r]+", " "
    )
    key = F.shiftleft(
        F.shiftrightunsigned(F.xxhash64("content"), 64 - key_bits), KEY_BITS - key_bits
    )
    entries = docs.select(
        *build_doc_key(), evaluate_once(normalized_text).alias("content")
    ).withColumn("key", key)
    sizes = entries.select(
        "key", (F.octet_length("content") + _ENTRY_BYTES).alias("size")
    )
    partitioned = route_to_owners(
        entries, plan_buckets(sizes, bucket_bytes), spread_by=F.xxhash64("doc_id")
    )
    _build_hash_chains(partitioned).write.partitionBy("overflows").parquet(index_dir)


def read_index(spark: SparkSession, index_dir: str) -> DataFrame:
    """Return the document key, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each indexed row.

    Exactly one row per group is kept, even if the input has duplicate rows. Null ids sort last, so ``keep_id``
    is null only if every id in the group is null. An empty table produces an empty index.
    """
    index = spark.read.schema(_INDEX_SCHEMA).parquet(index_dir)
    entries = index.filter(~F.col("overflows")).unionByName(
        _merge_overflow_pages(index.filter("overflows"))
    )
    is_kept = F.col("is_head") & F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return entries.select(
        *DOC_KEY_COLUMNS, "keep_id", "group_size", is_kept.alias("kept"), "text_sha256"
    )


def _build_hash_chains(entries: DataFrame) -> DataFrame:
    """Sort each partition's entries into hash chains and add the aggregates of each link, without a shuffle."""
    by_key = Window.partitionBy("overflows", "owner", "key")
    by_content = by_key.orderBy("content")
    peers = by_content.rangeBetween(Window.currentRow, Window.currentRow)
    ranked = entries.withColumn(
        "place",
        F.row_number().over(by_key.orderBy("content", F.asc_nulls_last("doc_id"))),
    )
    with_group_stats = ranked.withColumns(
        {
            "link": F.rank().over(by_content),
            "keep_id": F.min("doc_id").over(peers),
            "group_size": F.count("*").over(peers),
        }
    )
    is_head = F.col("place") == F.col("link")
    index_columns: dict[str, Column] = {
        "is_head": is_head,
        "text_sha256": F.sha2("content", 256),
        "content": F.when(F.col("overflows") & is_head, F.col("content")),
    }
    return with_group_stats.withColumns(index_columns).drop("place")


def _merge_overflow_pages(overflow_entries: DataFrame) -> DataFrame:
    """Recompute ``keep_id`` and ``group_size`` across all overflow pages that contain the same text."""
    join_keys = ["owner", "key", "link"]
    groups = (
        overflow_entries.filter("is_head")
        .groupBy("key", "content")
        .agg(
            F.min("keep_id").alias("keep_id"),
            F.sum("group_size").alias("group_size"),
            F.collect_list(F.struct(*join_keys)).alias("one_link_per_page"),
        )
    )
    merged_stats = groups.select("keep_id", "group_size", F.inline("one_link_per_page"))
    return overflow_entries.drop("keep_id", "group_size").join(merged_stats, join_keys)
