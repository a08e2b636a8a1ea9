"""Near-duplicate detection using LSH banding of SetSketch registers, verified against the full shingle sets.

Each distinct text is a node, and nodes that match in a band share a bucket. Pairs within a bucket are never
enumerated. A bucket's smallest node is its pivot, and all buckets with the same pivot form a candidate group, so a
cluster that matches in most bands is processed a few times rather than once per band.

The first pass compares each group member with the pivot, which resolves a cluster of any size in linear time. The
second pass looks for edges between members that are not yet connected. Those members are split into blocks, and
each pair of blocks is searched independently, so no edge is missed and no task holds more than two blocks at a time.

Both passes filter on sketch estimates first, and build shingle sets only for pairs that may be near duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.components import connected_components
from shelfscope.llm.documents import (
    DOC_KEY_COLUMNS,
    build_doc_key,
    filter_kept_documents,
    text_or_empty,
)
from shelfscope.llm.shingles import (
    ALL_BANDS,
    SKETCH_TYPE,
    Similarity,
    Tile,
    sketch_texts,
)
from shelfscope.llm.tasks import map_groups, map_text_chunks
from shelfscope.workspace import materialize, temporary_table

BLOCK_SHINGLES = 100_000

_TILE_KEYS = ("pivot", "left_block", "right_block")
_BAND_MASK = 0x3F
# Fixed overhead added to each member's shingle count, which caps the number of members in a block of short texts.
_MEMBER_SHINGLES = 100


def find_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return the document key, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` in the row's connected component, and ``kept`` is true if that is
    the row's own id. Matching uses only the text, so duplicate rows get the same result. A null id ranks last, and
    is the ``component_id`` only if the component has no other id. A text that is null or has no words matches
    nothing. Other columns are ignored, and empty input returns no rows. The result is materialized.
    """
    sketch = map_text_chunks(
        "text", lambda texts: sketch_texts(texts, similarity), SKETCH_TYPE
    )
    sketched = docs.select(*build_doc_key(), _digest(), sketch.alias("set")).select(
        *DOC_KEY_COLUMNS, "digest", "set.*"
    )
    with temporary_table(sketched) as doc_sketches, temporary_table(
        _build_text_nodes(doc_sketches)
    ) as nodes:
        members = materialize(_build_candidate_groups(nodes, similarity))
        with temporary_table(_with_texts(nodes, members, docs)) as candidates:
            pivot_tiles = _build_pivot_tiles(members, block_shingles)
            roots = connected_components(
                _find_verified_edges(pivot_tiles, candidates, similarity)
            )
            extra_edges = materialize(
                _find_verified_edges(
                    _build_remaining_tiles(members, roots, block_shingles),
                    candidates,
                    similarity,
                )
            )
        if not extra_edges.isEmpty():
            roots = connected_components(roots.toDF("left", "right").union(extra_edges))
        return materialize(_assign_component_ids(doc_sketches, nodes, roots))


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicates`, with all columns. Duplicate rows are reduced to one."""
    return filter_kept_documents(docs, find_near_duplicates(docs, similarity))


def _digest() -> Column:
    return F.substring(F.unhex(F.sha2(text_or_empty(), 256)), 1, 16).alias("digest")


def _build_text_nodes(doc_sketches: DataFrame) -> DataFrame:
    """Assign a node id to each distinct text that has words. Exact duplicates are combined before the shuffle."""
    by_text = doc_sketches.filter(F.col("n_shingles") > 0).groupBy(
        "digest", "n_shingles", "sketch"
    )
    distinct_texts = by_text.agg(
        F.min("doc_id").alias("least_id"), F.count("*").alias("copies")
    )
    return distinct_texts.withColumn("node", F.monotonically_increasing_id())


def _build_candidate_groups(nodes: DataFrame, similarity: Similarity) -> DataFrame:
    """Pair each ``pivot`` with every other ``node`` in its buckets, with its ``weight`` and shared ``bands`` mask."""
    band = F.col("band")
    band_bytes = 2 * similarity.band_registers
    band_hash = F.xxhash64(
        F.col("sketch").substr(band * band_bytes + 1, F.lit(band_bytes))
    )
    banded = nodes.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(similarity.bands - 1)))
    ).select(
        band_hash.bitwiseAND(~_BAND_MASK).bitwiseOR(band).alias("bucket"),
        "node",
        (F.col("n_shingles") + _MEMBER_SHINGLES).alias("weight"),
    )
    bucket_stats = banded.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("size")
    )
    pivots = bucket_stats.filter(F.col("size") > 1).select("bucket", "pivot")
    # Join the materialized pivots rather than the aggregation so that adaptive execution can split a skewed bucket.
    members = banded.join(materialize(pivots), "bucket").filter(
        F.col("node") != F.col("pivot")
    )
    band_bits = F.bit_or(F.expr(f"shiftleft(1L, int(bucket & {_BAND_MASK}))"))
    return members.groupBy("pivot", "node", "weight").agg(band_bits.alias("bands"))


def _with_texts(nodes: DataFrame, members: DataFrame, docs: DataFrame) -> DataFrame:
    """Return the shingle count, sketch and text of every node that shares a bucket with another."""
    candidates = nodes.join(
        members.select(F.explode(F.array("node", "pivot")).alias("node")).distinct(),
        "node",
        "semi",
    )
    texts = docs.select(_digest(), "text").join(candidates, "digest")
    return texts.select("node", "n_shingles", "sketch", "text").distinct()


def _blocks(weight: Column, block_shingles: int) -> Column:
    return F.ceil(weight / block_shingles).cast("int")


def _build_pivot_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Build tiles that each pair a pivot with one block of its candidate group."""
    node, n_blocks = F.col("node"), F.col("blocks")
    groups = materialize(
        members.groupBy("pivot").agg(
            _blocks(F.sum("weight"), block_shingles).alias("blocks")
        )
    )
    assigned = members.join(groups, "pivot").select(
        "pivot", node, F.pmod(F.hash(node), n_blocks).alias("right_block")
    )
    pivots = groups.select(
        "pivot", "pivot", F.explode(F.sequence(F.lit(0), n_blocks - 1))
    )
    is_pivot = node == F.col("pivot")
    return assigned.union(pivots).withColumns(
        {
            "left_block": F.lit(0),
            "bands": F.lit(ALL_BANDS),
            "root": node,
            "is_left": is_pivot,
            "is_right": ~is_pivot,
        }
    )


def _build_remaining_tiles(
    members: DataFrame, roots: DataFrame, block_shingles: int
) -> DataFrame:
    """Build tiles covering every pair of non-pivot members of a candidate group that are not yet connected.

    A group's largest component by weight needs no comparison with itself. The other components are therefore
    assigned to the first few blocks, and only those are paired with every block. This keeps the cost linear for a
    very large cluster with a few outliers.
    """
    with_roots = members.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    component_weights = with_roots.groupBy("pivot", "root").agg(
        F.sum("weight").alias("weight")
    )
    block_counts = component_weights.groupBy("pivot").agg(
        F.max_by("root", "weight").alias("heaviest"),
        _blocks(F.max("weight"), block_shingles).alias("family_blocks"),
        _blocks(F.sum("weight") - F.max("weight"), block_shingles).alias(
            "other_blocks"
        ),
    )
    block = F.col("block")
    partner = F.col("partner")
    other_blocks = F.col("other_blocks")
    n_blocks = F.when(
        F.col("root") == F.col("heaviest"), F.col("family_blocks")
    ).otherwise(other_blocks)
    n_partner_blocks = F.when(
        block < other_blocks, F.greatest("family_blocks", other_blocks)
    ).otherwise(other_blocks)
    assigned = with_roots.join(
        materialize(block_counts.filter(other_blocks > 0)), "pivot"
    ).withColumn("block", F.pmod(F.hash("node"), n_blocks))
    return assigned.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_partner_blocks - 1))
    ).select(
        "pivot",
        "node",
        "root",
        "bands",
        F.least(block, partner).alias("left_block"),
        F.greatest(block, partner).alias("right_block"),
        (block <= partner).alias("is_left"),
        (block >= partner).alias("is_right"),
    )


def _find_verified_edges(
    tiles: DataFrame, candidates: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return verified edges as ``left`` and ``right`` nodes. Each tile yields fewer edges than it has members."""
    members = tiles.join(candidates, "node")
    return map_groups(
        members,
        _TILE_KEYS,
        lambda tile: Tile(tile, similarity).confirmed_links(),
        "left long, right long",
    )


def _assign_component_ids(
    doc_sketches: DataFrame, nodes: DataFrame, roots: DataFrame
) -> DataFrame:
    """Assign each row the smallest id in its component. A row without duplicates or edges keeps its own id."""
    duplicates = nodes.join(roots, "node", "left").filter(
        F.col("root").isNotNull() | (F.col("copies") > 1)
    )
    digest_roots = materialize(
        duplicates.select(
            "digest", "least_id", F.coalesce("root", "node").alias("root")
        )
    )
    min_ids = materialize(
        digest_roots.groupBy("root").agg(F.min("least_id").alias("name"))
    )
    component_id = F.coalesce("name", "doc_id")
    labelled = doc_sketches.join(digest_roots.join(min_ids, "root"), "digest", "left")
    is_kept = component_id.eqNullSafe(F.col("doc_id"))
    return labelled.select(
        *DOC_KEY_COLUMNS,
        "n_shingles",
        component_id.alias("component_id"),
        is_kept.alias("kept"),
    )
