"""Extendible hash directory that maps keys to buckets, and buckets to the tasks that own them.

Keys are 63-bit hashes. A bucket of local depth d holds the keys that share their first d bits. The directory has
one slot per prefix at the global depth (the maximum local depth), so several slots point to a shallower bucket.
"""

from __future__ import annotations

import itertools
import json
import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.workspace import materialize

KEY_BITS = 63
# Caps the size of the collected histogram and broadcast directory. Buckets this deep overflow instead of splitting.
MAX_DEPTH = 20

# Extra split depth, beyond what uniformly distributed keys would need, for isolating hot keys.
_SPARE_DEPTH = 6
_OWNERS_PER_CORE = 2


class Bucket(NamedTuple):
    """Keys sharing a ``depth``-bit ``prefix``, assigned to ``pages`` consecutive partitions starting at ``owner``."""

    prefix: int
    depth: int
    owner: int
    pages: int


def plan_buckets(entries: DataFrame, bucket_bytes: int) -> list[Bucket]:
    """Plan buckets, in key order, from the ``key`` and ``size`` columns of ``entries``. Collects only a histogram.

    Buckets are made smaller than ``bucket_bytes`` if there would otherwise be too few to keep the cluster busy.
    """
    histogram = materialize(
        entries.groupBy(key_prefix(MAX_DEPTH).alias("cell")).agg(
            F.sum("size").alias("size")
        )
    )
    total_bytes = histogram.agg(F.sum("size")).first()[0] or 1
    min_partitions = (
        _OWNERS_PER_CORE * entries.sparkSession.sparkContext.defaultParallelism
    )
    capacity = min(bucket_bytes, math.ceil(total_bytes / min_partitions))
    depth = min(MAX_DEPTH, math.ceil(math.log2(total_bytes / capacity)) + _SPARE_DEPTH)
    sizes = dict(
        histogram.groupBy(F.shiftright("cell", MAX_DEPTH - depth))
        .agg(F.sum("size"))
        .collect()
    )
    return list(
        _assign_owners(
            split_buckets(
                [sizes.get(prefix, 0) for prefix in range(1 << depth)], capacity
            ),
            capacity,
        )
    )


def split_buckets(
    histogram: Sequence[int], capacity: int
) -> list[tuple[int, int, int]]:
    """Double the directory and split oversized buckets until each fits ``capacity`` or covers one histogram bin.

    Returns the prefix, local depth and size of each bucket, in key order.
    """
    cum_sizes = [0, *itertools.accumulate(histogram)]
    directory, depth = [(0, 0, cum_sizes[-1])], 0
    while len(directory) < len(histogram) and any(
        size > capacity for _, _, size in directory
    ):
        directory, depth = [bucket for bucket in directory for _ in range(2)], depth + 1
        bins_per_slot = len(histogram) >> depth
        for slot, (_, _, size) in enumerate(directory):
            if size > capacity:
                directory[slot] = (
                    slot,
                    depth,
                    cum_sizes[(slot + 1) * bins_per_slot]
                    - cum_sizes[slot * bins_per_slot],
                )
    return list(dict.fromkeys(directory))


def route_to_owners(
    entries: DataFrame, buckets: Sequence[Bucket], spread_by: Column
) -> DataFrame:
    """Repartition entries by the bucket of their ``key``, adding the ``owner`` partition id and an ``overflows`` flag.

    ``spread_by`` is the salt that distributes the entries of a multi-page bucket across its pages.
    """
    global_depth = max(bucket.depth for bucket in buckets)
    bucket_array = F.from_json(F.lit(json.dumps(buckets)), "array<array<int>>")
    buckets_df = entries.sparkSession.range(0, 1, 1, 1).select(
        F.explode(bucket_array).alias("bucket")
    )
    prefix, local_depth, owner, pages = (
        F.col("bucket")[i] for i in range(len(Bucket._fields))
    )
    n_slots = F.pow(2, global_depth - local_depth).cast("long")
    slots = F.explode(F.sequence(prefix * n_slots, (prefix + 1) * n_slots - 1))
    directory = buckets_df.select(
        slots.alias("slot"), owner.alias("first_owner"), pages.alias("pages")
    )
    routed = entries.join(
        F.broadcast(directory), key_prefix(global_depth) == F.col("slot")
    ).select(
        *entries.columns,
        (F.col("first_owner") + F.pmod(spread_by, "pages")).cast("int").alias("owner"),
        (F.col("pages") > 1).alias("overflows"),
    )
    return routed.repartitionById(buckets[-1].owner + buckets[-1].pages, "owner")


def key_prefix(depth: int) -> Column:
    return F.shiftright("key", KEY_BITS - depth)


def _assign_owners(
    buckets: Sequence[tuple[int, int, int]], capacity: int
) -> Iterator[Bucket]:
    """Assign each partition a range of buckets that fits ``capacity``, or one page of an oversized bucket."""
    n_partitions, remaining_capacity = 0, -1
    for prefix, depth, size in buckets:
        pages = max(1, math.ceil(size / capacity))
        if size > remaining_capacity:
            n_partitions = n_partitions + pages
            remaining_capacity = capacity
        remaining_capacity -= size
        yield Bucket(prefix, depth, n_partitions - pages, pages)
