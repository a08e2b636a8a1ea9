"""Deduplicate redelivered updates and maintain running aggregates over the deduplicated feed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.operators.groups import broadcast_if_small, null_safe_join
from shelfscope.sources.keyed_table import KeyedTable
from shelfscope.sources.sinks import PartitionedLog
from shelfscope.streaming.runner import StoreBatch, process_pending_batches
from shelfscope.workspace import Workspace, materialize

LAST_BATCH = "last_batch"


def process_deduplicated_updates(
    updates_df: DataFrame,
    columns: list[str],
    workspace: Workspace,
    name: str,
    write_batch: StoreBatch,
) -> None:
    """Process pending updates, passing the ``update_id`` and ``columns`` of each to ``write_batch`` exactly once.

    Duplicates can arrive arbitrarily late, which rules out a watermark, but they share the original's
    ``received_at``. Seen IDs are therefore partitioned by that date, and each batch reads only the dates it contains.
    """
    seen_ids_log = PartitionedLog(
        updates_df.sparkSession, workspace.state(f"{name}/seen"), "update_id bigint"
    )
    received_day = F.unix_date(F.col("received_at").cast("date")).alias(
        PartitionedLog.PART
    )

    def deduplicate_and_write(batch_df: DataFrame, batch_id: int) -> None:
        distinct_df = materialize(batch_df.distinct())
        new_df = materialize(
            distinct_df.join(
                seen_ids_log.read_earlier(distinct_df, batch_id), "update_id", "anti"
            )
        )
        seen_ids_log.append(new_df, batch_id)
        write_batch(new_df.drop(PartitionedLog.PART), batch_id)

    process_pending_batches(
        updates_df.select("update_id", *columns, received_day),
        workspace,
        name,
        deduplicate_and_write,
    )


def merge_batch_totals(
    totals_table: KeyedTable,
    batch_totals_df: DataFrame,
    batch_id: int,
    combine: Callable[[DataFrame], DataFrame],
) -> None:
    """Merge ``batch_totals_df`` into ``totals_table``, unless an earlier attempt already applied this batch.

    ``combine`` reduces each key's stored and new rows to one. ``totals_table`` must have a ``last_batch`` column.
    """
    batch_totals_df = materialize(batch_totals_df)
    stored_df = null_safe_join(
        totals_table.read(),
        broadcast_if_small(batch_totals_df.select(*totals_table.keys)),
        totals_table.keys,
        "semi",
    )
    if stored_df.filter(F.col(LAST_BATCH) == batch_id).isEmpty():
        merged_df = combine(
            stored_df.select(*batch_totals_df.columns).unionByName(batch_totals_df)
        )
        totals_table.upsert(merged_df.withColumn(LAST_BATCH, F.lit(batch_id)))
