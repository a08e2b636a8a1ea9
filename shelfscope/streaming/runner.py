"""Run a streaming query until all available input has been processed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfscope.workspace import Workspace

StoreBatch = Callable[[DataFrame, int], None]


def process_pending_batches(
    stream: DataFrame, workspace: Workspace, name: str, process_batch: StoreBatch
) -> None:
    """Call ``process_batch`` on each pending micro-batch of ``stream``, blocking until all are processed.

    On restart, an uncommitted batch is replayed with the same id and rows, so ``process_batch`` must be
    idempotent.
    """
    query = (
        stream.writeStream.option(
            "checkpointLocation", workspace.state(f"{name}/progress")
        )
        .foreachBatch(process_batch)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
