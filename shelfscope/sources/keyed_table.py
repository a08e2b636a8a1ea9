"""Upserts on plain Parquet, for clusters without a transactional table format."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfscope import filesystem
from shelfscope.operators.groups import empty_table, fits_broadcast, null_safe_join
from shelfscope.operators.versions import latest_per_key
from shelfscope.session import is_local
from shelfscope.sources.sinks import SUCCESS_MARKER_OPTIONS

_COMMIT_NAME = re.compile(r"(\d{10})-(?:delta|(all|some)-of-(\d+))")
_COMMIT_COLUMN = "commit_no"
_BUCKET_COLUMN = "part_no"


class _TableState(NamedTuple):
    """The bucket count, the current directory of each non-empty bucket, and the uncompacted deltas."""

    parts: int
    folders: dict[int, str]
    deltas: list[str]


class KeyedTable:
    """A single-writer, merge-on-read table with one row per key, bucketed by a hash of the key.

    Commits are atomic: each goes to a new numbered directory and becomes visible only when complete, so an
    interruption never exposes a partial write. An upsert writes only its own rows, as a *delta*. Once there are
    more than ``max_deltas``, or their keys are too large to broadcast, the deltas are compacted into the affected
    buckets. Other buckets are not rewritten, and neither reads nor small compactions shuffle unchanged rows.

    For each key, the row with the highest ``newest`` values is kept, with ties going to the later commit. Upserts
    are therefore idempotent, and also order-independent if ``newest`` totally orders each key's rows.

    The first write fixes the bucket count, ``parts``, which defaults to the session's shuffle partition count.
    An instance deletes only the obsolete directories it wrote; :meth:`superseded` lists those from earlier runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        newest: Sequence[str] = (),
        max_deltas: int = 32,
        parts: int | None = None,
    ) -> None:
        self.keys = keys
        self._spark = spark
        self._folder = path
        self._stored_schema = f"{schema}, {_COMMIT_COLUMN} int"
        self._newest = newest
        self._max_deltas = max_deltas
        self._first_parts = parts or _default_num_buckets(spark)
        self._own_folders = filesystem.ManagedDirectories(spark)

    def read(self) -> DataFrame:
        state = self._state()
        return self._merged(state.folders.values(), state.deltas).drop(_COMMIT_COLUMN)

    def upsert(self, df: DataFrame) -> None:
        """Insert rows with new keys and update existing ones. ``df`` may contain duplicate keys."""
        state = self._state()
        changes_df = self._winners(self._stamped(df))
        if not state.folders and not state.deltas:
            self._commit(changes_df, "all", state)
            return
        delta_dirs = [*state.deltas, self._commit(changes_df, "delta", state)]
        if len(delta_dirs) > self._max_deltas or not fits_broadcast(
            self._scan(delta_dirs).select(*self.keys)
        ):
            affected_buckets = (
                self._scan(delta_dirs).agg(F.collect_set(self._part(state))).first()[0]
            )
            bucket_dirs = [
                state.folders[bucket]
                for bucket in affected_buckets
                if bucket in state.folders
            ]
            self._commit(self._merged(bucket_dirs, delta_dirs), "some", state)

    def upsert_newer(self, df: DataFrame) -> None:
        """Upsert only rows with a new key or a newer version. Intended for sources that are read repeatedly."""
        stored_df = self.read().select(
            *self.keys, F.struct(*self._newest).alias("stored_version")
        )
        is_newer = F.coalesce(
            F.struct(*self._newest) > F.col("stored_version"), F.lit(True)
        )
        self.upsert(null_safe_join(df, stored_df, self.keys, "left").filter(is_newer))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must have unique keys and may be derived from :meth:`read`."""
        self._commit(self._stamped(df), "all", self._state())

    def superseded(self) -> list[str]:
        """List obsolete commit directories, which their owner may delete while no reader is running."""
        active_dirs = self._commits_in_use(self._state())
        return [
            path
            for commit in self._commits()
            if (path := f"{self._folder}/{commit[0]}") not in active_dirs
        ]

    def _commit(
        self, df: DataFrame, commit_type: str, previous_state: _TableState
    ) -> str:
        suffix = (
            commit_type
            if commit_type == "delta"
            else f"{commit_type}-of-{previous_state.parts}"
        )
        commit_dir = self._own_folders.create(
            f"{self._folder}/{self._next_number():010d}-{suffix}"
        )
        writer = (
            df.write
            if commit_type == "delta"
            else df.withColumn(
                _BUCKET_COLUMN, self._part(previous_state)
            ).write.partitionBy(_BUCKET_COLUMN)
        )
        writer.options(**SUCCESS_MARKER_OPTIONS).parquet(commit_dir, mode="append")
        # Retain the previous snapshot for readers that are still scanning it.
        self._own_folders.remove(
            keep={*self._commits_in_use(previous_state), commit_dir}
        )
        return commit_dir

    def _commits(self) -> list[re.Match]:
        matches = map(
            _COMMIT_NAME.fullmatch, filesystem.list_directory(self._spark, self._folder)
        )
        return [match for match in matches if match]

    def _next_number(self) -> int:
        return max((int(commit[1]) for commit in self._commits()), default=0) + 1

    def _state(self) -> _TableState:
        """Build the current snapshot by scanning completed commits, newest first, until every bucket is found."""
        num_buckets, bucket_dirs, delta_dirs = 0, {}, []
        for commit in reversed(self._commits()):
            commit_dir = f"{self._folder}/{commit[0]}"
            if (num_buckets and not commit[2]) or not filesystem.is_write_complete(
                self._spark, commit_dir
            ):
                continue
            if not commit[2]:
                delta_dirs.append(commit_dir)
                continue
            num_buckets = int(commit[3])
            for name in filesystem.list_directory(self._spark, commit_dir):
                if name.startswith(f"{_BUCKET_COLUMN}="):
                    bucket_dirs.setdefault(
                        int(name.partition("=")[2]), f"{commit_dir}/{name}"
                    )
            if commit[2] == "all" or len(bucket_dirs) == num_buckets:
                break
        return _TableState(num_buckets or self._first_parts, bucket_dirs, delta_dirs)

    @staticmethod
    def _commits_in_use(state: _TableState) -> set[str]:
        return {
            *state.deltas,
            *(bucket_dir.rpartition("/")[0] for bucket_dir in state.folders.values()),
        }

    def _merged(
        self, bucket_dirs: Iterable[str], delta_dirs: Sequence[str]
    ) -> DataFrame:
        base_df = self._scan(list(bucket_dirs))
        changes_df = self._scan(delta_dirs)
        if not delta_dirs:
            return base_df
        changed_keys_df = changes_df.select(*self.keys)
        if not fits_broadcast(changed_keys_df):
            return self._winners(base_df.unionByName(changes_df))
        unmatched_df, matched_df = (
            null_safe_join(base_df, F.broadcast(changed_keys_df), self.keys, how)
            for how in ("anti", "semi")
        )
        return unmatched_df.unionByName(
            self._winners(matched_df.unionByName(changes_df))
        )

    def _part(self, state: _TableState) -> Column:
        return F.pmod(F.hash(*self.keys), state.parts)

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return empty_table(self._spark, self._stored_schema)
        return self._spark.read.schema(self._stored_schema).parquet(*paths)

    def _stamped(self, df: DataFrame) -> DataFrame:
        return df.withColumn(_COMMIT_COLUMN, F.lit(self._next_number())).to(
            StructType.fromDDL(self._stored_schema)
        )

    def _winners(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.keys, [*self._newest, _COMMIT_COLUMN])


def _default_num_buckets(spark: SparkSession) -> int:
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        min(num_partitions, spark.sparkContext.defaultParallelism)
        if is_local(spark)
        else num_partitions
    )
