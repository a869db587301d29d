"""Incremental Parquet tables with idempotent batch writes.

Each batch is written to its own sub-folder, and readers only see committed folders. A job that
fails mid-write simply rewrites that batch. A *snapshot* is a compacted range of batches.
"""

import math
import secrets
import time
import uuid
from collections.abc import Sequence
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptrail.session import cached
from shoptrail.sources.files import (
    list_complete_partitions,
    is_complete,
    list_partitions,
    stored_bytes,
    write_run_output,
)

DELETED = "deleted"

_SNAPSHOT = "snapshot"
_MAX_STEP = 100_000


class _BatchFolders:
    # Recent batches are not compacted: they may be replayed, or be ahead of a slower writer.
    recent_batches = 16

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema)

    def has(self, batch_id: int | str) -> bool:
        """Return whether the batch has been committed."""
        return is_complete(self.spark, self._path(batch_id))

    def batch(self, batch_id: int | str) -> DataFrame:
        """Return the rows of one batch, or an empty DataFrame if it was not committed."""
        return self._load([self._path(batch_id)] if self.has(batch_id) else [])

    def _path(self, batch_id: int | str) -> str:
        return f"{self.folder}/batch={batch_id}"

    def _save(self, df: DataFrame, path: str) -> DataFrame:
        typed_cols = (F.col(field.name).cast(field.dataType) for field in self.schema)
        return write_run_output(df.select(*typed_cols), path)

    def _load(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self.spark.read.schema(self.schema).parquet(*paths)


class AppendTable(_BatchFolders):
    """An append-only table that stores each batch exactly once."""

    def write(self, df: DataFrame, batch_id: int | str) -> DataFrame:
        """Write a batch, overwriting any earlier attempt, and return the stored rows."""
        return self._save(df, self._path(batch_id))

    def batches(self) -> list[str]:
        """List the ids of the committed batches."""
        names = list_complete_partitions(self.spark, self.folder)
        return [name.removeprefix("batch=") for name in names if not _is_snapshot(name)]

    def read(self) -> DataFrame:
        """Read all committed batches. Batch ids must be numeric."""
        return self._load(self._current())

    def compact(self) -> None:
        """Compact the batches since the last snapshot into a new one, excluding recent batches."""
        paths_to_compact = _batches_since_snapshot(self._current())[
            self.recent_batches :
        ]
        if len(paths_to_compact) > 1:
            snapshot_name = f"{_snapshot_prefix(_batch_number(paths_to_compact[-1]))}={_batch_number(paths_to_compact[0])}"
            self._save(
                self._load(paths_to_compact).hint("rebalance"),
                f"{self.folder}/{snapshot_name}",
            )

    def _current(self) -> list[str]:
        active_paths, upper_bound = [], math.inf
        for name in _sort_newest_first(
            list_complete_partitions(self.spark, self.folder)
        ):
            if _batch_number(name) < upper_bound:
                active_paths.append(f"{self.folder}/{name}")
                upper_bound = _first_batch_number(name)
        return active_paths


class UpsertTable(_BatchFolders):
    """A merge-on-read table. Batches write only changed rows; reads return the latest per key.

    A read scans the snapshots and the batches after them, so folders covered by a snapshot may be
    expired. With ``auto_compact``, newer batches are compacted into snapshots on write. Compaction
    is size-tiered: a large folder is not rewritten until a comparable amount of new data has
    accumulated, so the cost of a batch does not grow with the table.
    """

    # Batches are partitioned into spans of this many ids, so finding the latest lists few folders.
    span_width = 256
    recent_batches = 4
    # Folders up to this size are always eligible for compaction.
    small_bytes = 4 << 20

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        auto_compact: bool = True,
    ):
        super().__init__(spark, folder, f"{schema}, {DELETED} boolean, version bigint")
        self.keys = list(keys)
        self.columns = self.schema.names[:-2]
        self.auto_compact = auto_compact
        self._settled: set[str] = set()

    def upsert(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write changed rows and return them. A row with ``deleted`` set to true is a tombstone."""
        if DELETED not in df.columns:
            df = df.withColumn(DELETED, F.lit(False))
        stored_df = self._save(
            df.withColumn("version", F.lit(batch_id)), self._path(batch_id)
        )
        if self.auto_compact:
            active_paths = self._current()
            if len(_batches_since_snapshot(active_paths)) >= 2 * self.recent_batches:
                self._snapshot(
                    self._of_like_size(active_paths[self.recent_batches :]),
                    active_paths,
                )
        return stored_df.drop("version")

    def add(self, increments_df: DataFrame, batch_id: int) -> DataFrame:
        """Add a batch's increments, one row per key, to the stored counts and return the totals."""
        count_cols = [name for name in self.columns if name not in self.keys]
        with cached(increments_df):
            stored_df = self.read(
                before=batch_id, among=increments_df.select(*self.keys)
            )
            grouped = increments_df.unionByName(stored_df).groupBy(*self.keys)
            return self.upsert(
                grouped.agg(*(F.sum(name).alias(name) for name in count_cols)), batch_id
            )

    def read(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the current state of the table, or its state prior to batch ``before``.

        ``among`` holds a subset of the key columns and filters the result with a semi join.
        It should not contain heavily duplicated rows.
        """
        paths = self._current(before)
        df = self._load(paths)
        if paths and among is not None:
            df = df.join(among, among.columns, "left_semi")
        return self._newest(df).select(*self.columns)

    def compact(self) -> None:
        """Compact all but the recent batches into one snapshot. Safe while a job is writing."""
        active_paths = self._current()
        self._snapshot(active_paths[self.recent_batches :], active_paths)

    def _snapshot(
        self, paths_to_compact: Sequence[str], active_paths: Sequence[str]
    ) -> None:
        if len(paths_to_compact) > 1:
            is_full_compaction = paths_to_compact[-1] == active_paths[-1]
            # Tombstones must be retained while older folders may still contain the deleted keys.
            merged_df = (self._newest if is_full_compaction else self._fold)(
                self._load(paths_to_compact)
            )
            prefix = _snapshot_prefix(
                0 if is_full_compaction else _first_batch_number(paths_to_compact[-1])
            )
            self._save(
                merged_df.sortWithinPartitions(*self.keys),
                self._path(_batch_number(paths_to_compact[0]), prefix),
            )

    def _of_like_size(self, paths: Sequence[str]) -> Sequence[str]:
        """Return the newest ``paths``, stopping before one much larger than their combined size."""
        total_bytes = 0
        for index, path in enumerate(paths):
            size_bytes = stored_bytes(self.spark, path)
            if index and size_bytes > max(2 * total_bytes, self.small_bytes):
                return paths[:index]
            total_bytes += size_bytes
        return paths

    def _path(self, batch_id: int, prefix: str = "batch") -> str:
        return f"{self.folder}/span={batch_id // self.span_width}/{prefix}={batch_id}"

    def _fold(self, df: DataFrame) -> DataFrame:
        """Merge all versions of each key into one row, retaining tombstones."""
        value_cols = [name for name in self.schema.names if name not in self.keys]
        return df.groupBy(*self.keys).agg(
            *(F.max_by(c, "version").alias(c) for c in value_cols)
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        return self._fold(df).where(~F.col(DELETED))

    def _current(self, before: int | None = None) -> list[str]:
        """Return the minimal list of committed folders that covers all batches, newest first."""
        active_paths = []
        upper_bound = math.inf if before is None else before
        for span in _sort_newest_first(list_partitions(self.spark, self.folder)):
            if _batch_number(span) * self.span_width >= upper_bound:
                continue
            for name in _sort_newest_first(
                list_partitions(self.spark, f"{self.folder}/{span}")
            ):
                path = f"{self.folder}/{span}/{name}"
                if _batch_number(name) >= upper_bound:
                    continue
                if path in self._settled or is_complete(self.spark, path):
                    active_paths.append(path)
                    upper_bound = _first_batch_number(name)
        # Only the latest batch is ever rewritten, so cache the commit status of the others.
        self._settled = set(active_paths[1:])
        return active_paths


class SharedTable(UpsertTable):
    """An upsert table for concurrent writers that uses timestamps as batch ids."""

    # Five minutes in microseconds.
    span_width = 300_000_000
    recent_batches = 12

    def change(self, df: DataFrame) -> None:
        """Upsert ``df`` with a batch id higher than any committed so far.

        Raises ``RuntimeError`` if concurrent writers advanced so far during the write that a
        snapshot may have missed these rows.
        """
        latest_batch_id = max(map(_batch_number, self._current()), default=0)
        # Random jitter avoids id collisions between writers whose clocks lag the latest batch.
        batch_id = max(
            time.time_ns() // 1_000, latest_batch_id + 1 + secrets.randbelow(_MAX_STEP)
        )
        self.upsert(df, batch_id)
        if self._path(batch_id) not in self._current()[: self.recent_batches]:
            raise RuntimeError(
                f"other writers overtook a change to {self.folder}; run it again"
            )


def _batch_number(path: str) -> int:
    return int(path.rpartition("=")[2])


def _is_snapshot(path: str) -> bool:
    return path.rpartition("/")[2].startswith(_SNAPSHOT)


def _snapshot_prefix(first_batch_id: int) -> str:
    """Return a unique folder prefix, so concurrent compactions cannot overwrite each other."""
    return f"{_SNAPSHOT}-{first_batch_id}-{uuid.uuid4().hex}"


def _first_batch_number(path: str) -> int:
    """Return the id of the oldest batch that a folder covers."""
    return (
        int(path.rpartition("/")[2].split("-")[1])
        if _is_snapshot(path)
        else _batch_number(path)
    )


def _sort_newest_first(names: Sequence[str]) -> list[str]:
    return sorted(
        names, key=lambda name: (-_batch_number(name), _first_batch_number(name))
    )


def _batches_since_snapshot(active_paths: Sequence[str]) -> list[str]:
    return list(takewhile(lambda path: not _is_snapshot(path), active_paths))
