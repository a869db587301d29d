"""State unsupported by Spark's streaming operators: rankings and counts closed by arrival time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptrail.operators.joins import build_isin_predicate
from shoptrail.operators.ranking import SortOrder, collect_in_order, top_n_per_group
from shoptrail.session import cached
from shoptrail.sources.incremental import DELETED, UpsertTable
from shoptrail.streaming.job import StreamJob


def read_matching_rows(
    table: UpsertTable, before: int, lookup_keys: DataFrame
) -> DataFrame:
    """Read the rows matching ``lookup_keys`` from a table whose first key is a time bucket.

    A live batch spans few buckets, so filtering on them explicitly lets Spark skip older files.
    """
    stored = table.read(before, among=lookup_keys)
    if before == 0:
        # The first batch has no earlier files to skip, so there is no need to collect its buckets.
        return stored
    bucket_filter = build_isin_predicate(lookup_keys.select(table.keys[0]))
    return stored if bucket_filter is None else stored.where(bucket_filter)


def _union_with_change_flag(stored: DataFrame, changed: DataFrame) -> DataFrame:
    return stored.withColumn("changed", F.lit(False)).unionByName(
        changed.select(*stored.columns).withColumn("changed", F.lit(True))
    )


class Leaderboard:
    """Maintains the top ``n`` entries per group. An entry is an id followed by its running totals.

    Totals only increase, so the only candidates are the current leaders and the updated entries.
    Other totals are never read again, and unchanged groups are not re-ranked.
    """

    def __init__(
        self,
        job: StreamJob,
        group_schema: str,
        entry_schema: str,
        order: SortOrder,
        n: int,
    ):
        self._group = StructType.fromDDL(group_schema).names
        self._entry = StructType.fromDDL(entry_schema).names
        self._order = order
        self._n = n
        schema = f"{group_schema}, leaders array<struct<{entry_schema}>>"
        self._table = job.state_table("leaders", schema, self._group)

    def update(self, changed_totals: DataFrame, batch_id: int) -> DataFrame:
        """Merge a batch's updated totals and return the groups whose ``leaders`` array changed."""
        with cached(changed_totals):
            return self._table.upsert(
                self._reranked(changed_totals, batch_id), batch_id
            )

    def _reranked(self, changed_totals: DataFrame, batch_id: int) -> DataFrame:
        id_col, *total_cols = self._entry
        affected = self._table.read(
            before=batch_id, among=changed_totals.select(*self._group)
        )
        stored = affected.select(*self._group, F.inline("leaders"))
        candidates = (
            _union_with_change_flag(stored, changed_totals)
            .groupBy(*self._group, id_col)
            .agg(*(F.max(name).alias(name) for name in (*total_cols, "changed")))
        )
        groups = (
            top_n_per_group(candidates, self._group, self._order, self._n)
            .groupBy(*self._group)
            .agg(
                collect_in_order("rank", *self._entry).alias("leaders"),
                F.max("changed").alias("changed"),
            )
        )
        return groups.where("changed")

    def ranking(self, *extra_cols: Column) -> DataFrame:
        """Return one row per leader with ``rank`` and ``extra_cols`` computed from ``leaders``."""
        exploded = self._table.read().select(
            "*", F.posexplode("leaders").alias("place", "leader")
        )
        return exploded.select(
            *self._group, "leader.*", (F.col("place") + 1).alias("rank"), *extra_cols
        )


class ArrivalClock:
    """Tracks the latest arrival time that a job has seen.

    A watermark follows event time, so one click dated far in the future would close every window.
    Arrival times are assigned by the topic and can be trusted.
    """

    def __init__(self, job: StreamJob):
        self._readings = job.append_table("clock", "before_ms bigint, now_ms bigint")

    def advance(self, clicks: DataFrame, batch_id: int) -> Row:
        """Record and return the latest arrival time before and after this batch.

        The fields are ``before_ms`` and ``now_ms``; each is ``None`` if no click arrived by then.
        """
        previous = self._readings.batch(batch_id - 1).select("now_ms")
        clock_state = previous.unionByName(
            clicks.select("arrived_ms"), allowMissingColumns=True
        ).agg(
            F.max("now_ms").alias("before_ms"),
            F.max(F.coalesce("now_ms", "arrived_ms")).alias("now_ms"),
        )
        return self._readings.write(clock_state, batch_id).first()


class OpenKeyCounts:
    """Maintains a running ``click_count`` per key, evicting each key when it closes."""

    def __init__(self, job: StreamJob, key_schema: str):
        self._keys: Sequence[str] = StructType.fromDDL(key_schema).names
        self._table = job.state_table(
            "open", f"{key_schema}, click_count bigint", self._keys
        )

    def update(
        self, increments: DataFrame, is_closed: Column, batch_id: int
    ) -> DataFrame:
        """Add a batch's counts, then evict keys matching ``is_closed`` and return their totals."""
        totals = (
            _union_with_change_flag(self._table.read(before=batch_id), increments)
            .groupBy(*self._keys)
            .agg(
                F.sum("click_count").alias("click_count"),
                F.max("changed").alias("changed"),
            )
            .withColumn(DELETED, is_closed)
        )
        stored = self._table.upsert(
            totals.where(F.col("changed") | F.col(DELETED)), batch_id
        )
        return stored.where(DELETED).drop(DELETED)

    def read(self) -> DataFrame:
        """Return the counts for keys that are still open."""
        return self._table.read()
