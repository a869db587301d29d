"""Key-value store that serves string hashes and user sets to dashboards and ad servers."""

from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.functions.numbers import stored_count
from shoptrail.sources.incremental import DELETED, SharedTable
from shoptrail.sources.schemas import COUNTERS, ddl

# The keys under which consumers expect the published data.
BLACKLIST_SET = "blackList"
USER_AD_HASH = "user:adver:clickcount"
CITY_TOTALS_HASH = "date:area:city:ads,sum"
CITY_COUNTERS_HASH = "date:area:city:ads"
TOP_ADS_HASH_PREFIX = "top3_ads_per_day"
TREND_HASH = "ad_click_trend"
CONVERSION_HASH = "page_conversion"

# The key under which a store tracks the increments it has already applied.
APPLIED_KEY = "applied_increments"


def to_hash_entries(
    df: DataFrame, hash_name: Column | str, field: Column, value: Column
) -> DataFrame:
    """Convert ``df`` to ``(hash_name, hash_field, hash_value)`` entries for a store."""
    return df.select(
        F.lit(hash_name).alias("hash_name"),
        field.alias("hash_field"),
        value.cast("string").alias("hash_value"),
    )


def to_hash_increments(
    df: DataFrame, hash_name: str, field: Column, amount_col: str
) -> DataFrame:
    """Convert ``df`` to ``(hash_name, hash_field, added)`` increments for a store."""
    return df.select(
        F.lit(hash_name).alias("hash_name"),
        field.alias("hash_field"),
        F.col(amount_col).alias("added"),
    )


class KeyValueStore(Protocol):
    """A key-value store with idempotent writes, so task retries and batch replays are safe."""

    def put(self, entries_df: DataFrame) -> None:
        """Set ``(hash_name, hash_field, hash_value)`` entries. A null value deletes the field."""

    def add(self, increments_df: DataFrame, writer_id: str, batch_id: int) -> None:
        """Apply ``(hash_name, hash_field, added)`` counter increments once per writer and batch.

        Multiple writers may increment a field concurrently, and each may replay its latest batch.
        A field that is missing or is not a valid count starts at 0. A negative amount decrements
        the counter by at most its current value, and a counter that reaches 0 is deleted.
        """

    def entries(self, hash_name: str, among: DataFrame | None = None) -> DataFrame:
        """Return a hash's ``(hash_field, hash_value)`` pairs, optionally filtered by ``among``."""

    def add_members(self, set_name: str, users_df: DataFrame) -> None:
        """Add the ``user_id`` values to a set."""

    def remove_members(self, set_name: str, users_df: DataFrame) -> None:
        """Remove the ``user_id`` values from a set."""

    def members(self, set_name: str, among: DataFrame | None = None) -> DataFrame:
        """Return the ``user_id`` values in a set, optionally filtered by ``among``."""


class _HashTable(SharedTable):
    """Each row sets a field or increments it by ``added``, so increments need no prior read."""

    def _fold(self, df: DataFrame) -> DataFrame:
        is_put = F.col("added").isNull()
        version = F.col("version")
        last_put_version = F.max(F.when(is_put, version)).over(
            Window.partitionBy(*self.keys)
        )
        base_value = F.max(F.when(is_put, F.col("hash_value")))
        delta = F.sum("added")
        total = F.zeroifnull(stored_count(base_value)) + delta
        value = F.when(delta.isNull(), base_value).when(total > 0, total.cast("string"))
        return (
            df.withColumn("counts", version >= F.zeroifnull(last_put_version))
            .where("counts")
            .groupBy(*self.keys)
            .agg(
                value.alias("hash_value"),
                F.when(~F.bool_or(is_put), delta).alias("added"),
                value.isNull().alias(DELETED),
                F.max(version).alias("version"),
            )
        )


class TableStore:
    """A key-value store backed by two Parquet tables, for backfills and deployments without Redis.

    Write cost is proportional to the rows written. A lookup scans all rows of its hash or set.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._hashes = _HashTable(
            spark,
            f"{folder}/hashes",
            f"{ddl(COUNTERS)}, added bigint",
            ["hash_name", "hash_field"],
        )
        self._sets = SharedTable(
            spark,
            f"{folder}/sets",
            "set_name string, user_id string",
            ["set_name", "user_id"],
        )
        self._last_added: dict[str, int] = {}

    def put(self, entries_df: DataFrame) -> None:
        self._hashes.change(entries_df.withColumn("added", F.lit(None)))

    def add(self, increments_df: DataFrame, writer_id: str, batch_id: int) -> None:
        # The commit marker goes in the same write as the increments, so both apply atomically.
        single_row_df = self._spark.range(1, numPartitions=1)
        marker_df = to_hash_entries(
            single_row_df, APPLIED_KEY, F.lit(writer_id), F.lit(batch_id)
        )
        last_batch_id = self._last_added.pop(writer_id, None)
        if last_batch_id is None and (
            stored_marker := self.entries(APPLIED_KEY, among=marker_df).first()
        ):
            last_batch_id = int(stored_marker.hash_value)
        if last_batch_id != batch_id:
            self._hashes.change(
                increments_df.unionByName(marker_df, allowMissingColumns=True)
            )
        self._last_added[writer_id] = batch_id

    def entries(self, hash_name: str, among: DataFrame | None = None) -> DataFrame:
        fields_df = None if among is None else among.select("hash_field").distinct()
        stored_df = self._hashes.read(among=fields_df).where(
            F.col("hash_name") == hash_name
        )
        return stored_df.select("hash_field", "hash_value")

    def export(self) -> DataFrame:
        """Return all ``(hash_name, hash_field, hash_value)`` entries, excluding commit markers."""
        return (
            self._hashes.read().where(F.col("hash_name") != APPLIED_KEY).drop("added")
        )

    def add_members(self, set_name: str, users_df: DataFrame) -> None:
        self._edit(set_name, users_df, deleted=False)

    def remove_members(self, set_name: str, users_df: DataFrame) -> None:
        self._edit(set_name, users_df, deleted=True)

    def members(self, set_name: str, among: DataFrame | None = None) -> DataFrame:
        users_df = None if among is None else among.select("user_id").distinct()
        return (
            self._sets.read(among=users_df)
            .where(F.col("set_name") == set_name)
            .drop("set_name")
        )

    def _edit(self, set_name: str, users_df: DataFrame, deleted: bool) -> None:
        self._sets.change(
            users_df.withColumns({"set_name": F.lit(set_name), DELETED: F.lit(deleted)})
        )
