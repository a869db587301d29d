"""Streaming jobs that ban users for excessive clicks on an ad and filter out their clicks.

The blacklist is kept in the key-value store and queried in every batch, so manual changes take
effect from the next batch.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shoptrail.config import JobConfig
from shoptrail.functions.numbers import stored_count, sum_if
from shoptrail.operators.clicks import AREA_KEYS, CITY_KEYS, WIRE_FIELDS, sum_clicks
from shoptrail.operators.counters import city_field, user_ad_field
from shoptrail.operators.joins import lookup_join
from shoptrail.plans.abuse import arrival_slot
from shoptrail.plans.ad_archive import import_blacklist
from shoptrail.session import cached, session_settings, settings_for_rows
from shoptrail.sources.keyvalue import (
    BLACKLIST_SET,
    CITY_TOTALS_HASH,
    USER_AD_HASH,
    KeyValueStore,
    to_hash_increments,
)
from shoptrail.streaming.geography import area_leaderboard, top_ad_entries
from shoptrail.streaming.job import StreamJob, foreach_batch_writer
from shoptrail.streaming.replay import replay

_USER_AD_KEY = ["user_id", "ad_id"]
_MIN_SLOT = -(2**63)


def ban_users(store: KeyValueStore, users: DataFrame) -> None:
    """Add the ``user_id`` values to the blacklist."""
    store.add_members(BLACKLIST_SET, users)


def lift_bans(store: KeyValueStore, users: DataFrame) -> None:
    """Remove the ``user_id`` values from the blacklist.

    Counters are not reset, so another click on an ad already at the limit bans the user again.
    """
    store.remove_members(BLACKLIST_SET, users)


def _is_click_allowed() -> Column:
    return F.col("last_slot").isNull() | (F.col("slot") <= F.col("last_slot"))


class Blacklist(StreamJob):
    """Bans users who reach the click limit on one ad and stops counting their later clicks.

    A ban takes effect after the 5-second arrival slot in which the limit is reached. That slot is
    stored with the ban, so the result is independent of batch boundaries.

    Each counter equals ``seen`` (kept in Spark's keyed state) minus ``dropped`` (tracked only for
    banned users), so per-batch reads do not grow with the number of counters. Decisions are
    written to a journal first and reused if the batch is replayed.
    """

    name = "ad_blacklist"
    needs_arrival_order = True

    # Grouping columns in addition to user, ad and slot.
    _details: Sequence[str] = ()

    def __init__(self, spark: SparkSession, config: JobConfig):
        super().__init__(spark, config)
        ban_schema = "user_id string, ad_id string, dropped bigint, last_slot bigint"
        decision_schema = (
            "admitted bigint, click_count bigint, added bigint, new_ban boolean"
        )
        self._banned_pairs = self.state_table("banned_pairs", ban_schema, _USER_AD_KEY)
        self._journal = self.upsert_table(
            "journal", f"{ban_schema}, {decision_schema}", _USER_AD_KEY
        )

    def stored_sets(self) -> Sequence[str]:
        return (BLACKLIST_SET,)

    def stored_hashes(self) -> Sequence[str]:
        return (USER_AD_HASH,) if self.config.count_on_from_store else ()

    def writer(self) -> DataStreamWriter:
        clicks = self.clicks().select(*_USER_AD_KEY, arrival_slot(), *self._details)
        totals = clicks.groupBy(*_USER_AD_KEY).agg(F.count("*").alias("seen"))
        return foreach_batch_writer(
            totals.unionByName(clicks, allowMissingColumns=True), self._handle
        )

    def result(self) -> DataFrame:
        counts = (
            self._journal.read()
            .where(F.col("admitted") > 0)
            .select(*_USER_AD_KEY, "click_count")
        )
        banned = self.store.members(BLACKLIST_SET).withColumn("banned", F.lit(True))
        return lookup_join(counts, banned, "user_id", "left").fillna({"banned": False})

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a batch of clicks and running user-ad totals (the rows with a null slot)."""
        with cached(self._cells(batch_df)) as slot_counts:
            # Evaluating the batch commits Spark's state, which is also required on replay.
            if row_count := slot_counts.count():
                with session_settings(
                    slot_counts.sparkSession, settings_for_rows(row_count)
                ):
                    self._publish(
                        slot_counts, self._record(slot_counts, batch_id), batch_id
                    )

    def _cells(self, batch_df: DataFrame) -> DataFrame:
        """Aggregate the batch into a ``click_count`` per user, ad, slot and detail columns."""
        return batch_df.groupBy(*_USER_AD_KEY, "slot", *self._details).agg(
            F.count("slot").alias("click_count"), F.max("seen").alias("seen")
        )

    def _record(self, slot_counts: DataFrame, batch_id: int) -> DataFrame:
        """Persist the batch's decisions and bans, and return the decisions."""
        if not self._journal.has(batch_id):
            self._journal.upsert(self._decide(slot_counts, batch_id), batch_id)
        decisions = self._journal.batch(batch_id)
        banned_pairs = decisions.where(F.col("last_slot").isNotNull())
        if top_row := banned_pairs.select("new_ban").orderBy(F.desc("new_ban")).first():
            self._banned_pairs.upsert(banned_pairs, batch_id)
            if top_row.new_ban:
                ban_users(self.store, banned_pairs.where("new_ban").select("user_id"))
        return decisions

    def _publish(
        self, slot_counts: DataFrame, decisions: DataFrame, batch_id: int
    ) -> None:
        self.add_to_store(
            _build_counter_increments(decisions.where(F.col("added") > 0)), batch_id
        )

    def _facts(self, slot_counts: DataFrame, batch_id: int) -> DataFrame:
        """Union the batch with the stored state of its users."""
        blacklisted = self.store.members(BLACKLIST_SET, among=slot_counts).withColumn(
            "listed", F.lit(True)
        )
        users = slot_counts.select("user_id").distinct()
        state_dfs = [blacklisted, self._banned_pairs.read(before=batch_id, among=users)]
        if self.config.count_on_from_store:
            pairs = slot_counts.where(F.col("slot").isNull()).select(*_USER_AD_KEY)
            fields = pairs.withColumn("hash_field", user_ad_field())
            counters = fields.join(
                self.store.entries(USER_AD_HASH, among=fields), "hash_field"
            )
            state_dfs.append(
                counters.select(
                    *_USER_AD_KEY, stored_count(F.col("hash_value")).alias("stored")
                )
            )
        combined = slot_counts.drop(*self._details)
        for state_df in state_dfs:
            combined = combined.unionByName(state_df, allowMissingColumns=True)
        return combined

    def _decide(self, slot_counts: DataFrame, batch_id: int) -> DataFrame:
        """Compute each user-ad pair's counts and, for banned users, the last allowed slot."""
        user_window = Window.partitionBy("user_id")
        running_window = Window.partitionBy(*_USER_AD_KEY).orderBy("slot")
        # Windows with the same partitioning and ordering share a single sort and pass.
        pair_window = running_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        batch_clicks = F.sum("click_count")
        prior_dropped = F.max("dropped")
        if self.config.count_on_from_store:
            prior_count = F.zeroifnull(F.max("stored").over(pair_window))
        else:
            prior_count = (
                F.max("seen").over(pair_window)
                - batch_clicks.over(pair_window)
                - F.zeroifnull(prior_dropped.over(pair_window))
            )
        at_limit = F.col("before") + F.col("so_far") >= self.config.click_limit
        limit_slot = F.min(F.when(at_limit, F.col("slot"))).over(user_window)
        prior_ban_slot = F.coalesce(
            F.max("last_slot").over(user_window), F.lit(_MIN_SLOT)
        )
        is_blacklisted = F.max("listed").over(user_window).isNotNull()
        last_slot = F.when(is_blacklisted, prior_ban_slot).otherwise(limit_slot)
        allowed_clicks = sum_if(_is_click_allowed(), "click_count")
        total_dropped = F.zeroifnull(prior_dropped) + batch_clicks - allowed_clicks
        return (
            self._facts(slot_counts, batch_id)
            .repartition("user_id")
            .withColumns(
                {"before": prior_count, "so_far": batch_clicks.over(running_window)}
            )
            .withColumns({"listed": is_blacklisted, "last_slot": last_slot})
            .groupBy(*_USER_AD_KEY, "last_slot", "listed", "before")
            .agg(
                allowed_clicks.alias("added"),
                total_dropped.alias("dropped"),
                (F.max("seen") - total_dropped).alias("admitted"),
                (F.col("before") + allowed_clicks).alias("click_count"),
                (F.col("last_slot").isNotNull() & ~F.col("listed")).alias("new_ban"),
            )
            .where(F.col("dropped").isNotNull())
        )


def _build_counter_increments(decisions: DataFrame) -> DataFrame:
    return to_hash_increments(decisions, USER_AD_HASH, user_ad_field(), "added")


class BlockedUserFilter(StreamJob):
    """Filters out clicks from blacklisted users without modifying the blacklist."""

    name = "blocked_user_filter"

    def __init__(self, spark: SparkSession, config: JobConfig):
        super().__init__(spark, config)
        self._passed = self.append_table(
            "clicks",
            "message_id bigint, click_ms bigint, "
            "area string, city string, user_id string, ad_id string",
        )

    def stored_sets(self) -> Sequence[str]:
        return (BLACKLIST_SET,)

    def writer(self) -> DataStreamWriter:
        return foreach_batch_writer(
            self.clicks().select("message_id", *WIRE_FIELDS), self._filter
        )

    def _filter(self, clicks: DataFrame, batch_id: int) -> None:
        with cached(clicks), cached(
            self.store.members(BLACKLIST_SET, among=clicks)
        ) as blocked:
            self._passed.write(
                lookup_join(clicks, blocked, "user_id", "left_anti"), batch_id
            )

    def result(self) -> DataFrame:
        return self._passed.read()


class FilteredAdDashboard(Blacklist):
    """Maintains the blacklist, city totals and top three ads per area from the same allowed clicks.

    It writes to the same keys as the three separate jobs, so it must run instead of them.

    The journal only stores user-ad pairs of banned users, since all other users' clicks count.
    """

    name = "stream_clean_ad_dashboard"

    _details = ("click_date", "area", "city")

    def __init__(self, spark: SparkSession, config: JobConfig):
        super().__init__(spark, config)
        schema = "click_date date, area string, ad_id string, click_count bigint"
        self._areas = self.state_table("areas", schema, AREA_KEYS)
        self._leaders = area_leaderboard(self)

    def _cells(self, batch_df: DataFrame) -> DataFrame:
        if not self.config.count_on_from_store:
            # Totals below the limit cannot trigger a ban and are not used elsewhere.
            batch_df = batch_df.where(
                F.col("seen").isNull() | (F.col("seen") >= self.config.click_limit)
            )
        return super()._cells(batch_df)

    def _decide(self, slot_counts: DataFrame, batch_id: int) -> DataFrame:
        """Return decisions for banned users only.

        Counts derived from a user-ad total are null if that total was filtered out.
        """
        return (
            super()._decide(slot_counts, batch_id).where(F.col("last_slot").isNotNull())
        )

    def _publish(
        self, slot_counts: DataFrame, decisions: DataFrame, batch_id: int
    ) -> None:
        clicks = slot_counts.where(F.col("slot").isNotNull())
        clicks_with_cutoff = clicks.join(
            decisions.select(*_USER_AD_KEY, "last_slot"), _USER_AD_KEY, "left"
        )
        with cached(
            self._sums(clicks_with_cutoff.where(_is_click_allowed()))
        ) as counts:
            pair_counts = counts.where("of_pair").withColumnRenamed(
                "click_count", "added"
            )
            city_counts = counts.where(~F.col("of_pair"))
            area_totals = self._areas.add(sum_clicks(city_counts, *AREA_KEYS), batch_id)
            city_increments = to_hash_increments(
                city_counts, CITY_TOTALS_HASH, city_field(), "click_count"
            )
            self.add_to_store(
                _build_counter_increments(pair_counts).union(city_increments), batch_id
            )
        self.store.put(top_ad_entries(self._leaders.update(area_totals, batch_id)))

    def _sums(self, clicks: DataFrame) -> DataFrame:
        """Sum each ad's clicks over two grouping sets: user (``of_pair``), and day and city."""
        is_pair_row = F.col("of_pair")
        user_col = F.when(is_pair_row, F.col("user_id")).alias("user_id")
        detail_cols = [
            F.when(~is_pair_row, F.col(name)).alias(name) for name in self._details
        ]
        exploded = clicks.withColumn("of_pair", F.explode(F.lit([True, False])))
        return sum_clicks(exploded, is_pair_row, "ad_id", user_col, *detail_cols)

    def result(self) -> DataFrame:
        return self._leaders.ranking()


def _replay_with_blacklist(
    job_type: type[StreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    config = JobConfig.standalone(spark, data_dir)
    import_blacklist(spark, config)
    return replay(job_type, spark, config)


def ad_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return click counts per user and ad, with each user's final ban status."""
    return _replay_with_blacklist(Blacklist, spark, data_dir)


def blocked_user_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ad clicks from users who are not on the stored blacklist."""
    return _replay_with_blacklist(BlockedUserFilter, spark, data_dir)


def stream_clean_ad_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three ads per area and day, excluding clicks from banned users."""
    return _replay_with_blacklist(FilteredAdDashboard, spark, data_dir)
