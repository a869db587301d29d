"""Streaming ad audience metrics: segments, reach, click bursts and daily alerts."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shoptrail.config import JobConfig
from shoptrail.functions.times import MINUTE_MS
from shoptrail.operators.clicks import count_clicks, sum_clicks
from shoptrail.operators.dimensions import (
    SEGMENT_COLUMNS,
    UNKNOWN_SEGMENT,
    user_segments,
)
from shoptrail.operators.ranking import top_n_per_group
from shoptrail.operators.sequences import aggregate_activity_buckets, sessionize_buckets
from shoptrail.session import cached, shuffle_partitions
from shoptrail.sources.schemas import USERS
from shoptrail.streaming.job import StreamJob, foreach_batch_writer
from shoptrail.streaming.replay import replay_archive

BURST_GAP_MS = 5 * MINUTE_MS

# 2**13 registers: at most 8 KB per sketch, for a standard error of about 1.1%.
REACH_SKETCH_BITS = 13


class AudienceCounts(StreamJob):
    """Maintains click counts per ad, gender and age band.

    User segments are cached on the executors, partitioned and sorted by user ID, and reloaded
    every ``refresh_seconds``. Only the batch's counts are shuffled for the join.
    """

    name = "stream_ad_audience"

    def __init__(self, spark: SparkSession, config: JobConfig):
        super().__init__(spark, config)
        schema = "ad_id string, gender string, age_band int, click_count bigint"
        self._totals = self.state_table("totals", schema, ["ad_id", *SEGMENT_COLUMNS])
        self._segments: DataFrame | None = None
        self._stale_at = 0.0

    def writer(self) -> DataStreamWriter:
        return foreach_batch_writer(self.clicks().select("user_id", "ad_id"), self._add)

    def _add(self, clicks: DataFrame, batch_id: int) -> None:
        counts = count_clicks(clicks, "user_id", "ad_id")
        enriched = counts.join(
            self._current_segments().hint("merge"), "user_id", "left"
        )
        self._totals.add(
            sum_clicks(enriched.fillna(UNKNOWN_SEGMENT), "ad_id", *SEGMENT_COLUMNS),
            batch_id,
        )

    def _current_segments(self) -> DataFrame:
        if self._segments is None or time.monotonic() >= self._stale_at:
            self.close()
            segments = user_segments(
                self.config.input_table(self.spark, USERS), "string"
            )
            partitioned = segments.repartition(
                shuffle_partitions(self.spark), "user_id"
            )
            self._segments = partitioned.sortWithinPartitions("user_id").persist()
            # Spark only knows a cache's partitioning once it has been materialized.
            self._segments.count()
            self._stale_at = time.monotonic() + self.config.refresh_seconds
        return self._segments

    def close(self) -> None:
        if self._segments is not None:
            self._segments.unpersist()
            self._segments = None

    def result(self) -> DataFrame:
        return self._totals.read()


class ReachSketches(StreamJob):
    """Maintains a HyperLogLog sketch of users per ad and day. Sketches merge across days."""

    name = "approx_ad_reach"

    def __init__(self, spark: SparkSession, config: JobConfig):
        super().__init__(spark, config)
        schema = "ad_id string, click_date date, click_count bigint, users binary"
        self.sketches = self.upsert_table("sketches", schema, ["click_date", "ad_id"])

    def writer(self) -> DataStreamWriter:
        user_sketch = F.hll_sketch_agg("user_id", REACH_SKETCH_BITS).alias("users")
        by_ad_day = self.clicks().groupBy("ad_id", "click_date")
        return foreach_batch_writer(
            by_ad_day.agg(F.count("*").alias("click_count"), user_sketch),
            self.sketches.upsert,
        )

    def result(self) -> DataFrame:
        periods = F.explode(F.array(F.col("click_date").cast("string"), F.lit("all")))
        return (
            self.sketches.read()
            .withColumn("period", periods)
            .groupBy("ad_id", "period")
            .agg(
                F.sum("click_count").alias("click_count"),
                F.hll_sketch_estimate(F.hll_union_agg("users")).alias("user_estimate"),
            )
        )


class ClickBursts(StreamJob):
    """Sessionizes each user's clicks into bursts using a five-minute inactivity gap.

    A session window would require a watermark and therefore drop late clicks. Instead, the stream
    maintains five-minute buckets that accept arbitrarily late data. Buckets are merged into
    bursts on read.
    """

    name = "stream_ad_click_bursts"

    def __init__(self, spark: SparkSession, config: JobConfig):
        super().__init__(spark, config)
        self._cells = self.upsert_table(
            "cells",
            "user_id string, cell bigint, ad_id string, "
            "first bigint, last bigint, row_count bigint",
            keys=["user_id", "cell", "ad_id"],
        )

    def writer(self) -> DataStreamWriter:
        buckets = aggregate_activity_buckets(
            self.clicks(), "user_id", F.col("click_ms"), BURST_GAP_MS, "ad_id"
        )
        return foreach_batch_writer(buckets, self._cells.upsert)

    def result(self) -> DataFrame:
        bursts = sessionize_buckets(
            self._cells.read(), "user_id", BURST_GAP_MS, "ad_id"
        ).drop("spell")
        return bursts.toDF("user_id", "first_ms", "last_ms", "click_count", "ad_count")


class DailyClickAlerts(StreamJob):
    """Emits a single alert when a user's daily click count for an ad reaches the click limit."""

    name = "stream_daily_click_alerts"
    needs_arrival_order = True

    _GROUP = ["click_date", "user_id", "ad_id"]

    def __init__(self, spark: SparkSession, config: JobConfig):
        super().__init__(spark, config)
        key_schema = "click_date date, user_id string, ad_id string"
        self._totals = self.upsert_table(
            "totals", f"{key_schema}, click_count bigint", self._GROUP
        )
        self.alerts = self.append_table("alerts", f"{key_schema}, alerted_at_ms bigint")

    def writer(self) -> DataStreamWriter:
        # Union the running totals with the batch's clicks so the handler can determine whether
        # the limit was reached in this batch, and by which click.
        clicks = self.clicks().select(*self._GROUP, "arrived_ms")
        totals = count_clicks(clicks, *self._GROUP)
        over_limit = totals.where(F.col("click_count") >= self.config.click_limit)
        return foreach_batch_writer(
            over_limit.unionByName(clicks, allowMissingColumns=True), self._alert
        )

    def _alert(self, batch_df: DataFrame, batch_id: int) -> None:
        limit = self.config.click_limit
        is_total = F.col("click_count").isNotNull()
        with cached(batch_df):
            totals = self._totals.upsert(batch_df.where(is_total), batch_id)
            clicks = batch_df.where(~is_total).drop("click_count")
            batch_counts = clicks.groupBy(*self._GROUP).agg(F.count("*").alias("added"))
            alerts = (
                top_n_per_group(clicks, self._GROUP, ["arrived_ms"], limit)
                .join(totals.join(batch_counts, self._GROUP), self._GROUP)
                .where(F.col("click_count") - F.col("added") + F.col("rank") == limit)
            )
            self.alerts.write(
                alerts.withColumnRenamed("arrived_ms", "alerted_at_ms"), batch_id
            )

    def result(self) -> DataFrame:
        return self._totals.read().join(self.alerts.read(), self._GROUP)


def stream_ad_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return click counts per ad, gender and age band."""
    return replay_archive(AudienceCounts, spark, data_dir)


def approx_ad_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct user count for each ad, per day and overall."""
    return replay_archive(ReachSketches, spark, data_dir)


def stream_ad_click_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's ad click bursts, separated by five minutes of inactivity."""
    return replay_archive(ClickBursts, spark, data_dir)


def stream_daily_click_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users who reached 100 clicks on one ad in a day, with the alert time."""
    return replay_archive(DailyClickAlerts, spark, data_dir)
