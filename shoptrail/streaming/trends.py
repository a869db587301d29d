"""Windowed ad click counts: buckets, sliding windows, one-minute trends and final hourly totals."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shoptrail.config import JobConfig
from shoptrail.functions.text import counts_json
from shoptrail.functions.times import HOUR_MS, MINUTE_MS
from shoptrail.operators.clicks import count_clicks
from shoptrail.plans.ads import BUCKET_MS, count_clicks_by_bucket, click_hour
from shoptrail.session import cached
from shoptrail.sources.keyvalue import TREND_HASH, to_hash_entries
from shoptrail.streaming.job import StreamJob, foreach_batch_writer
from shoptrail.streaming.replay import replay_archive
from shoptrail.streaming.state import ArrivalClock, OpenKeyCounts

WINDOW_MS = MINUTE_MS
GRACE_PERIOD_MS = 10 * MINUTE_MS


class BucketCounts(StreamJob):
    """Maintains the full history of click counts per ad and 10-second bucket."""

    name = "ad_bucket_counts"

    def __init__(self, spark: SparkSession, config: JobConfig):
        super().__init__(spark, config)
        schema = "ad_id string, bucket_start_ms bigint, click_count bigint"
        self._buckets = self.upsert_table(
            "buckets", schema, ["bucket_start_ms", "ad_id"]
        )

    def writer(self) -> DataStreamWriter:
        return foreach_batch_writer(
            count_clicks_by_bucket(self.clicks()), self._buckets.upsert
        )

    def result(self) -> DataFrame:
        return self._buckets.read()


class SlidingWindowCounts(StreamJob):
    """Maintains click counts per ad in 60-second windows that slide by 10 seconds."""

    name = "ad_sliding_window_counts"
    trigger_seconds = 10

    def __init__(self, spark: SparkSession, config: JobConfig):
        super().__init__(spark, config)
        schema = "ad_id string, window_start_ms bigint, click_count bigint"
        self._windows = self.upsert_table(
            "windows", schema, ["window_start_ms", "ad_id"]
        )

    def writer(self) -> DataStreamWriter:
        window = F.window(
            F.timestamp_millis("click_ms"),
            f"{WINDOW_MS} milliseconds",
            f"{BUCKET_MS} milliseconds",
        )
        windowed = self.clicks().select("ad_id", window)
        window_start = F.unix_millis("window.start").alias("window_start_ms")
        return foreach_batch_writer(
            count_clicks(windowed, "ad_id", window_start), self._windows.upsert
        )

    def result(self) -> DataFrame:
        return self._windows.read()


class ClickTrend(StreamJob):
    """Publishes each ad's last minute of clicks as a JSON map of bucket to count, oldest first.

    The window ends with the bucket containing the latest arrival time. Older buckets are evicted
    from the state and the store, and future-dated buckets are held until the window reaches them.

    Each batch upserts the series into a table. A separate query publishes that table to the store
    every ``publish_seconds``, so the last batch is published even if no further data arrives.
    """

    name = "ad_click_trend"

    def __init__(self, spark: SparkSession, config: JobConfig):
        super().__init__(spark, config)
        self._clock = ArrivalClock(self)
        self._buckets = OpenKeyCounts(self, "ad_id string, bucket_start_ms bigint")
        self._series = self.state_table(
            "series", "ad_id string, points string", ["ad_id"]
        )
        self._refreshes, self._published = 0, None

    def parts(self) -> dict[str, tuple[DataStreamWriter, float]]:
        queries = super().parts()
        if not self.config.run_once:
            ticks = self.spark.readStream.load(
                format="rate-micro-batch", rowsPerBatch=1
            )
            publisher = foreach_batch_writer(ticks, lambda *_: self._publish())
            queries["publisher"] = publisher, self.config.publish_seconds
        return queries

    def close(self) -> None:
        self._publish()

    def writer(self) -> DataStreamWriter:
        return foreach_batch_writer(
            self.clicks().select("ad_id", "click_ms", "arrived_ms"), self._refresh
        )

    def _refresh(self, clicks: DataFrame, batch_id: int) -> None:
        bucket = F.col("bucket_start_ms")
        with cached(clicks):
            now_ms = self._clock.advance(clicks, batch_id).now_ms
            if now_ms is None:
                return
            end_ms = now_ms - now_ms % BUCKET_MS + BUCKET_MS
            start_ms = end_ms - WINDOW_MS
            recent_counts = count_clicks_by_bucket(
                clicks.where(F.col("click_ms") >= start_ms)
            )
            expired = self._buckets.update(recent_counts, bucket < start_ms, batch_id)
        point = F.when(
            (bucket >= start_ms) & (bucket < end_ms), F.struct(bucket, "click_count")
        )
        series = (
            self._buckets.read()
            .unionByName(expired)
            .groupBy("ad_id")
            .agg(F.sort_array(F.collect_list(point)).alias("points"))
        )
        points_json = F.when(F.size("points") > 0, counts_json("points"))
        self._series.upsert(series.withColumn("points", points_json), batch_id)
        self._refreshes += 1

    def _publish(self) -> None:
        """Publish the series if they were refreshed, deleting the fields of ads with no points."""
        refresh_count = self._refreshes
        if refresh_count != self._published:
            series = self._series.read()
            self.store.put(
                to_hash_entries(series, TREND_HASH, F.col("ad_id"), F.col("points"))
            )
            self._published = refresh_count

    def result(self) -> DataFrame:
        points = F.explode(F.from_json("hash_value", "map<string, bigint>"))
        return (
            self.store.entries(TREND_HASH)
            .select("hash_field", points)
            .toDF("ad_id", "bucket_start_ms", "click_count")
            .withColumn("bucket_start_ms", F.col("bucket_start_ms").cast("bigint"))
        )


def _is_hour_closed(time_ms: Column) -> Column:
    return F.coalesce(
        time_ms >= F.col("hour_start_ms") + HOUR_MS + GRACE_PERIOD_MS, F.lit(False)
    )


class LateClickRouter(StreamJob):
    """Publishes each hour's counts once, after a ten-minute grace period.

    Clicks that arrive later are routed to ``late_clicks``. So is a click that arrived on time but
    is read after its hour was published, which can happen when a topic partition lags.
    """

    name = "stream_late_click_routing"
    needs_arrival_order = True

    def __init__(self, spark: SparkSession, config: JobConfig):
        super().__init__(spark, config)
        key_schema = "hour_start_ms bigint, ad_id string"
        self._clock = ArrivalClock(self)
        self.open_hours = OpenKeyCounts(self, key_schema)
        self.closed_hours = self.append_table(
            "closed", f"{key_schema}, click_count bigint"
        )
        self.late_clicks = self.append_table(
            "late",
            f"{key_schema}, message_id bigint, arrived_ms bigint, "
            "click_ms bigint, area string, city string, user_id string",
        )

    def writer(self) -> DataStreamWriter:
        return foreach_batch_writer(
            self.clicks().select("*", click_hour()), self._route
        )

    def _route(self, clicks: DataFrame, batch_id: int) -> None:
        with cached(clicks):
            before_ms, now_ms = self._clock.advance(clicks, batch_id)
            is_late = _is_hour_closed(F.greatest("arrived_ms", F.lit(before_ms)))
            self.late_clicks.write(clicks.where(is_late), batch_id)
            on_time_counts = count_clicks(
                clicks.where(~is_late), "hour_start_ms", "ad_id"
            )
            closed_counts = self.open_hours.update(
                on_time_counts, _is_hour_closed(F.lit(now_ms)), batch_id
            )
        self.closed_hours.write(closed_counts, batch_id)

    def result(self) -> DataFrame:
        keys = ["hour_start_ms", "ad_id"]
        on_time_counts = self.closed_hours.read().unionByName(self.open_hours.read())
        late_counts = count_clicks(self.late_clicks.read(), *keys)
        return (
            on_time_counts.withColumnRenamed("click_count", "on_time_clicks")
            .join(
                late_counts.withColumnRenamed("click_count", "late_clicks"),
                keys,
                "full",
            )
            .fillna(0)
        )


def ad_bucket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return click counts per ad and 10-second bucket."""
    return replay_archive(BucketCounts, spark, data_dir)


def ad_sliding_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return click counts per ad in 60-second windows that slide by 10 seconds."""
    return replay_archive(SlidingWindowCounts, spark, data_dir)


def ad_click_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return click counts per ad over the last minute of the log, in 10-second buckets."""
    return replay_archive(ClickTrend, spark, data_dir)


def stream_late_click_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return on-time and late (after the hour closed) click counts per hour and ad."""
    return replay_archive(LateClickRouter, spark, data_dir)
