"""Reports on archived ad clicks: trends, reach, spikes and feed health."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.functions.numbers import floor_to, sum_if
from shoptrail.functions.times import HOUR_MS, MINUTE_MS
from shoptrail.operators.clicks import (
    click_time_ms,
    count_clicks,
    is_click,
    click_count_sort_order,
    read_clicks,
)
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.ranking import collect_in_order, top_n_per_group
from shoptrail.params import CLICK_LIMIT
from shoptrail.plans.abuse import find_users_over_limit
from shoptrail.session import materialize
from shoptrail.sources.files import read_table
from shoptrail.sources.schemas import ADS_LOG, BLOCKED_USERS

BUCKET_MS = 10_000
TREND_POINTS = 6
TOP_ADS = 3

SPIKE_MIN_CLICKS = 10
SPIKE_FACTOR = 4
BASELINE_HOURS = 24


def count_clicks_by_bucket(clicks: DataFrame, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Return the ``click_count`` per ad and time bucket."""
    bucket = floor_to(F.col("click_ms"), bucket_ms).alias("bucket_start_ms")
    return count_clicks(clicks, "ad_id", bucket)


def click_hour() -> Column:
    """Return a click's event time truncated to the UTC hour, as ``hour_start_ms``."""
    return floor_to(F.col("click_ms"), HOUR_MS).alias("hour_start_ms")


def rank_area_ads(totals: DataFrame, n: int = TOP_ADS) -> DataFrame:
    """Return the top ``n`` ads by ``click_count`` for each day and area."""
    return top_n_per_group(
        totals, ["click_date", "area"], click_count_sort_order("ad_id"), n
    )


def get_latest_trend_points(
    bucket_counts: DataFrame, n: int = TREND_POINTS
) -> DataFrame:
    """Return each ad's latest ``n`` bucket starts and counts as parallel arrays, oldest first."""
    points = collect_in_order("bucket_start_ms", "bucket_start_ms", "click_count")
    return (
        top_n_per_group(bucket_counts, ["ad_id"], [F.desc("bucket_start_ms")], n)
        .groupBy("ad_id")
        .agg(
            points["bucket_start_ms"].alias("bucket_starts_ms"),
            points["click_count"].alias("click_counts"),
        )
    )


def compute_reach_and_frequency(
    clicks: DataFrame, blocked_users: DataFrame, limit: int = CLICK_LIMIT
) -> DataFrame:
    """Count each ad's unique users, repeat users, and clicks from blocked or over-limit users."""
    user_ad_counts = materialize(count_clicks(clicks, "user_id", "ad_id"))
    abusers = (
        find_users_over_limit(user_ad_counts, limit)
        .union(blocked_users.select("user_id"))
        .distinct()
    )
    abuser_clicks = sum_if(F.col("abuser"), "click_count")
    return (
        lookup_join(
            user_ad_counts, abusers.withColumn("abuser", F.lit(True)), "user_id", "left"
        )
        .groupBy("ad_id")
        .agg(
            F.sum("click_count").alias("click_count"),
            F.count("*").alias("user_count"),
            F.count_if(F.col("click_count") > 1).alias("repeat_users"),
            F.max("click_count").alias("max_user_clicks"),
            abuser_clicks.alias("abuser_clicks"),
            (abuser_clicks / F.sum("click_count")).alias("abuser_share"),
        )
    )


def detect_hourly_spikes(
    clicks: DataFrame, min_clicks: int = SPIKE_MIN_CLICKS, factor: int = SPIKE_FACTOR
) -> DataFrame:
    """Find hours in which an ad's clicks reach ``factor`` times its prior 24-hour mean."""
    baseline_window = (
        Window.partitionBy("ad_id")
        .orderBy("hour_start_ms")
        .rangeBetween(-BASELINE_HOURS * HOUR_MS, -HOUR_MS)
    )
    click_count = F.col("click_count")
    baseline_total = F.col("earlier")
    return (
        count_clicks(clicks, "ad_id", click_hour())
        .withColumn("earlier", F.zeroifnull(F.sum("click_count").over(baseline_window)))
        .where(
            (click_count >= min_clicks)
            & (click_count * BASELINE_HOURS >= baseline_total * factor)
        )
        .select(
            "ad_id",
            "hour_start_ms",
            click_count,
            (baseline_total / BASELINE_HOURS).alias("baseline"),
        )
    )


def compute_feed_health(
    messages: DataFrame, late_threshold_ms: int = MINUTE_MS
) -> DataFrame:
    """Compute volume, redeliveries, malformed rows and click lag per arrival hour."""
    arrived_ms = F.unix_millis("arrived_at")
    lag = F.col("lag")
    return (
        messages.withColumn("lag", F.when(is_click(), arrived_ms - click_time_ms()))
        .groupBy(floor_to(arrived_ms, HOUR_MS).alias("hour_start_ms"))
        .agg(
            F.count("*").alias("row_count"),
            (F.count("*") - F.count_distinct("message_id")).alias("redelivered_rows"),
            F.count_if(lag.isNull()).alias("malformed_rows"),
            F.count_if(lag > late_threshold_ms).alias("late_clicks"),
            F.count_if(lag < 0).alias("future_clicks"),
            F.max(lag).alias("max_lag_ms"),
        )
    )


def latest_trend_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ad's six most recent non-empty 10-second buckets."""
    return get_latest_trend_points(count_clicks_by_bucket(read_clicks(spark, data_dir)))


def ad_reach_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ad's reach, repeat users and share of clicks from abusers."""
    blocked_users = read_table(spark, data_dir, BLOCKED_USERS)
    return compute_reach_and_frequency(read_clicks(spark, data_dir), blocked_users)


def ad_hourly_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ad's hourly click spikes relative to its previous 24 hours."""
    return detect_hourly_spikes(read_clicks(spark, data_dir))


def ad_log_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ad feed's hourly volume, redeliveries, malformed rows and lag."""
    return compute_feed_health(read_table(spark, data_dir, ADS_LOG))
