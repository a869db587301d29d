"""Click abuse detection and click limit simulation on the archived ad log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.functions.numbers import floor_to
from shoptrail.functions.times import MINUTE_MS
from shoptrail.operators.clicks import count_clicks, read_clicks
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.ranking import top_n_per_group
from shoptrail.operators.sequences import CHUNK, with_lookback
from shoptrail.params import CLICK_LIMIT
from shoptrail.session import materialize
from shoptrail.sources.files import read_table
from shoptrail.sources.schemas import BLOCKED_USERS

SLOT_MS = 5_000
CANDIDATE_CLICK_LIMITS = (10, 25, 50, 100, 200, 400)

_CHUNK_MS = 10 * MINUTE_MS


def arrival_slot() -> Column:
    """Return a click's 5-second arrival ``slot``. A ban takes effect at the end of its slot."""
    return floor_to(F.col("arrived_ms"), SLOT_MS).alias("slot")


def find_users_over_limit(
    click_counts: DataFrame, limit: int = CLICK_LIMIT
) -> DataFrame:
    """Return users whose ``click_count`` on any ad is at least ``limit``."""
    return (
        click_counts.where(F.col("click_count") >= limit).select("user_id").distinct()
    )


def compute_abuse_signals(clicks: DataFrame, window_ms: int = MINUTE_MS) -> DataFrame:
    """Compute per-user total, top-ad and peak ``window_ms`` clicks, plus rapid area changes."""
    click_counts = count_clicks(clicks, "user_id", "click_ms", "area")
    chunk_window = Window.partitionBy("user_id", CHUNK)

    def cumulative_clicks(offset_ms: int) -> Column:
        frame = chunk_window.orderBy("click_ms").rangeBetween(
            Window.unboundedPreceding, offset_ms
        )
        return F.zeroifnull(F.sum("click_count").over(frame))

    # Subtracting two running sums takes one pass; Spark would recompute a sliding frame per row.
    rolling_clicks = cumulative_clicks(0) - cumulative_clicks(-window_ms)
    previous = F.lag(F.struct("click_ms", "area")).over(
        chunk_window.orderBy("click_ms", "area")
    )
    gap_ms = F.col("click_ms") - previous["click_ms"]
    is_area_hop = (previous["area"] != F.col("area")) & (gap_ms <= window_ms)
    velocity_stats = (
        with_lookback(click_counts, "click_ms", max(_CHUNK_MS, window_ms), window_ms)
        .withColumns({"hop": is_area_hop, "in_span": rolling_clicks})
        .where("own")
        .groupBy("user_id")
        .agg(
            F.max("in_span").alias("peak_minute_clicks"),
            F.count_if("hop").alias("area_hops"),
        )
    )
    volume_stats = (
        count_clicks(clicks, "user_id", "ad_id")
        .groupBy("user_id")
        .agg(
            F.sum("click_count").alias("click_count"),
            F.max("click_count").alias("top_ad_clicks"),
        )
    )
    return volume_stats.join(velocity_stats, "user_id")


def sweep_click_limits(
    clicks: DataFrame,
    blocked_users: DataFrame,
    limits: Sequence[int] = CANDIDATE_CLICK_LIMITS,
) -> DataFrame:
    """Simulate each click limit from an empty blacklist, counting banned users, known abusers
    among them, and dropped clicks. Limits that ban no users report zeros.

    A ban depends only on a user's first clicks on each ad, so one pass evaluates all limits.
    """
    click_slots = clicks.select("user_id", "ad_id", arrival_slot())
    bans = materialize(
        top_n_per_group(click_slots, ["user_id", "ad_id"], ["slot"], max(limits))
        .where(F.col("rank").isin(*limits))
        .groupBy("user_id", F.col("rank").alias("click_limit"))
        .agg(F.min("slot").alias("last_slot"))
    )
    limit_stats = (
        lookup_join(click_slots, bans, "user_id")
        .groupBy("user_id", "click_limit")
        .agg(F.count_if(F.col("slot") > F.col("last_slot")).alias("dropped"))
        .join(blocked_users.withColumn("listed", F.lit(True)), "user_id", "left")
        .groupBy("click_limit")
        .agg(
            F.count("*").alias("banned_users"),
            F.count("listed").alias("listed_users"),
            F.sum("dropped").alias("dropped_clicks"),
        )
    )
    all_limits = clicks.sparkSession.range(1).select(
        F.explode(F.lit(list(limits))).alias("click_limit")
    )
    return all_limits.join(limit_stats, "click_limit", "left").fillna(0)


def ad_abuse_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-user click abuse signals that a fixed limit would miss."""
    return compute_abuse_signals(read_clicks(spark, data_dir))


def blacklist_limit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users banned and clicks dropped under each candidate click limit."""
    return sweep_click_limits(
        read_clicks(spark, data_dir), read_table(spark, data_dir, BLOCKED_USERS)
    )
