"""Attribution of orders to preceding ad clicks.

Clicks and orders are unioned into one timeline per user to avoid a click-to-order range join.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.numbers import floor_div
from shoptrail.functions.times import DAY_MS, MINUTE_MS, SECOND_MS
from shoptrail.operators.actions import ORDER, is_kind, read_actions, filter_valid_time
from shoptrail.operators.clicks import count_clicks, read_clicks, sum_clicks
from shoptrail.operators.sequences import CHUNK, with_max_before, with_sum_before
from shoptrail.operators.steps import action_second
from shoptrail.session import materialize

_CHUNK_MS = 10 * MINUTE_MS

# Use decimals so order shares cancel exactly when added to and later subtracted from a running sum.
_SHARE_TYPE = "decimal(26, 14)"


def get_order_times(actions: DataFrame) -> DataFrame:
    """Return each order's ``user_id`` (cast to string to match the ad log) and ``order_ms``."""
    return filter_valid_time(actions.where(is_kind(ORDER))).select(
        F.col("user_id").cast("string"), (action_second() * SECOND_MS).alias("order_ms")
    )


def _build_attribution_events(clicks: DataFrame, actions: DataFrame) -> DataFrame:
    """Union per-ad ``click_count`` rows and ``orders`` rows, both grouped by user and ``ms``."""
    click_events = count_clicks(
        clicks, "user_id", F.col("click_ms").alias("ms"), "ad_id"
    )
    order_events = (
        get_order_times(actions)
        .groupBy("user_id", F.col("order_ms").alias("ms"))
        .agg(F.count("*").alias("orders"))
    )
    return materialize(click_events.unionByName(order_events, allowMissingColumns=True))


def _with_chunk(events: DataFrame) -> DataFrame:
    return events.withColumn(CHUNK, floor_div(F.col("ms"), _CHUNK_MS))


def last_click_attribution(
    clicks: DataFrame, actions: DataFrame, lookback_ms: int = DAY_MS
) -> DataFrame:
    """Attribute each order to the buyer's last ad click in the preceding ``lookback_ms``."""
    events = _build_attribution_events(clicks, actions)
    timeline = events.groupBy("user_id", "ms").agg(
        F.min("ad_id").alias("ad_id"), F.sum("orders").alias("orders")
    )
    click = F.when(F.col("ad_id").isNotNull(), F.struct("ms", "ad_id"))
    last_click = F.coalesce(click, "earlier")
    attributed_orders = (
        with_max_before(_with_chunk(timeline), "user_id", ["ms"], "earlier", click)
        .where(
            F.col("orders").isNotNull()
            & (F.col("ms") - last_click["ms"] <= lookback_ms)
        )
        .groupBy(last_click["ad_id"].alias("ad_id"))
        .agg(
            F.sum("orders").alias("order_count"),
            F.count_distinct("user_id").alias("buyer_count"),
        )
    )
    ad_click_counts = sum_clicks(events.where(F.col("ad_id").isNotNull()), "ad_id")
    return ad_click_counts.join(attributed_orders, "ad_id", "left").fillna(0)


def _with_active_interval_total(
    points: DataFrame,
    intervals: DataFrame,
    start_ms: Column,
    end_ms: Column,
    value: Column,
) -> DataFrame:
    """Add ``total``: the sum of ``value`` over the user's closed intervals covering each point."""
    deltas = F.stack(F.lit(2), start_ms, value, end_ms + 1, -value).alias(
        "ms", "change"
    )
    timeline = points.unionByName(
        intervals.select("user_id", deltas), allowMissingColumns=True
    )
    is_point = F.col("change").isNull()
    sort_order = ["ms", is_point]
    running_totals = with_sum_before(
        _with_chunk(timeline), "user_id", sort_order, "total", F.col("change")
    )
    return running_totals.where(is_point)


def linear_attribution(
    clicks: DataFrame, actions: DataFrame, lookback_ms: int = DAY_MS
) -> DataFrame:
    """Split each order's credit equally among the buyer's clicks in the preceding ``lookback_ms``.

    One running sum counts the clicks in each order's lookback window, and a second totals the
    order shares attributed to each click.
    """
    events = _build_attribution_events(clicks, actions)
    ms = F.col("ms")
    click_count = F.col("click_count")
    click_events = events.where(click_count.isNotNull())
    order_events = events.where(click_count.isNull())
    touchpoint_counts = _with_active_interval_total(
        order_events, click_events, ms, ms + lookback_ms, click_count
    )
    share = (F.col("orders") / F.col("total")).cast(_SHARE_TYPE).alias("share")
    order_shares = materialize(
        touchpoint_counts.where(F.col("total") > 0).select("user_id", ms, share)
    )
    return (
        _with_active_interval_total(
            click_events, order_shares, ms - lookback_ms, ms, F.col("share")
        )
        .groupBy("ad_id")
        .agg(
            F.sum(click_count).alias("click_count"),
            F.sum(F.col("total").cast("double") * click_count).alias("credited_orders"),
        )
    )


def ad_order_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders per ad using last-click attribution with a 24-hour lookback."""
    return last_click_attribution(
        read_clicks(spark, data_dir), read_actions(spark, data_dir)
    )


def ad_linear_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders per ad using linear attribution with a 24-hour lookback."""
    return linear_attribution(
        read_clicks(spark, data_dir), read_actions(spark, data_dir)
    )
