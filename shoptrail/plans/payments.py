"""Payment analytics: order-to-payment delay and product abandonment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.numbers import sum_if
from shoptrail.functions.times import from_epoch_seconds
from shoptrail.operators.actions import (
    ORDER,
    PAY,
    filter_session_actions,
    is_kind,
    action_count_aggs,
    explode_product_events,
    read_actions,
)
from shoptrail.operators.histograms import compute_duration_stats
from shoptrail.operators.sequences import with_min_after
from shoptrail.operators.steps import action_second, with_chunk
from shoptrail.session import materialize

PAY_WITHIN_SECONDS = 1_800


def filter_checkout_actions(actions: DataFrame) -> DataFrame:
    """Keep orders and payments that belong to a session, and add the ``second`` column."""
    return filter_session_actions(actions.where(is_kind(ORDER) | is_kind(PAY))).select(
        "*", action_second()
    )


def compute_payment_delays(
    actions: DataFrame, slow_threshold: int = PAY_WITHIN_SECONDS
) -> DataFrame:
    """Compute daily statistics for the uncapped delay from an order to its session's next payment.

    ``slow_orders`` counts delays over ``slow_threshold`` seconds; a few can dominate the mean.
    """
    second = F.col("second")
    counts_per_second = (
        filter_checkout_actions(actions)
        .groupBy("session_id", second)
        .agg(*action_count_aggs())
    )
    payment_second = F.when(F.col("pay_count") > 0, second)
    delays = (
        with_min_after(
            with_chunk(materialize(counts_per_second)),
            "session_id",
            ["second"],
            "later",
            payment_second,
        )
        .withColumn("seconds", F.coalesce(payment_second, "later") - second)
        .where((F.col("order_count") > 0) & F.col("seconds").isNotNull())
        .withColumn("order_day", from_epoch_seconds(second).cast("date"))
    )
    slow_order_count = sum_if(F.col("seconds") > slow_threshold, "weight").alias(
        "slow_orders"
    )
    return compute_duration_stats(
        delays, "order_day", "order_count", "paid_orders", slow_order_count
    )


def compute_product_abandonment(actions: DataFrame) -> DataFrame:
    """Count the sessions that order each product and how many of them never go on to pay for it."""
    session_products = (
        explode_product_events(filter_checkout_actions(actions))
        .groupBy("session_id", "product_id")
        .agg(
            F.min(F.when(is_kind(ORDER), F.col("second"))).alias("ordered"),
            F.max(F.when(is_kind(PAY), F.col("second"))).alias("paid"),
        )
        .where(F.col("ordered").isNotNull())
    )
    abandoned_count = F.count("*") - F.count_if(F.col("paid") >= F.col("ordered"))
    return session_products.groupBy("product_id").agg(
        F.count("*").alias("ordered_sessions"),
        abandoned_count.alias("abandoned_sessions"),
        (abandoned_count / F.count("*")).alias("abandon_rate"),
    )


def order_payment_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily payment delay statistics for paid orders, to help detect a slow checkout."""
    return compute_payment_delays(read_actions(spark, data_dir))


def product_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how often each product is ordered but not paid for."""
    return compute_product_abandonment(read_actions(spark, data_dir))
