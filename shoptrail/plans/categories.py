"""Reports on clicks, orders and payments by product category."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.functions.numbers import floor_div, sum_if
from shoptrail.functions.text import compose_key, counts_json
from shoptrail.operators.actions import (
    CLICK,
    ORDER,
    PAY,
    explode_category_events,
    has_session,
    filter_session_actions,
    is_kind,
    action_count_aggs,
    action_total_aggs,
    activity_sort_order,
    read_actions,
    filter_valid_time,
)
from shoptrail.operators.clicks import count_clicks, click_count_sort_order
from shoptrail.operators.dimensions import SEGMENT_COLUMNS, with_segment
from shoptrail.operators.joins import filter_by_values
from shoptrail.operators.ranking import (
    collect_in_order,
    global_rank,
    top_n,
    top_n_per_group,
)
from shoptrail.operators.sequences import CHUNK
from shoptrail.operators.steps import action_second, with_chunk
from shoptrail.sources.files import read_table
from shoptrail.sources.schemas import USERS

TOP_CATEGORIES = 10
TOP_SESSIONS = 10
CRAWLER_ROWS_PER_MINUTE = 30


def count_category_actions(actions: DataFrame, *keys: Column | str) -> DataFrame:
    """Count clicks, orders and payments by ``keys`` and category in a single pass."""
    return (
        explode_category_events(actions)
        .groupBy(*keys, "category_id")
        .agg(*action_count_aggs())
    )


def filter_category_clicks(actions: DataFrame) -> DataFrame:
    """Filter to click actions and rename ``click_category_id`` to ``category_id``."""
    return actions.where(is_kind(CLICK)).withColumnRenamed(
        "click_category_id", "category_id"
    )


def rank_categories(counts: DataFrame, n: int = TOP_CATEGORIES) -> DataFrame:
    """Return the top ``n`` rows of ``count_category_actions`` by clicks, orders, then payments."""
    return top_n(counts, activity_sort_order("category_id"), n)


def rank_sessions(counts: DataFrame, n: int = TOP_SESSIONS) -> DataFrame:
    """Return the top ``n`` sessions by ``click_count`` in each category."""
    return top_n_per_group(
        counts, ["category_id"], click_count_sort_order("session_id"), n
    )


def count_session_clicks(actions: DataFrame) -> DataFrame:
    """Return the ``click_count`` per category and session."""
    return count_clicks(
        filter_category_clicks(actions).where(has_session()),
        "category_id",
        "session_id",
    )


def top_sessions(
    actions: DataFrame, categories: DataFrame, n: int = TOP_SESSIONS
) -> DataFrame:
    """Return the top ``n`` sessions by clicks for each of the given categories."""
    category_ids = categories.select(F.col("category_id").alias("click_category_id"))
    return rank_sessions(
        count_session_clicks(filter_by_values(actions, category_ids)), n
    )


def build_daily_histograms(actions: DataFrame) -> DataFrame:
    """Build a JSON histogram per day with keys like ``7_click``. Merge days by summing counts."""
    grouped_events = explode_category_events(filter_valid_time(actions)).groupBy(
        "action_day", "category_id", "action_type"
    )
    key = compose_key("category_id", "action_type", separator="_")
    return (
        grouped_events.count()
        .withColumn("key", key)
        .groupBy("action_day")
        .agg(
            F.count("*").alias("key_count"),
            F.sum("count").alias("total_count"),
            counts_json(collect_in_order("key", "key", "count")).alias(
                "histogram_json"
            ),
        )
    )


def compute_rank_changes(actions: DataFrame) -> DataFrame:
    """Compare each category's daily click rank with its rank on the previous calendar day."""
    rank_window = Window.partitionBy("action_day").orderBy(
        *click_count_sort_order("category_id")
    )
    previous_day_window = (
        Window.partitionBy("category_id")
        .orderBy(F.unix_date("action_day"))
        .rangeBetween(-1, -1)
    )
    return (
        count_clicks(
            filter_category_clicks(filter_valid_time(actions)),
            "action_day",
            "category_id",
        )
        .withColumn("rank", F.row_number().over(rank_window))
        .withColumn("previous_rank", F.max("rank").over(previous_day_window))
        .withColumn("places_gained", F.col("previous_rank") - F.col("rank"))
    )


def top_categories_by_segment(
    actions: DataFrame, users: DataFrame, n: int = TOP_CATEGORIES
) -> DataFrame:
    """Return the top ``n`` categories for each gender and age band.

    Pre-aggregating by user avoids join skew by reducing the guest account to one row per category.
    """
    user_counts = with_segment(count_category_actions(actions, "user_id"), users)
    segment_totals = user_counts.groupBy(*SEGMENT_COLUMNS, "category_id").agg(
        *action_total_aggs()
    )
    return top_n_per_group(
        segment_totals, SEGMENT_COLUMNS, activity_sort_order("category_id"), n
    )


def detect_crawler_sessions(
    actions: DataFrame, rows_per_minute: int = CRAWLER_ROWS_PER_MINUTE
) -> DataFrame:
    """Return sessions with at least ``rows_per_minute`` actions in any calendar minute."""
    minute_counts = (
        filter_session_actions(actions)
        .groupBy("session_id", floor_div(action_second(), 60))
        .count()
    )
    return (
        minute_counts.where(F.col("count") >= rows_per_minute)
        .select("session_id")
        .distinct()
    )


def top_categories_without_crawlers(
    actions: DataFrame, n: int = TOP_CATEGORIES
) -> DataFrame:
    """Return the top ``n`` categories by non-crawler clicks, along with their overall rank."""
    crawlers = detect_crawler_sessions(actions).withColumn("crawler", F.lit(True))
    totals = (
        count_clicks(filter_category_clicks(actions), "session_id", "category_id")
        .join(crawlers, "session_id", "left")
        .groupBy("category_id")
        .agg(
            sum_if(F.col("crawler").isNull(), "click_count").alias("clean_clicks"),
            F.sum("click_count").alias("all_clicks"),
        )
    )
    ranked = global_rank(
        totals, [F.desc("all_clicks"), F.asc("category_id")], "all_rank"
    )
    return top_n(ranked, [F.desc("clean_clicks"), F.asc("category_id")], n).select(
        "category_id",
        "clean_clicks",
        F.col("rank").alias("clean_rank"),
        "all_clicks",
        F.col("all_rank").cast("int"),
    )


def compute_purchase_funnel(actions: DataFrame) -> DataFrame:
    """Count sessions per category at each successive funnel stage: click, order and payment."""

    def event_second(action_type: str) -> Column:
        return F.when(is_kind(action_type), F.col("second"))

    group_keys = ["session_id", "category_id"]
    events = with_chunk(
        explode_category_events(
            filter_session_actions(actions).select("*", action_second())
        )
    )
    chunk_times = events.groupBy(*group_keys, CHUNK).agg(
        F.min(event_second(CLICK)).alias("clicked"),
        F.collect_set(event_second(ORDER)).alias("orders"),
        F.max(event_second(PAY)).alias("paid"),
    )
    orders_after_click = F.filter("orders", lambda second: second >= F.col("clicked"))
    session_times = (
        chunk_times.withColumn(
            "clicked", F.min("clicked").over(Window.partitionBy(*group_keys))
        )
        .where(F.col("clicked").isNotNull())
        .groupBy(*group_keys)
        .agg(
            F.min(F.array_min(orders_after_click)).alias("ordered"),
            F.max("paid").alias("paid"),
        )
    )
    return session_times.groupBy("category_id").agg(
        F.count("*").alias("clicked_sessions"),
        F.count("ordered").alias("ordered_sessions"),
        F.count_if(F.col("paid") >= F.col("ordered")).alias("paid_sessions"),
    )


def category_action_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a mergeable daily histogram of actions across all categories."""
    return build_daily_histograms(read_actions(spark, data_dir))


def category_rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day-over-day change in each category's click rank."""
    return compute_rank_changes(read_actions(spark, data_dir))


def category_top10_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten categories for each gender and age band."""
    return top_categories_by_segment(
        read_actions(spark, data_dir), read_table(spark, data_dir, USERS)
    )


def category_top10_without_crawlers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten categories by clicks, excluding crawler sessions."""
    return top_categories_without_crawlers(read_actions(spark, data_dir))


def category_purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session counts for each category's click, order and payment funnel."""
    return compute_purchase_funnel(read_actions(spark, data_dir))
