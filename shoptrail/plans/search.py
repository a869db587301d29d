"""Search analytics: top keywords, click and order attribution, and query reformulations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.text import normalize_keyword
from shoptrail.operators.actions import (
    CLICK,
    filter_session_actions,
    is_kind,
    action_count_aggs,
    read_actions,
    filter_valid_time,
)
from shoptrail.operators.ranking import top_n_per_group
from shoptrail.operators.sequences import with_lead_rows, with_max_before
from shoptrail.operators.steps import action_second, with_chunk
from shoptrail.session import materialize

TOP_KEYWORDS = 10
TOP_REFORMULATIONS = 3


def searches(actions: DataFrame) -> DataFrame:
    """Keep actions of any type with a non-blank search term, and add its normalized ``keyword``."""
    search_actions = actions.where(F.trim("search_keyword") != "")
    return search_actions.withColumn("keyword", normalize_keyword("search_keyword"))


def daily_top_keywords(actions: DataFrame, n: int = TOP_KEYWORDS) -> DataFrame:
    """Return the ``n`` most searched keywords per day, with their distinct user counts."""
    counts = (
        searches(filter_valid_time(actions))
        .groupBy("action_day", "keyword")
        .agg(
            F.count("*").alias("search_count"),
            F.count_distinct("user_id").alias("user_count"),
        )
    )
    return top_n_per_group(
        counts, ["action_day"], [F.desc("search_count"), F.asc("keyword")], n
    )


def _aggregate_by_session_second(actions: DataFrame) -> DataFrame:
    """Return action counts and the lexicographically first ``keyword`` per session and second."""
    min_keyword = F.min(normalize_keyword("search_keyword")).alias("keyword")
    by_session_second = filter_session_actions(actions).groupBy(
        "session_id", action_second()
    )
    return with_chunk(by_session_second.agg(min_keyword, *action_count_aggs()))


def keyword_attribution(actions: DataFrame) -> DataFrame:
    """Count searches, clicks and orders per keyword, using last-touch attribution within a session.

    Only searches from an earlier second get credit; ties go to the lexicographically first keyword.
    """
    counts_per_second = materialize(_aggregate_by_session_second(actions))
    search_event = F.when(F.col("keyword").isNotNull(), F.struct("second", "keyword"))
    attributed_counts = (
        with_max_before(
            counts_per_second, "session_id", ["second"], "latest", search_event
        )
        .groupBy(F.col("latest.keyword").alias("keyword"))
        .agg(
            F.sum("click_count").alias("click_count"),
            F.sum("order_count").alias("order_count"),
        )
    )
    by_keyword = searches(filter_session_actions(actions)).groupBy("keyword")
    search_counts = by_keyword.agg(F.count("*").alias("search_count"))
    return search_counts.join(attributed_counts, "keyword", "left").fillna(0)


def top_reformulations(actions: DataFrame, n: int = TOP_REFORMULATIONS) -> DataFrame:
    """Return each keyword's top ``n`` reformulations (no click in between), by session count.

    There is no time limit. Within one second, searches sort by keyword and precede clicks.
    """
    keyword = normalize_keyword("search_keyword")
    search_event = F.struct(F.lit(False).alias("is_click"), keyword.alias("keyword"))
    click_event = F.struct(
        F.lit(True).alias("is_click"), F.lit(None).cast("string").alias("keyword")
    )
    event_array = F.array(
        F.when(keyword.isNotNull(), search_event), F.when(is_kind(CLICK), click_event)
    )
    events = (
        filter_session_actions(
            actions.where(is_kind(CLICK) | F.col("search_keyword").isNotNull())
        )
        .select("session_id", action_second(), F.inline(event_array))
        .where(F.col("is_click").isNotNull())
        .distinct()
    )
    sort_columns = ["second", "is_click", "keyword"]
    counts = (
        with_lead_rows(with_chunk(events), "session_id", sort_columns, ["keyword"])
        .where(F.col("next_1.keyword") != F.col("keyword"))
        .groupBy("keyword", F.col("next_1.keyword").alias("next_keyword"))
        .agg(F.count_distinct("session_id").alias("session_count"))
    )
    return top_n_per_group(
        counts, ["keyword"], [F.desc("session_count"), "next_keyword"], n
    )


def search_keyword_daily_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most searched keywords per day, normalizing case and whitespace."""
    return daily_top_keywords(read_actions(spark, data_dir))


def search_click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clicks and orders attributed to each search keyword."""
    return keyword_attribution(read_actions(spark, data_dir))


def search_reformulations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keywords visitors try after a search with no clicks, as synonym candidates."""
    return top_reformulations(read_actions(spark, data_dir))
