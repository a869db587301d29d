"""Full extracts of the published reports' intermediate tables, for analysts who need more than
top-N results. The ad tables also serve as batch baselines for reconciling the streaming output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.text import counts_json
from shoptrail.operators.actions import (
    explode_category_events,
    read_actions,
    parse_actions_in_range,
)
from shoptrail.operators.clicks import AREA_KEYS, CITY_KEYS, count_clicks, read_clicks
from shoptrail.operators.ranking import collect_in_order
from shoptrail.operators.steps import (
    build_page_transitions,
    build_page_steps,
    count_page_transitions,
)
from shoptrail.params import STANDARD_PARAMS_JSON, ReportParams
from shoptrail.plans.abuse import find_users_over_limit
from shoptrail.plans.ads import rank_area_ads
from shoptrail.plans.categories import count_category_actions, count_session_clicks
from shoptrail.plans.pages import count_page_visits
from shoptrail.sources.files import read_table
from shoptrail.sources.schemas import ACTIONS


def time_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classified actions within the default report date range."""
    params = ReportParams.from_json(STANDARD_PARAMS_JSON)
    actions = parse_actions_in_range(
        read_table(spark, data_dir, ACTIONS), params.start_at, params.end_before
    )
    return actions.select(
        "action_ts", "user_id", "session_id", "page_id", "action_type"
    )


def category_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count actions per category and action type."""
    events = explode_category_events(read_actions(spark, data_dir))
    return events.groupBy("category_id", "action_type").agg(
        F.count("*").alias("action_count")
    )


def category_action_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks, orders and payments per category."""
    return count_category_actions(read_actions(spark, data_dir))


def category_session_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per category and session."""
    return count_session_clicks(read_actions(spark, data_dir))


def page_visit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits per page."""
    return count_page_visits(read_actions(spark, data_dir))


def session_page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count direct page-to-page transitions per session."""
    transitions = build_page_transitions(
        build_page_steps(read_actions(spark, data_dir))
    )
    return count_page_transitions(
        transitions.where(F.col("to_page").isNotNull()), "session_id"
    )


def parse_ad_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archived ad log into typed click records."""
    return read_clicks(spark, data_dir)


def user_ad_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per user and ad without applying the blacklist."""
    return count_clicks(read_clicks(spark, data_dir), "user_id", "ad_id")


def threshold_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users whose archived clicks on any single ad reach the click limit."""
    return find_users_over_limit(user_ad_counts(spark, data_dir))


def date_area_city_ad_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per day, area, city and ad."""
    return count_clicks(read_clicks(spark, data_dir), *CITY_KEYS)


def date_area_ad_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per day, area and ad."""
    return count_clicks(read_clicks(spark, data_dir), *AREA_KEYS)


def top_ads_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three ads by clicks per day and area, as JSON for dashboards."""
    top_ads = collect_in_order("rank", "ad_id", "click_count")
    grouped_ads = rank_area_ads(date_area_ad_totals(spark, data_dir)).groupBy(
        "click_date", "area"
    )
    return grouped_ads.agg(counts_json(top_ads).alias("area_json"))
