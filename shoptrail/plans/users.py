"""User analytics: visits, activity profiles, retention and active user counts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.functions.times import from_epoch_seconds
from shoptrail.operators.actions import (
    COUNT_COLUMNS,
    action_count_aggs,
    action_total_aggs,
    read_actions,
    session_id_or_null,
    filter_valid_time,
)
from shoptrail.operators.clicks import count_clicks
from shoptrail.operators.dimensions import with_area
from shoptrail.operators.ranking import max_by_weight
from shoptrail.operators.sequences import aggregate_activity_buckets, sessionize_buckets
from shoptrail.operators.steps import action_second
from shoptrail.plans.categories import filter_category_clicks
from shoptrail.session import materialize
from shoptrail.sources.files import read_table
from shoptrail.sources.schemas import CITIES, USERS

VISIT_GAP_SECONDS = 1_800
WEEK_DAYS = 7


def sessionize_visits(
    actions: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS
) -> DataFrame:
    """Sessionize each user's actions into visits, splitting on inactivity over ``gap_seconds``."""
    events = filter_valid_time(actions).select(
        "user_id", action_second(), session_id_or_null()
    )
    buckets = materialize(
        aggregate_activity_buckets(
            events, "user_id", F.col("second"), gap_seconds, "session_id"
        )
    )
    return sessionize_buckets(buckets, "user_id", gap_seconds, "session_id").select(
        "user_id",
        F.col("spell").cast("int").alias("visit_number"),
        from_epoch_seconds(F.col("first")).alias("started_at"),
        from_epoch_seconds(F.col("last")).alias("ended_at"),
        F.col("row_count").alias("step_count"),
        F.col("tag_count").alias("session_count"),
    )


def build_activity_profiles(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Return counts, last action time and favourite category per registered user, active or not."""
    activity = (
        filter_valid_time(actions)
        .groupBy("user_id", session_id_or_null(), "action_day")
        .agg(*action_count_aggs(), F.max("action_ts").alias("last_action_at"))
        .groupBy("user_id")
        .agg(
            F.count_distinct("session_id").alias("session_count"),
            F.count_distinct("action_day").alias("active_days"),
            *action_total_aggs(),
            F.max("last_action_at").alias("last_action_at"),
        )
    )
    favourite_categories = (
        count_clicks(
            filter_category_clicks(filter_valid_time(actions)), "user_id", "category_id"
        )
        .groupBy("user_id")
        .agg(max_by_weight("category_id", "click_count").alias("favourite_category_id"))
    )
    return (
        users.select("user_id")
        .join(activity, "user_id", "left")
        .join(favourite_categories, "user_id", "left")
        .fillna(0, ["session_count", "active_days", *COUNT_COLUMNS])
    )


def compute_retention_cohorts(actions: DataFrame) -> DataFrame:
    """Compute active users and retention by cohort (first active day) and day offset."""
    cohorts = (
        filter_valid_time(actions)
        .select("user_id", "action_day")
        .distinct()
        .withColumn(
            "cohort_day", F.min("action_day").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            "cohort_day", F.datediff("action_day", "cohort_day").alias("day_offset")
        )
        .agg(F.count("*").alias("active_users"))
    )
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_day"))
    return cohorts.withColumns(
        {"cohort_size": cohort_size, "retention": F.col("active_users") / cohort_size}
    )


def active_users(
    actions: DataFrame, cities: DataFrame, window_days: int = WEEK_DAYS
) -> DataFrame:
    """Compute exact daily and rolling weekly active users per area.

    Each active day starts an interval lasting ``window_days`` or until the user's next active day,
    if sooner. A user's intervals in an area never overlap, so no distinct count is needed.
    """
    daily_activity = (
        filter_valid_time(actions).select("city_id", "user_id", "action_day").distinct()
    )
    user_window = Window.partitionBy("area", "user_id").orderBy("action_day")
    next_active_day = F.lead("action_day").over(user_window)
    interval_days = F.least(
        F.datediff(next_active_day, "action_day"), F.lit(window_days)
    )
    user_counts = (
        with_area(daily_activity, cities)
        .select("area", "action_day", interval_days.alias("cover"))
        .where(F.col("cover") > 0)
        .groupBy("area", "action_day", "cover")
        .count()
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.col("cover") - 1)))
        .groupBy("area", F.date_add("action_day", "offset").alias("action_day"))
        .agg(
            F.sum(F.when(F.col("offset") == 0, F.col("count"))).alias("daily_users"),
            F.sum("count").alias("weekly_users"),
        )
        .where(F.col("daily_users").isNotNull())
    )
    return user_counts.withColumn(
        "stickiness", F.col("daily_users") / F.col("weekly_users")
    )


def user_gap_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's visits, sessionized with a 30-minute inactivity timeout."""
    return sessionize_visits(read_actions(spark, data_dir))


def user_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registered user's activity counts, last action time and favourite category."""
    return build_activity_profiles(
        read_actions(spark, data_dir), read_table(spark, data_dir, USERS)
    )


def user_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return day-N retention for each daily cohort of new users."""
    return compute_retention_cohorts(read_actions(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily and rolling seven-day active users per area."""
    return active_users(
        read_actions(spark, data_dir), read_table(spark, data_dir, CITIES)
    )
