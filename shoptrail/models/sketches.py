"""Approximate queries using sketches whose size is independent of the log size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.config import JobConfig
from shoptrail.functions.times import from_epoch_seconds
from shoptrail.operators.actions import read_actions, parse_actions
from shoptrail.operators.bloom import build_bloom_filter, probe_bloom_filter
from shoptrail.operators.clicks import count_clicks, parse_clicks
from shoptrail.operators.pairs import join_within_groups
from shoptrail.operators.steps import filter_product_clicks, compute_session_spans
from shoptrail.plans.categories import filter_category_clicks
from shoptrail.session import materialize
from shoptrail.sources.files import write_run_output
from shoptrail.sources.schemas import ACTIONS, ADS_LOG, BLOCKED_USERS

PERCENTILES = (50, 90, 99)
HEAVY_HITTER_DIVISOR = 500

# The relative rank error of an estimated percentile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1_000

# 2**13 hashes: about 64 KB per category, for a standard error of about 1.1%.
AUDIENCE_SKETCH_BITS = 13
_SKETCHES_PER_BLOCK = 16


def estimate_duration_quantiles(
    actions: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate session duration percentiles by session start day."""
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx("duration_seconds", quantiles, _QUANTILE_ACCURACY)
    percentile_estimates = F.arrays_zip(F.lit(list(percentiles)), "estimates")
    return (
        compute_session_spans(actions)
        .groupBy(
            from_epoch_seconds(F.col("first_second")).cast("date").alias("start_day")
        )
        .agg(F.count("*").alias("session_count"), estimates.alias("estimates"))
        .select(
            "*", F.inline(percentile_estimates).alias("percentile", "duration_estimate")
        )
        .select("start_day", "percentile", "session_count", "duration_estimate")
    )


def find_heavy_hitter_products(
    actions: DataFrame, divisor: int = HEAVY_HITTER_DIVISOR
) -> DataFrame:
    """Find the products that receive at least ``1 / divisor`` of all product clicks.

    The first pass uses ``2 * divisor`` counters and has no false negatives. The second counts only
    those candidates, so the counts are exact without keeping a counter for every product.
    """
    clicks = filter_product_clicks(actions).select("product_id")
    candidates = clicks.freqItems(["product_id"], 0.5 / divisor).first()[0]
    candidate_id = F.when(F.col("product_id").isin(candidates), F.col("product_id"))
    counts = materialize(
        clicks.groupBy(candidate_id).count().toDF("product_id", "click_estimate")
    )
    total_clicks = counts.agg(F.sum("click_estimate")).first()[0]
    return counts.dropna().where(
        F.col("click_estimate") * divisor >= F.lit(total_clicks)
    )


def audience_sketches(actions: DataFrame) -> DataFrame:
    """Build a theta sketch, ``users``, of the users who clicked each category."""
    sketch = F.theta_sketch_agg("user_id", AUDIENCE_SKETCH_BITS).alias("users")
    return filter_category_clicks(actions).groupBy("category_id").agg(sketch)


def estimate_audience_overlaps(sketches: DataFrame) -> DataFrame:
    """Estimate the number of users shared by each category pair by intersecting their sketches."""
    members = sketches.select(
        F.col("category_id").alias("item"),
        F.lit(0).alias("group"),
        F.lit(max(sketches.count(), 1)).alias("group_size"),
        "users",
    )
    overlap_estimate = F.theta_sketch_estimate(
        F.theta_intersection("a.users", "b.users")
    )
    return (
        join_within_groups(members, members, _SKETCHES_PER_BLOCK)
        .where(F.col("a.item") < F.col("b.item"))
        .select("a.item", "b.item", overlap_estimate)
        .toDF("category_a", "category_b", "shared_estimate")
    )


def store_audience_sketches(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Write one audience sketch per category and estimate overlaps from the stored sketches."""
    sketches = audience_sketches(parse_actions(config.input_table(spark, ACTIONS)))
    return estimate_audience_overlaps(
        write_run_output(sketches, config.task_folder("audience_sketches"))
    )


def export_blacklist_filter(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Write the blacklist as a Bloom filter for ad servers and probe it for each clicking user."""
    output_dir = config.task_folder("blacklist_filter")
    filter_lines = build_bloom_filter(
        config.input_table(spark, BLOCKED_USERS), "user_id"
    )
    filter_lines.write.mode("overwrite").text(output_dir)
    users = count_clicks(parse_clicks(config.input_table(spark, ADS_LOG)), "user_id")
    return probe_bloom_filter(
        users, "user_id", spark.read.text(output_dir), "maybe_blocked"
    )


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of session duration per day."""
    return estimate_duration_quantiles(read_actions(spark, data_dir))


def approx_hot_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that receive at least 1/500 of all product clicks."""
    return find_heavy_hitter_products(read_actions(spark, data_dir))


def approx_category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of users shared by each pair of categories."""
    return store_audience_sketches(spark, JobConfig.standalone(spark, data_dir))


def approx_blacklist_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each user who clicked an ad against a Bloom filter of the blacklist."""
    return export_blacklist_filter(spark, JobConfig.standalone(spark, data_dir))
