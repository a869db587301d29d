"""Test that sketch estimates stay within their stated error bounds of the exact results."""

from collections import defaultdict
from itertools import product

from pyspark.sql import functions as F

from shoptrail.models import sketches
from shoptrail.operators.bloom import build_bloom_filter, probe_bloom_filter
from shoptrail.streaming.audience import approx_ad_reach
from tests.compare import collect_sorted_rows, fetch_sql_rows


def test_reach_estimates_are_within_error_bounds(spark, sample_dir):
    exact_rows = fetch_sql_rows(
        sample_dir,
        "SELECT ad_id, coalesce(click_date::VARCHAR, 'all'), count(*), count(DISTINCT user_id) "
        "FROM clicks GROUP BY ad_id, ROLLUP (click_date) ORDER BY ALL",
    )
    rows = collect_sorted_rows(approx_ad_reach(spark, sample_dir))
    assert [row[:3] for row in rows] == [row[:3] for row in exact_rows]
    assert all(
        abs(row[3] - exact[3]) <= max(2, 0.05 * exact[3])
        for row, exact in zip(rows, exact_rows)
    )


def test_duration_quantiles_are_within_rank_error_bounds(spark, sample_dir):
    durations = dict(
        fetch_sql_rows(
            sample_dir,
            "SELECT day, list(seconds) FROM ("
            "SELECT min(ts)::DATE AS day, date_diff('second', min(ts), max(ts)) AS seconds "
            "FROM session_rows GROUP BY session_id) GROUP BY day",
        )
    )
    rows = collect_sorted_rows(sketches.approx_session_quantiles(spark, sample_dir))
    assert [row[:2] for row in rows] == list(product(sorted(durations), (50, 90, 99)))
    for day, percentile, count, estimate in rows:
        assert count == len(durations[day]) and estimate in durations[day]
        assert (
            sum(value < estimate for value in durations[day]) * 100
            <= (percentile + 1) * count
        )
        assert (
            sum(value <= estimate for value in durations[day]) * 100
            >= (percentile - 1) * count
        )


def test_finds_heavy_hitters_when_cardinality_far_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    hot_product_id = (
        F.when(row_id % 3 == 0, -2)
        .when(row_id % 1500 < 5, -3)
        .when(row_id % 1500 == 7, -4)
    )
    product_id = hot_product_id.otherwise(row_id).alias("click_product_id")
    clicks = spark.range(60_000, numPartitions=7).select(product_id)
    assert collect_sorted_rows(sketches.find_heavy_hitter_products(clicks)) == [
        (-3, 120),
        (-2, 20_000),
    ]


def test_overlap_of_small_audiences_is_exact(spark, awkward_dir):
    audiences = defaultdict(set)
    statement = "SELECT click_category_id, user_id FROM actions WHERE kind = 'click'"
    for category, user in fetch_sql_rows(awkward_dir, statement):
        audiences[category].add(user)
    assert collect_sorted_rows(
        sketches.approx_category_overlap(spark, awkward_dir)
    ) == sorted(
        (a, b, len(audiences[a] & audiences[b]))
        for a in audiences
        for b in audiences
        if a < b
    )


def test_overlap_of_audiences_exceeding_sketch_capacity(spark):
    user_id = F.col("id")
    audiences = {1: user_id < 90_000, 2: user_id >= 30_000, 3: user_id >= 90_000}
    categories = F.array(
        *(F.when(is_member, category) for category, is_member in audiences.items())
    )
    clicks = spark.range(100_000).select(
        user_id.alias("user_id"),
        F.explode(F.array_compact(categories)).alias("click_category_id"),
        F.lit(True).alias("is_click"),
    )
    sketches_df = sketches.audience_sketches(clicks)
    assert sketches_df.agg(F.max(F.length("users"))).first()[0] < 128 * 1024
    estimates = [
        row[2]
        for row in collect_sorted_rows(sketches.estimate_audience_overlaps(sketches_df))
    ]
    assert all(
        abs(estimate - exact) <= 3_000
        for estimate, exact in zip(estimates, (60_000, 0, 10_000))
    )


def test_blacklist_screen_has_no_false_negatives_and_few_false_positives(
    spark, sample_dir
):
    exact_rows = fetch_sql_rows(
        sample_dir,
        "SELECT user_id, count(*), user_id IN (FROM blocked_users) FROM clicks "
        "GROUP BY user_id ORDER BY user_id",
    )
    rows = collect_sorted_rows(sketches.approx_blacklist_screen(spark, sample_dir))
    assert [row[:2] for row in rows] == [row[:2] for row in exact_rows]
    assert all(row[2] for row, exact in zip(rows, exact_rows) if exact[2])
    assert sum(
        row[2] != exact[2] for row, exact in zip(rows, exact_rows)
    ) <= 0.015 * len(rows)


def test_bloom_filter_size_and_false_positives(spark):
    keys = spark.range(120_000).select("id", F.col("id").cast("string").alias("key"))
    bloom_filter = build_bloom_filter(keys.where("id < 20000"), "key")
    assert bloom_filter.agg(F.sum(F.length("value") + 1)).first()[0] <= 4 * 20_000
    probe_results = probe_bloom_filter(keys, "key", bloom_filter, "maybe").groupBy(
        F.col("id") < 20_000
    )
    (_, false_positives), (_, true_positives) = collect_sorted_rows(
        probe_results.agg(F.count_if("maybe"))
    )
    assert true_positives == 20_000 and false_positives < 1_000


def test_empty_bloom_filter_matches_no_keys(spark):
    keys = spark.range(5).select(F.col("id").cast("string").alias("key"))
    bloom_filter = build_bloom_filter(keys.limit(0), "key")
    assert (
        probe_bloom_filter(keys, "key", bloom_filter, "maybe").where("maybe").isEmpty()
    )
