"""Test that skew-safe operators return the same results as their naive equivalents."""

import random
from collections import defaultdict
from itertools import combinations, product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shoptrail.operators import joins, pairs, paths, ranking, sequences
from shoptrail.operators.arrivals import split_by_arrival, split_by_delivery
from shoptrail.sources.files import read_table
from shoptrail.sources.schemas import ACTIONS, ADS_LOG
from tests.compare import collect_sorted_rows
from tests.tables import frame


@pytest.fixture(scope="module")
def timeline(spark):
    """Return events with distinct times per key, one hot key and highly skewed chunk sizes."""
    rng = random.Random(0)
    events = {(rng.choice("aaaabcdefg"), int(rng.gauss(0, 40))) for _ in range(400)}
    rows = [
        (key, time, time // 7, rng.choice([None, 1, 2, 9]))
        for key, time in sorted(events)
    ]
    return frame(spark, rows, "key string, time bigint, chunk bigint, value bigint")


ORDERED_WINDOW_PREFIX = "OVER (PARTITION BY key ORDER BY time"
PRECEDING_ROWS_WINDOW = (
    f"{ORDERED_WINDOW_PREFIX} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
)


@pytest.mark.parametrize("reach", [1, 3])
def test_with_lead_rows(timeline, reach):
    actual = sequences.with_lead_rows(timeline, "key", ["time"], ["time"], reach)
    offsets = range(1, reach + 1)
    assert collect_sorted_rows(
        actual.select("key", "time", *(f"next_{n}.time" for n in offsets))
    ) == collect_sorted_rows(
        timeline.selectExpr(
            "key",
            "time",
            *(f"lead(time, {n}) {ORDERED_WINDOW_PREFIX})" for n in offsets),
        )
    )


def test_with_sum_before(timeline):
    actual = sequences.with_sum_before(timeline, "key", ["time"], "sum", F.col("value"))
    assert collect_sorted_rows(actual) == collect_sorted_rows(
        timeline.selectExpr("*", f"coalesce(sum(value) {PRECEDING_ROWS_WINDOW}, 0)")
    )


def test_with_max_before(timeline):
    actual = sequences.with_max_before(timeline, "key", ["time"], "max", F.col("value"))
    assert collect_sorted_rows(actual) == collect_sorted_rows(
        timeline.selectExpr("*", f"max(value) {PRECEDING_ROWS_WINDOW}")
    )


def test_with_min_after(timeline):
    actual = sequences.with_min_after(timeline, "key", ["time"], "min", F.col("value"))
    following_window = (
        f"{ORDERED_WINDOW_PREFIX} ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)"
    )
    assert collect_sorted_rows(actual) == collect_sorted_rows(
        timeline.selectExpr("*", f"min(value) {following_window}")
    )


def test_with_lookback_matches_unchunked_range_window(timeline):
    def with_rolling_count(df, *keys):
        window = Window.partitionBy(*keys).orderBy("time").rangeBetween(-5, 0)
        return df.withColumn("recent", F.count("*").over(window))

    actual = with_rolling_count(
        sequences.with_lookback(timeline, "time", 8, 5), "key", "chunk"
    ).where("own")
    assert collect_sorted_rows(actual.drop("chunk", "own")) == collect_sorted_rows(
        with_rolling_count(timeline, "key").drop("chunk")
    )


def test_explode_range(spark):
    sizes = frame(spark, [(0,), (1,), (250_001,)], "size bigint")
    grouped = sequences.explode_range(sizes, F.col("size"), "n").groupBy("size")
    assert collect_sorted_rows(
        grouped.agg(F.count("n"), F.count_distinct("n"), F.min("n"), F.max("n"))
    ) == [(size, size, size, 1, size) for size in (1, 250_001)]


def test_match_pattern_prefixes_across_path_parts(spark):
    rng, pages = random.Random(3), [1, 11, -1, 2]
    parts = [
        (f"s{session}", chunk, rng.choices(pages, k=rng.randint(1, 3)))
        for session in range(30)
        for chunk in range(-1, rng.randint(0, 4))
    ]
    patterns = {tuple(rng.choices(pages, k=rng.randint(1, 5))) for _ in range(25)}
    expected = defaultdict(int)
    for session, _, part in parts:
        for page, pattern in product(part, patterns):
            expected[session, pattern] += pattern[expected[session, pattern] :][:1] == (
                page,
            )
    parts_df = frame(
        spark, parts, "session_id string, chunk bigint, pages array<bigint>"
    )
    for input_df in (parts_df, paths.merge_path_parts(parts_df, 4)):
        actual = collect_sorted_rows(
            paths.match_pattern_prefixes(input_df, sorted(patterns))
        )
        assert {
            (session, tuple(pattern)): n for session, pattern, n in actual
        } == expected


def test_global_rank_across_multiple_range_partitions(timeline, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    order_by = [F.desc("value"), "key", "time"]
    expected = timeline.withColumn(
        "rank", F.row_number().over(Window.orderBy(*order_by))
    )
    assert collect_sorted_rows(
        ranking.global_rank(timeline, order_by)
    ) == collect_sorted_rows(expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_above_broadcast_limit_matches_regular_join(
    spark, timeline, set_conf, how
):
    set_conf(joins.BROADCAST_LIMIT_SETTING, 10)
    facts = timeline.withColumn("key", F.nullif("key", F.lit("g"))).repartition(5)
    tags = [("a", 1), ("a", 2), ("b", 3), ("z", 4), (None, 5)]
    lookup = frame(spark, tags, "key string, tag int")
    assert not joins.fits_broadcast(lookup)
    actual = joins.lookup_join(facts, lookup, "key", how)
    assert collect_sorted_rows(actual) == collect_sorted_rows(
        facts.join(lookup, "key", how)
    )


def test_salted_join_distributes_identical_rows_across_partitions(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.adaptive.enabled", False)
    facts = spark.range(800, numPartitions=8).select((F.col("id") * 0).alias("key"))
    joined = joins.salted_join(facts, spark.range(3).toDF("key"), "key")
    partition_sizes = [
        row[1]
        for row in collect_sorted_rows(joined.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 800 and len(partition_sizes) > 1


def test_broadcast_size_estimate_includes_nested_strings(spark, set_conf):
    set_conf(joins.BROADCAST_LIMIT_SETTING, 1_000)
    small_df, large_df = (
        spark.sql(f"SELECT array(struct(repeat('x', {n}))) AS a") for n in (10, 2_000)
    )
    assert joins.fits_broadcast(small_df) and not joins.fits_broadcast(large_df)


@pytest.mark.parametrize("wanted", [0, 3, 1_500])
def test_filter_by_values_is_null_safe_for_short_and_long_lists(spark, wanted):
    value = F.nullif("id", F.lit(1)).alias("value")
    filtered = joins.filter_by_values(
        spark.range(2_000).select(value), spark.range(wanted).select(value)
    )
    assert collect_sorted_rows(filtered) == collect_sorted_rows(
        spark.range(wanted).select(value)
    )


@pytest.fixture(scope="module")
def groups_of() -> dict[int, set[int]]:
    """Map items to group sets perturbed from a few templates. Group 0 contains nearly all items."""
    rng = random.Random(2)
    templates = [{0, *rng.sample(range(60), rng.randint(1, 14))} for _ in range(12)]
    return {
        item: rng.choice(templates) ^ set(rng.sample(range(60), rng.randint(0, 2)))
        for item in range(300)
    }


def test_find_overlapping_pairs(spark, groups_of):
    weights = defaultdict(lambda: 1, {0: 2, 7: 3, 9: 2})
    rows = [
        (item, group, weights[group]) for item in groups_of for group in groups_of[item]
    ]
    memberships = pairs.get_shared_memberships(
        frame(spark, rows, "item int, group int, weight bigint")
    )
    overlaps = (
        (a, b, sum(weights[group] for group in groups_of[a] & groups_of[b]))
        for a, b in combinations(groups_of, 2)
    )
    assert collect_sorted_rows(pairs.find_overlapping_pairs(memberships, 3)) == [
        row for row in overlaps if row[2] >= 3
    ]


@pytest.mark.parametrize(("percent", "large_set"), [(80, 10_000), (50, 5)])
def test_find_similar_pairs(spark, groups_of, monkeypatch, percent, large_set):
    monkeypatch.setattr(pairs, "_LARGE_SET", large_set)
    rows = [
        (item, group, len(groups))
        for item, groups in groups_of.items()
        for group in groups
    ]
    actual = pairs.find_similar_pairs(
        frame(spark, rows, "item int, group int, set_size bigint"), percent
    )
    pair_sizes = (
        (a, b, len(groups_of[a] & groups_of[b]), len(groups_of[a] | groups_of[b]))
        for a, b in combinations(groups_of, 2)
    )
    assert collect_sorted_rows(actual) == [
        (a, b, intersection_size, intersection_size / union_size)
        for a, b, intersection_size, union_size in pair_sizes
        if intersection_size * 100 >= union_size * percent
    ]


def test_split_by_arrival_returns_all_rows_in_order(spark, awkward_dir):
    ad_log = read_table(spark, awkward_dir, ADS_LOG).select("arrived_at")
    assert [
        row
        for batch in split_by_arrival(ad_log, 3)
        for row in collect_sorted_rows(batch)
    ] == collect_sorted_rows(ad_log)


def test_split_by_delivery_keeps_each_delivery_in_one_batch(spark, awkward_dir):
    raw_actions = read_table(spark, awkward_dir, ACTIONS)
    batch_counts = [
        collect_sorted_rows(batch.groupBy("action_date").count())
        for batch in split_by_delivery(raw_actions, 3)
    ]
    assert all(batch_counts)
    delivery_counts = collect_sorted_rows(raw_actions.groupBy("action_date").count())
    assert sorted(sum(batch_counts, []), key=repr) == sorted(delivery_counts, key=repr)
