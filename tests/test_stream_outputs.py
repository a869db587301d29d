"""Tests for the per-batch output of the streaming jobs. All log lines are synthetic."""

import os
import time
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from shoptrail.functions.times import HOUR_MS, MINUTE_MS
from shoptrail.sources import keyvalue
from shoptrail.sources.schemas import ACTIONS, ADS_LOG, BLOCKED_USERS, COUNTERS, USERS
from shoptrail.streaming import audience, blacklist, ingest, orders, shop, trends
from shoptrail.streaming.job import StreamJob, stop_queries
from shoptrail.streaming.replay import replay
from tests.compare import collect_sorted_rows
from tests.tables import make_action, frame, make_ad_message, write_tables


def publish(job: StreamJob, arrival_ms: int, *lines: str) -> None:
    messages = [
        make_ad_message(message_id, arrival_ms, line)
        for message_id, line in enumerate(lines)
    ]
    job.config.ad_topic(job.spark).publish(
        frame(job.spark, messages, ADS_LOG).coalesce(1)
    )


def send(job: StreamJob, arrival_ms: int, *lines: str) -> None:
    """Publish ad log lines with the same arrival time and process them as one micro-batch."""
    publish(job, arrival_ms, *lines)
    job.run()


def run_batch(job: StreamJob, *actions: tuple) -> None:
    """Publish actions and process them as one micro-batch."""
    job.config.action_feed(job.spark).publish(
        frame(job.spark, list(actions), ACTIONS).coalesce(1)
    )
    job.run()


def stored(job: StreamJob, hash_name: str) -> dict[str, str]:
    return dict(collect_sorted_rows(job.store.entries(hash_name)))


def users(job: StreamJob, *user_ids: str):
    return frame(job.spark, [(user_id,) for user_id in user_ids], BLOCKED_USERS)


def test_ban_takes_effect_after_time_slot_ends_even_if_slot_spans_batches(
    spark, configure, either_store
):
    job = blacklist.Blacklist(spark, configure(click_limit=2))
    send(job, 5_000, "1 a c u 1", "1 a c u 1", "1 a c v 1")
    send(job, 9_999, "1 a c u 1", "1 a c u 2")
    send(job, 10_000, "1 a c u 2", "1 a c v 2")
    assert stored(job, keyvalue.USER_AD_HASH) == {
        "u:1": "3",
        "u:2": "1",
        "v:1": "1",
        "v:2": "1",
    }
    assert collect_sorted_rows(job.store.members(keyvalue.BLACKLIST_SET)) == [("u",)]


@pytest.mark.parametrize(
    ("count_on", "counter"), [(True, (100, True)), (False, (1, False))]
)
def test_stored_counters_count_toward_ban_only_when_enabled(
    spark, configure, count_on, counter
):
    job = blacklist.Blacklist(spark, configure(count_on_from_store=count_on))
    job.store.put(frame(spark, [(keyvalue.USER_AD_HASH, "u:1", "99")], COUNTERS))
    send(job, 0, "1 a c u 1", "1 a c v 1")
    assert collect_sorted_rows(job.result()) == [
        ("u", "1", *counter),
        ("v", "1", 1, False),
    ]
    assert stored(job, keyvalue.USER_AD_HASH) == {"u:1": "100", "v:1": "1"}


def test_replay_uses_existing_blacklist_without_modifying_live_store(spark, configure):
    lines = ["1 a c u 1"] * 60 + ["1 a c listed 1"]
    config = configure(
        {ADS_LOG: [make_ad_message(1, 5_000 * i, line) for i, line in enumerate(lines)]}
    )
    live_store = config.store(spark)
    blacklist.ban_users(live_store, frame(spark, [("listed",)], BLOCKED_USERS))
    assert collect_sorted_rows(replay(blacklist.Blacklist, spark, config)) == [
        ("u", "1", 60, False)
    ]
    dashboard_df = replay(blacklist.FilteredAdDashboard, spark, config)
    assert collect_sorted_rows(dashboard_df) == [(date(1970, 1, 1), "a", "1", 60, 1)]
    assert collect_sorted_rows(live_store.export()) == []
    assert collect_sorted_rows(live_store.members(keyvalue.BLACKLIST_SET)) == [
        ("listed",)
    ]


def test_join_replicates_only_hot_user_orders_and_keeps_hot_users_on_restart(
    spark, configure
):
    job = orders.ClickOrderJoin(spark, configure(hot_users=[1], hot_user_tasks=5))
    ordered_at = "1970-01-01 00:00:01"
    order_rows = [
        make_action("s", 1, ordered_at, user_id=user_id, order_category_ids="1")
        for user_id in (1, 2)
    ]
    job.config.action_feed(spark).publish(frame(spark, order_rows, ACTIONS))
    queries = job.start()
    for query in queries:
        query.awaitTermination()
    assert queries[0].lastProgress.stateOperators[0].numRowsTotal == 2 * (5 + 1)
    resumed_job = orders.ClickOrderJoin(spark, replace(job.config, hot_users=[2]))
    send(resumed_job, 0, *["0 a c 1 x", "0 a c 2 x"] * 9)
    assert collect_sorted_rows(resumed_job.result().groupBy("user_id").count()) == [
        (1, 9),
        (2, 9),
    ]


def test_running_job_applies_manual_blacklist_updates_in_next_batch(spark, configure):
    job = blacklist.Blacklist(spark, configure(run_once=False, trigger_seconds=0.1))
    blacklist.ban_users(job.store, users(job, "pardoned"))
    queries = job.start()
    try:
        publish(job, 0, "1 a c pardoned 1", "1 a c caught 1")
        queries[0].processAllAvailable()
        blacklist.lift_bans(job.store, users(job, "pardoned"))
        blacklist.ban_users(job.store, users(job, "caught"))
        publish(job, 1, "1 a c pardoned 2", "1 a c caught 2")
        queries[0].processAllAvailable()
    finally:
        stop_queries(queries)
    assert collect_sorted_rows(job.result()) == [
        ("caught", "1", 1, True),
        ("pardoned", "2", 1, False),
    ]


def test_filter_reloads_the_blacklist_for_each_batch(spark, configure):
    job = blacklist.BlockedUserFilter(spark, configure())
    send(job, 0, "1 a c 7 1")
    blacklist.ban_users(job.store, users(job, "7"))
    send(job, 0, "2 a c 7 1", "2 a c 07 1")
    assert collect_sorted_rows(job.result().select("click_ms", "user_id")) == [
        (1, "7"),
        (2, "07"),
    ]


def test_dashboard_publishes_three_outputs_from_the_same_clicks(spark, configure):
    job = blacklist.FilteredAdDashboard(spark, configure(click_limit=2))
    send(job, 0, "1 a c u 1", "1 a d u 1", "1 a c v 2")
    send(job, 5_000, "1 a c u 3", "1 a d w 2", "1 a d x 2")
    assert collect_sorted_rows(job.store.members(keyvalue.BLACKLIST_SET)) == [("u",)]
    assert sum(map(int, stored(job, keyvalue.CITY_TOTALS_HASH).values())) == 5
    assert stored(job, "top3_ads_per_day:1970-01-01") == {"a": '{"2":3,"1":2}'}


def test_dashboard_sums_city_counts_with_colliding_hash_fields(spark, configure):
    job = blacklist.FilteredAdDashboard(spark, configure())
    send(job, 0, "1 x:y z u 1", "1 x:y z u 1", "1 x y:z u 1")
    assert stored(job, keyvalue.CITY_TOTALS_HASH) == {"1970-01-01:x:y:z:1": "3"}


@pytest.mark.parametrize(
    ("refresh_seconds", "expected"),
    [(600, [("1", "f", 30, 2)]), (0, [("1", "f", 30, 1), ("1", "f", 40, 1)])],
)
def test_audience_loads_users_once_per_refresh_interval(
    spark, configure, refresh_seconds, expected
):
    config = configure(
        run_once=False, trigger_seconds=0.1, refresh_seconds=refresh_seconds
    )
    job = audience.AudienceCounts(spark, config)
    queries = job.start()
    try:
        for age in (39, 40):
            write_tables(
                Path(config.data_dir), {USERS: [(7, "login", "name", age, None, "f")]}
            )
            publish(job, 0, "1 a c 7 1")
            queries[0].processAllAvailable()
    finally:
        stop_queries(queries)
        job.close()
    assert collect_sorted_rows(job.result()) == expected


def test_trend_drops_expired_points_and_defers_future_points(spark, configure):
    job = trends.ClickTrend(spark, configure())
    send(job, 0, "not a click")
    send(
        job,
        105_000,
        "101000 a c u 1",
        "90000 a c u 1",
        "50000 a c u 2",
        "115000 a c u 3",
    )
    assert stored(job, keyvalue.TREND_HASH) == {
        "1": '{"90000":1,"100000":1}',
        "2": '{"50000":1}',
    }
    send(job, 150_000, "100000 a c u 1")
    assert stored(job, keyvalue.TREND_HASH) == {
        "1": '{"100000":2}',
        "3": '{"110000":1}',
    }


def test_trend_reads_every_five_seconds_and_publishes_every_ten(spark, configure):
    query_specs = trends.ClickTrend(spark, configure(run_once=False)).parts()
    trigger_intervals = {name: seconds for name, (_, seconds) in query_specs.items()}
    assert trigger_intervals == {"main": 5, "quarantine": 5, "publisher": 10}


def test_running_trend_publishes_last_batch_without_further_input(spark, configure):
    config = configure(run_once=False, trigger_seconds=0.1, publish_seconds=0.5)
    job = trends.ClickTrend(spark, config)
    publish(job, 5_000, "1000 a c u 1")
    queries = job.start()
    deadline = time.monotonic() + 120
    try:
        while (
            not (points := stored(job, keyvalue.TREND_HASH))
            and time.monotonic() < deadline
        ):
            time.sleep(0.5)
    finally:
        stop_queries(queries)
    assert points == {"1": '{"0":1}'}


def test_closed_hourly_window_is_published_once_and_evicted_from_state(
    spark, configure
):
    job = trends.LateClickRouter(spark, configure())
    window_close_ms = HOUR_MS + 10 * MINUTE_MS
    send(job, window_close_ms - 1, "5 a c u 1")
    assert collect_sorted_rows(job.closed_hours.read()) == []
    send(job, window_close_ms, "6 a c u 1", f"{HOUR_MS} a c u 1")
    send(job, window_close_ms - 2, "7 a c u 1")
    assert collect_sorted_rows(job.closed_hours.read()) == [(0, "1", 1)]
    assert collect_sorted_rows(job.open_hours.read()) == [(HOUR_MS, "1", 1)]
    assert collect_sorted_rows(job.late_clicks.read().select("click_ms")) == [
        (6,),
        (7,),
    ]


def test_alert_is_appended_in_batch_that_reaches_click_limit(spark, configure):
    job = audience.DailyClickAlerts(spark, configure(click_limit=2))
    for arrival_ms in (10, 20, 30):
        send(job, arrival_ms, "1 a c u 1")
    expected_alerts = [(date(1970, 1, 1), "u", "1", 20)]
    assert (
        collect_sorted_rows(job.alerts.batch(1))
        == collect_sorted_rows(job.alerts.read())
        == expected_alerts
    )


def test_start_at_latest_skips_backlog_and_reads_new_files_regardless_of_mtime(
    spark, configure, tmp_path
):
    (tmp_path / "back log.log").write_text("1 a c early 1\n")
    config = configure(topic_dir=str(tmp_path), topic_format="text", start_at="latest")
    job = ingest.AdLogIngest(spark, config)
    job.run()
    (tmp_path / "staged long ago.log").write_text("2 a c u 1\n2 a\n")
    os.utime(tmp_path / "staged long ago.log", (0, time.time() - 30 * 86_400))
    job.run()
    send(job, 0, "3 华北 c v 1")
    assert collect_sorted_rows(job.result().select("status", "area", "user_id")) == [
        ("ok", "a", "u"),
        ("ok", "华北", "v"),
        ("too_short", None, None),
    ]


def test_strict_ingest_fails_on_malformed_line_and_stops_all_queries(spark, configure):
    job = ingest.AdLogIngest(spark, configure(strict=True))
    send(job, 0, "1 a c u 1")
    assert (
        spark.read.parquet(job.folder("clicks", "click_date=1970-01-01")).count() == 1
    )
    with pytest.raises(
        StreamingQueryException, match="malformed ad message 0: empty_field"
    ):
        send(job, 0, "1 a  u 1")
    assert not spark.streams.active


def test_late_action_splits_existing_page_transition(spark, configure):
    job = shop.LivePageConversion(spark, configure())
    run_batch(
        job,
        make_action("s", 1, "2024-03-04 10:00:00"),
        make_action("s", 2, "2024-03-06 10:00:00"),
    )
    assert stored(job, keyvalue.CONVERSION_HASH) == {"1-2": "100"}
    run_batch(
        job,
        make_action("s", 9, "2024-03-05 10:00:00"),
        make_action("s", 3, "2024-03-06 10:00:00"),
    )
    assert stored(job, keyvalue.CONVERSION_HASH) == {"2-3": "100"}


def test_late_payment_retracts_unpaid_order_alert(spark, configure):
    job = orders.UnpaidOrders(spark, configure())
    order_times = [datetime(2024, 3, 4, 10, 29, second) for second in (58, 59)]
    run_batch(
        job,
        *(
            make_action("s", 5, str(ordered_at), order_category_ids="1")
            for ordered_at in order_times
        ),
    )
    now = F.expr("TIMESTAMP_NTZ '2024-03-04 10:59:59'")
    assert job.result().count() == 2 and job.overdue(now).count() == 1
    run_batch(job, make_action("s", 6, "2024-03-04 10:59:59", pay_category_ids="2"))
    assert collect_sorted_rows(job.result()) == [("s", order_times[0], 1)]
