"""Tests for the dashboard's per-batch read volume and click filtering. All log lines are synthetic."""

from shoptrail.sources.keyvalue import BLACKLIST_SET, CITY_TOTALS_HASH, USER_AD_HASH
from shoptrail.sources.schemas import ADS_LOG, COUNTERS
from shoptrail.streaming.blacklist import FilteredAdDashboard, ban_users, lift_bans
from tests.compare import collect_sorted_rows
from tests.tables import frame, make_ad_message
from tests.test_stream_outputs import publish, send, stored, users
from tests.workload import measured


def test_reads_only_banned_users_from_store(spark, configure):
    job = FilteredAdDashboard(spark, configure(click_limit=2))
    lines = [f"1 a c u{i} 1" for i in range(5_000)] + ["1 a c bot 1"] * 2
    publish(job, 0, *lines)
    with measured(spark) as metrics:
        job.run()
    assert stored(job, CITY_TOTALS_HASH) == {"1970-01-01:a:c:1": "5002"}
    assert stored(job, USER_AD_HASH) == {f"u{i}:1": "1" for i in range(5_000)} | {
        "bot:1": "2"
    }
    assert collect_sorted_rows(job.store.members(BLACKLIST_SET)) == [("bot",)]
    # The topic is scanned once each for the quarantine, the running totals and the clicks.
    assert len(lines) <= metrics.read_rows < 3.1 * len(lines)


def test_handles_duplicate_malformed_and_undated_messages(spark, configure):
    job = FilteredAdDashboard(spark, configure(click_limit=3))
    send(job, 0, None, "")
    assert collect_sorted_rows(job.result()) == []
    # A click without an arrival time counts towards the limit, but is not published.
    undated = [(1, None, "1 a c u 1"), (2, None, "1 a c u 1"), (3, None, "1 a c w 1")]
    dated = [make_ad_message(4, 0, "1 a c u 1"), make_ad_message(5, 5_000, "1 a c u 2")]
    duplicates = [make_ad_message(6, 0, "1 a d v 1")] * 2
    job.config.ad_topic(spark).publish(
        frame(spark, undated + dated + duplicates, ADS_LOG)
    )
    job.run()
    assert stored(job, USER_AD_HASH) == {"u:1": "1", "v:1": "2"}
    assert stored(job, CITY_TOTALS_HASH) == {
        "1970-01-01:a:c:1": "1",
        "1970-01-01:a:d:1": "2",
    }
    assert collect_sorted_rows(job.store.members(BLACKLIST_SET)) == [("u",)]
    assert job.quarantined().count() == 2


def test_dropped_clicks_are_not_counted_after_ban_is_lifted(
    spark, configure, either_store
):
    job = FilteredAdDashboard(spark, configure(click_limit=3))
    ban_users(job.store, users(job, "u"))
    send(job, 0, "1 a c u 1", "1 a c u 1", "1 a c v 1")
    lift_bans(job.store, users(job, "u"))
    send(job, 5_000, *["1 a c u 1", "1 a c v 1"] * 2)
    assert stored(job, USER_AD_HASH) == {"u:1": "2", "v:1": "3"}
    assert collect_sorted_rows(job.store.members(BLACKLIST_SET)) == [("v",)]


def test_stored_counters_count_towards_click_limit(spark, configure):
    job = FilteredAdDashboard(spark, configure(count_on_from_store=True))
    job.store.put(frame(spark, [(USER_AD_HASH, "u:1", "99")], COUNTERS))
    publish(job, 0, "1 a c u 1", "1 a c v 1")
    send(job, 5_000, "1 a c u 2", "1 a c v 1")
    assert stored(job, USER_AD_HASH) == {"u:1": "100", "v:1": "2"}
    assert collect_sorted_rows(job.store.members(BLACKLIST_SET)) == [("u",)]
