"""Boundary tests for reports, using small synthetic inputs and hand-computed expected results."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest

from shoptrail.models import forecast, interests
from shoptrail.operators.actions import parse_actions
from shoptrail.plans import (
    abuse,
    attribution,
    categories,
    extracts,
    guests,
    pages,
    payments,
    search,
    users,
)
from shoptrail.sources.schemas import ACTIONS, ADS_LOG, BLOCKED_USERS, CITIES
from tests.compare import collect_sorted_rows
from tests.tables import make_action, frame, make_ad_message, write_tables

START = datetime(2024, 3, 4)
START_MS = 1_709_510_400_000
DAY = 86_400
ORDER = {"order_category_ids": "1"}
PAYMENT = {"pay_category_ids": "1"}


def at(second: int) -> datetime:
    return START + timedelta(seconds=second)


def step(session_id: str | None, second: int, page_id: int = 1, **fields) -> tuple:
    return make_action(session_id, page_id, str(at(second)), **fields)


def click(offset_ms: int, user_id: str, ad_id: str, area: str = "north") -> tuple:
    return make_ad_message(
        0, START_MS + offset_ms, f"{START_MS + offset_ms} {area} town {user_id} {ad_id}"
    )


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, actions=(), clicks=(), **extra_tables) -> list[tuple]:
        tables = {ACTIONS: list(actions), ADS_LOG: list(clicks), **extra_tables}
        return collect_sorted_rows(query(spark, write_tables(tmp_path, tables)))

    return run_query


def test_payment_after_two_hours_counts_as_slow(run):
    delays = {"instant": 0, "just in time": 1_800, "slow": 7_200, "paid before": -1}
    rows = [step(session_id, 10, **ORDER) for session_id in delays]
    rows += [
        step(session_id, 10 + delay, **PAYMENT) for session_id, delay in delays.items()
    ]
    assert run(payments.order_payment_delay, rows) == [
        (START.date(), 3, 3_000.0, 1_800, 7_200, 1)
    ]


def test_product_is_abandoned_unless_paid_at_or_after_order_time(run):
    rows = [
        step("a", 5, **ORDER, order_product_ids="1,1,2"),
        step("a", 5, **PAYMENT, pay_product_ids="1"),
        step("b", 5, **ORDER, order_product_ids="1"),
        step("b", 4, **PAYMENT, pay_product_ids="1,3"),
    ]
    assert run(payments.product_abandonment, rows) == [(1, 2, 1, 0.5), (2, 1, 1, 1.0)]


def test_extract_counts_include_rows_with_invalid_timestamps(run):
    rows = [
        make_action("s", 3, time, click_category_id=9)
        for time in (str(START), "25:00", None)
    ]
    assert run(extracts.category_action_counts, rows) == [(9, "click", 3)]
    assert run(extracts.category_action_pivot, rows) == [(9, 3, 0, 0)]
    assert run(extracts.category_session_counts, rows) == [(9, "s", 3)]
    assert run(extracts.page_visit_counts, rows) == [(3, 3)]


def test_reformulations_have_no_time_limit_and_include_same_second_searches(run):
    searches = [("late", 0, "Sofa"), ("late", 600, "couch"), ("served", 0, "sofa")]
    searches += [
        ("served", 9, "lamp"),
        ("quick", 0, "b"),
        ("quick", 0, "a"),
        ("quick", 1, "c"),
    ]
    rows = [
        step(session_id, second, search_keyword=keyword)
        for session_id, second, keyword in searches
    ]
    rows.append(step("served", 0, click_category_id=1))
    assert run(search.search_reformulations, rows) == [
        ("a", "b", 1, 1),
        ("b", "c", 1, 1),
        ("sofa", "couch", 1, 1),
    ]


def test_limit_sweep_reports_zeros_for_limits_with_no_bans(run):
    clicks = [click(0, "u", "x")] * 10 + [
        click(4_999, "u", "y"),
        click(5_000, "u", "y"),
    ]
    actual = run(
        abuse.blacklist_limit_sweep, clicks=clicks, **{BLOCKED_USERS: [("u",)]}
    )
    assert actual == [
        (10, 1, 1, 1),
        *((limit, 0, 0, 0) for limit in (25, 50, 100, 200, 400)),
    ]


def test_attribution_lookback_window_is_exactly_one_day(run):
    day_ms = DAY * 1_000
    clicks = [
        click(-1, "1", "stale"),
        click(0, "1", "edge"),
        click(day_ms + 1, "1", "after"),
    ]
    clicks += [
        click(day_ms, "2", "9"),
        *[click(day_ms, "2", "10")] * 3,
        click(5, "02", "other"),
    ]
    orders = [step("s", DAY, user_id=user_id, **ORDER) for user_id in (1, 2, 2, 3)]
    assert run(attribution.ad_order_attribution, orders, clicks) == [
        ("10", 3, 2, 1),
        ("9", 1, 0, 0),
        ("after", 1, 0, 0),
        ("edge", 1, 1, 1),
        ("other", 1, 0, 0),
        ("stale", 1, 0, 0),
    ]
    linear_attribution = run(attribution.ad_linear_attribution, orders, clicks)
    credit_by_ad = {ad_id: credit for ad_id, _, credit in linear_attribution}
    assert credit_by_ad == {
        "10": 1.5,
        "9": 0.5,
        "after": 0,
        "edge": 1,
        "other": 0,
        "stale": 0,
    }


def test_one_minute_boundary_is_inclusive_for_area_changes_and_exclusive_for_click_windows(
    run,
):
    clicks = [click(0, "u", "x"), click(0, "u", "x"), click(60_000, "u", "y", "south")]
    clicks.append(click(120_001, "u", "x", "west"))
    assert run(abuse.ad_abuse_signals, clicks=clicks) == [("u", 4, 3, 2, 1)]


def test_funnel_allows_tied_timestamps_but_not_out_of_order_steps(run):
    times = {"at once": (5, 5, 5), "ordered early": (5, 4, 6), "paid early": (5, 7, 6)}
    funnel_steps = ({"click_category_id": 1}, ORDER, PAYMENT)
    rows = [
        step(session_id, s, **fields)
        for session_id in times
        for s, fields in zip(times[session_id], funnel_steps)
    ]
    assert run(categories.category_purchase_funnel, rows) == [(1, 3, 2, 1)]


def test_path_contains_last_four_pages_strictly_before_first_order(run):
    rows = [
        step("long", second, page_id)
        for second, page_id in enumerate([9, 1, 2, 2, 3, 4])
    ]
    rows += [
        step("long", 5, 8, **ORDER),
        step("long", 9, 8, **ORDER),
        step("none", 0, **ORDER),
    ]
    rows += [step("short", 0, 10), step("short", 5_000, 8, **ORDER)]
    assert run(pages.paths_to_order, rows) == [("10", 1, 1), ("1>2>2>3", 1, 2)]


def test_dwell_time_ranges_from_zero_to_30_minutes_inclusive(run):
    rows = [step("s", second) for second in (0, 0, 30, 1_830, 3_631)]
    assert run(pages.page_dwell_time, rows) == [(1, 3, 610.0, 30, 1_800)]


def test_visit_ends_only_when_inactivity_exceeds_30_minutes(run):
    rows = [step("a", 0), step("b", 1_800), step("", 3_601), step(None, 3_601)]
    assert run(users.user_gap_visits, rows) == [
        (1, 1, at(0), at(1_800), 2, 2),
        (1, 2, at(3_601), at(3_601), 2, 0),
    ]


def test_weekly_active_users_use_seven_day_window(run):
    rows = [step("s", day * DAY, user_id=day) for day in (0, 6, 7)] + [
        step("s", 0, city_id=9)
    ]
    assert run(
        users.rolling_active_users, rows, **{CITIES: [(1, "town", "north")]}
    ) == [
        ("north", date(2024, 3, 4), 1, 1, 1.0),
        ("north", date(2024, 3, 10), 1, 2, 0.5),
        ("north", date(2024, 3, 11), 1, 2, 0.5),
        ("unknown", date(2024, 3, 4), 1, 1, 1.0),
    ]


def test_guest_actions_resolve_to_next_logged_in_user_in_session(spark, configure):
    guest_events = [
        ("a", 0),
        ("a", 0),
        ("a", 3 * DAY),
        ("a", 4 * DAY),
        ("b", 0),
        ("", 0),
    ]
    rows = [step(session_id, second, user_id=0) for session_id, second in guest_events]
    rows += [step("a", 3 * DAY, user_id=user_id) for user_id in (8, 7)]
    rows += [
        step("b", 1, user_id=7),
        step("", 1, user_id=8),
        make_action("b", 1, None, user_id=0),
    ]
    config = configure({ACTIONS: rows})
    for _ in range(2):
        summary = collect_sorted_rows(guests.store_stitched_actions(spark, config))
    assert summary == [(0, 7, 3, 0), (7, 2, 6, 2), (8, 2, 2, 0)]
    stored_df = spark.read.parquet(config.folder("stitched_actions")).drop(
        "resolved_user_id"
    )
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(
        frame(spark, rows, ACTIONS)
    )


def test_forecast_includes_areas_with_only_old_clicks(run):
    yesterday, ten_days_ago = (day * DAY * 1_000 for day in (26, 17))
    clicks = [click(yesterday, "u", "x")] * 3 + [
        click(ten_days_ago, "u", "x", "old")
    ] * 10
    actual = run(forecast.ad_click_forecast, clicks=clicks)
    assert [row for row in actual if row[3]] == [
        ("north", 0, 0, 2.25),
        ("old", 0, 0, 0.75),
    ]


def test_user_clustering_iterates_until_convergence(spark):
    click_counts = np.array([*range(1, 40), *[39] * 60])
    rows = [
        make_action(
            "s",
            1,
            None,
            user_id=user_id,
            click_category_id=1 + (i >= first_category_clicks),
        )
        for user_id, first_category_clicks in enumerate(click_counts.tolist())
        for i in range(40)
    ]
    result_df = interests.cluster_users_by_interest(
        parse_actions(frame(spark, rows, ACTIONS)), 2, tolerance=0
    )
    segments = np.array([row[3] for row in collect_sorted_rows(result_df)])
    centroids = np.array(
        [click_counts[segments == segment].mean() for segment in (0, 1)]
    )
    assert (np.abs(click_counts[:, None] - centroids).argmin(1) == segments).all()
    assert (segments != (click_counts < 20)).any()
