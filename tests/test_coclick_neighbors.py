"""Tests for co-click neighbors and shuffle volume across session sizes. All actions are synthetic."""

import pytest

from shoptrail.operators import joins
from shoptrail.operators.actions import parse_actions
from shoptrail.plain_sql import get_sql_statements
from shoptrail.plans.products import top_coclick_neighbors, product_coclick_neighbors
from shoptrail.session import DEFAULT_TASK_ROWS, TASK_ROWS_SETTING
from shoptrail.sources.schemas import ACTIONS
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.tables import make_action, frame
from tests.workload import measured


def click(session_id: str | None, second: int, product_id: int | None) -> tuple:
    action_time = (
        f"2024-03-05 {second // 3_600:02}:{second // 60 % 60:02}:{second % 60:02}"
    )
    return make_action(session_id, 1, action_time, click_product_id=product_id)


def collect_neighbors(spark, rows: list[tuple]) -> list[tuple]:
    return collect_sorted_rows(
        top_coclick_neighbors(parse_actions(frame(spark, rows, ACTIONS).coalesce(2)))
    )


def test_non_skewed_sessions_are_shuffled_once(spark):
    rows = [
        click(f"s{session_index}", 200 * i, i % 7)
        for session_index in range(500)
        for i in range(20)
    ]
    with measured(spark) as metrics:
        actual = collect_neighbors(spark, rows)
    assert len(actual) == 7 * 5 and {row[2:4] for row in actual} == {(500, 1.0)}
    assert metrics.shuffled_rows < 1.2 * len(rows)


def test_skewed_sessions_do_not_overload_a_single_task(spark, set_conf):
    set_conf(TASK_ROWS_SETTING, 5_000)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    crawler_clicks = [click("crawler", 4 * i, i % 2) for i in range(20_000)]
    with measured(spark) as metrics:
        actual = collect_neighbors(
            spark, crawler_clicks + [click("flood", 0, 1)] * 20_000
        )
    assert actual == [(0, 1, 1, 1.0, 1), (1, 0, 1, 0.5, 1)]
    assert metrics.most_rows_received < 8_000


@pytest.mark.parametrize("listed_at_most", [0, 1_000])
def test_mixed_session_sizes_match_reference_sql(
    spark, awkward_dir, set_conf, monkeypatch, listed_at_most
):
    set_conf(TASK_ROWS_SETTING, 24)
    monkeypatch.setattr(joins, "_FILTER_VALUE_LIMIT", listed_at_most)
    result_df = product_coclick_neighbors(spark, awkward_dir)
    assert_matches_sql(
        result_df, awkward_dir, get_sql_statements()["product_coclick_neighbors"]
    )


@pytest.mark.parametrize("task_rows", [1, DEFAULT_TASK_ROWS])
def test_coclick_window_counts_duplicates_and_skips_invalid_rows(
    spark, set_conf, task_rows
):
    set_conf(TASK_ROWS_SETTING, task_rows)
    missing_session_rows = [
        click(session_id, i, i) for session_id in (None, "") for i in (1, 3)
    ]
    invalid_time_rows = [
        make_action("s", 1, time, click_product_id=9)
        for time in (None, "2024-02-30 00:00:00")
    ]
    invalid_rows = [
        *missing_session_rows,
        *invalid_time_rows,
        click("s", 1, -1),
        click("s", 1, None),
    ]
    valid_rows = [
        click("s", 0, 1),
        *[click("s", 1, 2)] * 3,
        click("s", 1_000, 3),
        click("t", 0, 1),
    ]
    assert collect_neighbors(spark, invalid_rows + valid_rows) == [
        (1, 2, 1, 0.5, 1),
        (2, 1, 1, 1.0, 1),
        (2, 3, 1, 1.0, 2),
        (3, 2, 1, 1.0, 1),
    ]
    assert collect_neighbors(spark, invalid_rows) == collect_neighbors(spark, []) == []
