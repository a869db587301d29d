"""Tests for batch job outputs and rerun behavior."""

from dataclasses import replace
from datetime import date

import pytest

from shoptrail.operators.actions import (
    read_actions,
    with_action_type_flags,
    parse_actions_in_range,
)
from shoptrail.params import InvalidParams, ReportParams
from shoptrail.plain_sql import get_sql_statements
from shoptrail.plans import conditions, quality, reports, sessions, warehouse
from shoptrail.plans.categories import count_category_actions
from shoptrail.plans.deliveries import DailyCategoryCounts
from shoptrail.sources.files import read_table
from shoptrail.sources.incremental import AppendTable
from shoptrail.sources.keyvalue import BLACKLIST_SET, USER_AD_HASH
from shoptrail.sources.schemas import (
    ACTIONS,
    ADS_LOG,
    BLOCKED_USERS,
    CITIES,
    CONDITIONS,
    COUNTERS,
    USERS,
)
from tests import awkward_shop
from tests.compare import assert_matches_sql, collect_sorted_rows, fetch_sql_rows
from tests.tables import make_action, make_derby_jdbc_options, frame, make_ad_message

SHOP_ACTIONS = [
    make_action("s1", 1, "2018-11-26 10:00:00", click_category_id=1),
    make_action("s1", 2, "2018-11-26 10:00:05", click_category_id=1),
    make_action("s1", 3, "2018-11-26 10:00:05", order_category_ids="1,2"),
    make_action("s1", 4, "2018-11-26 10:00:09", pay_category_ids="1"),
    make_action("s2", 1, "2018-11-26 11:00:00", click_category_id=2),
    make_action("s2", 9, "2018-11-26 11:00:01"),
    make_action(
        "s2", 2, "2018-11-26 11:00:02", click_category_id=2, order_category_ids="3"
    ),
    make_action(
        "s3", 1, "2018-11-26 23:59:59", order_category_ids="3,3,", pay_category_ids="4"
    ),
    make_action("s3", 2, "2018-11-27 00:00:00", click_category_id=1),
    make_action("s_4", 1, "2018-11-27 08:00:00", click_category_id=2),
    make_action("s5", 5, "2018-11-27 09:00:00", pay_category_ids="10,9"),
]
FULL_FLOW_PARAMS = ReportParams(flow=(1, 2, 3, 4, 5))
INVALID_TIME_ACTION = make_action("s1", 1, "yesterday")


def fail(*args, **kwargs):
    raise ConnectionError("a simulated outage")


def test_publishes_reports_from_warehouse_to_database(spark, configure):
    config = configure(
        {ACTIONS: SHOP_ACTIONS}, params=FULL_FLOW_PARAMS, jdbc=make_derby_jdbc_options()
    )
    warehouse.load_warehouse(spark, config)
    assert collect_sorted_rows(reports.publish_top_categories(spark, config)) == [
        (1, 3, 1, 1, 1),
        (2, 3, 1, 0, 2),
        (3, 0, 2, 0, 3),
        (9, 0, 0, 1, 4),
        (10, 0, 0, 1, 5),
    ]
    assert collect_sorted_rows(reports.publish_top_sessions(spark, config)) == [
        (1, "s1", 2, 1),
        (1, "s3", 1, 2),
        (2, "s2", 2, 1),
        (2, "s_4", 1, 2),
    ]
    reports.publish_page_conversion(spark, config)
    lines = spark.read.text(config.task_folder("conversion_lines")).collect()
    assert [line.value for line in lines] == ["1-2:50", "2-3:33", "3-4:100"]


def test_nightly_reports_rerun_after_failure_completes_without_duplicates(
    spark, configure, monkeypatch
):
    config = configure({ACTIONS: SHOP_ACTIONS}, params=FULL_FLOW_PARAMS)
    config.warehouse(spark).attach(ACTIONS, config.data_dir)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(reports, "top_sessions", fail)
        reports.publish_nightly_reports(spark, config)
    summary_df = (
        reports.publish_nightly_reports(spark, config).groupBy("report").count()
    )
    assert dict(collect_sorted_rows(summary_df)) == {
        "category_top10": 5,
        "category_session_top10": 4,
        "page_conversion": 3,
    }


@pytest.mark.parametrize(
    ("params", "kept"),
    [
        ('{"startDate": "2018-11-26", "endDate": "2018-11-27"}', 8),
        ('{"endDate": "2018-11-27 00:00:00"}', 9),
        ('{"startDate": "2018-11-26 23:59:59", "endDate": " "}', 4),
        ('{"startDate": "0001-01-01", "endDate": "9999-12-31 23:59:59"}', 11),
    ],
)
def test_filters_actions_by_time_range(spark, params, kept):
    bounds = ReportParams.from_json(params)
    raw_df = frame(spark, [*SHOP_ACTIONS, INVALID_TIME_ACTION], ACTIONS)
    assert (
        parse_actions_in_range(raw_df, bounds.start_at, bounds.end_before).count()
        == kept
    )


def test_reload_overwrites_tables_and_preserves_dirty_rows(spark, configure):
    config = configure({ACTIONS: SHOP_ACTIONS, CITIES: [(1, "a", None)]})
    warehouse.load_warehouse(spark, config)
    rows = [SHOP_ACTIONS[0], SHOP_ACTIONS[0], make_action("", 1, None, action_date="")]
    config = replace(config, data_dir=configure({ACTIONS: rows}).data_dir)
    profile = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(warehouse.load_warehouse(spark, config))
    }
    assert profile[ACTIONS, "action_date"] == (3, 0, 2) and profile[CITIES, "area"] == (
        0,
        0,
        0,
    )
    stored_df = config.warehouse(spark).table(ACTIONS).drop("action_day")
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(
        frame(spark, rows, ACTIONS)
    )
    assert spark.read.json(config.task_folder("previews", ACTIONS)).count() == 3


def test_partitions_typed_actions_by_day_and_quarantines_invalid_rows(spark, configure):
    config = configure({ACTIONS: [*SHOP_ACTIONS, INVALID_TIME_ACTION]})
    stored_df = with_action_type_flags(warehouse.store_typed_actions(spark, config))
    assert collect_sorted_rows(count_category_actions(stored_df))[0] == (1, 3, 1, 1)
    assert (
        spark.read.parquet(
            config.folder("typed_actions", "action_day=2018-11-27")
        ).count()
        == 3
    )
    assert collect_sorted_rows(
        spark.read.parquet(config.task_folder("quarantine", "actions"))
    ) == [INVALID_TIME_ACTION]


def test_compaction_overwrites_only_day_partitions_in_input(spark, tmp_path):
    output_dir = str(tmp_path / "compacted")
    warehouse.compact_actions(
        frame(spark, [*SHOP_ACTIONS, *SHOP_ACTIONS, INVALID_TIME_ACTION], ACTIONS),
        output_dir,
    )
    late_action = make_action("s9", 1, "2018-11-27 01:00:00", action_date="2018-11-29")
    report_df = warehouse.compact_actions(
        frame(spark, [late_action, late_action, SHOP_ACTIONS[-1]], ACTIONS), output_dir
    )
    assert collect_sorted_rows(report_df) == [("2018-11-27", 3, 2, 1)]
    daily_counts_df = spark.read.parquet(output_dir).groupBy("day_label").count()
    assert collect_sorted_rows(daily_counts_df) == [
        ("2018-11-26", 8),
        ("2018-11-27", 2),
        ("unknown", 1),
    ]


def test_audit_lists_rule_violations_per_row(spark, configure):
    invalid_action = make_action("", 1, "yesterday", user_id=5)
    users = [(1, "a", "a", 30, "", "f")]
    cities = [(1, "a", "b")]
    config = configure(
        {
            ACTIONS: [SHOP_ACTIONS[0], invalid_action, invalid_action],
            USERS: users,
            CITIES: cities,
        }
    )
    quality.audit_actions(spark, config)
    assert collect_sorted_rows(spark.read.parquet(config.task_folder("audit"))) == [
        (*invalid_action, 2, ["bad_time", "no_session", "repeated", "unknown_user"])
    ]


def test_delivery_merge_is_idempotent_after_failure(spark, configure, monkeypatch):
    def make_click(day: int, delivery_date: str | None) -> tuple:
        action_time = f"2024-03-0{day} 10:00:00"
        return make_action(
            "s", 1, action_time, click_category_id=1, action_date=delivery_date
        )

    first_batch = [make_click(4, "2024-03-04"), make_click(4, None)]
    all_actions_df = frame(
        spark,
        [*first_batch, make_click(5, "2024-03-05"), make_click(4, "2024-03-05")],
        ACTIONS,
    )
    table = DailyCategoryCounts(spark, configure())
    table.merge(frame(spark, first_batch, ACTIONS))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(AppendTable, "write", fail)
        table.merge(all_actions_df)
    assert collect_sorted_rows(table.read()) == [(date(2024, 3, 4), 1, 2, 0, 0)]
    for _ in range(2):
        table.merge(all_actions_df)
    assert collect_sorted_rows(table.read()) == [
        (date(2024, 3, 4), 1, 3, 0, 0),
        (date(2024, 3, 5), 1, 1, 0, 0),
    ]


def test_saved_condition_parsing_matches_report_params(spark, awkward_dir):
    parsed_rows = collect_sorted_rows(
        conditions.job_conditions_parse(spark, awkward_dir)
    )
    for condition_json, (_, status, *values) in zip(
        awkward_shop.CONDITIONS, parsed_rows, strict=True
    ):
        if status == conditions.OK:
            params = ReportParams.from_json(condition_json)
            pairs = [f"{source}-{target}" for source, target in params.flow_pairs]
            assert values == [params.start_at, params.end_before, pairs]
        else:
            with pytest.raises(InvalidParams):
                ReportParams.from_json(condition_json)


def test_conditions_processed_in_multiple_passes_match_reference_sql(
    spark, awkward_dir
):
    conditions_df = conditions.parse_conditions(
        read_table(spark, awkward_dir, CONDITIONS)
    )
    result_df = conditions.top_categories_per_condition(
        read_actions(spark, awkward_dir), conditions_df, 4
    )
    assert_matches_sql(
        result_df, awkward_dir, get_sql_statements()["category_top10_per_condition"]
    )


def test_invalid_conditions_are_quarantined(spark, configure):
    config = configure({ACTIONS: SHOP_ACTIONS, CONDITIONS: [(1, "{}"), (2, "{")]})
    assert conditions.run_saved_category_reports(spark, config).count() == 5
    quarantined_df = spark.read.parquet(config.task_folder("quarantine", "conditions"))
    assert collect_sorted_rows(quarantined_df) == [(2, "bad_json", "{")]


def test_sample_meets_hourly_quota_regardless_of_row_order(spark, awkward_dir):
    start_hours = dict(
        fetch_sql_rows(
            awkward_dir,
            "SELECT session_id, date_trunc('hour', min(ts)) FROM session_rows GROUP BY session_id",
        )
    )
    sessions_per_hour = {
        hour: list(start_hours.values()).count(hour)
        for hour in sorted(start_hours.values())
    }
    actions_df = read_actions(spark, awkward_dir)
    sample = collect_sorted_rows(sessions.sample_sessions_by_hour(actions_df, one_in=3))
    assert [row[:3] for row in sample] == [
        (hour, slot + 1, count)
        for hour, count in sessions_per_hour.items()
        for slot in range(-(-count // 3))
    ]
    assert all(start_hours[row[3]] == row[0] for row in sample)
    assert len({row[3] for row in sample}) == len(sample)
    assert (
        collect_sorted_rows(
            sessions.sample_sessions_by_hour(actions_df.repartition(7), one_in=3)
        )
        == sample
    )


def test_exports_all_raw_rows_of_sampled_sessions(spark, configure):
    rows = [
        make_action(f"s{n}", 1, time)
        for n in range(901)
        for time in ("2024-03-04 10:00:00", None)
    ]
    rows.append(make_action("alone in its hour", 1, "2024-03-04 11:00:00"))
    config = configure({ACTIONS: rows})
    sampled_ids = [
        row[3]
        for row in collect_sorted_rows(sessions.export_session_sample(spark, config))
    ]
    exported_df = spark.read.parquet(config.task_folder("session_sample", "actions"))
    assert len(sampled_ids) == 11 and exported_df.count() == 21
    assert set(collect_sorted_rows(exported_df)) == {
        row for row in rows if row[2] in sampled_ids
    }


AD_TABLES = {
    ADS_LOG: [
        make_ad_message(1, 0, "007 a c u 1 extra"),
        make_ad_message(2, 0, "8 a c v 1"),
        make_ad_message(3, 0, "8 a"),
    ],
    COUNTERS: [
        (USER_AD_HASH, "u:1", "98"),
        (USER_AD_HASH, "v:1", "99"),
        (USER_AD_HASH, "w", "1"),
    ],
    BLOCKED_USERS: [("old",)],
}
