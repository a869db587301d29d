from itertools import combinations

from shoptrail.models.patterns import mine_frequent_flows
from shoptrail.operators.actions import parse_actions
from shoptrail.sources.schemas import ACTIONS
from tests.compare import collect_sorted_rows
from tests.tables import make_action, frame
from tests.workload import measured


def test_sessions_sharing_a_page_do_not_cause_task_skew(spark, set_conf):
    page_ids, num_sessions = (1, 2, 3, 4), 3_000
    rows = [
        make_action(f"s{i}", page_id, f"2024-03-05 10:00:0{page_id}")
        for i in range(num_sessions)
        for page_id in page_ids
    ]
    set_conf("spark.shoptrail.taskRows", 700)
    with measured(spark) as metrics:
        actual = collect_sorted_rows(
            mine_frequent_flows(parse_actions(frame(spark, rows, ACTIONS)))
        )
    flows = [flow for length in (2, 3, 4) for flow in combinations(page_ids, length)]
    assert actual == sorted(
        (">".join(map(str, flow)), len(flow), num_sessions) for flow in flows
    )
    assert metrics.most_rows_received < 1_000
