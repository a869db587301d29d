import pytest

from shoptrail.plans.warehouse import compact_actions
from shoptrail.sources.schemas import ACTIONS
from tests.compare import collect_sorted_rows
from tests.tables import make_action, frame
from tests.workload import measured


@pytest.mark.parametrize("copies", [0, 30_000])
def test_compaction_shuffles_once_with_bounded_task_size(
    spark, tmp_path, set_conf, copies
):
    skewed_day_rows = [
        make_action(f"s{i}", 1, "2024-03-05 10:00:00") for i in range(30_000)
    ]
    other_rows = [
        make_action("late", 1, "2024-03-04 23:59:59", action_date=None),
        make_action(None, 1, None),
    ]
    rows = (
        skewed_day_rows
        + skewed_day_rows[:100]
        + skewed_day_rows[:1] * copies
        + other_rows * 2
    )
    set_conf("spark.shoptrail.taskRows", 5_000)
    with measured(spark) as metrics:
        report = collect_sorted_rows(
            compact_actions(frame(spark, rows, ACTIONS).coalesce(2), str(tmp_path))
        )
    assert report == [
        ("2024-03-04", 2, 1, 1),
        ("2024-03-05", 30_100 + copies, 30_000, 0),
        ("unknown", 2, 1, 1),
    ]
    assert metrics.shuffled_rows < 35_000 and metrics.most_rows_received < 6_000
