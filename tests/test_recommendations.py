from shoptrail.models.interests import recommend_products
from shoptrail.operators.actions import parse_actions
from shoptrail.sources.schemas import ACTIONS
from tests.compare import collect_sorted_rows
from tests.tables import make_action, frame
from tests.workload import measured


def test_candidate_ranking_bounds_rows_per_task(spark, set_conf):
    interactions = [
        (user, (7 * user + offset) % 200) for user in range(150) for offset in range(6)
    ]
    timestamp = "2024-03-05 10:00:00"
    clicks = [
        make_action(
            "s",
            1,
            timestamp,
            user_id=user,
            click_product_id=product,
            click_category_id=product % 10,
        )
        for user, product in interactions
    ]
    actions = parse_actions(frame(spark, clicks, ACTIONS))
    expected = collect_sorted_rows(recommend_products(actions))
    set_conf("spark.shoptrail.taskRows", 1_000)
    with measured(spark) as metrics:
        assert collect_sorted_rows(recommend_products(actions)) == expected
    assert len(expected) == 1_500 and metrics.most_rows_received < 2_000
