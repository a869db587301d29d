"""Test that ML jobs beat simple baselines on held-out data and report correct counts and labels."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from shoptrail.models import bots, forecast, interests, predictions, product_graph
from shoptrail.models.training import with_predicted_probability
from shoptrail.operators.actions import read_actions, parse_actions
from shoptrail.operators.clicks import read_clicks
from shoptrail.sources.schemas import ACTIONS, BLOCKED_USERS, USERS
from tests.compare import collect_sorted_rows, fetch_sql_rows
from tests.tables import make_action, frame


def area_under_roc(labels: list[bool], scores: list[float]) -> float:
    ranks = pd.Series(scores).rank().to_numpy()
    is_positive = np.array(labels)
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    return (ranks[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def most_common_value(counts: Counter) -> int:
    return min(counts, key=lambda value: (-counts[value], value))


def count_by_group(pairs) -> dict[object, Counter]:
    groups = defaultdict(Counter)
    for key, value in pairs:
        groups[key][value] += 1
    return dict(groups)


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request) -> str:
    """Return each dataset directory. Only the sample has enough training data to check accuracy."""
    return request.getfixturevalue(request.param)


def test_recommendations_are_unseen_complete_and_beat_popularity_baseline(
    spark, data_dir, sample_dir
):
    clicks = fetch_sql_rows(
        data_dir,
        "SELECT DISTINCT user_id, click_product_id, ts < '2024-03-25' FROM actions "
        "WHERE ts IS NOT NULL AND click_product_id <> -1",
    )
    train_clicks = count_by_group(
        (user, product) for user, product, is_train in clicks if is_train
    )
    test_clicks = count_by_group(
        (user, product) for user, product, is_train in clicks if not is_train
    )
    user_counts = Counter(
        product for products in train_clicks.values() for product in products
    )
    popular_products = sorted(
        user_counts, key=lambda product: (-user_counts[product], product)
    )
    recommendations = defaultdict(list)
    for user, *entry in collect_sorted_rows(
        interests.product_recommendations(spark, data_dir)
    ):
        recommendations[user].append(entry)

    hits = baseline_hits = 0
    assert recommendations.keys() <= train_clicks.keys()
    for user in train_clicks:
        unseen = [
            product for product in popular_products if product not in train_clicks[user]
        ]
        ranks, products, scores = (
            map(list, zip(*recommendations[user]))
            if recommendations[user]
            else ([], [], [])
        )
        assert ranks == list(range(1, min(10, len(unseen)) + 1))
        assert len(set(products)) == len(products) and set(products) <= set(unseen)
        assert scores == sorted(scores, reverse=True) and np.isfinite(scores).all()
        hits += any(product in test_clicks.get(user, ()) for product in products)
        baseline_hits += any(
            product in test_clicks.get(user, ()) for product in unseen[:10]
        )
    if data_dir == sample_dir:
        assert hits > 1.1 * baseline_hits


def test_segment_inertia_does_not_exceed_top_category_baseline(spark, data_dir):
    statement = "SELECT user_id, click_category_id FROM actions WHERE kind = 'click'"
    clicks = count_by_group(fetch_sql_rows(data_dir, statement))
    rows = collect_sorted_rows(interests.user_interest_segments(spark, data_dir))
    assert [row[:3] for row in rows] == [
        (user, counts.total(), most_common_value(counts))
        for user, counts in sorted(clicks.items())
    ]
    users, _, top_categories, segments = zip(*rows)
    assert set(segments) <= set(range(8))

    profiles = pd.DataFrame([clicks[user] for user in users]).fillna(0)
    profiles = profiles.div(profiles.sum(axis=1), axis=0)

    def compute_inertia(labels) -> float:
        return (
            ((profiles - profiles.groupby(np.array(labels)).transform("mean")) ** 2)
            .sum()
            .sum()
        )

    user_counts = Counter(top_categories)
    most_common = sorted(
        user_counts, key=lambda category: (-user_counts[category], category)
    )[:7]
    baseline_labels = [
        most_common.index(category) if category in most_common else 7
        for category in top_categories
    ]
    assert compute_inertia(segments) <= compute_inertia(baseline_labels) + 1e-9


def test_order_propensity_meets_auc_threshold(spark, data_dir, sample_dir):
    outcomes = fetch_sql_rows(
        data_dir,
        """
        SELECT session_id, bool_or(kind = 'order') FROM session_rows GROUP BY session_id
        HAVING min(ts) >= '2024-03-25'
            AND coalesce(date_diff('second', min(ts), min(ts) FILTER (kind = 'order')) >= 60, true)
        """,
    )
    rows = collect_sorted_rows(predictions.session_order_propensity(spark, data_dir))
    assert [row[:2] for row in rows] == sorted(outcomes)
    _, labels, probabilities = zip(*rows)
    assert 0 <= min(probabilities) and max(probabilities) <= 1
    if data_dir == sample_dir:
        assert area_under_roc(labels, probabilities) >= 0.65


def test_early_session_features_ignore_actions_after_first_minute(spark):
    early_actions = [
        make_action("s", 1, "2024-03-26 10:00:00"),
        make_action("s", 2, "2024-03-26 10:00:59"),
    ]
    later_actions = [
        make_action("s", 5, "2024-03-26 10:01:00", user_id=0, order_category_ids="1")
    ]
    users = frame(
        spark, [(0, "a", "a", 20, "", "f"), (1, "b", "b", 50, "", "m")], USERS
    )
    without_order, with_order = (
        predictions.build_early_session_features(
            parse_actions(frame(spark, rows, ACTIONS)), users
        )
        .first()
        .asDict()
        for rows in (early_actions, early_actions + later_actions)
    )
    assert with_order == {**without_order, "ordered": True}


def test_keyword_model_is_at_least_as_accurate_as_lookup_baseline(
    spark, data_dir, sample_dir
):
    searches = fetch_sql_rows(
        data_dir,
        """
        SELECT keyword, label, searches.ts < '2024-03-25'
        FROM session_rows AS searches
        ASOF JOIN (
            SELECT session_id, ts, min(click_category_id) AS label
            FROM session_rows WHERE kind = 'click' GROUP BY ALL
        ) AS later ON searches.session_id = later.session_id AND searches.ts < later.ts
        WHERE keyword IS NOT NULL
        """,
    )
    train_counts = count_by_group(
        (keyword, label) for keyword, label, is_train in searches if is_train
    )
    test_counts = count_by_group(
        (keyword, label) for keyword, label, is_train in searches if not is_train
    )
    label_totals = sum(train_counts.values(), Counter())
    rows = collect_sorted_rows(predictions.keyword_category_model(spark, data_dir))
    assert [row[:2] for row in rows] == sorted(
        (keyword, counts.total()) for keyword, counts in test_counts.items()
    )
    assert {row[2] for row in rows} <= label_totals.keys()
    model_correct = sum(
        test_counts[keyword][predicted] for keyword, _, predicted in rows
    )
    baseline_correct = sum(
        test_counts[keyword][most_common_value(train_counts.get(keyword, label_totals))]
        for keyword in test_counts
    )
    if data_dir == sample_dir:
        assert model_correct >= baseline_correct


def test_next_page_model_covers_held_out_transitions_and_meets_baseline_accuracy(
    spark, data_dir
):
    transitions = fetch_sql_rows(
        data_dir,
        "SELECT session_id, place, page_id, next_page, next_ts < '2024-03-25' FROM session_rows "
        "WHERE next_page IS NOT NULL",
    )
    next_page_counts = count_by_group(
        transition[2:4] for transition in transitions if transition[4]
    )
    rows = collect_sorted_rows(predictions.next_page_model(spark, data_dir))
    assert [row[:4] for row in rows] == sorted(
        transition[:4] for transition in transitions if not transition[4]
    )
    assert all(row[4] is not None for row in rows)
    baseline = {
        page: most_common_value(counts) for page, counts in next_page_counts.items()
    }
    baseline_correct = sum(row[3] == baseline.get(row[2]) for row in rows)
    assert sum(row[3] == row[4] for row in rows) >= baseline_correct


def test_abuse_scores_identify_blocked_users(spark, data_dir, sample_dir):
    users = fetch_sql_rows(
        data_dir,
        "SELECT user_id, count(*), user_id IN (FROM blocked_users) FROM clicks GROUP BY user_id",
    )
    rows = collect_sorted_rows(bots.click_abuse_classifier(spark, data_dir))
    assert [row[:3] for row in rows] == sorted(users)
    *_, labels, scores = zip(*rows)
    assert 0 <= min(scores) and max(scores) <= 1
    if data_dir == sample_dir:
        assert area_under_roc(labels, scores) >= 0.85


def test_abuse_score_has_no_label_leakage(spark, awkward_dir):
    blocked_users = frame(spark, [("hammer",)], BLOCKED_USERS)
    scores = bots.compute_abuse_scores(
        read_clicks(spark, awkward_dir), blocked_users
    ).toPandas()
    assert scores[scores.listed].abuse_score.tolist() == [0.0]
    assert scores.abuse_score.max() > 0


def test_random_forest_ignores_row_order_and_works_after_observation(spark):
    observation = Observation()
    spark.range(1).observe(observation, F.count("*").alias("rows")).collect()
    assert observation.get == {"rows": 1}
    df = spark.range(300).selectExpr(
        "id", "id % 17 AS x", "id % 17 + id % 5 > 9 AS outcome"
    )
    scores, repartitioned_scores = (
        [
            row[-1]
            for row in collect_sorted_rows(
                with_predicted_probability(df, input_df, ["id", "x"], "outcome", "p")
            )
        ]
        for input_df in (df, df.repartition(3))
    )
    assert (
        scores == pytest.approx(repartitioned_scores)
        and min(scores) < 0.2
        and max(scores) > 0.8
    )


def test_forecast_beats_mean_baseline(spark, data_dir, sample_dir):
    expected = fetch_sql_rows(
        data_dir,
        """
        SELECT
            area, hour,
            count(*) FILTER (click_date = '2024-03-31' AND hour(epoch_ms(click_ms)) = hour),
            count(*) FILTER (known AND click_date >= '2024-03-26') / 120
        FROM (
            SELECT *, unnest(range(24)) AS hour,
                epoch_ms(greatest(click_ms, arrived_ms)) < '2024-03-31' AS known
            FROM clicks
        )
        GROUP BY area, hour HAVING bool_or(known) ORDER BY area, hour
        """,
    )
    rows = collect_sorted_rows(forecast.ad_click_forecast(spark, data_dir))
    assert [row[:3] for row in rows] == [row[:3] for row in expected]
    assert all(0 <= row[3] < np.inf for row in rows)
    model_error, baseline_error = (
        sum(abs(row[2] - row[3]) for row in results) for results in (rows, expected)
    )
    if data_dir == sample_dir:
        assert model_error <= 0.9 * baseline_error


def test_embedding_nearest_neighbors_mostly_share_category(spark, data_dir, sample_dir):
    clicks = count_by_group(
        fetch_sql_rows(
            data_dir,
            "SELECT click_product_id, click_category_id FROM session_rows "
            "WHERE click_product_id <> -1",
        )
    )
    rows = collect_sorted_rows(product_graph.product_embeddings(spark, data_dir))
    assert [row[:3] for row in rows] == [
        (product, counts.total(), most_common_value(counts))
        for product, counts in sorted(clicks.items())
        if counts.total() >= 5
    ]
    categories, vectors = (np.array([row[index] for row in rows]) for index in (2, 3))
    assert vectors.shape[1] == 32 and np.allclose(np.linalg.norm(vectors, axis=1), 1)
    nearest = (vectors @ vectors.T - 3 * np.eye(len(rows))).argmax(axis=1)
    if data_dir == sample_dir:
        assert (categories[nearest] == categories).mean() >= 0.7


def test_injected_bots_get_highest_anomaly_scores(spark, sample_dir):
    # Two synthetic bots: one rapidly crawls the catalog, the other switches account on every action.
    timestamps = [
        str(datetime(2024, 3, 12) + timedelta(seconds=second)) for second in range(600)
    ]
    bot_actions = [
        make_action(
            "sweeper", 12, timestamp, click_category_id=step % 40, click_product_id=step
        )
        for step, timestamp in enumerate(timestamps)
    ] + [
        make_action("stuffer", 1 + step % 4, timestamps[20 * step], user_id=step)
        for step in range(12)
    ]
    actions = read_actions(spark, sample_dir).union(
        parse_actions(frame(spark, bot_actions, ACTIONS))
    )
    scores = (
        bots.compute_anomaly_scores(actions).orderBy(F.desc("anomaly_score")).toPandas()
    )
    (session_count,) = fetch_sql_rows(
        sample_dir, "SELECT count(DISTINCT session_id) FROM session_rows"
    )[0]
    assert len(scores) == session_count + 2 and np.isfinite(scores.anomaly_score).all()
    top_anomalies = scores.head(len(scores) // 50).set_index("session_id").main_trait
    assert "sweeper" in top_anomalies and top_anomalies["stuffer"] == "user_changes"
