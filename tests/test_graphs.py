"""Test graph and Markov chain jobs against dense, single-machine reference implementations."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoptrail.models import collusion, page_graph, patterns, product_graph
from shoptrail.operators.actions import read_actions, parse_actions
from shoptrail.operators.clicks import parse_clicks, read_clicks
from shoptrail.operators.graphs import (
    breadth_first_search,
    connected_components,
    sharded_graph,
    build_edges_with_self_loops,
)
from shoptrail.operators.markov import compute_expected_visits
from shoptrail.plain_sql import get_sql_statements
from shoptrail.sources.schemas import ACTIONS, ADS_LOG
from tests.compare import assert_matches_sql, collect_sorted_rows, fetch_sql_rows
from tests.tables import make_action, frame, make_ad_message

EDGES_SCHEMA = "source bigint, target bigint"


@pytest.fixture(scope="module")
def product_moves(awkward_dir) -> tuple[list[int], list[tuple[int, int]]]:
    rows = fetch_sql_rows(
        awkward_dir,
        "SELECT product_id, lead(product_id) OVER (PARTITION BY session_id ORDER BY place) "
        "FROM product_rows",
    )
    return sorted({a for a, _ in rows}), [(a, b) for a, b in rows if b not in (a, None)]


def test_browse_rank_matches_dense_pagerank(spark, awkward_dir, product_moves):
    products, transitions = product_moves
    counts = np.zeros((len(products), len(products)))
    for source, target in transitions:
        counts[products.index(source), products.index(target)] += 1
    counts[counts.sum(axis=1) == 0] = 1
    scores = np.full(len(products), 1 / len(products))
    for _ in range(20):
        scores = 0.15 / len(products) + 0.85 * scores @ (
            counts / counts.sum(axis=1, keepdims=True)
        )
    actual = dict(
        collect_sorted_rows(product_graph.product_browse_rank(spark, awkward_dir))
    )
    assert actual == pytest.approx(dict(zip(products, scores)), rel=1e-10)


def test_pagerank_redistributes_dangling_node_scores(spark):
    rows = [
        make_action(session, 1, f"2024-03-12 10:00:0{second}", click_product_id=product)
        for second, (session, product) in enumerate([("a", 1), ("a", 2), ("b", 3)])
    ]
    scores = dict(
        collect_sorted_rows(
            product_graph.compute_product_pagerank(
                parse_actions(frame(spark, rows, ACTIONS)), 1
            )
        )
    )
    base_score = 0.15 / 3 + 0.85 * 2 / 9
    assert scores == pytest.approx(
        {1: base_score, 2: base_score + 0.85 / 3, 3: base_score}
    )


def test_communities_match_reference_label_propagation(
    spark, awkward_dir, product_moves
):
    products, transitions = product_moves
    labels = {product: product for product in products}
    for _ in range(10):
        votes = {product: Counter([labels[product]]) for product in products}
        for a, b in transitions:
            votes[a][labels[b]] += 1
            votes[b][labels[a]] += 1
        labels = {
            p: min((-n, label) for label, n in votes[p].items())[1] for p in products
        }
    sizes = Counter(labels.values())
    assert collect_sorted_rows(
        product_graph.product_communities(spark, awkward_dir)
    ) == [(product, labels[product], sizes[labels[product]]) for product in products]


def test_sharded_hub_sends_one_message_per_neighbor(spark):
    transitions = frame(
        spark, [(0, leaf, 1) for leaf in range(1, 30)], f"{EDGES_SCHEMA}, weight bigint"
    )
    leaves = frame(
        spark,
        [(leaf, None, 1) for leaf in range(1, 30)],
        f"{EDGES_SCHEMA}, weight bigint",
    )
    with sharded_graph(
        build_edges_with_self_loops(transitions.union(leaves), 1), edges_per_shard=4
    ) as graph:
        assert graph.nodes.where("node = 0").first().shards == 8
        messages = graph.send(graph.nodes.where("node = 0"))
        assert collect_sorted_rows(messages.select("node", "share")) == [
            (node, 1 / 30) for node in range(30)
        ]


def _solve_absorption_probabilities(
    rows: list[tuple], removed_page: int | None = None
) -> dict[int, float]:
    pages = sorted({page for page, *_ in rows})
    visits = Counter(page for page, *_ in rows)
    transition_matrix = np.zeros((len(pages), len(pages)))
    for page, next_page, _ in rows:
        if next_page is not None and page not in (7, removed_page):
            transition_matrix[pages.index(page), pages.index(next_page)] += (
                1 / visits[page]
            )
    goal_indicator = np.array([page == 7 for page in pages], dtype=float)
    return dict(
        zip(
            pages,
            np.linalg.solve(np.eye(len(pages)) - transition_matrix, goal_indicator),
        )
    )


def test_goal_probability_and_removal_effect(spark, awkward_dir):
    rows = fetch_sql_rows(
        awkward_dir, "SELECT page_id, next_page, place FROM session_rows"
    )
    visits = Counter(row[0] for row in rows)
    entry_pages = [row[0] for row in rows if row[2] == 1]

    def expected_conversion_rate(removed_page: int | None = None) -> float:
        probabilities = _solve_absorption_probabilities(rows, removed_page)
        return pytest.approx(
            np.mean([probabilities[page] for page in entry_pages]), rel=1e-9
        )

    assert collect_sorted_rows(
        page_graph.page_goal_probability(spark, awkward_dir)
    ) == [
        (page, visits[page], pytest.approx(probability))
        for page, probability in _solve_absorption_probabilities(rows).items()
    ]
    assert collect_sorted_rows(page_graph.page_removal_effect(spark, awkward_dir)) == [
        (page, expected_conversion_rate(), expected_conversion_rate(page))
        for page in sorted(visits)
        if page != 7
    ]


def test_multi_block_expected_visits_match_direct_solve_and_preserve_sparsity(spark):
    rng = np.random.default_rng(0)
    matrix = rng.random((23, 23)) * (rng.random((23, 23)) < 0.4) + np.eye(23)
    matrix[12:, :12] = 0
    matrix *= 0.97 / matrix.sum(1, keepdims=True)
    transitions = [(10 * i, 10 * j, matrix[i, j]) for i, j in zip(*matrix.nonzero())]
    chain = frame(spark, transitions, "source bigint, next bigint, probability double")
    targets = frame(spark, [(0,), (110,), (220,), (-1,)], "target bigint")
    fundamental_matrix = np.linalg.inv(np.eye(23) - matrix)
    reachable = np.linalg.matrix_power(matrix, 23) > 0
    assert collect_sorted_rows(
        compute_expected_visits(chain, targets, block_states=5)
    ) == [(-1, -1, 1.0)] + [
        (10 * i, 10 * j, pytest.approx(fundamental_matrix[i, j], rel=1e-10))
        for i in range(23)
        for j in (0, 11, 22)
        if reachable[i, j]
    ]


def test_goal_probability_is_exactly_zero_when_goal_is_unreachable(spark):
    rows = [
        make_action(f"s{session_index}", page, f"2024-03-12 10:00:0{second}")
        for session_index, path in enumerate([[1, 2, 7], [1, 4], [2]])
        for second, page in enumerate(path)
    ]
    probabilities = page_graph.compute_goal_probabilities(
        parse_actions(frame(spark, rows, ACTIONS))
    )
    assert collect_sorted_rows(probabilities) == [
        (1, 2, 0.25),
        (2, 2, 0.5),
        (4, 1, 0.0),
        (7, 1, 1.0),
    ]


def test_breadth_first_search_has_no_depth_limit(spark):
    edges = [(node, node + 1) for node in range(10)] + [
        (0, 20),
        (20, 2),
        (9, 0),
        (30, 0),
    ]
    visited = breadth_first_search(
        frame(spark, edges, EDGES_SCHEMA), frame(spark, [(0,)], "node bigint")
    )
    expected_path = [(node, node, node - 1) for node in range(1, 11)]
    assert collect_sorted_rows(visited) == [(0, 0, None), *expected_path, (20, 1, 0)]


def test_connected_components_on_shuffled_path_and_random_edges(spark):
    rng = random.Random(1)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *(rng.sample(range(200, 400), 2) for _ in range(110)),
    ]
    component_by_node = defaultdict(set)
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b] | {a, b}
        component_by_node.update(dict.fromkeys(merged, merged))
    actual = connected_components(frame(spark, edges, EDGES_SCHEMA))
    assert collect_sorted_rows(actual) == sorted(
        (node, min(component)) for node, component in component_by_node.items()
    )


def test_click_rings_match_sql_when_every_slot_is_treated_as_hot(spark, awkward_dir):
    rings = collusion.detect_click_rings(read_clicks(spark, awkward_dir), crowded=1)
    assert_matches_sql(
        rings, awkward_dir, get_sql_statements()["click_ring_components"]
    )


def test_large_click_ring_includes_only_users_meeting_overlap_threshold(spark):
    lines = [
        f"{second}000 a c ring{user:04} 1"
        for user in range(3_000)
        for second in range(1, 6)
    ]
    lines += [f"{second}000 a c hanger_on 1" for second in (1, 3, 5)]
    lines += [f"{second}000 a c bystander 1" for second in (1, 2, 9)]
    ad_log = frame(
        spark,
        [make_ad_message(index, 0, line) for index, line in enumerate(lines)],
        ADS_LOG,
    )
    rings = collusion.detect_click_rings(parse_clicks(ad_log)).groupBy(
        "ring_id", "ring_size"
    )
    assert collect_sorted_rows(rings.agg(F.count("*"))) == [("hanger_on", 3_001, 3_001)]


@pytest.mark.parametrize("pages", [1, 40])
def test_frequent_flows_count_sessions_too_long_to_mine(spark, awkward_dir, pages):
    flows = patterns.mine_frequent_flows(
        read_actions(spark, awkward_dir), long_session_pages=pages
    )
    assert "Union" in flows._jdf.queryExecution().analyzed().toString()
    assert_matches_sql(
        flows, awkward_dir, get_sql_statements()["frequent_page_sequences"]
    )
