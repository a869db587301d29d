import numpy as np
import pytest

from shoptrail.llm import embedding_dedup, queries
from shoptrail.llm.embedding_dedup import near_duplicate_vectors
from shoptrail.llm.multi_index import MultiIndex
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EMBEDDINGS_SCHEMA,
    find_connected_components,
    read_sample_table,
    with_conflicting_columns,
)
from tests.tables import frame


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.fixture(scope="module")
def planted() -> tuple[list[tuple], np.ndarray]:
    """Return synthetic embedding rows and their ground-truth adjacency matrix.

    Includes pairs near the similarity threshold and a dense cluster with a third of all rows.
    """
    rng = np.random.default_rng(1)
    originals = l2_normalize(rng.normal(size=(700, 32)))
    perturbed = originals + rng.normal(size=(700, 32)) * rng.uniform(
        0.02, 0.04, (700, 1)
    )
    cluster = originals[0] + rng.normal(size=(600, 32)) * 0.025
    vectors = np.vstack([originals, perturbed * 3, cluster, cluster[:100]]).astype(
        np.float32
    )
    labels = np.zeros(len(vectors), int)
    labels[1:1400:10] = labels[2:700:10] = 1
    unit_vectors = l2_normalize(vectors.astype(float))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    return list(zip(range(len(vectors)), vectors.tolist(), labels.tolist())), adjacency


def test_traversal_returns_cells_within_slack_ordered_by_distance():
    vectors = l2_normalize(np.random.default_rng(0).normal(size=(200, 8)))
    index = MultiIndex.fit(vectors, codewords=6)
    centroids = np.array(
        [[*first, *second] for first in index.first for second in index.second]
    )
    for slack in (0, 0.3, 100):
        cells, counts = index.traverse(vectors, slack)
        for vector, visited in zip(vectors, np.split(cells, np.cumsum(counts))):
            distances = ((centroids - vector) ** 2).sum(1)
            n_within_slack = (distances <= distances.min() + slack).sum()
            assert visited.tolist() == distances.argsort()[:n_within_slack].tolist()


def test_recall_against_brute_force(spark, planted):
    rows, adjacency = planted
    actual = collect_sorted_rows(
        near_duplicate_vectors(frame(spark, rows, EMBEDDINGS_SCHEMA))
    )
    ids, n_links, components, is_kept, recall = map(np.array, zip(*actual))
    true_components = np.array(find_connected_components(len(rows), adjacency))
    assert (n_links <= adjacency.sum(1)).all() and (
        is_kept == (ids == components)
    ).all()
    assert (true_components[components] == true_components).all()
    has_one_neighbor = adjacency.sum(1) == 1
    assert (
        n_links.sum() >= 0.95 * adjacency.sum()
        and n_links[has_one_neighbor].mean() >= 0.95
    )
    assert has_one_neighbor.sum() > 500 and recall.min() >= 0.98


def test_tiling_counts_each_edge_once(spark, planted, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "_TILE_VECTORS", 150)
    monkeypatch.setattr(
        embedding_dedup, "_borderline_detours", lambda *_: np.array([0.6])
    )
    rows, adjacency = planted
    actual = collect_sorted_rows(
        near_duplicate_vectors(frame(spark, rows, EMBEDDINGS_SCHEMA))
    )
    assert [row[1:3] for row in actual] == list(
        zip(adjacency.sum(1), find_connected_components(len(rows), adjacency))
    )


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        *[(1, [1.0, 0.0, 0.0], 7)] * 2,
        (2, [5.0], 7),
        (3, [1.0, 0.0, 0.0], 8),
        (4, [1.0, 0.0, 0.0], None),
        (5, [1.0, 0.0, 0.0], None),
        (6, [1.0, 0.21, 0.0], 7),
        (None, [1.0, 0.0, 0.0], 7),
        *((vec_id, vector, 7) for vec_id, vector in enumerate(invalid_vectors * 2, 7)),
    ]
    result_df = near_duplicate_vectors(
        with_conflicting_columns(frame(spark, rows, EMBEDDINGS_SCHEMA), "kept")
    )
    assert [row[:4] for row in collect_sorted_rows(result_df)] == [
        (None, 0, None, True),
        *[(1, 2, 1, True)] * 2,
        (2, 2, 1, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(3, 19)),
    ]


def test_empty_input(spark):
    assert (
        collect_sorted_rows(near_duplicate_vectors(frame(spark, [], EMBEDDINGS_SCHEMA)))
        == []
    )


def test_query_returns_every_vector(spark, sample_dir):
    actual = collect_sorted_rows(queries.near_duplicate_embeddings(spark, sample_dir))
    expected = sorted(
        row["vec_id"] for row in read_sample_table(sample_dir, "embeddings")
    )
    assert [row[0] for row in actual] == expected
