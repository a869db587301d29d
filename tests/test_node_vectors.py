import numpy as np
from pyspark.sql import functions as F

from shoptrail import session
from shoptrail.models.product_graph import compute_node_embeddings
from shoptrail.session import session_settings
from tests.compare import collect_sorted_rows
from tests.tables import frame
from tests.workload import measured


def test_embeddings_match_dense_reference_without_shuffling_a_vector_per_edge(
    spark, monkeypatch
):
    monkeypatch.setattr(session, "_MIN_PARTITION_ROWS", 100)
    num_nodes, embedding_dim, iterations = 200, 32, 2
    weights = np.random.default_rng(0).choice(
        4, (num_nodes, num_nodes), p=[0.85, 0.05, 0.05, 0.05]
    )
    edges = [
        (int(src), int(dst), int(weights[src, dst]))
        for src, dst in np.argwhere(weights)
    ]
    edges_df = frame(spark, edges, "source bigint, target bigint, weight bigint")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "24"}), measured(
        spark
    ) as metrics:
        actual = collect_sorted_rows(
            compute_node_embeddings(edges_df, embedding_dim, iterations)
        )

    initial_columns = (
        F.xxhash64("id", F.lit(dim)) / 2.0**63 for dim in range(embedding_dim)
    )
    expected = np.array(spark.range(num_nodes).select(*initial_columns).collect())
    adjacency = weights + weights.T + np.eye(num_nodes)
    for _ in range(iterations):
        expected = adjacency / adjacency.sum(0) @ expected
        expected /= np.linalg.norm(expected, axis=1, keepdims=True)
    assert np.allclose([vector for _, vector in actual], expected, rtol=0, atol=1e-12)
    assert metrics.shuffled_bytes < 12 * iterations * num_nodes * embedding_dim * 8
