import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from shoptrail.llm import plain_sql, queries, top_k
from shoptrail.sources.files import table_path
from tests.compare import assert_tables_equal, collect_sorted_rows
from tests.llm.corpus import EMBEDDINGS_SCHEMA, with_conflicting_columns
from tests.tables import frame

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(vectors: np.ndarray, every: int, k: int) -> list[tuple]:
    expected = []
    for query_id in range(0, len(vectors), every):
        scores = vectors @ vectors[query_id]
        neighbor_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[: k + 1]
            if vec_id != query_id
        ][:k]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(neighbor_ids, 1)
        ]
    return expected


def spread_lengths(random: np.random.Generator) -> np.ndarray:
    return random.normal(size=(4_000, 12)) * random.lognormal(2, 1, (4_000, 1))


def equal_lengths_in_few_dimensions(random: np.random.Generator) -> np.ndarray:
    points = random.normal(size=(6_000, 3))
    return 200 * points / np.linalg.norm(points, axis=1, keepdims=True)


def mostly_ties(random: np.random.Generator) -> np.ndarray:
    return random.integers(-1, 2, (3_000, 3))


def beyond_double_precision(random: np.random.Generator) -> np.ndarray:
    return 10**9 + random.integers(0, 3, (1_500, 4))


@pytest.mark.parametrize(
    "make",
    [
        spread_lengths,
        equal_lengths_in_few_dimensions,
        mostly_ties,
        beyond_double_precision,
    ],
)
def test_search_matches_brute_force_across_multiple_blocks(spark, monkeypatch, make):
    monkeypatch.setattr(top_k, "_TILE_COMPONENTS", 4_000)
    vectors = make(np.random.default_rng(3)).astype(np.int64)
    vectors_df = frame(spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    result_df = top_k.top_inner_products(
        vectors_df.where(F.col("vec_id") % 7 == 0), vectors_df, k=4
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(vectors, every=7, k=4)


def test_handles_invalid_rows_and_fewer_than_k_candidates(spark):
    invalid_embeddings = [None, [1.0, None], [float("nan")], [float("inf")], [1e30]]
    valid_embedding_rows = [
        (1, [0.5, -0.001]),
        (1, [0.5, -0.001]),
        (2, [-1.0]),
        (3, []),
        (None, [1.0]),
    ]
    rows = [
        (*row, None)
        for row in (*valid_embedding_rows, *enumerate(invalid_embeddings, 4))
    ]
    vectors_df = with_conflicting_columns(
        frame(spark, rows, EMBEDDINGS_SCHEMA), "score"
    ).withColumn("vector", top_k.quantize(F.col("embedding"), 256))
    assert collect_sorted_rows(
        top_k.top_inner_products(vectors_df, vectors_df, k=5)
    ) == [
        (1, 1, 3, 0),
        (1, 2, 2, -32_768),
        (2, 1, 3, 0),
        (2, 2, 1, -32_768),
        (3, 1, 1, 0),
        (3, 2, 2, 0),
    ]


def test_empty_queries_or_candidates_return_no_rows(spark):
    empty_df = frame(spark, [], VECTORS_SCHEMA)
    vectors_df = frame(spark, [(1, [1])], VECTORS_SCHEMA)
    assert (
        collect_sorted_rows(top_k.top_inner_products(empty_df, vectors_df, k=1)) == []
    )
    assert (
        collect_sorted_rows(top_k.top_inner_products(vectors_df, empty_df, k=1)) == []
    )


def test_nearest_embeddings_query_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(table_path(sample_dir, "embeddings")).create_view(
        "embeddings"
    )
    expected = connection.sql(plain_sql.NEAREST_EMBEDDINGS_SQL).to_arrow_table()
    assert_tables_equal(
        queries.nearest_embeddings(spark, sample_dir).toArrow(), expected
    )
