"""Cluster near-duplicate embeddings using an inverted multi-index.

Each distinct vector is assigned to its nearest cell and probes as many neighboring cells as the
target recall requires. The vectors that probe a cell (queries) are compared exactly with those
assigned to it (members), in tiles of bounded size. Each tile emits link counts and a spanning
forest instead of the full set of matching pairs.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.numbers import ceil_div
from shoptrail.llm.batches import (
    flatten_list_array,
    to_list_array,
    configure_arrow_batch_size,
)
from shoptrail.llm.frames import digest, draw, all_shard_ids, assign_shard
from shoptrail.llm.multi_index import MultiIndex
from shoptrail.llm.vectors import as_unit_matrix, is_finite
from shoptrail.operators.graphs import connected_components
from shoptrail.operators.joins import lookup_join
from shoptrail.session import materialize, materialize_and_release

_VECTORS_PER_CELL = 48
_SAMPLE_PER_CODEWORD = 8
_TILE_VECTORS = 512
_CHUNK_VECTORS = 2_048
_SLACK_STEP = 0.002


def near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    target_recall: float = 0.98,
    sample_rows: int = 8_192,
    recall_queries: int = 512,
) -> DataFrame:
    """Link vectors with the same ``label`` whose cosine similarity is at least ``threshold``.

    Returns one row per input row with ``vec_id``, ``n_links`` (the number of directly linked rows),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (whether the two ids
    are equal). Every link is verified in double precision, but some may be missed.
    ``index_recall`` is the recall for ``recall_queries`` sampled vectors, measured by brute-force
    search against all rows; it is null if they have no true links. The codebooks are trained on at
    most ``sample_rows`` vectors.

    A row has no links if its id, label or ``embedding`` is null, or if the vector is zero or has a
    null or non-finite element. Shorter vectors are zero-padded. Duplicate rows count as separate
    vectors and link to each other. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    configure_arrow_batch_size(embeddings.sparkSession)
    vector = F.col("embedding")
    vec_id = F.col("vec_id").cast("bigint")
    is_valid = is_finite(vector) & F.exists(vector, lambda x: x != 0)
    is_valid &= vec_id.isNotNull() & F.col("label").isNotNull()
    keyed_df = embeddings.select(
        vec_id.alias("vec_id"),
        "label",
        vector.alias("vector"),
        F.when(is_valid, digest("label", vector)).alias("key"),
    )
    distinct_df = materialize(
        keyed_df.where(F.col("key").isNotNull())
        .groupBy("key", "label")
        .agg(
            F.min("vec_id").alias("id"),
            F.count("*").alias("copies"),
            F.first("vector").alias("vector"),
        )
        .withColumn("serial", F.monotonically_increasing_id())
    )
    tile_results, recall = _search_index(
        distinct_df, threshold, target_recall, sample_rows, recall_queries
    )
    components = connected_components(tile_results.select("source", "target")).toDF(
        "id", "component"
    )
    link_counts = tile_results.groupBy("serial").agg(F.sum("links").alias("links"))
    linked_df = materialize_and_release(
        distinct_df.join(link_counts, "serial", "left")
        .withColumn("n_links", F.zeroifnull("links") + F.col("copies") - 1)
        .where(F.col("n_links") > 0)
        .join(components, "id", "left")
        .select("key", "n_links", F.coalesce("component", "id").alias("component")),
        distinct_df,
        tile_results,
    )
    component_id = F.coalesce("component", "vec_id")
    return lookup_join(
        keyed_df.select("vec_id", "key"), linked_df, "key", "left"
    ).select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        F.lit(recall).cast("double").alias("index_recall"),
    )


def _search_index(
    distinct_df: DataFrame,
    threshold: float,
    target: float,
    sample_rows: int,
    recall_queries: int,
) -> tuple[DataFrame, float | None]:
    """Fit, tune and search the index. Return the per-tile results and the estimated recall."""
    result_schema = "serial bigint, links bigint, source bigint, target bigint"
    label_stats = distinct_df.groupBy("label").agg(
        F.count("*").alias("vectors"), F.max(F.size("vector")).alias("width")
    )
    n_vectors, max_per_label, dim = label_stats.agg(
        F.sum("vectors"), F.max("vectors"), F.max("width")
    ).first()
    if not n_vectors:
        return distinct_df.sparkSession.createDataFrame([], result_schema), None
    dim += dim % 2
    sampled_df = distinct_df.where(
        draw("key") * n_vectors < 2 * sample_rows + 64
    ).orderBy(draw("key"))
    sample = sampled_df.select("serial", "label", "vector").limit(sample_rows).toArrow()
    points = as_unit_matrix(sample["vector"], dim)
    n_codewords = min(
        math.sqrt(max_per_label / _VECTORS_PER_CELL), len(points) / _SAMPLE_PER_CODEWORD
    )
    index = MultiIndex.fit(points, math.ceil(n_codewords))

    links_by_slack = _count_true_links_by_slack(
        distinct_df, sample.slice(0, recall_queries), index, threshold
    )
    recall_by_slack = np.cumsum(links_by_slack) / max(links_by_slack.sum(), 1)
    borderline_slack = np.quantile(
        _borderline_detours(points, index, threshold), target
    )
    slack_steps = math.ceil(borderline_slack / _SLACK_STEP)
    recall = None
    if links_by_slack.any():
        slack_steps = max(slack_steps, int(np.searchsorted(recall_by_slack, target)))
        recall = float(recall_by_slack[min(slack_steps, len(recall_by_slack) - 1)])

    @F.arrow_udf("array<bigint>")
    def find_probe_cells(vectors: pa.Array) -> pa.Array:
        starts = range(0, len(vectors), _CHUNK_VECTORS)
        chunks = (vectors.slice(start, _CHUNK_VECTORS) for start in starts)
        probes = (
            index.traverse(as_unit_matrix(chunk, dim), slack_steps * _SLACK_STEP)
            for chunk in chunks
        )
        return pa.concat_arrays(
            [to_list_array(*chunk_probes) for chunk_probes in probes]
        )

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, dim, threshold)

    indexed_df = materialize(
        distinct_df.drop("key").withColumn("visits", find_probe_cells("vector"))
    )
    tile_results = (
        _assign_tiles(indexed_df)
        .groupBy("place", "tile")
        .applyInArrow(compare, result_schema)
    )
    return materialize_and_release(tile_results, indexed_df), recall


def _borderline_detours(
    points: np.ndarray, index: MultiIndex, threshold: float
) -> np.ndarray:
    """Return the probe slack each point needs to find a synthetic neighbor at the threshold.

    These are the hardest links to find, and they exist even if the sample has no true links.
    """
    orthogonal = np.random.default_rng(0).normal(size=points.shape)
    orthogonal -= (orthogonal * points).sum(1, keepdims=True) * points
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    neighbors = threshold * points + math.sqrt(1 - threshold**2) * orthogonal
    return index.detours(points, neighbors, np.diag_indices(len(points)))


def _count_true_links_by_slack(
    distinct_df: DataFrame, queries: pa.Table, index: MultiIndex, threshold: float
) -> np.ndarray:
    """Find the queries' true links by brute force and count them by required slack steps."""
    dim = 2 * index.first.shape[1]
    query_vectors = as_unit_matrix(queries["vector"], dim)
    labels, serials = (
        np.asarray(queries[name])[:, None] for name in ("label", "serial")
    )

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pa.Table.from_batches([batch]).to_batches(_CHUNK_VECTORS):
                candidates = as_unit_matrix(chunk["vector"], dim)
                is_link = (query_vectors @ candidates.T >= threshold) & (
                    labels == np.asarray(chunk["label"])
                )
                is_link &= serials != np.asarray(chunk["serial"])
                required_steps = np.ceil(
                    index.detours(query_vectors, candidates, is_link.nonzero())
                    / _SLACK_STEP
                )
                steps, link_counts = np.unique(
                    required_steps.astype(np.int64), return_counts=True
                )
                yield pa.record_batch({"steps": steps, "links": link_counts})

    candidates_df = distinct_df.select("serial", "label", "vector")
    histogram = (
        candidates_df.mapInArrow(count_links, "steps bigint, links bigint")
        .groupBy("steps")
        .sum("links")
    )
    return np.bincount(*map(np.asarray, histogram.toArrow().columns))


def _assign_tiles(indexed_df: DataFrame) -> DataFrame:
    """Split each cell into a grid of tiles, sharding queries by row and members by column."""
    probes = indexed_df.withColumn("cell", F.explode("visits")).withColumns(
        {
            "place": F.struct("label", "cell"),
            "at_home": F.col("cell") == F.col("visits")[0],
        }
    )
    grid_sizes = materialize(
        probes.groupBy("place")
        .agg(F.count("*").alias("visitors"), F.count_if("at_home").alias("residents"))
        .where((F.col("residents") > 0) & (F.col("visitors") > 1))
        .select(
            "place",
            ceil_div(F.col("visitors"), _TILE_VECTORS).alias("rows"),
            ceil_div(F.col("residents"), _TILE_VECTORS).alias("columns"),
        )
    )
    n_rows = F.col("rows")
    n_columns = F.col("columns")
    tile_id = F.col("tile")
    tile_row = assign_shard("serial", n_rows)
    tile_column = assign_shard("serial", n_columns)

    def to_tile_id(row: Column, column: Column) -> Column:
        return row * n_columns + column

    row_tiles = F.transform(
        all_shard_ids(n_columns), lambda column: to_tile_id(tile_row, column)
    )
    column_tiles = F.transform(
        all_shard_ids(n_rows), lambda row: to_tile_id(row, tile_column)
    )
    tiles = F.when(F.col("at_home"), F.array_union(row_tiles, column_tiles)).otherwise(
        row_tiles
    )
    return (
        lookup_join(probes, grid_sizes, "place")
        .withColumn("tile", F.explode(tiles))
        .select(
            "place",
            "tile",
            (F.floor(tile_id / n_columns) == tile_row).alias("is_visitor"),
            (F.col("at_home") & (tile_id % n_columns == tile_column)).alias(
                "is_resident"
            ),
            *("serial", "id", "copies", "visits", "vector"),
        )
    )


def _compare_tile(tile: pa.Table, dim: int, threshold: float) -> pa.Table:
    """Return each linked vector's link count and an edge to its local component's smallest id."""
    serials, ids, copy_counts = (
        np.asarray(tile[name]) for name in ("serial", "id", "copies")
    )
    queries, members = (
        np.flatnonzero(tile[name]) for name in ("is_visitor", "is_resident")
    )
    vectors = as_unit_matrix(tile["vector"], dim)
    row, column = np.nonzero(vectors[queries] @ vectors[members].T >= threshold)
    query_idx = queries[row]
    member_idx = members[column]

    # A pair is found twice if each probes the other's cell; count it for the smaller query serial.
    probes, probe_counts = flatten_list_array(tile["visits"])
    cells, cell_idx = np.unique(probes, return_inverse=True)
    probe_mask = np.zeros((len(ids), len(cells)), bool)
    probe_mask[np.repeat(np.arange(len(ids)), probe_counts), cell_idx] = True
    assigned_cells = cell_idx[np.cumsum(probe_counts) - probe_counts]
    keep_pair = (serials[query_idx] < serials[member_idx]) | ~probe_mask[
        member_idx, assigned_cells[query_idx]
    ]
    sources = np.concatenate([query_idx[keep_pair], member_idx[keep_pair]])
    targets = np.concatenate([member_idx[keep_pair], query_idx[keep_pair]])
    link_counts = np.bincount(sources, copy_counts[targets], len(ids)).astype(np.int64)

    id_order = ids.argsort(kind="stable")
    ranks = id_order.argsort()
    component_ids = ids[
        id_order[
            _label_connected_components(len(ids), ranks[sources], ranks[targets])[ranks]
        ]
    ]
    result = {
        "serial": serials,
        "links": link_counts,
        "source": ids,
        "target": component_ids,
    }
    return pa.table({name: values[link_counts > 0] for name, values in result.items()})


def _label_connected_components(
    n_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest index in its component. The edge list must be symmetric."""
    labels = np.arange(n_nodes)
    while (labels[sources] != labels[targets]).any():
        np.minimum.at(labels, sources, labels[targets])
        labels = labels[labels]
    return labels
