"""Exact top-k inner-product search over buckets of similar norm (LEMP, Teflioudi et al., 2015).

Each query has a score lower bound (``floor``): its k-th best score so far. Dividing that bound by
the query's norm and a bucket's largest norm gives the minimum cosine similarity a candidate in the
bucket needs. If this threshold exceeds 1, the bucket is skipped. If it is high, candidates are
pruned on the query's largest coordinates; otherwise they are pruned by norm only. Exact inner
products are computed for the remaining candidates.

The largest-norm candidates provide each query's initial lower bound. Query blocks are then
cogrouped with the shards of every norm band that could still improve their results, so neither
side is ever broadcast or held in memory in full.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.batches import configure_arrow_batch_size
from shoptrail.llm.frames import all_shard_ids, assign_shard
from shoptrail.llm.vectors import as_matrix, is_finite
from shoptrail.operators.ranking import top_n_per_group
from shoptrail.session import materialize

# Norms below this limit keep every inner product within 64 bits and produce at most 100 bands.
_MAX_NORM = 3e9
_BAND_RATIO = 1.25
_TILE_COMPONENTS = 1 << 21
_BUCKET_VECTORS = 1_024
_COORDINATE_COSINE = 0.9
_FOCUS_COORDINATES = 4
_LENGTH_BATCH, _COORDINATE_BATCH = 256, 16
# Relax bounds by this tolerance so that rounding errors never prune a tied candidate.
_ROUNDING_TOLERANCE = 1e-6
_NO_SCORE = -np.iinfo(np.int64).max


class _Vectors(NamedTuple):
    ids: np.ndarray
    components: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch, dim: int) -> "_Vectors":
        components = as_matrix(rows["vector"], dim, np.int64)
        return cls(np.asarray(rows["id"]), components, np.asarray(rows["length"]))

    def pick(self, rows: np.ndarray) -> "_Vectors":
        return _Vectors(*(column[rows] for column in self))

    def directions(self) -> np.ndarray:
        return self.components / np.maximum(self.lengths, 1)[:, None]


class _TopKAccumulator:
    """Track the running top ``k`` candidates for each query in a block."""

    def __init__(self, queries: _Vectors, lower_bounds: np.ndarray, k: int):
        self._queries = queries
        self.floors = lower_bounds.astype(np.float64)
        self.scores = np.full((len(lower_bounds), k), _NO_SCORE)
        self.ids = np.zeros((len(lower_bounds), k), np.int64)

    def search(self, candidates: _Vectors) -> None:
        """Update the top k by scanning candidate buckets in descending order of norm."""
        norm_order = np.argsort(-candidates.lengths, kind="stable")
        for indices in _iter_batches(norm_order, _BUCKET_VECTORS):
            bucket = candidates.pick(indices[candidates.ids[indices].argsort()])
            upper_bounds = np.maximum(
                self._queries.lengths * bucket.lengths.max(), _ROUNDING_TOLERANCE
            )
            min_cosines = self.floors / upper_bounds - _ROUNDING_TOLERANCE
            use_coordinates = min_cosines >= _COORDINATE_COSINE
            for batch in _iter_batches(np.flatnonzero(~use_coordinates), _LENGTH_BATCH):
                self._verify(batch, bucket.pick(self._by_length(batch, bucket).any(0)))
            query_indices = np.flatnonzero(use_coordinates & (min_cosines <= 1))
            angles = (
                np.arccos(bucket.directions().T.clip(-1, 1))
                if len(query_indices)
                else None
            )
            for batch in _iter_batches(query_indices, _COORDINATE_BATCH):
                is_feasible = self._by_coordinates(batch, angles, min_cosines[batch])
                self._verify(batch, bucket.pick(is_feasible.any(0)))

    def _by_length(self, batch: np.ndarray, bucket: _Vectors) -> np.ndarray:
        upper_bounds = np.outer(
            self._queries.lengths[batch], bucket.lengths * (1 + _ROUNDING_TOLERANCE)
        )
        return upper_bounds >= self.floors[batch, None]

    def _by_coordinates(
        self, batch: np.ndarray, angles: np.ndarray, min_cosines: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the query-candidate pairs that pass coordinate-based pruning.

        By the triangle inequality, two vectors' angles to an axis differ by at most the angle
        between the vectors.
        """
        directions = self._queries.pick(batch).directions()
        focus_axes = np.argsort(-np.abs(directions), 1)[:, :_FOCUS_COORDINATES]
        query_angles = np.arccos(
            np.take_along_axis(directions, focus_axes, 1).clip(-1, 1)
        )
        max_angle_diffs = np.abs(angles[focus_axes] - query_angles[:, :, None]).max(1)
        return max_angle_diffs <= np.arccos(min_cosines)[:, None] + _ROUNDING_TOLERANCE

    def _verify(self, batch: np.ndarray, candidates: _Vectors) -> None:
        """Compute exact inner products and merge them into the top k.

        Candidates must be sorted by id so that ties go to the smaller id.
        """
        if not len(candidates.ids):
            return
        queries = self._queries.pick(batch)
        k = self.scores.shape[1]
        fits_double = queries.lengths.max() * candidates.lengths.max() < 2**52
        dtype = np.float64 if fits_double else np.int64
        products = (
            queries.components.astype(dtype) @ candidates.components.astype(dtype).T
        )
        products = products.astype(np.int64)
        products[queries.ids[:, None] == candidates.ids] = _NO_SCORE
        rows = np.arange(len(batch))
        scores = [self.scores[batch]]
        ids = [self.ids[batch]]
        for _ in range(min(k, len(candidates.ids))):
            best_indices = products.argmax(1)
            scores.append(products[rows, best_indices, None])
            ids.append(candidates.ids[best_indices, None])
            products[rows, best_indices] = _NO_SCORE
        scores, ids = np.hstack(scores), np.hstack(ids)
        order = np.lexsort((ids, -scores))[:, :k]
        self.scores[batch] = np.take_along_axis(scores, order, 1)
        self.ids[batch] = np.take_along_axis(ids, order, 1)
        self.floors[batch] = np.maximum(self.floors[batch], self.scores[batch, -1])


def _iter_batches(rows: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (rows[start : start + size] for start in range(0, len(rows), size))


def quantize(embedding: Column, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``. Return null unless all are finite."""
    quantized = F.transform(
        embedding, lambda component: F.floor(component.cast("double") * scale)
    )
    return F.when(is_finite(embedding), quantized)


def _prepare_vectors(rows: DataFrame) -> DataFrame:
    """Drop invalid vectors, deduplicate by id and materialize as ``(id, vector, length)``."""
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, F.lit(2))
    )
    return materialize(
        rows.select(
            F.col("vec_id").cast("bigint").alias("id"),
            F.col("vector").cast("array<bigint>"),
        )
        .select(
            "id",
            F.struct("vector", F.sqrt(squared_norm).alias("length")).alias("entry"),
        )
        .groupBy("id")
        .agg(
            F.min(F.when(F.col("entry.length") < _MAX_NORM, F.col("entry"))).alias(
                "entry"
            )
        )
        .dropna()
        .select("id", "entry.*")
    )


def top_inner_products(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Return each query's exact top ``k`` inner products as ``(query_id, rank, vec_id, score)``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. A query is
    never matched to the candidate with the same id. Ties go to the smaller id, and a query gets
    fewer than ``k`` rows if there are not enough candidates. Shorter vectors are zero-padded.

    Rows are dropped if the id, vector or any component is null, or if the norm is at least 3e9,
    where scores could overflow. Duplicate ids keep the lexicographically smallest vector.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = queries.sparkSession
    configure_arrow_batch_size(spark)
    queries = _prepare_vectors(queries)
    candidates = _prepare_vectors(candidates)
    max_dim = F.max(F.size("vector"))
    query_count, query_dim = queries.agg(F.count("*"), max_dim).first()
    band = F.floor(F.log(_BAND_RATIO, F.col("length") + 1)).alias("band")
    band_stats = (
        candidates.groupBy(band).agg(F.count("*"), F.max("length"), max_dim).collect()
    )
    dim = max(query_dim or 0, 1, *(row[3] for row in band_stats))
    tile_rows = max(_TILE_COMPONENTS // dim, 1)
    rows_per_core = (
        sum(row[1] for row in band_stats) // spark.sparkContext.defaultParallelism
    )
    shard_rows = min(tile_rows, max(rows_per_core, _BUCKET_VECTORS))
    num_blocks = F.lit(query_count // tile_rows + 1)
    shard_counts = _build_band_map(
        {row[0]: math.ceil(row[1] / shard_rows) for row in band_stats}, "bigint"
    )
    max_norms = _build_band_map(
        {row[0]: row[2] * (1 + _ROUNDING_TOLERANCE) for row in band_stats}, "double"
    )

    feasible_bands = F.map_filter(
        max_norms, lambda _, norm: norm * F.col("length") >= F.col("floor")
    )
    query_blocks = (
        _with_score_lower_bounds(queries, candidates, dim, k)
        .withColumns(
            {
                "block": assign_shard("id", num_blocks),
                "band": F.explode(F.map_keys(feasible_bands)),
            }
        )
        .withColumn("shard", F.explode(all_shard_ids(shard_counts[F.col("band")])))
    )
    candidate_shards = candidates.select("*", band).withColumns(
        {
            "shard": assign_shard("id", shard_counts[F.col("band")]),
            "block": F.explode(all_shard_ids(num_blocks)),
        }
    )

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        top_k = _TopKAccumulator(_Vectors.of(block, dim), np.asarray(block["floor"]), k)
        top_k.search(_Vectors.of(shard, dim))
        is_match = (top_k.scores > _NO_SCORE) & (top_k.scores >= top_k.floors[:, None])
        query_ids = np.asarray(block["id"])[is_match.nonzero()[0]]
        columns = [query_ids, top_k.ids[is_match], top_k.scores[is_match]]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    tile_keys = ("block", "band", "shard")
    tiles = query_blocks.groupBy(*tile_keys).cogroup(
        candidate_shards.groupBy(*tile_keys)
    )
    tile_matches = tiles.applyInArrow(
        search_tile, "query_id bigint, vec_id bigint, score bigint"
    )
    top_matches = top_n_per_group(
        tile_matches, ["query_id"], [F.desc("score"), "vec_id"], k
    )
    return top_matches.select("query_id", "rank", "vec_id", "score")


def _build_band_map(values: dict[int, float], value_type: str) -> Column:
    entries = (F.lit(part) for entry in values.items() for part in entry)
    return F.create_map(*entries).cast(f"map<bigint, {value_type}>")


def _with_score_lower_bounds(
    queries: DataFrame, candidates: DataFrame, dim: int, k: int
) -> DataFrame:
    """Add ``floor``: each query's k-th best score in the bucket of largest-norm candidates."""
    seed_candidates = (
        candidates.orderBy(F.desc("length"), "id").limit(_BUCKET_VECTORS).toArrow()
    )
    broadcast_bucket = queries.sparkSession.sparkContext.broadcast(
        _Vectors.of(seed_candidates, dim)
    )

    def add_lower_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            top_k = _TopKAccumulator(
                _Vectors.of(batch, dim), np.full(len(batch), _NO_SCORE), k
            )
            top_k.search(broadcast_bucket.value)
            yield batch.append_column("floor", pa.array(top_k.floors))

    return queries.mapInArrow(
        add_lower_bounds, f"{queries.schema.toDDL()}, floor double"
    )
