"""Lower level of the language model: predicts a rare token within its shard, given the history.

Each shard has its own tree and weights, stored in a table. Rare token occurrences are shuffled by
shard, so a task holds only one shard at a time regardless of vocabulary size.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.numbers import ceil_div
from shoptrail.llm.batches import flatten_list_array, run_length_encode, to_list_array
from shoptrail.llm.frames import all_shard_ids, assign_shard
from shoptrail.llm.maxent import (
    BRANCHING_FACTOR,
    FEATURE_TEMPLATES,
    Predictor,
    compute_feature_hashes,
    build_shard_tree,
    tokenize_texts,
    zero_weights,
)
from shoptrail.session import materialize

# Target number of token occurrences that a task trains on or scores at once.
SHARD_TOKENS = 500_000

# For the shuffle, the high bits of a history's four feature hashes are packed into one int64.
_HISTORY_BITS = 16
_MIN_HASH_BITS = 10
# Parquet is read in batches of thousands of rows, so each shard is stored in small chunks.
_CHUNK_BYTES = 4_096
_OCCURRENCES_SCHEMA = "shard bigint, tokens array<bigint>, histories array<bigint>"
_SHARDS_SCHEMA = "shard bigint, size bigint, place bigint, content binary"
_SCORES_SCHEMA = "row bigint, n_known bigint, unigram_score double, score double"


def pack_histories(hashes: np.ndarray) -> np.ndarray:
    """Pack the output of ``compute_feature_hashes`` into one int64 per token."""
    high_bits = (hashes.T >> (64 - _HISTORY_BITS)).astype(np.uint16)
    return high_bits.ravel().view(np.int64)


def _unpack_occurrences(occurrences: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Unpack occurrences into tokens and their feature hashes."""
    high_bits = (
        flatten_list_array(occurrences["histories"])[0]
        .view(np.uint16)
        .reshape(-1, len(FEATURE_TEMPLATES))
    )
    hashes = high_bits.T.astype(np.uint64, order="C") << (64 - _HISTORY_BITS)
    return flatten_list_array(occurrences["tokens"])[0], hashes


def _group_by_shard(shard_ids: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Return one row per shard, collecting each column's values into a list."""
    order = shard_ids.argsort(kind="stable")
    unique_shards, sizes = run_length_encode(shard_ids[order])
    list_columns = {
        name: to_list_array(values[order], sizes) for name, values in columns.items()
    }
    return pa.record_batch({"shard": unique_shards, **list_columns})


def _train_shard(occurrences: pa.Table) -> pa.Table:
    tokens, hashes = _unpack_occurrences(occurrences.sort_by("turn"))
    unique_tokens, leaves, counts = np.unique(
        tokens, return_inverse=True, return_counts=True
    )
    hash_bits = max(
        (len(unique_tokens) // BRANCHING_FACTOR).bit_length(), _MIN_HASH_BITS
    )
    weights = zero_weights(hash_bits)
    Predictor(build_shard_tree(counts), weights).learn(hashes, leaves)
    content = (
        unique_tokens.tobytes()
        + counts.tobytes()
        + weights.astype(np.float16).tobytes()
    )
    metadata = {"shard": occurrences["shard"][0].as_py(), "size": len(unique_tokens)}
    return pa.Table.from_pylist(
        [
            {
                **metadata,
                "place": offset,
                "content": content[offset : offset + _CHUNK_BYTES],
            }
            for offset in range(0, len(content), _CHUNK_BYTES)
        ]
    )


def _deserialize_shard(pieces: pa.Table) -> tuple[pd.Series, np.ndarray]:
    """Deserialize the token counts and weights from the chunks returned by ``_train_shard``."""
    content = b"".join(pieces.sort_by("place")["content"].to_pylist())
    size = pieces["size"][0]
    tokens, counts = np.frombuffer(content, np.int64, 2 * size.as_py()).reshape(2, -1)
    weights = np.frombuffer(content, np.float16, offset=tokens.nbytes + counts.nbytes)
    shape = len(FEATURE_TEMPLATES), -1, BRANCHING_FACTOR
    return pd.Series(counts, tokens), weights.astype(np.float32).reshape(shape)


def train_shards(docs: DataFrame, lexicon: Broadcast) -> DataFrame:
    """Fit per-shard counts and weights for tokens in ``text`` with no own leaf in ``lexicon``."""

    def shard_rare_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            tokens = tokenize_texts(batch["text"])
            shard_ids = lexicon.value.leaves_of(tokens) - len(lexicon.value.counts)
            rare_indices = np.flatnonzero(shard_ids >= 0)
            histories = pack_histories(compute_feature_hashes(tokens, rare_indices))
            yield _group_by_shard(
                shard_ids[rare_indices],
                tokens=tokens.fingerprints[rare_indices],
                histories=histories,
            )

    # Shuffle order is nondeterministic. Sorting by content hash makes gradient descent reproducible.
    occurrences = docs.select("text").mapInArrow(shard_rare_tokens, _OCCURRENCES_SCHEMA)
    with_sort_key = occurrences.withColumn("turn", F.xxhash64("tokens", "histories"))
    return materialize(
        with_sort_key.groupBy("shard").applyInArrow(_train_shard, _SHARDS_SCHEMA)
    )


def _partition_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        shard_ids, sizes = flatten_list_array(batch["shards"])
        columns = {
            name: flatten_list_array(batch[name])[0] for name in ("tokens", "histories")
        }
        yield _group_by_shard(
            shard_ids, **columns, rows=np.repeat(np.asarray(batch["row"]), sizes)
        )


def _score_shard(occurrences: pa.Table, pieces: pa.Table) -> pa.Table:
    counts, weights = _deserialize_shard(pieces)
    tokens, hashes = _unpack_occurrences(occurrences)
    token_indices = counts.index.get_indexer(tokens)
    leaves = np.where(token_indices >= 0, token_indices, len(counts))
    scores = Predictor(build_shard_tree(counts.to_numpy()), weights).score_hashed(
        hashes, leaves
    )
    row_codes, row_ids = pd.factorize(flatten_list_array(occurrences["rows"])[0])
    token_metrics = (
        token_indices >= 0,
        np.log10(np.append(counts, 0) + 1)[leaves],
        scores,
    )
    n_known, *sums = (
        np.bincount(row_codes, values).astype(np.float64) for values in token_metrics
    )
    names = ["row", "n_known", "unigram_score", "score"]
    return pa.table([row_ids, n_known.astype(np.int64), *sums], names)


def score_in_shards(rare_tokens: DataFrame, shards: DataFrame) -> DataFrame:
    """Sum rare token contributions to ``n_known``, ``unigram_score`` and ``score`` per ``row``.

    ``rare_tokens`` has the array columns ``shards``, ``tokens`` and ``histories``. A shard unseen
    in training holds only the unknown token and contributes nothing. Hot shards are replicated to
    mitigate skew.
    """
    replica_counts = materialize(
        rare_tokens.select(F.explode("shards").alias("shard"))
        .groupBy("shard")
        .agg(ceil_div(F.count("*"), SHARD_TOKENS).alias("copies"))
        .join(shards.select("shard").distinct(), "shard")
    )
    occurrences = (
        rare_tokens.mapInArrow(
            _partition_by_shard, f"{_OCCURRENCES_SCHEMA}, rows array<bigint>"
        )
        .join(F.broadcast(replica_counts), "shard")
        .withColumn("copy", assign_shard("rows", F.col("copies")))
    )
    replicas = shards.join(
        F.broadcast(replica_counts.toDF("shard", "needed")), "shard"
    ).withColumn("copy", F.explode(all_shard_ids(F.col("needed"))))
    cogrouped = occurrences.groupBy("shard", "copy").cogroup(
        replicas.groupBy("shard", "copy")
    )
    scores = cogrouped.applyInArrow(_score_shard, _SCORES_SCHEMA)
    return scores.groupBy("row").agg(
        *(F.sum(name).alias(name) for name in scores.columns[1:])
    )
