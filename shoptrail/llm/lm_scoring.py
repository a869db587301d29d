"""Train the maximum-entropy language model on a full corpus and score texts with it.

The model has a leaf and weights for every token. The upper tree, which covers the common tokens, is
bounded in size and is broadcast. The part that grows with the vocabulary is in ``rare_tokens``.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.names import unique_column_name
from shoptrail.llm import rare_tokens
from shoptrail.llm.batches import (
    counts_to_offsets,
    to_byte_buffer,
    to_list_array,
    configure_arrow_batch_size,
)
from shoptrail.llm.frames import assign_shard, with_struct_fields
from shoptrail.llm.maxent import (
    BRANCHING_FACTOR,
    NUM_SHARED_CELLS,
    Lexicon,
    Predictor,
    build_lexicon,
    compute_feature_hashes,
    tokenize_texts,
    zero_weights,
)
from shoptrail.session import materialize, release

_COMMON_TOKENS = 250_000
_TRAINER_TOKENS = 3_000_000
_MIN_HASH_BITS = 15
_WEIGHT_BLOCKS = 32
_MERGE_FAN_IN = 64
_BATCHES_PER_AGGREGATION = 8
_UPDATES_SCHEMA = "block bigint, trainers bigint, change binary"


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. Each training token is in either ``lexicon`` or the ``shards`` table."""

    token_count: int
    vocabulary_size: int
    lexicon: Lexicon
    weights: np.ndarray
    shards: DataFrame


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield token counts, pre-aggregated over several batches at a time before the shuffle."""

    def aggregate_counts(
        tokens: np.ndarray, cells: np.ndarray, counts: np.ndarray | None
    ) -> tuple:
        codes, unique_tokens = pd.factorize(tokens)
        cell_by_code = np.empty(len(unique_tokens), np.int64)
        cell_by_code[codes] = cells
        return unique_tokens, cell_by_code, np.bincount(codes, counts).astype(np.int64)

    batch_counts = (
        aggregate_counts(*tokenize_texts(batch["text"])[:2], None)
        for batch in filter(len, batches)
    )
    while group := [
        partial for _, partial in zip(range(_BATCHES_PER_AGGREGATION), batch_counts)
    ]:
        columns = aggregate_counts(*map(np.concatenate, zip(*group)))
        yield pa.record_batch(list(columns), ["token", "cell", "count"])


def _collect_as_arrow(rows: DataFrame) -> pa.Table:
    """Collect ``rows`` as Arrow, materializing first to free upstream shuffle data immediately."""
    materialized_df = materialize(rows)
    arrow_table = materialized_df.toArrow()
    release(materialized_df)
    return arrow_table


def _fit_lexicon(docs: DataFrame) -> tuple[Lexicon, int, int]:
    """Return the tree over common tokens and shards, the token count and the vocabulary size."""
    vocabulary_df = materialize(
        docs.select("text")
        .mapInArrow(_count_tokens, "token bigint, cell bigint, count bigint")
        .groupBy("token", "cell")
        .agg(F.sum("count").alias("count"))
    )
    # Safe to collect: a corpus of n tokens has fewer than sqrt(2n) distinct frequencies.
    histogram = vocabulary_df.groupBy("count").agg(F.count("*").alias("size")).toArrow()
    frequencies, bin_sizes = map(
        np.asarray, histogram.sort_by([("count", "descending")]).columns
    )
    is_common = F.col("count") > int(
        frequencies[bin_sizes.cumsum() > _COMMON_TOKENS].max(initial=0)
    )
    sort_keys = [("count", "descending"), ("token", "ascending")]
    common_tokens = vocabulary_df.where(is_common).toArrow().sort_by(sort_keys)
    tokens, cells, counts = map(np.asarray, common_tokens.columns)
    shard_sizes = _compute_shard_sizes(vocabulary_df.where(~is_common))
    release(vocabulary_df)
    lexicon = build_lexicon(pd.Series(counts, tokens), cells, *shard_sizes)
    return lexicon, int(frequencies @ bin_sizes), int(bin_sizes.sum())


def _compute_shard_sizes(rare_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of rare-token shards per cell and each shard's smoothed token count."""
    shards_per_cell = np.ones(NUM_SHARED_CELLS, np.int64)
    for cell, count in rare_df.groupBy("cell").sum("count").collect():
        shards_per_cell[cell] = -(-count // rare_tokens.SHARD_TOKENS)
    cell_offsets = counts_to_offsets(shards_per_cell)
    smoothed_counts = np.zeros(shards_per_cell.sum(), np.int64)
    shard_in_cell = F.pmod("token", F.lit(shards_per_cell.tolist())[F.col("cell")])
    for cell, shard, smoothed_count in (
        rare_df.groupBy("cell", shard_in_cell).agg(F.sum(F.col("count") + 1)).collect()
    ):
        smoothed_counts[cell_offsets[cell] + shard] = smoothed_count
    return shards_per_cell, smoothed_counts


def choose_hash_bits(vocabulary_size: int) -> int:
    """Return enough hash bits for each feature to have at least one weight per token."""
    return max((vocabulary_size // BRANCHING_FACTOR).bit_length(), _MIN_HASH_BITS)


def _average_weight_updates(updates: pa.Table) -> pa.Table:
    trainers = np.asarray(updates["trainers"])
    mean = sum(
        np.frombuffer(delta.as_buffer(), np.float16) * np.float32(fraction)
        for delta, fraction in zip(updates["change"], trainers / trainers.sum())
    )
    row = [
        [updates["block"][0].as_py()],
        [trainers.sum()],
        [mean.astype(np.float16).tobytes()],
    ]
    return pa.table(row, ["block", "trainers", "change"])


def _gradient_step(
    texts_df: DataFrame, lexicon_bc: Broadcast, weights: np.ndarray, trainers: int
) -> np.ndarray:
    """Run gradient descent on each trainer's partition and average the deltas by tree reduction."""
    weights_bc = texts_df.sparkSession.sparkContext.broadcast(weights)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_weights = weights_bc.value.copy()
        predictor = Predictor(lexicon_bc.value, local_weights)
        for batch in filter(len, batches):
            tokens = tokenize_texts(batch["text"])
            predictor.learn(
                compute_feature_hashes(tokens), lexicon_bc.value.leaves_of(tokens)
            )
        local_weights -= weights_bc.value
        if local_weights.any():
            for block, delta in enumerate(
                local_weights.astype(np.float16).reshape(_WEIGHT_BLOCKS, -1)
            ):
                row = {"block": [block], "trainers": [1], "change": [delta.tobytes()]}
                yield pa.record_batch(row)

    updates_df = texts_df.coalesce(trainers).mapInArrow(
        train_partition, _UPDATES_SCHEMA
    )
    while trainers > 1:
        trainers = -(-trainers // _MERGE_FAN_IN)
        merge_groups_df = updates_df.withColumn(
            "team", assign_shard(F.spark_partition_id(), F.lit(trainers))
        )
        updates_df = merge_groups_df.groupBy("block", "team").applyInArrow(
            _average_weight_updates, _UPDATES_SCHEMA
        )
    deltas = _collect_as_arrow(updates_df).sort_by("block")["change"].combine_chunks()
    weights_bc.destroy()
    if not len(deltas):
        return weights
    return weights + to_byte_buffer(deltas)[0].view(np.float16).reshape(weights.shape)


def train_language_model(
    docs: DataFrame, steps: int = 3, hash_bits: int | None = None
) -> LanguageModel:
    """Count all tokens in ``text``, then train the weights in one pass over the corpus.

    The pass is split into ``steps`` rounds by ``doc_id``. In each round, parallel tasks run
    gradient descent from the same weights and their deltas are averaged (McDonald et al., 2010), so
    the weights depend slightly on the input partitioning. Features are hashed to ``hash_bits``
    bits, which by default scales with the vocabulary. Rare-token shards have their own weights,
    which are trained in one additional pass.

    Null text is treated as empty, duplicate rows are counted each time, and empty input produces
    an untrained model.
    """
    spark = docs.sparkSession
    configure_arrow_batch_size(spark)
    lexicon, token_count, vocabulary_size = _fit_lexicon(docs)
    lexicon_bc = spark.sparkContext.broadcast(lexicon)
    trainers = token_count // (steps * _TRAINER_TOKENS) + 2
    weights = zero_weights(
        choose_hash_bits(len(lexicon.counts)) if hash_bits is None else hash_bits
    )
    for step in range(steps):
        texts_df = docs.where(assign_shard("doc_id", F.lit(steps)) == step).select(
            "text"
        )
        weights = _gradient_step(texts_df, lexicon_bc, weights, trainers)
    shards_df = rare_tokens.train_shards(docs, lexicon_bc)
    lexicon_bc.destroy()
    return LanguageModel(token_count, vocabulary_size, lexicon, weights, shards_df)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score the full ``text`` of each row and replace it with likelihood columns.

    - ``n_tokens``: the word count plus one end token; ``n_known``: how many were seen in training;
    - ``score``: the model's log10 probability of the text;
    - ``unigram_score``: the log10 probability under an add-one smoothed unigram baseline.

    Null text is treated as empty and has one token. All rows are preserved, including duplicates,
    and existing columns with these names are overwritten. Tokens are identified by 64-bit
    fingerprints.
    """
    configure_arrow_batch_size(docs.sparkSession)
    model_bc = docs.sparkSession.sparkContext.broadcast((model.lexicon, model.weights))
    sum_fields = {"n_known": "bigint", "unigram_score": "double", "score": "double"}
    array_fields = dict.fromkeys(["shards", "tokens", "histories"], "array<bigint>")
    fields = {"n_tokens": "bigint", **sum_fields, **array_fields}
    log_total = np.log10(model.token_count + model.vocabulary_size + 1)

    @F.arrow_udf(", ".join(map(" ".join, fields.items())))
    def score_upper_tree(texts: pa.Array) -> pa.Array:
        lexicon, weights = model_bc.value
        tokens = tokenize_texts(texts)
        leaves = lexicon.leaves_of(tokens)
        is_common = leaves < len(lexicon.counts)
        log_counts = np.zeros(len(leaves))
        log_counts[is_common] = np.log10(
            lexicon.counts.to_numpy()[leaves[is_common]] + 1
        )
        per_token = (
            is_common.astype(np.int64),
            log_counts - log_total,
            Predictor(lexicon, weights).log10_probabilities(tokens, leaves),
        )
        sums = [
            np.add.reduceat(values, counts_to_offsets(tokens.counts)[:-1])
            for values in per_token
        ]
        rare_indices = np.flatnonzero(~is_common)
        per_rare_token = (
            leaves[rare_indices] - len(lexicon.counts),
            tokens.fingerprints[rare_indices],
            rare_tokens.pack_histories(compute_feature_hashes(tokens, rare_indices)),
        )
        rare_arrays = [
            to_list_array(values, tokens.counts - sums[0]) for values in per_rare_token
        ]
        return pa.StructArray.from_arrays(
            [tokens.counts, *sums, *rare_arrays], list(fields)
        )

    row_id_col, upper_col, lower_col = (
        unique_column_name(docs, name) for name in ("row", "upper", "lower")
    )
    upper_scores_df = docs.withColumn(upper_col, score_upper_tree("text")).drop("text")
    indexed_df = materialize(
        upper_scores_df.withColumn(row_id_col, F.monotonically_increasing_id())
    )
    rare_df = indexed_df.select(
        F.col(row_id_col).alias("row"),
        *(f"{upper_col}.{name}" for name in array_fields),
    )
    shard_scores_df = rare_tokens.score_in_shards(rare_df, model.shards)
    joined_df = indexed_df.join(
        shard_scores_df.select("row", F.struct(*sum_fields)).toDF(
            row_id_col, lower_col
        ),
        row_id_col,
        "left",
    )
    sums = (
        (F.col(upper_col)[name] + F.zeroifnull(F.col(lower_col)[name])).alias(name)
        for name in sum_fields
    )
    return with_struct_fields(joined_df, F.struct(f"{upper_col}.n_tokens", *sums)).drop(
        row_id_col, upper_col, lower_col
    )
