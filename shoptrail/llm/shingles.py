"""Reduce each document to the word shingles it shares with at least one other document.

Most shingles in a corpus occur once and cannot contribute to any intersection. Identifying them
requires one shuffle of all shingles, so they are shuffled as packed arrays of 64-bit fingerprints
instead of individual rows. A *token* is a shared shingle's fingerprint with its log2 document
frequency in the high bits, so sorting a document's tokens puts the rarest first.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from shoptrail.llm.batches import (
    counts_to_offsets,
    run_length_encode,
    to_byte_buffer,
    to_list_array,
    configure_arrow_batch_size,
)
from shoptrail.llm.words import HASH_STRIDE, mix64, hash_words
from shoptrail.session import shuffle_partitions

BITMAP_WORDS = 8

_FINGERPRINT_BITS = 57
_BUCKET_POSTINGS = 1 << 20
_MAX_COMMON_SHINGLES = 1 << 20
_PACKED_POSTINGS_SCHEMA = "bucket int, ids binary, shingles binary"


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles in one flat array, and the count per text."""
    words = hash_words(texts)
    # Zero padding separates the texts and completes the single shingle of a short text.
    padded = np.insert(words.fingerprints, np.repeat(np.cumsum(words.counts), width), 0)
    rolling_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        rolling_hashes *= HASH_STRIDE
        rolling_hashes += padded[offset : offset + len(rolling_hashes)]
    shingles = mix64(rolling_hashes).view(np.int64)
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    chunks = []
    for start, count in zip(
        counts_to_offsets(words.counts + width).tolist(), counts.tolist()
    ):
        ordered = np.sort(shingles[start : start + count])
        chunks += [ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]]
    return np.concatenate(chunks), np.array(list(map(len, chunks))).reshape(-1, 2).sum(
        1
    )


def measure(texts: DataFrame, width: int) -> DataFrame:
    """Replace ``text`` with its distinct shingle count, ``size``, and record repeated shingles.

    In the first row of each batch, ``repeated`` lists the shingles found in more than one of the
    batch's texts, and ``repeats`` holds their document frequencies within the batch.
    """

    def compute_batch_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            shingles, sizes = compute_shingle_sets(batch["text"], width)
            unique_shingles, counts = run_length_encode(np.sort(shingles))
            list_sizes = np.zeros(len(batch), np.int64)
            list_sizes[0] = np.count_nonzero(counts > 1)
            yield (
                batch.drop_columns("text")
                .append_column("size", pa.array(sizes))
                .append_column(
                    "repeated", to_list_array(unique_shingles[counts > 1], list_sizes)
                )
                .append_column("repeats", to_list_array(counts[counts > 1], list_sizes))
            )

    configure_arrow_batch_size(texts.sparkSession)
    stats_schema = "size bigint, repeated array<bigint>, repeats array<bigint>"
    return texts.mapInArrow(
        compute_batch_stats, f"{texts.drop('text').schema.toDDL()}, {stats_schema}"
    )


def log2_document_frequency(token: Column) -> Column:
    """Return the base-2 logarithm of a token's document frequency, rounded down."""
    return F.shiftright(token, _FINGERPRINT_BITS)


def _find_skewed_shingles(shingle_stats: DataFrame, num_postings: int) -> pd.Series:
    """Return the frequencies of skewed shingles that could overload the task counting them.

    Each accounts for at least ``1 / _MAX_COMMON_SHINGLES`` of all postings, so at most
    ``_MAX_COMMON_SHINGLES`` are returned.
    """
    skewed = (
        shingle_stats.select(F.inline(F.arrays_zip("repeated", "repeats")))
        .groupBy("repeated")
        .agg(F.sum("repeats").alias("repeats"))
        .where(F.col("repeats") >= num_postings / _MAX_COMMON_SHINGLES)
        .toArrow()
    )
    return pd.Series(np.asarray(skewed["repeats"]), np.asarray(skewed["repeated"]))


def _pack_postings(
    keys: np.ndarray, num_buckets: int, ids: np.ndarray, shingles: np.ndarray
) -> pa.Table:
    """Hash-partition postings by ``keys`` and pack them into one row per bucket."""
    bucket_ids = (mix64(keys.view(np.uint64)) % num_buckets).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    unique_buckets, counts = run_length_encode(bucket_ids[order])
    offsets = pa.py_buffer((8 * counts_to_offsets(counts)).astype(np.int32))
    packed = [
        pa.Array.from_buffers(
            pa.binary(),
            len(unique_buckets),
            [None, offsets, pa.py_buffer(values[order])],
        )
        for values in (ids, shingles)
    ]
    return pa.table(
        [unique_buckets.astype(np.int32), *packed], ["bucket", "ids", "shingles"]
    )


def _unpack_postings(packed_postings: pa.Table) -> list[np.ndarray]:
    columns = (packed_postings[name].combine_chunks() for name in ("ids", "shingles"))
    return [to_byte_buffer(column)[0].view(np.int64) for column in columns]


def _build_bitmaps(tokens: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Build an XOR bitmap for each token set.

    Each token flips one bit, so the Hamming distance between two bitmaps is a lower bound on the
    size of the sets' symmetric difference.
    """
    bitmaps = np.zeros(len(sizes) * BITMAP_WORDS, np.int64)
    bitmap_offsets = np.repeat(np.arange(len(sizes)) * BITMAP_WORDS, sizes)
    np.bitwise_xor.at(
        bitmaps, bitmap_offsets + (tokens >> 6) % BITMAP_WORDS, 1 << (tokens & 63)
    )
    return to_list_array(bitmaps, np.full(len(sizes), BITMAP_WORDS))


def find_shared_tokens(
    texts: DataFrame, shingle_stats: DataFrame, width: int
) -> DataFrame:
    """Return ``(id, tokens, bitmap)`` for each ``(id, text)`` row with at least one shared shingle.

    Tokens are sorted rarest first. ``shingle_stats`` is the materialized output of ``measure`` for
    these texts or a superset. It determines the number of buckets and identifies skewed shingles,
    which are partitioned by document ID and not recounted.
    """
    spark = texts.sparkSession
    num_postings = shingle_stats.agg(F.sum("size")).first()[0] or 0
    num_buckets = max(num_postings // _BUCKET_POSTINGS + 1, shuffle_partitions(spark))
    skewed = spark.sparkContext.broadcast(
        _find_skewed_shingles(shingle_stats, num_postings)
    )

    def partition_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            shingles, sizes = compute_shingle_sets(batch["text"], width)
            ids = np.repeat(np.asarray(batch["id"]), sizes)
            keys = np.where(skewed.value.index.get_indexer(shingles) < 0, shingles, ids)
            yield from _pack_postings(keys, num_buckets, ids, shingles).to_batches()

    def extract_shared_tokens(packed_postings: pa.Table) -> pa.Table:
        ids, shingles = _unpack_postings(packed_postings)
        codes, unique_shingles = pd.factorize(shingles)
        frequencies = np.bincount(codes)
        skewed_indices = skewed.value.index.get_indexer(unique_shingles)
        frequencies[skewed_indices >= 0] = skewed.value.to_numpy()[
            skewed_indices[skewed_indices >= 0]
        ]
        shared_indices = np.flatnonzero(frequencies[codes] > 1)
        log_frequencies = np.log2(frequencies[codes[shared_indices]]).astype(np.int64)
        tokens = log_frequencies << _FINGERPRINT_BITS | shingles[shared_indices] % (
            1 << _FINGERPRINT_BITS
        )
        return _pack_postings(
            ids[shared_indices], num_buckets, ids[shared_indices], tokens
        )

    def build_token_sets(packed_postings: pa.Table) -> pa.Table:
        ids, tokens = _unpack_postings(packed_postings)
        order = np.argsort(ids)
        doc_ids, counts = run_length_encode(ids[order])
        token_sets = [
            run_length_encode(np.sort(doc_tokens))[0]
            for doc_tokens in np.split(tokens[order], np.cumsum(counts)[:-1])
        ]
        flattened = np.concatenate(token_sets), np.array(list(map(len, token_sets)))
        return pa.table(
            {
                "id": doc_ids,
                "tokens": to_list_array(*flattened),
                "bitmap": _build_bitmaps(*flattened),
            }
        )

    def group_by_bucket(packed_postings: DataFrame) -> GroupedData:
        """Group with one task per bucket. Hash partitioning would distribute buckets unevenly."""
        return packed_postings.repartitionById(num_buckets, "bucket").groupBy("bucket")

    shared_postings = group_by_bucket(
        texts.mapInArrow(partition_postings, _PACKED_POSTINGS_SCHEMA)
    ).applyInArrow(extract_shared_tokens, _PACKED_POSTINGS_SCHEMA)
    output_schema = "id bigint, tokens array<bigint>, bitmap array<bigint>"
    return group_by_bucket(shared_postings).applyInArrow(
        build_token_sets, output_schema
    )
