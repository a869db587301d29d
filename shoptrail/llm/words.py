"""Vectorized tokenization and 64-bit word hashing for batches of texts.

Words are delimited by ASCII whitespace, and only A-Z are lowercased.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shoptrail.llm.batches import positions_within_groups, to_byte_buffer

# The increment and the two multipliers of the SplitMix64 generator.
HASH_STRIDE = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class WordBatch(NamedTuple):
    """Flattened word hashes and two-byte word prefixes, plus the word count of each text."""

    fingerprints: np.ndarray
    initials: np.ndarray
    counts: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective uint64 mix with full avalanche."""
    mixed = values ^ (values >> 30)
    mixed *= _HASH_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _HASH_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def hash_words(texts: pa.Array) -> WordBatch:
    """Tokenize texts and hash each word in eight-byte chunks. Null texts are treated as empty."""
    lowercased = pc.ascii_lower(texts.fill_null("").cast(pa.string()))
    data, offsets = to_byte_buffer(pc.binary_join_element_wise(lowercased, "", " "))
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = boundaries[0::2]
    lengths = boundaries[1::2] - boundaries[0::2]
    uint64_windows = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))

    def read_chunks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        return uint64_windows[positions] & _BYTE_MASKS.take(
            remaining_bytes, mode="clip"
        )

    first_chunks = read_chunks(starts, lengths)
    fingerprints = mix64(first_chunks + lengths.view(np.uint64) * HASH_STRIDE)
    long_words = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_words] - 1) // 8
    word_indices = np.repeat(long_words, tail_counts)
    tail_offsets = 8 * (positions_within_groups(tail_counts) + 1)
    tail_hashes = mix64(
        read_chunks(
            starts[word_indices] + tail_offsets, lengths[word_indices] - tail_offsets
        )
    )
    np.add.at(
        fingerprints, word_indices, mix64(tail_hashes + tail_offsets.view(np.uint64))
    )
    return WordBatch(
        fingerprints, first_chunks & 0xFFFF, np.diff(np.searchsorted(starts, offsets))
    )
