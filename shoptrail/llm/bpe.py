"""Byte-level BPE with a streaming encoder (a transducer) and an incremental decoder.

Appending bytes to a text can only change tokens within a fixed distance of its end, the
*lookahead* of the merge list (Berglund and van der Merwe, 2023). The encoder therefore buffers a
small window and emits everything before it, so memory use is independent of text length. It emits
*segments* (``_stretches``) between stable token boundaries, which are encoded to ids in batches.
"""

import codecs
import json
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise, repeat
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.batches import (
    flatten_list_array,
    counts_to_offsets,
    positions_within_groups,
    to_byte_buffer,
    to_list_array,
    configure_arrow_batch_size,
)
from shoptrail.llm.frames import with_struct_fields

# Merges never cross pre-token boundaries: words, contractions, numbers, symbols and whitespace.
_PRETOKEN_PATTERN = regex.compile(
    r" ?\p{L}+|'(?:s|t|re|ve|m|ll|d)| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_PRETOKEN_LOOKAHEAD = 2

# Bytes stored unescaped in vocabulary files. The rest map to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_NO_MERGE = (1 << 32) - 1
_CHUNK = 1 << 16
_STRETCHES_AT_ONCE = 1 << 20


def compute_lookahead_bytes(merges: Sequence[tuple[bytes, bytes]]) -> int:
    """Return how many trailing bytes may be tokenized differently when more text is appended.

    A change propagates left one token at a time, each step through a later merge than the last.
    ``max_distance`` maps each token to how far a change can have propagated when that token is
    the leftmost one affected.
    """
    max_distance = {bytes([byte]): 0 for byte in range(256)}
    for left, right in merges:
        if (
            left not in max_distance
            or right not in max_distance
            or left + right in max_distance
        ):
            raise ValueError(
                f"merge {left!r} + {right!r} must make a new token of earlier ones"
            )
        max_distance[left] = max_distance[left + right] = max(
            max_distance[left], max_distance[right] + len(left)
        )
    return max(max_distance.values())


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: token bytes indexed by id, merges in rank order, and special token ids."""

    tokens: Sequence[bytes]
    merges: Sequence[tuple[bytes, bytes]]
    specials: dict[str, int]

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        """Read a byte-level BPE model in the JSON format of the ``tokenizers`` library."""
        spec = json.loads(Path(path).read_text("utf-8"))
        model = spec["model"]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        is_plain = pre_tokenizer.get("type") == "ByteLevel" and not pre_tokenizer.get(
            "add_prefix_space"
        )
        if model["type"] != "BPE" or spec["normalizer"] or not is_plain:
            raise ValueError(f"{path} is not a plain byte-level BPE model")
        escaped_bytes = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
        byte_decoder = {0x100 + idx: byte for idx, byte in enumerate(escaped_bytes)}

        def to_bytes(escaped: str) -> bytes:
            return escaped.translate(byte_decoder).encode("latin-1")

        specials = {token["content"]: token["id"] for token in spec["added_tokens"]}
        by_id = {
            idx: to_bytes(token)
            for token, idx in model["vocab"].items()
            if token not in specials
        }
        by_id |= {idx: token.encode() for token, idx in specials.items()}
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        tokens = [by_id.get(idx, b"") for idx in range(max(by_id) + 1)]
        return cls(
            tokens,
            [(to_bytes(left), to_bytes(right)) for left, right in pairs],
            specials,
        )

    def __reduce__(self) -> tuple:
        return Vocabulary, (self.tokens, self.merges, self.specials)

    @cached_property
    def codec(self) -> "Codec":
        """The codec and its lookup tables, built once per worker."""
        return Codec(self)


class Codec:
    """Streaming BPE encoder and decoder whose output is independent of chunk boundaries."""

    def __init__(self, vocabulary: Vocabulary):
        specials = sorted(vocabulary.specials, key=len, reverse=True)
        self._merger = _BpeMerger(vocabulary)
        self._tokens = vocabulary.tokens
        self._token_array = pa.array(vocabulary.tokens, pa.large_binary())
        self._lookahead = compute_lookahead_bytes(vocabulary.merges)
        self._window = 2 * self._lookahead + max(map(len, vocabulary.tokens))
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, specials)) or '(?!)'})"
        )
        self._held_characters = max(map(len, specials), default=0) + _PRETOKEN_LOOKAHEAD

    def encode(self, chunks: Iterable[str]) -> Iterator[np.ndarray]:
        """Yield token ids as soon as no further input can change them."""
        return (
            self._merger.number(segments)[0] for segments in self._stretches(chunks)
        )

    def encode_all(self, texts: Sequence[str]) -> pa.ListArray:
        """Encode each complete text to a list of token ids, batching segments across texts."""
        encoded_batches = []
        pending = [pa.array([], pa.binary())]
        pending_count = 0
        segment_counts = np.zeros(len(texts), np.int64)
        for row, text in enumerate(texts):
            for segments in self._stretches(_iter_chunks(text)):
                if pending_count >= _STRETCHES_AT_ONCE:
                    encoded_batches.append(
                        self._merger.number(pa.concat_arrays(pending))
                    )
                    pending, pending_count = [], 0
                pending.append(segments)
                pending_count += len(segments)
                segment_counts[row] += len(segments)
        encoded_batches.append(self._merger.number(pa.concat_arrays(pending)))
        ids, counts = map(np.concatenate, zip(*encoded_batches))
        return to_list_array(
            ids, np.diff(counts_to_offsets(counts)[counts_to_offsets(segment_counts)])
        )

    def decode(self, chunks: Iterable[np.ndarray]) -> Iterator[str]:
        """Yield decoded text, buffering up to three bytes of an incomplete UTF-8 character."""
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        for ids in chunks:
            valid_ids = ids[(ids >= 0) & (ids < len(self._tokens))].astype(np.int64)
            yield decoder.decode(
                to_byte_buffer(self._token_array.take(valid_ids))[0].tobytes()
            )
        yield decoder.decode(b"", final=True)

    def decode_all(self, token_ids: pa.Array) -> pa.Array:
        """Decode each complete list of token ids to a string."""
        ids, counts = flatten_list_array(token_ids)
        sequences = (
            ids[start:end] for start, end in pairwise(counts_to_offsets(counts))
        )
        return pa.array(
            ["".join(self.decode(_iter_chunks(seq))) for seq in sequences], pa.string()
        )

    def _stretches(self, chunks: Iterable[str]) -> Iterator[pa.Array]:
        return (
            pa.array(segments, pa.binary())
            for segments in self._transduce(chunks)
            if segments
        )

    def _transduce(self, chunks: Iterable[str]) -> Iterator[list[str] | list[bytes]]:
        """Yield lists of stable segments.

        The only state is the tail of the input: ``unmerged`` bytes followed by ``unsplit`` text.
        """
        unsplit, unmerged = "", b""
        for chunk in chunks:
            *parts, unsplit = self._special.split(unsplit + chunk)
            for text, special in zip(parts[0::2], parts[1::2]):
                yield self._within_windows(unmerged, _pieces(text))
                yield [special]
                unmerged = b""
            pretokens, stable_prefix, unsplit = self._split(unsplit)
            if pretokens:
                yield self._within_windows(unmerged, pretokens)
                unmerged = b""
            if stable_prefix:
                *stable_segments, unmerged = self._slide(
                    unmerged + stable_prefix.encode()
                )
                yield stable_segments
        yield self._within_windows(unmerged, _pieces(unsplit))

    def _split(self, text: str) -> tuple[list[str], str, str]:
        """Split text into complete pre-tokens, the next one's stable prefix, and the remainder."""
        pretokens = _pieces(text)
        tail_len = 0
        next_pretoken = ""
        while pretokens and tail_len < self._held_characters:
            next_pretoken = pretokens.pop()
            tail_len += len(next_pretoken)
        # Leave enough of a long pre-token for the pattern to resume matching it as the same one.
        stable_len = tail_len - self._held_characters - _PRETOKEN_LOOKAHEAD - 1
        stable_prefix = (
            next_pretoken[:stable_len] if stable_len > self._lookahead else ""
        )
        return (
            pretokens,
            stable_prefix,
            text[len(text) - tail_len + len(stable_prefix) :],
        )

    def _within_windows(
        self, unmerged: bytes, pretokens: list[str]
    ) -> list[str] | list[bytes]:
        """Split complete pre-tokens into segments, prepending ``unmerged`` to the first."""
        if not unmerged and max(map(len, pretokens), default=0) <= self._window:
            return pretokens
        first, *rest = (pretoken.encode() for pretoken in pretokens)
        return [
            segment
            for data in (unmerged + first, *rest)
            for segment in self._slide(data)
        ]

    def _slide(self, data: bytes) -> Iterator[bytes]:
        """Slide the window over a pre-token prefix, yielding stable segments, then the rest."""
        offset = 0
        while len(data) - offset >= self._window:
            tokens = self._merger.merge(data[offset : offset + self._window])
            ends = accumulate(len(self._tokens[token]) for token in tokens)
            stable_len = max(
                end for end in ends if end <= self._window - self._lookahead
            )
            yield data[offset : offset + stable_len]
            offset += stable_len
        yield data[offset:]


class _BpeMerger:
    """Applies BPE merges, lowest rank first, breaking ties by leftmost position."""

    def __init__(self, vocabulary: Vocabulary):
        ids = {
            token: idx for idx, token in reversed(list(enumerate(vocabulary.tokens)))
        }
        self._specials = vocabulary.specials
        self._byte_ids = np.array([ids[bytes([byte])] for byte in range(256)], np.int32)
        self._merged_ids = np.array(
            [ids[a + b] for a, b in vocabulary.merges], np.int32
        )
        self._ranks = {
            (ids[a], ids[b]): rank for rank, (a, b) in enumerate(vocabulary.merges)
        }
        self._pairs = pd.Index(
            [left << 32 | right for left, right in self._ranks], np.int64
        )

    def merge(self, window: bytes) -> list[int]:
        """Encode a single window to token ids."""
        ids = self._byte_ids[list(window)].tolist()
        ranks = list(map(self._ranks.get, pairwise(ids), repeat(_NO_MERGE)))
        while ranks and (min_rank := min(ranks)) != _NO_MERGE:
            pos = ranks.index(min_rank)
            ids[pos : pos + 2] = [int(self._merged_ids[min_rank])]
            affected = slice(max(pos - 1, 0), pos + 2)
            ranks[affected] = map(
                self._ranks.get, pairwise(ids[affected]), repeat(_NO_MERGE)
            )
        return ids

    def number(self, segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-segment counts, encoding each distinct segment once."""
        encoded = segments.dictionary_encode()
        data, offsets = to_byte_buffer(encoded.dictionary)
        symbols = self._byte_ids[data]
        counts = np.diff(offsets)
        for special, token_id in self._specials.items():
            if (idx := encoded.dictionary.index(special.encode()).as_py()) >= 0:
                symbols[offsets[idx]], counts[idx] = token_id, 1
        self._merge_in_place(symbols, offsets, counts)
        merged = symbols[
            np.repeat(offsets[:-1], counts) + positions_within_groups(counts)
        ]
        return flatten_list_array(to_list_array(merged, counts).take(encoded.indices))

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer((left.astype(np.int64) << 32 | right).ravel())
        return ranks.astype(np.uint32).reshape(left.shape)

    def _merge_in_place(
        self, symbols: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> None:
        """Apply vectorized merges to all segments, updating ``symbols`` and ``counts`` in place.

        Segments of equal length form the rows of a matrix, padded with -1 on both sides. In each
        iteration, a row either applies its lowest-rank merge and joins the segments one token
        shorter, or has no merge left and is written back.
        """
        lengths = counts.copy()
        max_len = counts.max(initial=0)
        rows = np.empty(0, np.int64)
        ids = np.empty((0, max_len + 2), np.int32)
        ranks = np.empty((0, max_len + 1), np.uint32)
        for length in range(max_len, 0, -1):
            new_rows = np.flatnonzero(lengths == length)
            positions = np.arange(length)
            new_ids = np.full((len(new_rows), length + 2), -1, np.int32)
            new_ids[:, 1:-1] = symbols[starts[new_rows, None] + positions]
            rows = np.concatenate([rows, new_rows])
            ids = np.concatenate([ids, new_ids])
            ranks = np.concatenate([ranks, self._rank(new_ids[:, :-1], new_ids[:, 1:])])

            pos = ranks.argmin(1)
            min_ranks = ranks[np.arange(len(rows)), pos]
            can_merge = min_ranks != _NO_MERGE
            symbols[starts[rows[~can_merge], None] + positions] = ids[~can_merge, 1:-1]
            counts[rows[~can_merge]] = length

            mask = can_merge[:, None] & (np.arange(-1, length + 1) != pos[:, None])
            ids = ids[mask].reshape(-1, length + 1)
            ranks = ranks[mask[:, 1:]].reshape(-1, length)
            rows = rows[can_merge]
            pos = pos[can_merge]
            row_idx = np.arange(len(ids))
            ids[row_idx, pos] = merged = self._merged_ids[min_ranks[can_merge]]
            ranks[row_idx, pos - 1] = self._rank(ids[row_idx, pos - 1], merged)
            ranks[row_idx, pos] = self._rank(merged, ids[row_idx, pos + 1])


def _pieces(text: str) -> list[str]:
    # Holding the GIL between matches nearly halves the runtime.
    return _PRETOKEN_PATTERN.findall(text, concurrent=False)


def _iter_chunks(sequence: str | np.ndarray) -> Iterator:
    return (
        sequence[start : start + _CHUNK] for start in range(0, len(sequence), _CHUNK)
    )


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize the full ``text`` into ``token_ids``, replacing any existing column of that name.

    Special tokens that appear literally in the text map to their ids. Null or empty text yields
    no tokens. Rows are encoded independently without a shuffle, so duplicates are preserved.
    """
    configure_arrow_batch_size(docs.sparkSession)
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return broadcast_vocab.value.codec.encode_all(texts.fill_null("").to_pylist())

    # Mark as nondeterministic so the optimizer does not repeat the UDF for each use of the ids.
    return docs.withColumn("token_ids", encode.asNondeterministic()("text"))


def decode_tokens(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into ``decoded``, replacing any existing column of that name.

    Special tokens decode to their literal text. Null and unknown ids are skipped, a null list
    yields an empty string, and invalid UTF-8 is replaced with U+FFFD.
    """
    configure_arrow_batch_size(rows.sparkSession)
    broadcast_vocab = rows.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("string")
    def decode(token_ids: pa.Array) -> pa.Array:
        return broadcast_vocab.value.codec.decode_all(token_ids)

    return rows.withColumn("decoded", decode("token_ids"))


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Fuse ``encode_texts`` and ``decode_tokens`` to use one Python worker per task, not two."""
    configure_arrow_batch_size(docs.sparkSession)
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("token_ids array<int>, decoded string")
    def round_trip(texts: pa.Array) -> pa.Array:
        codec = broadcast_vocab.value.codec
        ids = codec.encode_all(texts.fill_null("").to_pylist())
        return pa.StructArray.from_arrays(
            [ids, codec.decode_all(ids)], ["token_ids", "decoded"]
        )

    return with_struct_fields(docs, round_trip("text"))
