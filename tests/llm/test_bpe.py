import hashlib
import os
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shoptrail.llm import bpe, queries
from shoptrail.llm.bpe import (
    Vocabulary,
    decode_tokens,
    encode_texts,
    compute_lookahead_bytes,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_document,
    documents,
    get_executed_plan,
    collect_records,
    read_sample_table,
    with_conflicting_columns,
)
from tests.tables import frame

FRAGMENTS = [
    *"a1 \n\t'!é😀漢\x1c\u00a0\x85",
    "'ll",
    "re",
    "the",
    "<|endoftext|>",
    "<|end",
    "<|",
]
RUNS = st.tuples(st.sampled_from(FRAGMENTS), st.sampled_from([1, 1, 1, 2, 17, 19, 450]))
TEXTS = st.lists(RUNS, max_size=10).map(
    lambda runs: "".join(part * count for part, count in runs)
)


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return queries.load_standard_vocabulary()


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )


def split_into_chunks(sequence, size: int) -> list:
    return [sequence[start : start + size] for start in range(0, len(sequence), size)]


def encode_in_chunks(vocabulary: Vocabulary, text: str, size: int) -> list[int]:
    return np.frombuffer(
        b"".join(vocabulary.codec.encode(split_into_chunks(text, size))), np.int32
    ).tolist()


def test_appending_a_byte_can_change_tokens_across_the_full_lookahead():
    letters = "abcdefgh"
    merges = [(a.encode(), b.encode()) for a, b in zip(letters, letters[1:])][::-1]
    tokens = [bytes([byte]) for byte in range(256)] + [a + b for a, b in merges]
    vocab = Vocabulary(tokens, merges, {})
    assert compute_lookahead_bytes(merges) == len(letters) - 1
    assert [
        tokens[i] for i in encode_in_chunks(vocab, letters[:-1], 1)
    ] == b"a bc de fg".split()
    assert [
        tokens[i] for i in encode_in_chunks(vocab, letters * 9, 1)
    ] == b"ab cd ef gh".split() * 9
    with pytest.raises(ValueError, match="earlier"):
        compute_lookahead_bytes([(b"ab", b"c"), (b"a", b"b")])


@settings(deadline=None, max_examples=300)
@given(text=TEXTS, size=st.sampled_from([1, 2, 7, 64, 10_000]))
def test_encoding_matches_reference_for_any_chunk_size(vocabulary, library, text, size):
    assert (
        encode_in_chunks(vocabulary, text, size)
        == library.encode(text, add_special_tokens=False).ids
    )


@settings(deadline=None)
@given(
    ids=st.lists(st.integers(90, 260) | st.integers(0, 50_256)), size=st.integers(1, 4)
)
def test_decoding_matches_reference_including_invalid_utf8(
    vocabulary, library, ids, size
):
    decoded = "".join(vocabulary.codec.decode(split_into_chunks(np.array(ids), size)))
    assert decoded == library.decode(ids, skip_special_tokens=False)


def test_streaming_encoder_has_bounded_lag_on_an_unbounded_word(vocabulary):
    bytes_read = bytes_emitted = 0

    def generate_chunks() -> Iterator[str]:
        nonlocal bytes_read
        while True:
            bytes_read += 90
            yield "streaming" * 10

    for ids in islice(vocabulary.codec.encode(generate_chunks()), 100):
        bytes_emitted += sum(len(vocabulary.tokens[token_id]) for token_id in ids)
        assert bytes_read - 500 < bytes_emitted <= bytes_read


def test_splitting_a_batch_preserves_tokens_per_text(vocabulary, monkeypatch):
    texts = ["one two three " * 9, "", "<|endoftext|>", "four"] * 3
    expected = vocabulary.codec.encode_all(texts)
    monkeypatch.setattr(bpe, "_CHUNK", 20)
    monkeypatch.setattr(bpe, "_STRETCHES_AT_ONCE", 5)
    assert vocabulary.codec.encode_all(texts) == expected


def test_edge_case_rows_round_trip(spark, vocabulary, library):
    extra_rows = [make_document(None, "twice", None, None)] * 2
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS, *extra_rows), "token_ids", "decoded"
    )
    actual = collect_records(
        decode_tokens(encode_texts(docs_df, vocabulary), vocabulary)
    )
    assert len(actual) == len(EDGE_CASE_TEXTS) + 2
    for row in actual:
        assert row["decoded"] == (row["text"] or "")
        assert (
            row["token_ids"]
            == library.encode(row["decoded"], add_special_tokens=False).ids
        )
    assert_extra_columns_preserved(actual)


def test_null_and_unknown_ids_are_skipped(spark, vocabulary):
    df = frame(spark, [(None,), ([64, None, -1, 99_999, 65],)], "token_ids array<int>")
    assert collect_sorted_rows(decode_tokens(df, vocabulary).select("decoded")) == [
        ("",),
        ("ab",),
    ]


def test_empty_input(spark, vocabulary):
    assert (
        collect_sorted_rows(
            decode_tokens(encode_texts(documents(spark, []), vocabulary), vocabulary)
        )
        == []
    )


def test_query_digests_match_reference(spark, sample_dir, library):
    def compute_digests(text: str) -> tuple:
        ids = library.encode(text, add_special_tokens=False).ids
        payloads = (
            np.array(ids, "<u4"),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        return len(ids), *(hashlib.sha256(payload).hexdigest() for payload in payloads)

    docs = read_sample_table(sample_dir, "documents")
    expected = sorted((doc["doc_id"], *compute_digests(doc["text"])) for doc in docs)
    result_df = queries.token_digests(spark, sample_dir)
    assert get_executed_plan(result_df).count("encode(text") == 1
    assert collect_sorted_rows(result_df) == expected
