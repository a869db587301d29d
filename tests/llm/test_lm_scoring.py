import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from shoptrail.llm import lm_scoring, maxent, queries, rare_tokens
from shoptrail.llm.lm_scoring import score_texts, train_language_model
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_extra_columns_preserved,
    make_document,
    documents,
    collect_records,
    read_sample_table,
    with_conflicting_columns,
)


def tokens(text: str | None) -> list[str | None]:
    return [*re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text)), None]


def expected_unigram_row(
    text: str | None, counts: Counter, smoothed_total: int
) -> tuple:
    doc_tokens = tokens(text)
    score = sum(
        math.log10((counts[token] + 1) / smoothed_total) for token in doc_tokens
    )
    return (
        len(doc_tokens),
        sum(token in counts for token in doc_tokens),
        pytest.approx(score, rel=1e-9),
    )


def test_token_probabilities_sum_to_one_with_random_weights():
    rng = np.random.default_rng(0)
    counts = pd.Series(100_000 // np.arange(1, 5_001))
    lexicon = maxent.build_lexicon(counts, rng.integers(0, 7, len(counts)))
    weights = rng.normal(size=maxent.zero_weights(6).shape).astype(np.float32)
    n_outcomes = len(counts) + maxent.NUM_SHARED_CELLS
    leaves = np.array([[3, 200, 17, last] for last in range(n_outcomes)]).ravel()
    batch = maxent.TokenBatch(leaves + 5, leaves, np.full(n_outcomes, 4))
    scores = maxent.Predictor(lexicon, weights).log10_probabilities(batch, leaves)
    assert (10 ** scores[3::4]).sum() == pytest.approx(1, rel=1e-5)


def test_context_distinguishes_words_with_the_same_prefix(spark):
    # Add 200 higher-frequency words so that the words under test do not get dedicated cells.
    filler = " ".join(f"w{i}" for i in range(200))
    correct = ["united states", "unlit stairs", "plus new trick", "plum new trial"]
    # Put each phrase last so that the end-of-text token does not favour any final word.
    texts = [
        f"{filler} {phrase.replace('new', f'n{i}')}"
        for i in range(300)
        for phrase in correct
    ]
    incorrect = ["united stairs", "unlit states", "plus new trial", "plum new trick"]
    model = train_language_model(documents(spark, texts))
    scores = collect_sorted_rows(
        score_texts(documents(spark, correct + incorrect), model).select(
            "doc_id", "score"
        )
    )
    assert all(good[1] > bad[1] + 0.5 for good, bad in zip(scores[:4], scores[4:]))


def test_hash_bits_grow_with_vocabulary_size():
    assert [lm_scoring.choose_hash_bits(size) for size in (0, 10**6, 10**7)] == [
        15,
        16,
        20,
    ]


def test_model_learns_word_order_and_skip_grams(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "_TRAINER_TOKENS", 1_000)
    monkeypatch.setattr(lm_scoring, "_MERGE_FAN_IN", 16)
    rng = random.Random(0)

    def generate_trigrams(count: int) -> list[str]:
        """Return the words of ``count`` trigrams whose first and third words share a number."""
        numbers = [(rng.randrange(8), rng.randrange(8)) for _ in range(count)]
        return [
            word
            for key, noise in numbers
            for word in (f"a{key}", f"b{noise}", f"c{key}")
        ]

    model = train_language_model(
        documents(spark, [" ".join(generate_trigrams(300)) for _ in range(600)])
    )
    original = generate_trigrams(100)
    corrupted = [
        f"c{(int(word[1]) + 1) % 8}" if word[0] == "c" else word for word in original
    ]
    texts = [" ".join(words) for words in (original, corrupted, original[::-1])]
    result_df = score_texts(documents(spark, texts), model)
    scores = collect_sorted_rows(result_df.select("doc_id", "score", "unigram_score"))
    assert scores[0][1] > 0.6 * scores[0][2]
    assert scores[0][1] > scores[1][1] + 50 and scores[0][1] > scores[2][1] + 200


def test_edge_case_rows_with_full_vocabulary_in_tree(spark):
    extra_rows = [make_document(None, "x new", None, None)] * 2
    model = train_language_model(documents(spark, EDGE_CASE_TEXTS))
    assert (
        len(set(model.lexicon.leaf_seats))
        == model.vocabulary_size + maxent.NUM_SHARED_CELLS
    )
    assert model.lexicon.odds.ravel()[model.lexicon.leaf_seats].sum() == (
        model.token_count + model.vocabulary_size + maxent.NUM_SHARED_CELLS
    )
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS, *extra_rows), "score"
    )
    actual = collect_records(
        score_texts(docs_df.withColumn("original", docs_df["text"]), model)
    )
    counts = Counter(token for text in EDGE_CASE_TEXTS for token in tokens(text))
    assert len(actual) == len(EDGE_CASE_TEXTS) + 2
    for row in actual:
        expected = expected_unigram_row(
            row["original"], counts, counts.total() + len(counts) + 1
        )
        assert (row["n_tokens"], row["n_known"], row["unigram_score"]) == expected
        assert -math.inf < row["score"] < 0
    assert_extra_columns_preserved(actual)


def test_rare_tokens_stay_on_executors_and_are_fully_scored(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "_COMMON_TOKENS", 3)
    monkeypatch.setattr(rare_tokens, "SHARD_TOKENS", 20)
    words = [f"st{i}" for i in range(60)]
    train_texts = [f"the {word} the a a" for word in words + words[:9]]
    model = train_language_model(documents(spark, train_texts))
    assert len(model.lexicon.counts) == 3 and model.lexicon.cell_shards.max() == 4
    eval_texts = [*train_texts, *EDGE_CASE_TEXTS, *["stranger " * 50] * 2]
    docs_df = with_conflicting_columns(documents(spark, eval_texts), "score")
    actual = collect_records(
        score_texts(docs_df.withColumn("original", docs_df["text"]), model)
    )
    counts = Counter(token for text in train_texts for token in tokens(text))
    assert len(actual) == len(eval_texts)
    for row in actual:
        expected = expected_unigram_row(
            row["original"], counts, counts.total() + len(counts) + 1
        )
        assert (row["n_tokens"], row["n_known"], row["unigram_score"]) == expected
        assert -math.inf < row["score"] < 0
    assert_extra_columns_preserved(actual)


def test_context_distinguishes_rare_tokens_in_the_same_shard(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "_COMMON_TOKENS", 1)
    correct = ["united states", "unlit stairs"]
    incorrect = ["united stairs", "unlit states"]
    model = train_language_model(documents(spark, correct * 300))
    assert (len(model.lexicon.counts), model.vocabulary_size) == (1, 5)
    scores = collect_sorted_rows(
        score_texts(documents(spark, correct + incorrect), model).select(
            "doc_id", "score"
        )
    )
    assert all(good[1] > bad[1] + 0.5 for good, bad in zip(scores[:2], scores[2:]))


def test_shard_probabilities_sum_to_one_with_random_weights():
    weights = (
        np.random.default_rng(0)
        .normal(size=maxent.zero_weights(6).shape)
        .astype(np.float32)
    )
    predictor = maxent.Predictor(
        maxent.build_shard_tree(1_000 // np.arange(1, 1_000)), weights
    )
    hashes = np.full((len(maxent.FEATURE_TEMPLATES), 1_000), 5 << 60, np.uint64)
    scores = predictor.score_hashed(hashes, np.arange(1_000))
    assert (10**scores).sum() == pytest.approx(1, rel=1e-5)


def test_empty_input(spark):
    model = train_language_model(documents(spark, []))
    assert collect_sorted_rows(score_texts(documents(spark, []), model)) == []
    (row,) = collect_records(score_texts(documents(spark, ["a b"]), model))
    assert (row["n_known"], row["unigram_score"]) == (0, 0) and -math.inf < row[
        "score"
    ] < 0


def test_query_has_exact_counts_and_beats_unigram_baseline_on_held_out_texts(
    spark, sample_dir
):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_sample_table(sample_dir, "documents")
    }
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token
        for doc_id in texts.keys() - held_out_ids
        for token in tokens(texts[doc_id])
    )
    total = counts.total()
    actual = collect_records(queries.language_model_scores(spark, sample_dir))
    assert sorted(row["doc_id"] for row in actual) == sorted(texts)
    for row in actual:
        expected = expected_unigram_row(
            texts[row["doc_id"]], counts, total + len(counts) + 1
        )
        assert (row["n_tokens"], row["n_known"], row["base_score"]) == expected
        assert (row["held_out"], row["train_tokens"]) == (
            row["doc_id"] in held_out_ids,
            total,
        )
    beats_baseline = [
        row["score"] > row["base_score"] for row in actual if row["held_out"]
    ]
    assert np.mean(beats_baseline) > 0.9
