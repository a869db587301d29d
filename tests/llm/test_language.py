import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shoptrail.llm import language, queries
from shoptrail.llm.language import ByteCNN, identify_languages, train_network
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_document,
    documents,
    collect_records,
    read_sample_table,
    with_conflicting_columns,
)

# Two synthetic languages with identical letter frequencies but different letter order.
FORWARDS = "abc abcd bcd " * 9
BACKWARDS = "cba dcba dcb " * 9


@pytest.fixture(scope="module")
def network(spark) -> ByteCNN:
    rows = [
        make_document(1, FORWARDS, "fw"),
        make_document(2, BACKWARDS, "bw"),
        make_document(3, BACKWARDS, None),
    ]
    return train_network(documents(spark, [None, "123"], *rows), steps=150)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    filter_banks = [rng.normal(size=(width, 256, 2)) for width in (2, 3)]
    model = ByteCNN(
        ["a", "b"], filter_banks, rng.normal(size=(4, 2)) / 9, rng.normal(size=2)
    )
    text = "".join(rng.choice(list("abcdefghijklmnop"), language.WINDOW_BYTES))
    windows = np.array(list(text.encode()))[:, None]

    def compute_loss() -> float:
        return -np.log(model.classify(pa.array([text]))[0, 1])

    for param, grad in zip(model.parameters(), model.gradients(windows, np.array([1]))):
        index = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        base_loss = compute_loss()
        param[index] += 1e-3
        assert (compute_loss() - base_loss) / 1e-3 == pytest.approx(
            grad[index], rel=0.02
        )
        param[index] -= 1e-3


def test_classifies_full_text_and_marks_texts_without_letters_undetermined(
    spark, network
):
    expected = {
        FORWARDS * 20 + BACKWARDS * 5_000: "bw",
        FORWARDS * 5_000 + BACKWARDS * 20: "fw",
        "abcd": "fw",
        "dcba": "bw",
        None: "und",
        "": "und",
        "12 + 😀 = ½": "und",
    }
    extra_rows = [make_document(None, "abcd", None, None)] * 2
    docs_df = with_conflicting_columns(
        documents(spark, list(expected), *extra_rows), "score", "lang_pred"
    )
    actual = collect_records(identify_languages(docs_df, network))
    assert network.languages == ["bw", "fw"] and len(actual) == len(expected) + 2
    for row in actual:
        assert row["lang_pred"] == expected[row["text"]]
        assert (
            row["score"] == 0 if row["lang_pred"] == "und" else 0.5 < row["score"] <= 1
        )
    assert_extra_columns_preserved(actual)


def test_tie_resolves_to_first_language(spark):
    zero_model = ByteCNN(
        ["aa", "bb"], [np.zeros((2, 256, 1))], np.zeros((1, 2)), np.zeros(2)
    )
    result_df = identify_languages(documents(spark, ["text"]), zero_model)
    assert collect_sorted_rows(result_df.select("lang_pred", "score")) == [("aa", 0.5)]


def test_empty_or_unlabelled_input(spark, network):
    assert collect_sorted_rows(identify_languages(documents(spark, []), network)) == []
    unlabelled_df = documents(spark, ["words"]).withColumn(
        "lang", F.lit(None).cast("string")
    )
    result_df = identify_languages(unlabelled_df, train_network(unlabelled_df))
    assert collect_sorted_rows(result_df.select("lang_pred", "score")) == [("und", 0)]


def test_held_out_accuracy(spark, sample_dir):
    labels = {
        doc["doc_id"]: doc["lang"] for doc in read_sample_table(sample_dir, "documents")
    }
    actual = collect_sorted_rows(queries.document_languages(spark, sample_dir))
    expected_split = [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 4 == 2) for doc_id in sorted(labels)
    ]
    assert [row[:2] for row in actual] == expected_split
    assert (
        np.mean(
            [labels[doc_id] == pred for doc_id, held_out, pred, _ in actual if held_out]
        )
        > 0.97
    )
