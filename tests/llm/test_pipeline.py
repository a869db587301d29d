"""Tests for the corpus pipeline. The texts and email address are synthetic."""

from pyspark.sql import functions as F

import corpus_pipeline
from shoptrail.session import materialize
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_document,
    documents,
    collect_records,
    read_sample_table,
    with_conflicting_columns,
)

LONG_TEXT = " ".join(f"word{i}" for i in range(30_000))


def collect_stage_results(spark, docs_df) -> dict[str, list[dict]]:
    results, input_dtypes = {}, docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, ""))
        results[name] = collect_records(docs_df)
    return results


def test_each_stage_processes_previous_stage_output(spark):
    texts = [
        None,
        "",
        "12345",
        LONG_TEXT,
        LONG_TEXT,
        f"{LONG_TEXT} end",
        "write to ada@mail.example please",
    ]
    extra_docs = [make_document(7, "said twice")] * 2 + [
        make_document(None, "no id", None, None)
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts, *extra_docs), "score", "spans", "slot", "row"
    )
    results = collect_stage_results(spark, docs_df)

    def get_doc_ids(stage: str) -> list[int]:
        return sorted(
            -1 if row["doc_id"] is None else row["doc_id"] for row in results[stage]
        )

    assert get_doc_ids("language_id") == [-1, 3, 4, 5, 6, 7, 7]
    assert (
        get_doc_ids("near_duplicates")
        == get_doc_ids("source_mix")
        == get_doc_ids("tokenize")
        == [-1, 3, 6, 7]
    )
    assert {(row["text"], row["n_chars"]) for row in results["source_mix"]} == {
        (text, len(text))
        for text in (LONG_TEXT, "write to [EMAIL] please", "said twice", "no id")
    }
    assert_extra_columns_preserved(results["source_mix"])
    assert all(row["round_trips"] and row["token_ids"] for row in results["tokenize"])


def test_large_source_is_downsampled_and_interleaved(spark):
    sources = ["big"] * 128 + [f"small{i}" for i in range(4)] * 8
    rows = [
        make_document(doc_id, "text", source=source)
        for doc_id, source in enumerate(sources)
    ]
    mixed_docs = collect_records(
        corpus_pipeline.mix_to_target_weights(spark, documents(spark, [], *rows), "")
    )
    is_big = [row["source"] == "big" for row in mixed_docs]
    # Weights 16 and 2 give a period of 24 blocks; the next period starts with two "big" blocks.
    assert (len(is_big), sum(is_big), sum(is_big[:48])) == (104, 72, 32)


def test_empty_input_returns_no_rows(spark):
    assert not any(collect_stage_results(spark, documents(spark, [])).values())


def test_pipeline_runs_end_to_end(spark, sample_dir):
    result_df = corpus_pipeline.run(spark, sample_dir)
    summary_df = result_df.agg(
        F.count("*"), F.count_distinct("doc_id"), F.bool_and("round_trips")
    )
    ((row_count, distinct_id_count, all_round_trip),) = collect_sorted_rows(summary_df)
    distinct_text_count = len(
        {doc["text"] for doc in read_sample_table(sample_dir, "documents")}
    )
    assert (
        0.85 * distinct_text_count
        < row_count
        == distinct_id_count
        < distinct_text_count
        and all_round_trip
    )
