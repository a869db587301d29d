from collections import Counter
from fractions import Fraction

import pytest

from shoptrail.llm import queries
from shoptrail.llm.mixing import mix_sources, compute_tempered_weights
from shoptrail.operators.joins import BROADCAST_LIMIT_SETTING
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_document,
    documents,
    get_executed_plan,
    collect_records,
    read_sample_table,
    with_conflicting_columns,
)
from tests.tables import frame

WEIGHTS_SCHEMA = "source string, weight double"


def make_corpus(spark, sizes: dict, *extra_rows: tuple):
    sources = Counter(sizes).elements()
    rows = [
        make_document(doc_id, None, source=source)
        for doc_id, source in enumerate(sources)
    ]
    return documents(spark, [], *rows, *extra_rows)


def largest_deviation(rows: list[dict], weights: dict) -> Fraction:
    order = [
        source for _, source in sorted({(row["slot"], row["source"]) for row in rows})
    ]
    slot_counts = Counter()
    max_deviation = Fraction(0)
    for n_slots, source in enumerate(order, 1):
        slot_counts[source] += 1
        periods = Fraction(n_slots, sum(weights.values()))
        max_deviation = max(
            max_deviation,
            *(abs(slot_counts[name] - periods * weights[name]) for name in weights),
        )
    return max_deviation


def test_every_prefix_is_within_one_block_of_target_shares(spark):
    # Sorting by deadline alone would put the highest-weight source many blocks over its target.
    weights = {"heavy": 23, "middle": 7, **{f"light{i}": 1 for i in range(11)}}
    docs_df = make_corpus(
        spark, {source: 15 * weight + 2 for source, weight in weights.items()}
    )
    result_df = mix_sources(
        docs_df, frame(spark, list(weights.items()), WEIGHTS_SCHEMA), block_rows=3
    )
    rows = collect_records(result_df)
    mixed_rows = [row for row in rows if row["in_mix"]]
    assert largest_deviation(mixed_rows, weights) < 1
    assert len({row["position"] for row in rows}) == len(rows) == docs_df.count()
    slots = {row["slot"] for row in mixed_rows}
    assert slots == set(range(len(slots))) and len(slots) >= 5 * 41
    assert len(slots) not in {row["slot"] for row in rows}


def test_deviation_stays_bounded_over_a_long_mix(spark):
    weights = {"web": 700_001, "books": 299_683, "letters": 316}
    docs_df = make_corpus(spark, {"web": 21_000, "books": 9_000, "letters": 12})
    result_df = mix_sources(
        docs_df, frame(spark, list(weights.items()), WEIGHTS_SCHEMA), block_rows=1
    )
    mixed_rows = collect_records(
        result_df.where("in_mix").select("slot", "source", "target_share")
    )
    assert len(mixed_rows) > 29_990 and largest_deviation(mixed_rows, weights) < 1
    assert all(
        row["target_share"] == weights[row["source"]] / 10**6 for row in mixed_rows
    )


def test_near_zero_weight_source_is_assigned_positions(spark):
    weights_df = frame(spark, [("a", 1.0), ("faint", 1e-30)], WEIGHTS_SCHEMA)
    result_df = mix_sources(
        make_corpus(spark, {"a": 3, "faint": 2}), weights_df, block_rows=1
    )
    actual = collect_sorted_rows(result_df.select("position", "source", "in_mix"))
    assert [row[1:] for row in actual] == [("a", True)] * 3 + [("faint", False)] * 2


def test_order_depends_on_seed_but_not_partitioning(spark):
    docs_df = make_corpus(spark, {"a": 40, "b": 20})
    weights_df = frame(spark, [("a", 0.5), ("b", 0.25), ("a", 0.25)], WEIGHTS_SCHEMA)

    def collect_mix(df, seed: int) -> list[tuple]:
        result_df = mix_sources(df, weights_df, block_rows=1, seed=seed)
        return collect_sorted_rows(
            result_df.select("position", "source", "target_share", "doc_id")
        )

    baseline = collect_mix(docs_df, 0)
    assert [row[1:3] for row in baseline[:4]] == [("a", 0.75)] * 3 + [("b", 0.25)]
    assert baseline == collect_mix(docs_df.repartition(7), 0) != collect_mix(docs_df, 1)


def test_edge_case_rows_with_unweighted_and_small_sources(spark, set_conf):
    set_conf(BROADCAST_LIMIT_SETTING, 0)
    sizes = {None: 3, "tiny1": 1, "tiny2": 1, "unlisted": 1, "zero": 1, "nan": 1}
    docs_df = make_corpus(
        spark, sizes, *[make_document(None, "x" * 100_000, None, None)] * 2
    )
    weights = [
        (None, 9_998),
        ("tiny1", 1),
        ("tiny2", 1),
        ("zero", 0),
        ("nan", float("nan")),
    ]
    result_df = mix_sources(
        with_conflicting_columns(docs_df, "slot"),
        frame(spark, weights, WEIGHTS_SCHEMA),
        1,
    )
    rows = collect_records(result_df)
    assert sorted(row["position"] for row in rows if row["in_mix"]) == [0, 1, 2, 3, 4]
    assert {row["source"] for row in rows if row["slot"] is None} == {
        "unlisted",
        "zero",
        "nan",
    }
    assert sorted(
        row["block"] for row in rows if row["source"] in ("tiny1", "tiny2")
    ) == [0, 0]
    assert_extra_columns_preserved(rows)


@pytest.mark.parametrize("large_blocks", [2_900, 3_100])
def test_long_tail_of_single_document_sources_does_not_truncate_mix(
    spark, large_blocks
):
    tail_sizes = {f"tiny{i}": 1 for i in range(100)}
    docs_df = make_corpus(
        spark, {"a": 4 * large_blocks, "b": 4 * large_blocks, **tail_sizes}
    )
    result_df = mix_sources(
        docs_df, compute_tempered_weights(docs_df, 1.0, block_rows=4), block_rows=4
    )
    source_counts = dict(
        collect_sorted_rows(result_df.where("in_mix").groupBy("source").count())
    )
    assert source_counts == {"a": 4 * large_blocks, "b": 4 * large_blocks, **tail_sizes}


def test_many_low_weight_sources_each_match_their_target_share(spark):
    weights = {f"host{i}": 2 + i % 2 for i in range(8_000)}
    total_weight = sum(weights.values())
    docs_df = make_corpus(spark, dict.fromkeys(weights, 3))
    result_df = mix_sources(
        docs_df, frame(spark, list(weights.items()), WEIGHTS_SCHEMA), block_rows=1
    )
    mixed_rows = collect_records(
        result_df.where("in_mix").select("source", "block", "slot", "target_share")
    )
    assert len(mixed_rows) >= total_weight and sorted(
        row["slot"] for row in mixed_rows
    ) == list(range(len(mixed_rows)))
    for row in mixed_rows:
        share = Fraction(weights[row["source"]], total_weight)
        assert row["target_share"] == float(share)
        assert row["slot"] * share - 1 < row["block"] < (row["slot"] + 1) * share


def test_tempering_downweights_only_large_sources(spark):
    weights_df = compute_tempered_weights(
        make_corpus(spark, {"a": 1, "b": 4, "c": 4, "d": 36, "e": 180}), 0.5, 1
    )
    assert collect_sorted_rows(weights_df) == [
        ("a", 1),
        ("b", 4),
        ("c", 4),
        ("d", 36),
        ("e", 90),
    ]


def test_empty_input(spark):
    docs_df = documents(spark, [])
    assert (
        collect_sorted_rows(mix_sources(docs_df, compute_tempered_weights(docs_df)))
        == []
    )


def test_query_assigns_every_document_a_position_without_python_udfs(spark, sample_dir):
    result_df = queries.source_mix(spark, sample_dir)
    assert "Python" not in get_executed_plan(result_df)
    rows = collect_records(result_df)
    assert len({row["position"] for row in rows}) == len(
        read_sample_table(sample_dir, "documents")
    )
    shares = {row["source"]: row["target_share"] for row in rows}
    assert sum(shares.values()) == pytest.approx(1)
