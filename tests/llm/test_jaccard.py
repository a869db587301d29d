import math
import random
import re
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shoptrail.llm import jaccard, plain_sql, queries
from shoptrail.llm.shingles import compute_shingle_sets
from shoptrail.operators.joins import BROADCAST_LIMIT_SETTING
from shoptrail.sources.files import table_path
from tests.compare import assert_tables_equal, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_document,
    documents,
    find_connected_components,
    with_conflicting_columns,
)
from tests.tables import frame


def shingles(text: str | None, width: int) -> set[tuple]:
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_clusters(texts: list, width: int, percent: int) -> list[tuple]:
    sets = [shingles(text, width) for text in texts]

    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= percent * (
            len(left) + len(right) - overlap
        )

    adjacency = np.array([[is_similar(left, right) for right in sets] for left in sets])
    return list(
        zip(
            range(len(sets)),
            map(len, sets),
            find_connected_components(len(sets), adjacency),
        )
    )


def generate_near_duplicates(seed: int) -> list[str]:
    """Generate clusters and chains of edited texts above and below the similarity threshold.

    Some texts share a common preamble.
    """
    rng = random.Random(seed)

    def generate_words(count: int) -> list[str]:
        return [f"t{rng.randrange(400)}" for _ in range(count)]

    def apply_random_edits(words: list[str]) -> list[str]:
        words = list(words)
        for _ in range(rng.randrange(4)):
            pos = rng.choice([0, len(words), *range(0, len(words), 11)])
            words[pos : pos + rng.randrange(2)] = rng.choice([[], ["a"], ["b", "c"]])
        return words

    preamble, texts = generate_words(60), []
    for length in (1, 4, 6, 9, 14, 25, 40, 60, 75, 110, 200):
        variants = [rng.choice([[], preamble]) + generate_words(length)]
        for _ in range(30):
            variants.append(apply_random_edits(rng.choice([variants[0], variants[-1]])))
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return texts


@given(
    st.lists(st.none() | st.text("aAbé \t\x00", max_size=60), min_size=1),
    st.integers(1, 5),
)
def test_shingle_set_sizes(texts, width):
    sizes = compute_shingle_sets(pa.array(texts, pa.string()), width)[1]
    assert sizes.tolist() == [len(shingles(text, width)) for text in texts]


@pytest.mark.parametrize(
    ("width", "percent", "boundary"),
    [(5, 80, None), (5, 80, 0), (5, 80, 16), (2, 45, 6)],
)
def test_components_match_brute_force_for_any_prefix_boundary(
    spark, monkeypatch, width, percent, boundary
):
    monkeypatch.setattr(jaccard, "_TILE_ENTRIES", 7)
    texts = (
        generate_near_duplicates(seed=boundary or 99)
        + EDGE_CASE_TEXTS
        + ["one two THREE", EDGE_CASE_TEXTS[-1] + " more"]
    )
    result_df = jaccard.jaccard_components(
        documents(spark, texts), width, percent, boundary
    )
    assert collect_sorted_rows(result_df) == brute_force_clusters(texts, width, percent)


def test_finds_all_similar_pairs_of_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "_TILE_ENTRIES", 7)
    texts = generate_near_duplicates(seed=1)
    sets = {texts.index(text): shingles(text, 5) for text in texts}
    overlaps = (
        (left, right, len(sets[left] & sets[right]), len(sets[left] | sets[right]))
        for left, right in combinations(sorted(sets), 2)
    )
    pairs_df, members_df = jaccard.jaccard_pairs(documents(spark, texts))
    expected = [
        (*ids, overlap / union)
        for *ids, overlap, union in overlaps
        if 5 * overlap >= 4 * union
    ]
    assert collect_sorted_rows(pairs_df) == expected
    assert collect_sorted_rows(members_df) == [
        (i, texts.index(text)) for i, text in enumerate(texts) if text
    ]


@pytest.mark.parametrize("edits", [1, 3])
def test_dense_cluster_avoids_all_pairs_verification(spark, monkeypatch, edits):
    rng = random.Random(0)
    pair_counts = []
    original_verify = jaccard._verified

    def make_variant(doc_id: int) -> str:
        edit_positions = rng.sample(range(4, 196), edits)
        return " ".join(
            f"own{doc_id}" if i in edit_positions else f"t{i}" for i in range(200)
        )

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_verified", verify_spy)
    texts = list(map(make_variant, range(400)))
    assert collect_sorted_rows(
        jaccard.jaccard_components(documents(spark, texts))
    ) == brute_force_clusters(texts, 5, 80)
    assert sum(pair_counts) < 0.1 * math.comb(len(texts), 2)


def test_threshold_edge_case_ids_and_extra_columns_with_broadcast_disabled(
    spark, set_conf
):
    set_conf(BROADCAST_LIMIT_SETTING, 0)
    base_text = "a b c d e f g h"
    texts = [base_text, f"{base_text} i", "m n o p q r s", "m n o p q r s t", "", ""]
    extra_rows = [
        make_document(1, f"{base_text} i"),
        make_document(1, "short"),
        make_document(None, base_text, None, None),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts, *extra_rows), "component_id"
    )
    assert collect_sorted_rows(jaccard.jaccard_components(docs_df)) == [
        (None, 4, None),
        (0, 4, 0),
        (1, 1, 0),
        (1, 5, 0),
        (1, 5, 0),
        (2, 3, 2),
        (3, 4, 3),
        (4, 0, 4),
        (5, 0, 5),
    ]


def test_subsets_are_enumerated_only_when_cheaper_than_scanning(spark):
    rare_shingle, frequent_shingle = 1 << 57, 10 << 57
    prefixes = [
        ([frequent_shingle] * 3,),
        ([rare_shingle] * 5,),
        ([frequent_shingle] * 40,),
    ]
    assert (
        jaccard.choose_prefix_boundary(frame(spark, prefixes, "prefix array<bigint>"))
        == 3
    )


def test_empty_input(spark):
    assert collect_sorted_rows(jaccard.jaccard_components(documents(spark, []))) == []


def test_query_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(table_path(sample_dir, "documents")).create_view(
        "documents"
    )
    expected = connection.sql(plain_sql.NEAR_DUPLICATE_DOCUMENTS_SQL).to_arrow_table()
    assert_tables_equal(
        queries.near_duplicate_documents(spark, sample_dir).toArrow(), expected
    )
