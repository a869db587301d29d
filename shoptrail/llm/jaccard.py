"""Exact Jaccard self-join on word shingles, using the size-aware method of Deng et al. (2018).

Two similar sets share at least two tokens in their *prefixes* (their rarest tokens). A *light* set
has a short prefix: it enumerates the prefix's two-token subsets and joins other light sets on
them. A *heavy* set scans the posting list of each prefix token and counts matches per candidate.
The boundary between light and heavy sets is chosen to minimize the estimated cost.

Only the connected components are needed, so large near-duplicate clusters are never expanded into
pairs. Each set is first compared with a pivot, the most typical set in its posting lists. The
lists are then scanned only for pairs not already in the same group, which preserves all
components. During that scan, a small bitmap per set prunes most false positives before they
become candidate pairs.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.numbers import ceil_div
from shoptrail.llm.frames import digest, all_shard_ids, assign_shard, text_or_empty
from shoptrail.llm.shingles import (
    BITMAP_WORDS,
    log2_document_frequency,
    measure,
    find_shared_tokens,
)
from shoptrail.operators.graphs import connected_components
from shoptrail.operators.joins import lookup_join, salted_join
from shoptrail.operators.ranking import max_by_weight
from shoptrail.session import materialize, release, materialize_and_release

_SUBSET_SIZE = 2
# A longer prefix has more subsets than its document has shingles, so it is never light.
_MAX_LIGHT_PREFIX = 16
# Shuffling one subset costs about as much as scanning this many postings.
_SUBSET_COST = 8
_TILE_ENTRIES = 512


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    boundary: int | None = None,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id)`` for every row of ``docs``.

    Each document is represented by the set of ``shingle_words``-word shingles in its full ``text``;
    a shorter text is a single shingle. Two documents are linked if their Jaccard similarity is at
    least ``percent / 100``, and ``component_id`` is the smallest id in the connected component.
    ``boundary`` is the maximum prefix length of a light set. It defaults to a cost-based estimate
    and never affects the result.

    A null or blank text has an empty set and no links. Rows with the same ``doc_id`` count as one
    document; if their texts differ, the one with the most shingles is used. A row with a null
    ``doc_id`` has no links and a null component. Other columns are ignored.
    Shingles are compared by fingerprints of at least 57 bits.
    """
    shingle_stats, documents, sets = _prepare_join_inputs(docs, shingle_words, percent)
    boundary = choose_prefix_boundary(sets) if boundary is None else boundary
    links = _find_spanning_links(sets, percent, boundary)
    components = connected_components(links).withColumnRenamed("node", "original")
    release(sets, links)
    doc_components = lookup_join(documents, components, "original", "left")
    return shingle_stats.join(
        doc_components.select("id", "original", "component"), "id", "left"
    ).select(
        F.col("id").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        F.coalesce("component", "original", "id").alias("component_id"),
    )


def jaccard_pairs(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> tuple[DataFrame, DataFrame]:
    """Return all links between distinct texts, and a mapping from documents to canonical ids.

    The first DataFrame has one ``(source, target, similarity)`` row per link, using the canonical
    (smallest) id of each text. The second has ``(doc_id, original)`` for each document with words.
    The matching rules are the same as in ``jaccard_components``. Prefer that function if only the
    clusters are needed, since the number of links is quadratic in the size of a cluster.
    """
    _, documents, sets = _prepare_join_inputs(docs, shingle_words, percent)
    singleton_groups = sets.withColumn("group", F.col("id"))
    candidates = _generate_candidate_pairs(
        singleton_groups, percent, choose_prefix_boundary(sets)
    )
    canonical_ids = documents.select(F.col("id").alias("doc_id"), "original")
    return _verified(candidates, sets, percent), canonical_ids


def _prepare_join_inputs(
    docs: DataFrame, shingle_words: int, percent: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return per-row shingle statistics, documents with canonical ids, and the sets to join."""
    if not 0 < percent <= 100 or shingle_words < 1:
        raise ValueError(
            "percent must be from 1 to 100, and a shingle must have a word"
        )
    doc_id = F.col("doc_id").cast("bigint")
    text = text_or_empty()
    texts = docs.select(
        doc_id.alias("id"), digest(text).alias("digest"), text.alias("text")
    )
    shingle_stats = materialize(measure(texts, shingle_words))
    documents = _with_canonical_ids(shingle_stats)
    return (
        shingle_stats,
        documents,
        _build_candidate_sets(texts, shingle_stats, documents, shingle_words, percent),
    )


def _with_canonical_ids(shingle_stats: DataFrame) -> DataFrame:
    """Return one row per non-empty document; ``original`` is the smallest id with the same text."""
    documents = materialize(
        shingle_stats.where(F.col("id").isNotNull() & (F.col("size") > 0))
        .groupBy("id")
        .agg(F.max(F.struct("size", "digest")).alias("text"))
        .select("id", "text.*")
    )
    duplicate_digests = materialize(
        documents.groupBy("digest")
        .agg(F.min("id").alias("original"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    return lookup_join(documents, duplicate_digests, "digest", "left").select(
        "id", "size", "digest", F.coalesce("original", "id").alias("original")
    )


def _build_candidate_sets(
    texts: DataFrame,
    shingle_stats: DataFrame,
    documents: DataFrame,
    shingle_words: int,
    percent: int,
) -> DataFrame:
    """Build token sets for canonical documents with enough shared shingles to be linked."""
    canonical_docs = documents.where(F.col("id") == F.col("original"))
    key = F.struct("id", "digest").alias("key")
    has_id = F.col("id").isNotNull()
    excluded_keys = materialize(
        shingle_stats.where(has_id).select(key).subtract(canonical_docs.select(key))
    )
    canonical_texts = lookup_join(
        texts.where(has_id).select("*", key), excluded_keys, "key", "left_anti"
    )
    min_overlap = ceil_div(F.col("size") * percent, 100)
    n_shared = F.size("tokens")
    log_freq_sum = F.aggregate(
        "tokens", F.lit(0.0), lambda acc, token: acc + log2_document_frequency(token)
    )
    sets = materialize(
        find_shared_tokens(
            canonical_texts.select("id", "text"), shingle_stats, shingle_words
        )
        .join(canonical_docs.select("id", "size"), "id")
        .where(n_shared >= min_overlap)
        .select(
            "id",
            "size",
            "tokens",
            "bitmap",
            n_shared.alias("shared"),
            F.slice("tokens", 1, n_shared - min_overlap + _SUBSET_SIZE).alias("prefix"),
            (min_overlap >= _SUBSET_SIZE).alias("has_subsets"),
            (log_freq_sum / F.col("size")).alias("typicality"),
        )
    )
    release(excluded_keys)
    return sets


def choose_prefix_boundary(sets: DataFrame) -> int:
    """Return the prefix length cutoff at which subset enumeration saves most over list scans."""
    length = F.size("prefix")
    scan_cost = F.aggregate(
        "prefix",
        F.lit(0.0),
        lambda acc, token: acc + 2 ** log2_document_frequency(token),
    )
    enumeration_cost = length * (length - 1) / 2 * _SUBSET_COST
    by_length = sets.where(length <= _MAX_LIGHT_PREFIX).groupBy(length)
    savings = dict(by_length.agg(F.sum(scan_cost - enumeration_cost)).collect())
    cumulative_savings = list(
        accumulate(savings.get(size, 0) for size in range(_MAX_LIGHT_PREFIX + 1))
    )
    return cumulative_savings.index(max(cumulative_savings))


def _find_spanning_links(sets: DataFrame, percent: int, boundary: int) -> DataFrame:
    """Return a subset of the verified ``(source, target)`` links that spans every component."""
    postings = _build_postings(sets, boundary)
    pivots = materialize(_select_pivots(postings))
    pivot_pairs = materialize_and_release(
        _generate_pivot_pairs(postings, pivots, percent), pivots
    )
    pivot_links = materialize_and_release(
        _verified(pivot_pairs, sets, percent).drop("similarity"), pivot_pairs
    )
    next_hops = pivot_links.toDF("target", "beyond")
    groups = lookup_join(pivot_links, next_hops, "target", "left").select(
        F.col("source").alias("id"), F.coalesce("beyond", "target").alias("group")
    )
    with_groups = sets.drop("tokens").join(groups, "id", "left")
    grouped_sets = materialize(
        with_groups.withColumn("group", F.coalesce("group", "id"))
    )
    candidates = _generate_candidate_pairs(grouped_sets, percent, boundary)
    links = pivot_links.union(_verified(candidates, sets, percent).drop("similarity"))
    return materialize_and_release(links, pivot_links, grouped_sets, candidates)


def _generate_candidate_pairs(
    grouped_sets: DataFrame, percent: int, boundary: int
) -> DataFrame:
    """Materialize all candidate pairs whose sets have different ``group`` values."""
    postings = _filter_multi_group_postings(_build_postings(grouped_sets, boundary))
    return materialize_and_release(
        _generate_cross_group_pairs(postings, percent), postings
    )


def _build_postings(sets: DataFrame, boundary: int) -> DataFrame:
    """Emit one posting per prefix token of each set, plus one per two-token subset of light sets.

    ``list`` is the posting list key, ``scans`` is whether the set probes that list for candidates,
    and ``hits`` is the number of common tokens a match implies. ``reach`` is an upper bound on the
    overlap, assuming the match is among the pair's first two common tokens.
    """
    prefix = F.col("prefix")
    n_shared = F.col("shared")
    is_light = F.col("has_subsets") & (F.size(prefix) <= boundary)

    def make_posting(key: Column, position: Column, scans: Column, hits: int) -> Column:
        max_overlap = F.least(n_shared, n_shared - position + 1).alias("reach")
        return F.struct(
            key.alias("list"),
            max_overlap,
            scans.alias("scans"),
            F.lit(hits).alias("hits"),
        )

    def enumerate_subsets(second: Column, position: Column) -> Column:
        def make_subset_posting(first: Column) -> Column:
            # Tokens are never negative, so setting the sign bit avoids collisions with token keys.
            key = F.xxhash64(first, second).bitwiseOR(-(1 << 63))
            return make_posting(key, position, is_light, _SUBSET_SIZE)

        return F.transform(F.slice(prefix, 1, position), make_subset_posting)

    token_postings = F.transform(
        prefix, lambda token, position: make_posting(token, position, ~is_light, 1)
    )
    subset_postings = F.flatten(F.transform(prefix, enumerate_subsets))
    postings = F.when(is_light, F.concat(token_postings, subset_postings)).otherwise(
        token_postings
    )
    return sets.select("*", F.inline(postings)).drop("tokens", "prefix", "has_subsets")


def _meets_jaccard_threshold(overlap: Column, percent: int) -> Column:
    """Check whether ``overlap`` meets the threshold for sets of ``size`` and ``other_size``."""
    size_sum = F.col("size") + F.col("other_size")
    return (100 + percent) * overlap.cast("bigint") >= percent * size_sum


def _select_pivots(postings: DataFrame) -> DataFrame:
    """Select the most typical set as ``target`` for each posting list with more than one set."""
    return (
        postings.groupBy("list")
        .agg(
            F.max(F.struct("typicality", "id", "size")).alias("pivot"),
            F.count("*").alias("sets"),
        )
        .where(F.col("sets") > 1)
        .select(
            "list",
            F.col("pivot.id").alias("target"),
            F.col("pivot.size").alias("other_size"),
        )
    )


def _generate_pivot_pairs(
    postings: DataFrame, pivots: DataFrame, percent: int
) -> DataFrame:
    """Pair each set with at most one candidate: the most frequent pivot in its posting lists."""
    can_match = _meets_jaccard_threshold(F.least("reach", "other_size"), percent)
    return (
        salted_join(postings, pivots, "list")
        .where((F.col("id") != F.col("target")) & can_match)
        .groupBy(F.col("id").alias("source"), "target")
        .count()
        .groupBy("source")
        .agg(max_by_weight("target", "count").alias("target"))
    )


def _filter_multi_group_postings(postings: DataFrame) -> DataFrame:
    """Keep postings from lists that span multiple groups, adding each list's largest group."""
    max_group_size = F.max("members")
    list_size = F.sum("members")
    multi_group_lists = materialize(
        postings.groupBy("list", "group")
        .agg(F.count("*").alias("members"), F.bool_or("scans").alias("scanned"))
        .groupBy("list")
        .agg(
            F.max_by("group", "members").alias("main_group"),
            ceil_div(list_size - max_group_size, _TILE_ENTRIES).alias("tile_rows"),
            ceil_div(list_size, _TILE_ENTRIES).alias("tile_columns"),
            F.bool_or("scanned").alias("scanned"),
        )
        .where(F.col("scanned") & (F.col("tile_rows") > 0))
    )
    return materialize_and_release(
        lookup_join(postings, multi_group_lists, "list").drop("typicality", "scanned"),
        multi_group_lists,
    )


def _bitmap_overlap_bound() -> Column:
    """Return an upper bound on overlap from the bitmaps' Hamming distance (Sandes et al., 2020)."""
    left = F.col("bitmap")
    right = F.col("other_bitmap")
    distance = sum(
        F.bit_count(left[word].bitwiseXOR(right[word])) for word in range(BITMAP_WORDS)
    )
    return (F.col("shared") + F.col("other_shared") - distance) / 2


def _generate_cross_group_pairs(postings: DataFrame, percent: int) -> DataFrame:
    """Generate candidates by probing each list, in tiles, with sets outside its largest group."""
    n_rows = F.col("tile_rows")
    n_columns = F.col("tile_columns")
    probe_postings = postings.where(F.col("group") != F.col("main_group")).withColumns(
        {
            "tile_row": assign_shard("id", n_rows),
            "tile_column": F.explode(all_shard_ids(n_columns)),
        }
    )
    set_columns = ("id", "size", "shared", "bitmap", "group", "reach", "scans")
    other_postings = postings.select(
        "list",
        F.explode(all_shard_ids(n_rows)).alias("tile_row"),
        assign_shard("id", n_columns).alias("tile_column"),
        *(F.col(name).alias(f"other_{name}") for name in set_columns),
    )
    id_columns = ("id", "other_id")
    other_group = F.col("other_group")
    return (
        probe_postings.join(other_postings, ["list", "tile_row", "tile_column"])
        .where((other_group == F.col("main_group")) | (other_group > F.col("group")))
        .where(F.col("scans") | F.col("other_scans"))
        .where(_meets_jaccard_threshold(F.least("reach", "other_reach"), percent))
        .where(_meets_jaccard_threshold(_bitmap_overlap_bound(), percent))
        # Normalize the pair order, since either set can be on the probe side depending on the list.
        .groupBy(
            F.least(*id_columns).alias("source"),
            F.greatest(*id_columns).alias("target"),
        )
        .agg(
            F.sum("hits").alias("hits"),
            F.bool_or(_meets_jaccard_threshold(F.lit(1), percent)).alias("tiny"),
        )
        .where((F.col("hits") >= _SUBSET_SIZE) | F.col("tiny"))
        .select("source", "target")
    )


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Keep the ``(source, target)`` pairs whose exact ``similarity`` meets the threshold."""
    token_sets = sets.select("id", "size", "tokens")
    sources = token_sets.toDF("source", "size", "tokens")
    targets = token_sets.toDF("target", "other_size", "other_tokens")
    with_source = salted_join(pairs, sources, "source")
    overlap = F.size(F.array_intersect("tokens", "other_tokens"))
    union_size = F.col("size") + F.col("other_size") - overlap
    return (
        salted_join(with_source, targets, "target", keys=pairs)
        .where(_meets_jaccard_threshold(overlap, percent))
        .select("source", "target", (overlap / union_size).alias("similarity"))
    )
