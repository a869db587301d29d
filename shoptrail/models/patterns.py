"""Frequent pattern mining: category itemsets in orders and page sequences in sessions."""

import math

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.ids import concat_ids
from shoptrail.operators.actions import build_order_baskets, read_actions
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.paths import (
    merge_path_parts,
    build_path_parts,
    match_pattern_prefixes,
    full_path_agg,
)
from shoptrail.operators.steps import build_page_steps
from shoptrail.session import limit_task_size, materialize, task_rows

MIN_SUPPORT = 10
BASKET_SUPPORT_PERCENT = 1
SESSION_SUPPORT_PERCENT = 10
MAX_FLOW_PAGES = 7
LONG_SESSION_PAGES = 10_000

_PATTERNS_PER_PASS = 2_000


def _min_support_count(total: int, support_percent: float) -> int:
    return max(math.ceil(total * support_percent / 100), MIN_SUPPORT)


def _count_to_support(count: int, total: int) -> float:
    """Convert ``count`` to a ``minSupport`` fraction that is robust to floating-point error."""
    return min((count - 0.5) / max(total, 1), 1.0)


def mine_frequent_baskets(
    actions: DataFrame, support_percent: float = BASKET_SUPPORT_PERCENT
) -> DataFrame:
    """Mine category itemsets of any size that occur in at least ``support_percent`` of orders."""
    baskets = materialize(build_order_baskets(actions, "order_category_ids"))
    total_baskets = baskets.count()
    min_count = _min_support_count(total_baskets, support_percent)
    model = FPGrowth(
        itemsCol="basket", minSupport=_count_to_support(min_count, total_baskets)
    ).fit(baskets)
    return model.freqItemsets.where(F.col("freq") >= min_count).select(
        concat_ids(F.sort_array("items"), ",").alias("category_ids"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("basket_count"),
    )


def mine_frequent_flows(
    actions: DataFrame,
    support_percent: float = SESSION_SUPPORT_PERCENT,
    max_pages: int = MAX_FLOW_PAGES,
    long_session_pages: int = LONG_SESSION_PAGES,
) -> DataFrame:
    """Mine subsequences of two to ``max_pages`` pages in at least ``support_percent`` of sessions.

    PrefixSpan needs one row per session, and crawler sessions are too long for that. The regular
    sessions are mined with the support lowered as if every long session matched every pattern.
    The candidates are then matched against the long sessions part by part. The counts are exact.
    """
    with limit_task_size(actions.sparkSession, actions.count()):
        counts = _count_flows(actions, support_percent, max_pages, long_session_pages)
    return counts.select(
        concat_ids(F.col("pattern"), ">").alias("pages"),
        F.size("pattern").alias("page_count"),
        "session_count",
    )


def _count_flows(
    actions: DataFrame, support_percent: float, max_pages: int, long_session_pages: int
) -> DataFrame:
    parts = materialize(
        build_path_parts(build_page_steps(actions), copies_needed=max_pages)
    )
    lengths = materialize(
        parts.groupBy("session_id").agg(F.sum(F.size("pages")).alias("length"))
    )
    total_sessions, total_pages = lengths.agg(
        F.count("*"), F.zeroifnull(F.sum("length"))
    ).first()
    min_count = _min_support_count(total_sessions, support_percent)
    # Fewer than min_count / 4 sessions can exceed this length.
    long_sessions = lengths.where(
        F.col("length") > max(long_session_pages, 4 * total_pages / min_count)
    )
    long_count = long_sessions.count()

    regular_parts = lookup_join(parts, long_sessions, "session_id", "left_anti")
    counts = _run_prefix_span(
        regular_parts,
        _count_to_support(min_count - long_count, total_sessions - long_count),
        max_pages,
    )
    if long_count:
        long_parts = lookup_join(parts, long_sessions, "session_id", "left_semi")
        counts = _add_match_counts(
            counts, merge_path_parts(long_parts, long_session_pages)
        )
    return counts.where(F.col("session_count") >= min_count)


def _run_prefix_span(parts: DataFrame, min_support: float, max_pages: int) -> DataFrame:
    sequence = F.transform(full_path_agg(), lambda page: F.array(page)).alias(
        "sequence"
    )
    # Prefix growth stays distributed until the projected database fits in a single task.
    # PrefixSpan measures that size in items, and a session suffix may have just one item.
    max_task_items = task_rows(parts.sparkSession)
    prefix_span = PrefixSpan(
        minSupport=min_support,
        maxPatternLength=max_pages,
        maxLocalProjDBSize=max_task_items,
    )
    patterns = prefix_span.findFrequentSequentialPatterns(
        parts.groupBy("session_id").agg(sequence)
    )
    return patterns.where(F.size("sequence") > 1).select(
        F.flatten("sequence").alias("pattern"), F.col("freq").alias("session_count")
    )


def _add_match_counts(counts: DataFrame, parts: DataFrame) -> DataFrame:
    """Add the number of matching sessions in ``parts`` to each pattern's count."""
    totals = counts = materialize(counts)
    num_batches = math.ceil(counts.count() / _PATTERNS_PER_PASS)
    for batch_index in range(num_batches):
        batch = counts.where(
            F.pmod(F.xxhash64("pattern"), F.lit(num_batches)) == batch_index
        )
        prefix_matches = match_pattern_prefixes(
            parts, [row.pattern for row in batch.collect()]
        )
        full_matches = prefix_matches.where(F.col("matched") == F.size("pattern"))
        totals = totals.union(materialize(full_matches.groupBy("pattern").count()))
    return totals.groupBy("pattern").agg(F.sum("session_count").alias("session_count"))


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sets of categories that are frequently ordered together."""
    return mine_frequent_baskets(read_actions(spark, data_dir))


def frequent_page_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent page sequences, allowing gaps between pages."""
    return mine_frequent_flows(read_actions(spark, data_dir))
