"""Chunked page paths and subsequence matching of page patterns, with gaps allowed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.ids import concat_ids
from shoptrail.functions.numbers import floor_div
from shoptrail.operators.sequences import CHUNK, with_sum_before


def build_path_parts(steps: DataFrame, copies_needed: int | None = None) -> DataFrame:
    """Return ``(session_id, chunk, first_second, pages)`` with each chunk's pages in order.

    ``copies_needed`` caps the repeats of each step. Matching patterns of up to k pages never
    needs more than k copies.
    """
    copies = (
        F.col("copies")
        if copies_needed is None
        else F.least("copies", F.lit(copies_needed))
    )
    step = F.struct("second", "page_id", copies.cast("int").alias("copies"))
    runs = F.transform(
        F.sort_array(F.collect_list(step)),
        lambda s: F.array_repeat(s["page_id"], s["copies"]),
    )
    return steps.groupBy("session_id", CHUNK).agg(
        F.min("second").alias("first_second"), F.flatten(runs).alias("pages")
    )


def full_path_agg() -> Column:
    """Return an aggregate that concatenates the ``pages`` of a session's parts in chunk order."""
    return F.flatten(_collect_in_chunk_order("pages")).alias("pages")


def merge_path_parts(parts: DataFrame, target_size: int) -> DataFrame:
    """Merge the adjacent parts of each session into parts of about ``target_size`` pages."""
    with_offsets = with_sum_before(
        parts, "session_id", [CHUNK], "before", F.size("pages")
    )
    merged = with_offsets.groupBy(
        "session_id", floor_div(F.col("before"), target_size)
    ).agg(full_path_agg())
    return merged.toDF("session_id", CHUNK, "pages")


def _collect_in_chunk_order(column: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(CHUNK, column)))[column]


def _matched_prefix_length(pattern: Column, path_str: Column) -> Column:
    """Count the leading ``pattern`` pages that occur in order in a path string like ``,1,2,3,``.

    String search skips directly to each page, whereas iterating an array would visit every step.
    """

    def match_next_page(acc: Column, page: Column) -> Column:
        pos = F.position(
            F.concat(F.lit(","), page.cast("string"), F.lit(",")), path_str, acc["from"]
        )
        match_count = F.when(pos > 0, acc["found"] + 1).otherwise(acc["found"])
        # After a miss the search offset is null, so no later page can match.
        return F.struct(
            F.when(pos > 0, pos + 1).alias("from"), match_count.alias("found")
        )

    initial_state = F.struct(F.lit(1).alias("from"), F.lit(0).alias("found"))
    return F.aggregate(pattern, initial_state, match_next_page)["found"]


def match_pattern_prefixes(
    parts: DataFrame, patterns: Sequence[Sequence[int]]
) -> DataFrame:
    """Return ``(session_id, pattern, matched)``: each pattern's matched prefix length per session.

    Each part is reduced to a small transition table that maps the prefix length matched before it
    to the length matched after it. Only these tables are collected per session and composed.
    """

    def advance_match(matched: Column) -> Column:
        remaining = F.slice("pattern", matched + 1, F.size("pattern"))
        return matched + _matched_prefix_length(remaining, F.col("text"))

    patterns_lit = F.lit([list(pattern) for pattern in patterns]).cast(
        "array<array<bigint>>"
    )
    matched_length = F.aggregate(
        _collect_in_chunk_order("outcomes"),
        F.lit(0),
        lambda matched, table: F.get(table, matched),
    )
    return (
        parts.withColumn(
            "text", F.concat(F.lit(","), concat_ids(F.col("pages"), ","), F.lit(","))
        )
        .withColumn("pattern", F.explode(patterns_lit))
        .withColumn(
            "outcomes",
            F.transform(F.sequence(F.lit(0), F.size("pattern")), advance_match),
        )
        .groupBy("session_id", "pattern")
        .agg(matched_length.alias("matched"))
    )
