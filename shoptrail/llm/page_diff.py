"""Extract the main text of web pages by diffing each against the page with the most similar URL.

Pages on the same host with similar paths share a template. Their lines are aligned by a longest
common subsequence (LCS), and the shared lines are removed. Adverts, comments and menus that vary
between pages are missed by the diff, so a markup-based filter runs afterwards. The markup also
preserves the prose of a declared article, which a neighbour may quote verbatim.

Only line fingerprints are shuffled to pair and align pages.
"""

import os.path
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.names import unique_column_name
from shoptrail.llm.batches import configure_arrow_batch_size
from shoptrail.llm.frames import digest, text_or_empty, with_struct_fields
from shoptrail.llm.html_lines import UNDECLARED, TextLine, extract_text_lines
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.ranking import global_rank
from shoptrail.session import materialize, materialize_and_release

_HOST_AND_PATH_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#]*)([^#]*)"
)
# Two pages are near-duplicates (versions) if neither has more than this fraction of unique text.
_MIN_UNIQUE_TEXT_RATIO = 0.1


def longest_common_subsequence(
    left: Sequence[int], right: Sequence[int]
) -> list[tuple[int, int]]:
    """Return the sorted index pairs of a longest common subsequence, using linear memory."""
    common = set(left) & set(right)
    left_indices = [i for i, item in enumerate(left) if item in common]
    right_indices = [i for i, item in enumerate(right) if item in common]
    aligned = _hirschberg_align(
        [left[i] for i in left_indices], [right[i] for i in right_indices], 0, 0
    )
    return sorted((left_indices[i], right_indices[j]) for i, j in aligned)


def _hirschberg_align(
    left: list[int], right: list[int], left_offset: int, right_offset: int
) -> Iterator[tuple[int, int]]:
    """Yield LCS index pairs by Hirschberg's algorithm, matching common prefix and suffix first."""
    prefix_len = len(os.path.commonprefix([left, right]))
    suffix_len = len(
        os.path.commonprefix([left[prefix_len:][::-1], right[prefix_len:][::-1]])
    )
    yield from ((left_offset + i, right_offset + i) for i in range(prefix_len))
    yield from (
        (left_offset + len(left) - i, right_offset + len(right) - i)
        for i in range(1, suffix_len + 1)
    )
    left, right = (
        left[prefix_len : len(left) - suffix_len],
        right[prefix_len : len(right) - suffix_len],
    )
    left_offset, right_offset = left_offset + prefix_len, right_offset + prefix_len
    if len(left) == 1 and left[0] in right:
        yield left_offset, right_offset + right.index(left[0])
    elif len(left) > 1 and right:
        mid = len(left) // 2
        suffix_scores = _lcs_prefix_lengths(left[mid:][::-1], right[::-1])[::-1]
        split = int((_lcs_prefix_lengths(left[:mid], right) + suffix_scores).argmax())
        yield from _hirschberg_align(
            left[:mid], right[:split], left_offset, right_offset
        )
        yield from _hirschberg_align(
            left[mid:], right[split:], left_offset + mid, right_offset + split
        )


def _lcs_prefix_lengths(left: list[int], right: list[int]) -> np.ndarray:
    """Return the LCS length between ``left`` and each prefix of ``right``."""
    items = np.array(right)
    scores = np.zeros(len(right) + 1, np.int32)
    for item in left:
        scores[1:] = np.maximum.accumulate(
            np.maximum(scores[1:], scores[:-1] + (items == item))
        )
    return scores


def _fingerprint(line: TextLine) -> int:
    """Return a CRC32 of the tag and text, with the length (0 for boilerplate) in the high bits."""
    content_length = 0 if line.is_furniture else len(line.text)
    return content_length << 32 | zlib.crc32(f"{line.place.block} {line.text}".encode())


def _has_unique_text(fingerprints: list[int], shared: list[int]) -> bool:
    total = sum(fingerprint >> 32 for fingerprint in fingerprints)
    return (
        total - sum(fingerprints[i] >> 32 for i in shared)
        > _MIN_UNIQUE_TEXT_RATIO * total
    )


def _diff_pages(page: dict, neighbour: dict) -> dict | None:
    """Return the shared line indices and common path prefix length, or None for near-duplicates."""
    aligned = longest_common_subsequence(page["outline"], neighbour["outline"])
    page_shared = [pair[0] for pair in aligned]
    neighbour_shared = [pair[1] for pair in aligned]
    if not (
        _has_unique_text(page["outline"], page_shared)
        or _has_unique_text(neighbour["outline"], neighbour_shared)
    ):
        return None
    prefix_len = len(os.path.commonprefix([page["path"], neighbour["path"]]))
    return {"nearness": prefix_len, "own": page_shared, "other": neighbour_shared}


def _find_version_run_neighbours(near_duplicates: DataFrame) -> DataFrame:
    """Return ``(rank, partner)`` pairing each page in a near-duplicate run with the run's neighbours.

    ``near_duplicates`` holds the ``rank`` of each page that is a near-duplicate of the next. Pages
    at the ends of a run were already compared with their direct neighbours, so those pairs are
    omitted.
    """
    rank = F.col("rank")
    numbered = global_rank(near_duplicates, ["rank"], "number")
    runs = numbered.select("rank", (rank - F.col("number")).alias("run"))
    run_bounds = runs.groupBy("run").agg(F.min(rank) - 1, F.max(rank) + 2)
    return lookup_join(runs, run_bounds.toDF("run", "before", "after"), "run").select(
        F.stack(F.lit(2), rank + 1, "before", rank, "after").alias("rank", "partner")
    )


def _find_shared_lines(keyed_pages: DataFrame) -> DataFrame:
    """Return ``(key, lines)``: the indices of the lines a page shares with its nearest neighbour.

    When sorted by path, the page with the longest common prefix is the next or the previous one.
    Pages are joined on their global rank, so a large host is spread over all tasks. In a run of
    near-duplicates, each page is compared with the pages just outside the run.
    """

    @F.arrow_udf("array<bigint>")
    def fingerprint_lines(pages: pa.Array) -> pa.Array:
        fingerprints = [
            list(map(_fingerprint, extract_text_lines(page)))
            for page in pages.to_pylist()
        ]
        return pa.array(fingerprints, pa.list_(pa.int64()))

    @F.arrow_udf("nearness int, own array<int>, other array<int>")
    def compute_diffs(pages: pa.Array, neighbours: pa.Array) -> pa.Array:
        indices_type = pa.list_(pa.int32())
        diffs = list(map(_diff_pages, pages.to_pylist(), neighbours.to_pylist()))
        return pa.array(
            diffs,
            pa.struct(
                {"nearness": pa.int32(), "own": indices_type, "other": indices_type}
            ),
        )

    fingerprinted = (
        keyed_pages.select(
            "key", "host", "path", fingerprint_lines("html").alias("outline")
        )
        .groupBy("key", "host")
        .agg(F.min("path").alias("path"), F.first("outline").alias("outline"))
        .where(F.size("outline") > 0)
    )
    ranked = global_rank(fingerprinted, ["host", "path", "key"]).select(
        "host", "rank", F.struct("key", "path", "outline").alias("page")
    )
    next_pages = ranked.select("host", F.col("rank") - 1, "page").toDF(
        "host", "rank", "next"
    )

    def build_candidate(key_col: str, lines_col: str) -> Column:
        shared_fields = F.size(lines_col).alias("size"), F.col(lines_col).alias("lines")
        candidate = F.struct("found.nearness", *shared_fields)
        return F.struct(F.col(key_col).alias("key"), candidate.alias("verdict"))

    pair_candidates = F.array(
        build_candidate("page.key", "found.own"),
        build_candidate("next.key", "found.other"),
    )
    adjacent_diffs = materialize(
        ranked.join(next_pages, ["host", "rank"])
        .withColumn("found", compute_diffs("page", "next"))
        .select(
            "rank",
            F.isnull("found.nearness").alias("is_version"),
            pair_candidates.alias("sides"),
        )
    )
    candidates = adjacent_diffs.select(F.inline("sides"))
    near_duplicates = adjacent_diffs.where("is_version").select("rank")
    if not near_duplicates.isEmpty():
        run_members = ranked.join(_find_version_run_neighbours(near_duplicates), "rank")
        run_neighbours = ranked.toDF("partner_host", "partner", "next").join(
            run_members.select("partner").distinct(), "partner", "left_semi"
        )
        candidates = candidates.union(
            lookup_join(run_members, run_neighbours, "partner")
            .where(F.col("host") == F.col("partner_host"))
            .withColumn("found", compute_diffs("page", "next"))
            .select(F.inline(F.array(build_candidate("page.key", "found.own"))))
        )
    best_matches = candidates.groupBy("key").agg(
        F.max("verdict")["lines"].alias("lines")
    )
    return materialize_and_release(
        best_matches.where(F.size("lines") > 0), adjacent_diffs
    )


def remove_boilerplate(lines: Sequence[TextLine], shared: Sequence[int]) -> str:
    """Drop ``shared`` lines other than article prose, then lines outside the main content markup."""
    shared_indices = set(shared)
    candidates = (
        line
        for i, line in enumerate(lines)
        if i not in shared_indices or line.is_article_prose
    )
    content = [line for line in candidates if not line.is_furniture]
    content_level = max((line.place.content for line in content), default=UNDECLARED)
    has_title = any(line.place[:2] == ("h1", content_level) for line in content)
    return "\n".join(
        line.text
        for line in content
        if line.place.content == content_level
        or (line.place.block == "h1" and not has_title)
    )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add the main ``text`` extracted from each page's full ``html``, and its ``n_shared_lines``.

    Blocks are joined with a single newline. A null ``html`` yields an empty string. A page has no
    neighbour, and is cleaned using only its markup, if its ``url`` is null or has no host, if it is
    the only page on its host, or if the host has only near-duplicates of it. Ties between
    neighbours are broken by the most shared lines. Identical pages on a host are deduplicated for
    comparison and get the same text. All rows are preserved, and existing columns with the output
    names are overwritten.
    """
    configure_arrow_batch_size(pages.sparkSession)
    url = text_or_empty("url")
    page = text_or_empty("html")
    host = F.lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1))
    keyed_pages = pages.where(host != "").select(
        digest(host, page).alias("key"),
        host.alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
        page.alias("html"),
    )

    @F.arrow_udf("string")
    def extract_text(html_batch: pa.Array, shared: pa.Array) -> pa.Array:
        rows = zip(html_batch.to_pylist(), shared.to_pylist())
        return pa.array(
            [
                remove_boilerplate(extract_text_lines(html), indices or ())
                for html, indices in rows
            ],
            pa.string(),
        )

    key_col = unique_column_name(pages, "key")
    lines_col = unique_column_name(pages, "lines")
    shared_lines = _find_shared_lines(keyed_pages).toDF(key_col, lines_col)
    joined = lookup_join(
        pages.withColumn(key_col, digest(host, page)), shared_lines, key_col, "left"
    )
    result = F.struct(
        extract_text(page, lines_col).alias("text"),
        F.zeroifnull(F.array_size(lines_col)).cast("bigint").alias("n_shared_lines"),
    )
    return with_struct_fields(joined, result).drop(key_col, lines_col)
