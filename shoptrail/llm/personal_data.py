"""PII detection using format validation and bootstrapped context patterns.

Email addresses, IP addresses, card numbers and phone numbers are detected by format and seed a
Snowball-style bootstrap (Agichtein and Gravano, 2000). Each identifier-like token is an *instance*
and its surrounding words are its *patterns*; together they form a bipartite graph. Patterns are
scored from their instances, and instances from their best trusted pattern. Iterating lets a pattern
such as ``call _ today`` detect identifiers with no known format. Values with a label such as
``password=`` also act as seeds, so secrets and account numbers induce their own patterns.
"""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from itertools import count, islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.names import unique_column_name
from shoptrail.llm.frames import digest, text_or_empty
from shoptrail.llm.spans import let, map_regex_matches, replace_spans, running
from shoptrail.operators.joins import lookup_join
from shoptrail.session import cached, materialize, release, materialize_and_release


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(value: Column) -> Column:
    """Check that the value has 12 to 19 digits and passes the Luhn check."""

    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    return F.length(_extract_digits(value)).between(12, 19) & (checksum % 10 == 0)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


class _PiiFormat(NamedTuple):
    kind: str
    cue: str
    regex: str
    is_valid: Callable[[Column], Column]


# ``cue`` is a prefilter: texts that don't match it are skipped. The lookbehinds and possessive
# quantifiers don't affect the matches; they prevent quadratic backtracking and stack overflows on
# long runs of letters or digits.
_PII_FORMATS = (
    _PiiFormat(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    _PiiFormat("ip", r"\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip_address),
    _PiiFormat("card", "[0-9]", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    _PiiFormat("phone", r"\+", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number),
)
VALIDATED_KINDS = tuple(fmt.kind for fmt in _PII_FORMATS)
DISCOVERED_KIND = "identifier"

# Documented access key prefixes for AWS, GitHub, GitLab, Google, Slack and Stripe. A prefix counts
# as a label.
_KEY_PREFIX = (
    r"(?:AKIA|ASIA|gh[pousr]_|github_pat_|glpat-|AIza|xox[abprs]-|[rs]k_live_)"
)
_KEY_BODY = r"(?=[\w-]{0,112}?[A-Za-z0-9]{16})"
_KEY_BODY_WILDCARD = "*"
# Assignment syntax in code or config. A bare colon is excluded because it also occurs in prose.
_ASSIGNMENT = r"""(?:= ?["']?|["']: ?["'])"""
# The lookahead checks the first character of each alternative, so most positions fail fast.
_CANDIDATE_PREFILTER = rf"""(?=[0-9@Agrsx="'])(?:[0-9@]|{_KEY_PREFIX}|{_ASSIGNMENT})"""

# Candidates are alphanumeric runs joined by single separators, or by spaces between digits. A digit
# near the start, a key prefix or an assignment distinguishes them from ordinary words. Keys,
# assigned values and JWTs (``eyJ``) may be base64-encoded, so they allow consecutive separators.
_SPACE_IN_NUMBER = r"(?<=[0-9])\x20(?=[0-9])"
_CANDIDATE_FORMAT = _PiiFormat(
    DISCOVERED_KIND,
    _CANDIDATE_PREFILTER,
    r"(?<![\p{L}\p{N}])"
    rf"(?:(?:(?=eyJ|{_KEY_PREFIX}{_KEY_BODY})|(?<={_ASSIGNMENT}))"
    rf"[A-Za-z0-9]++(?:(?:[_/+-]++\.?+[_/+-]*+|\.[_/+-]*+|{_SPACE_IN_NUMBER})[A-Za-z0-9]++)*+"
    r"|(?=[A-Za-z._/-]{0,40}+[0-9])"
    rf"[A-Za-z0-9]++(?:(?:[._/-]|{_SPACE_IN_NUMBER})[A-Za-z0-9]++)*+)",
    # Shorter values are treated as ordinary numbers or words unless they are labelled.
    lambda value: F.length(value) >= 7,
)
_KINDS = [*VALIDATED_KINDS, DISCOVERED_KIND]
_VALIDATED_PREFILTER = "[0-9@]"

# Matches left-context patterns that label their value as a secret or a personal number.
_LABEL_PATTERN = (
    r"\A(?:(?:password|passwd|passphrase|secret|token|(?:api|access|private|secret)[ _-]?key"
    r"|ssn|iban|passport|phone|mobile|tel)[\"'.]? ?[=:]"
    r"|(?:account|card|passport|phone|security) (?:no|number)[.:]{0,2}) ?[\"']?_\z"
)

_CONTEXT_CHARACTERS = 48
_DIGEST_CHARACTERS = 64
_CONTEXT_SEPARATOR = r"[^\p{L}\p{N}]{0,4}+"
# Pseudocount of non-PII instances added to each pattern.
_CONFIDENCE_SMOOTHING = 2
# Fraction of a pattern's confidence that an instance inherits, so confidence decays with distance
# from the seeds.
_CONFIDENCE_DECAY = 0.95
# An instance with a lower share of trusted patterns is treated as a common string, such as a date.
_MIN_TRUSTED_SHARE = 0.05


def _instance_key(value: Column) -> Column:
    """Return a value's key in the graph. Long values are hashed to keep the graph small."""
    normalized = F.lower(value)
    return F.when(F.length(value) < _DIGEST_CHARACTERS, normalized).otherwise(
        F.sha2(normalized, 256)
    )


def _find_valid_matches(
    text: Column, fmt: _PiiFormat, with_context: bool = False
) -> Column:
    """Return the valid matches of a format as structs that sort by start, then kind.

    A candidate with a label or key prefix is valid at any length.
    """

    def build_span(
        start: Column, value: Column, before: Column, after: Column
    ) -> Column:
        fields = [
            start.alias("start"),
            F.lit(_KINDS.index(fmt.kind)).alias("kind_number"),
            (start + F.length(value)).alias("end"),
        ]
        is_valid = fmt.is_valid(value)
        if with_context:
            patterns = _extract_context_patterns(before, value, after)
            fields += [
                _instance_key(value).alias("instance"),
                patterns.alias("patterns"),
            ]
            if fmt is _CANDIDATE_FORMAT:
                is_valid |= F.exists(patterns, _is_label)
        else:
            fields += [F.lit(1.0).alias("confidence")]
        return F.when(is_valid, F.struct(*fields))

    matches = F.filter(
        map_regex_matches(text, F.lit(fmt.regex), build_span),
        lambda span: span.isNotNull(),
    )
    return F.when(text.rlike(fmt.cue), matches).otherwise(F.array())


def _extract_context_patterns(before: Column, value: Column, after: Column) -> Column:
    """Return a mention's context patterns.

    These are the previous word, the previous two words, the next word, one word on each side, and
    the key prefix, if any.
    """

    def extract_words(context: Column, regex: str) -> Column:
        first_match = F.get(F.regexp_extract_all(F.lower(context), F.lit(regex), 0), 0)
        return F.regexp_replace(first_match, r"\s+", " ")

    left_context = F.substring(before, -_CONTEXT_CHARACTERS, _CONTEXT_CHARACTERS)
    prev_word = extract_words(
        left_context, rf"(?<!\p{{L}})\p{{L}}++{_CONTEXT_SEPARATOR}\z"
    )
    prev_two_words = extract_words(
        left_context, rf"(?<!\p{{L}})(?:\p{{L}}++{_CONTEXT_SEPARATOR}){{2}}\z"
    )
    next_word = extract_words(
        F.substring(after, 1, _CONTEXT_CHARACTERS), rf"\A{_CONTEXT_SEPARATOR}\p{{L}}++"
    )
    prefix = F.get(
        F.regexp_extract_all(value, F.lit(rf"\A{_KEY_PREFIX}{_KEY_BODY}"), 0), 0
    )
    placeholder = F.lit("_")
    return F.array(
        F.concat(prev_word, placeholder),
        F.concat(prev_two_words, placeholder),
        F.concat(placeholder, next_word),
        F.concat(prev_word, placeholder, next_word),
        F.concat(prefix, F.lit(_KEY_BODY_WILDCARD)),
    )


def _is_label(pattern: Column) -> Column:
    return pattern.rlike(_LABEL_PATTERN) | pattern.endswith(_KEY_BODY_WILDCARD)


def _extract_mentions(text: Column) -> Column:
    """Extract a text's seed mentions and the candidates not suppressed by a seed.

    An unlabelled candidate is dropped if it overlaps any seed. A labelled one is dropped only if a
    seed fully contains it, because digits inside a secret can be mistaken for a card number.
    """

    def is_seed(mention: Column) -> Column:
        return mention["kind_number"] < len(_PII_FORMATS)

    def is_labelled(mention: Column) -> Column:
        return F.exists(mention["patterns"], _is_label)

    def is_unsuppressed(mention: Column, max_seed_end: Column) -> Column:
        is_disjoint = max_seed_end <= mention["start"]
        return F.when(is_labelled(mention), max_seed_end < mention["end"]).otherwise(
            is_disjoint
        )

    def to_sweep_event(mention: Column) -> Column:
        """Build an event that sorts a candidate after every seed that could suppress it."""
        position = (
            F.when(is_seed(mention), mention["start"])
            .when(is_labelled(mention), mention["start"] + 1)
            .otherwise(mention["end"])
        )
        return F.struct(
            position.alias("at"),
            is_seed(mention).alias("is_seed"),
            mention.alias("mention"),
        )

    def drop_suppressed(sorted_mentions: Column) -> Column:
        seed_ends = F.transform(
            sorted_mentions, lambda m: F.when(is_seed(m), m["end"]).otherwise(0)
        )
        return let(
            running(seed_ends, F.greatest),
            lambda max_seed_ends: F.filter(
                sorted_mentions,
                lambda m, i: is_seed(m) | is_unsuppressed(m, max_seed_ends[i]),
            ),
        )

    matches = F.concat(
        *(
            _find_valid_matches(text, fmt, with_context=True)
            for fmt in (*_PII_FORMATS, _CANDIDATE_FORMAT)
        )
    )
    return let(
        F.sort_array(F.transform(matches, to_sweep_event))["mention"], drop_suppressed
    )


def _select_trusted_patterns(
    candidate_edges: DataFrame,
    pattern_counts: DataFrame,
    discovered: DataFrame,
    min_confidence: float,
) -> DataFrame:
    """Return ``(pattern, confidence)`` for labels and patterns that meet ``min_confidence``."""
    scored_edges = lookup_join(candidate_edges, discovered, "instance")
    smoothed_precision = F.round(F.sum("credit"), 6) / (
        F.sum("instances") + _CONFIDENCE_SMOOTHING
    )
    reliability = F.when(_is_label(F.col("pattern")), 1.0).otherwise(smoothed_precision)
    return (
        pattern_counts.union(scored_edges.select("pattern", "confidence", F.lit(0)))
        .groupBy("pattern")
        .agg(reliability.alias("reliability"))
        .where(F.col("reliability") >= min_confidence)
        .select(
            "pattern",
            F.round(F.col("reliability") * _CONFIDENCE_DECAY, 4).alias("confidence"),
        )
    )


def _discover_instances(candidate_edges: DataFrame, trusted: DataFrame) -> DataFrame:
    """Return ``(instance, confidence)`` for trusted pattern matches, excluding common strings."""
    trusted_share = (F.count("confidence") / F.count("*")).alias("trusted_share")
    return (
        lookup_join(candidate_edges, trusted, "pattern", "left")
        .groupBy("instance")
        .agg(F.max("confidence").alias("confidence"), trusted_share)
        .where(F.col("trusted_share") >= _MIN_TRUSTED_SHARE)
        .drop("trusted_share")
    )


@contextmanager
def bootstrap(
    edges: DataFrame, min_confidence: float, iterations: int | None
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield a graph's trusted patterns and discovered instances, valid within the ``with`` block.

    ``edges`` holds distinct ``(pattern, instance, is_seed)`` rows. Labels are trusted from the
    start. Each iteration propagates confidence one more hop, until no instance is added or gains
    confidence. Convergence is guaranteed because confidences are rounded, below 1 and
    non-decreasing. The graph is cached and the patterns are materialized, so executor loss does not
    recompute earlier iterations.
    """
    with ExitStack() as stack:
        stack.enter_context(cached(edges))
        candidate_edges = edges.where(~F.col("is_seed")).select("pattern", "instance")
        seed_count = F.count_if("is_seed").cast("double").alias("credit")
        all_counts = edges.groupBy("pattern").agg(
            seed_count, F.count("*").alias("instances")
        )
        pattern_counts = stack.enter_context(
            cached(all_counts.where(F.col("credit") < F.col("instances")))
        )
        empty = candidate_edges.withColumn("confidence", F.lit(0.0)).limit(0)
        trusted, discovered, stats = (
            empty.drop("instance"),
            empty.drop("pattern"),
            (0, None),
        )
        total_confidence = F.sum(F.col("confidence").cast("decimal(18, 4)"))
        for _ in islice(count(), iterations):
            scored_patterns = _select_trusted_patterns(
                candidate_edges, pattern_counts, discovered, min_confidence
            )
            trusted = materialize(scored_patterns)
            stack.callback(release, trusted)
            discovered = stack.enter_context(
                cached(_discover_instances(candidate_edges, trusted))
            )
            prev_stats, stats = (
                stats,
                discovered.agg(F.count("*"), total_confidence).first(),
            )
            if stats == prev_stats:
                break
        yield trusted, discovered


def _discover_spans(
    docs: DataFrame, min_confidence: float, iterations: int | None
) -> DataFrame:
    """Return ``(text_key, spans)`` for texts in which the bootstrap discovers identifiers."""
    text = F.col("text")
    mentions = materialize(
        docs.where(text.rlike(_CANDIDATE_PREFILTER)).select(
            digest(text).alias("text_key"), F.inline(_extract_mentions(text))
        )
    )
    is_seed = F.col("kind_number") < len(_PII_FORMATS)
    mention_patterns = mentions.withColumn(
        "pattern", F.explode(F.array_compact("patterns"))
    )
    edges = mention_patterns.groupBy("pattern", "instance").agg(
        F.bool_or(is_seed).alias("is_seed")
    )
    span_keys = ("text_key", "start", "kind_number", "end")
    with bootstrap(edges, min_confidence, iterations) as (trusted, discovered):
        pattern_matches = lookup_join(
            mention_patterns.where(~is_seed), trusted, "pattern"
        )
        instance_matches = lookup_join(mentions.where(~is_seed), discovered, "instance")
        spans = (
            pattern_matches.select(*span_keys, "confidence")
            .union(instance_matches.select(*span_keys, "confidence"))
            .groupBy(*span_keys)
            .agg(F.max("confidence").alias("confidence"))
            .groupBy("text_key")
            .agg(F.collect_list(F.struct(*span_keys[1:], "confidence")).alias("spans"))
        )
        return materialize_and_release(spans, mentions)


def find_personal_data(
    docs: DataFrame, min_confidence: float = 0.75, iterations: int | None = None
) -> DataFrame:
    """Add a ``spans`` column of ``(kind, start, end, confidence)`` for the PII in each ``text``.

    Spans are sorted by start, then kind, with offsets in code points. Validated spans have
    confidence 1 and may overlap across kinds. All others have kind ``identifier``: they match a
    pattern that meets ``min_confidence``, or repeat a value that does. Identifiers overlap no other
    span unless a labelled value extends beyond a validated one. They can be any length, but need a
    label if shorter than seven characters. A common string, whose patterns are nearly all
    untrusted, is flagged only where it matches a trusted pattern.

    Patterns are learned from all of ``docs`` and scored on distinct instances, so duplicate texts
    add no evidence and get identical spans. Confidence propagates until convergence or, if
    ``iterations`` is given, for at most that many hops from a seed.

    A null or empty text has no spans. All rows are kept; an existing ``spans`` column is replaced.
    """
    key_col = unique_column_name(docs, "text_key")
    discovered_col = unique_column_name(docs, "learned")
    text = text_or_empty()
    discovered = _discover_spans(docs, min_confidence, iterations).toDF(
        key_col, discovered_col
    )
    format_matches = F.concat(*(_find_valid_matches(text, fmt) for fmt in _PII_FORMATS))
    validated = F.when(text.rlike(_VALIDATED_PREFILTER), format_matches).otherwise(
        F.array()
    )
    keyed = docs.withColumns({key_col: digest(text), "spans": validated})

    def to_output_span(span: Column) -> Column:
        kind = F.lit(_KINDS)[span["kind_number"]].alias("kind")
        return F.struct(
            kind, *(span[name].alias(name) for name in ("start", "end", "confidence"))
        )

    spans = F.sort_array(F.concat("spans", F.coalesce(discovered_col, F.array())))
    joined = lookup_join(keyed, discovered, key_col, "left")
    return joined.withColumn("spans", F.transform(spans, to_output_span)).drop(
        key_col, discovered_col
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder such as ``[EMAIL]``. Null text stays null."""
    return replace_spans(
        text, spans, lambda span: F.format_string("[%s]", F.upper(span["kind"]))
    )
