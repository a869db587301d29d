"""Detect license notices in text using a prioritized list of signature rules.

Each text is tokenized once, and only rules whose keywords are all present are evaluated. Detections
nested inside another are dropped; on a partial overlap, the later rule's detection is dropped. The
whole scan is a single per-row expression, so it needs no shuffle.

A word is a run of ASCII letters, digits and non-ASCII characters. Matching ignores ASCII case.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.frames import text_or_empty, with_struct_fields
from shoptrail.llm.license_rules import PHRASES, RULES, LicenseRule
from shoptrail.llm.spans import let, map_regex_matches, drop_nested_spans

_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD_PATTERN = f"[^{_SEPARATORS}]++"
_SEPARATOR_PATTERN = f"[{_SEPARATORS}]++"
_WORD_START = f"(?<![^{_SEPARATORS}])"
_WORD_END = f"(?![^{_SEPARATORS}])"

_RULES_SCHEMA = (
    "array<struct<priority:int, label:string, confidence:double, keywords:array<string>,"
    " regex:string>>"
)


def _signature_to_regex(signature: str) -> str:
    """Replace each space in a signature with the word separator pattern."""
    return signature.replace(" ", f"(?:{_SEPARATOR_PATTERN})")


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)


def _rules_to_column(rules: Sequence[LicenseRule]) -> Column:
    rows = [
        {
            "priority": priority,
            "label": rule.label,
            "confidence": rule.confidence,
            "keywords": rule.keywords.split(),
            "regex": f"(?i){_WORD_START}(?:{_signature_to_regex(rule.signature)}){_WORD_END}",
        }
        for priority, rule in enumerate(rules)
    ]
    return F.from_json(F.lit(json.dumps(rows)), _RULES_SCHEMA)


def _detect_licenses(text: Column, rules: Column) -> Column:
    """Return the matches of ``rules`` in ``text``, with overlaps resolved."""

    def match_rule(rule: Column) -> Column:
        def build_match(
            start: Column, value: Column, before: Column, after: Column
        ) -> Column:
            return F.struct(
                start.alias("start"),
                (-F.length(value)).alias("longer_first"),
                rule["priority"].alias("priority"),
                (start + F.length(value)).alias("end"),
                rule["label"].alias("label"),
                rule["confidence"].alias("confidence"),
            )

        return map_regex_matches(text, rule["regex"], build_match)

    def resolve_overlaps(matches: Column) -> Column:
        def should_keep(match: Column, index: Column) -> Column:
            def is_suppressed_by(offset: Column) -> Column:
                other = F.get(matches, index + offset)
                overlaps = (other["start"] < match["end"]) & (
                    match["start"] < other["end"]
                )
                return (
                    other.isNotNull()
                    & overlaps
                    & (other["priority"] < match["priority"])
                )

            # A rule's matches are disjoint, so the number of rules bounds the number of overlaps.
            return ~F.exists(
                F.sequence(-F.size(rules), F.size(rules)), is_suppressed_by
            )

        return F.filter(matches, should_keep)

    def to_detection(match: Column) -> Column:
        field_names = ("label", "start", "end", "confidence")
        return F.struct(*(match[name].alias(name) for name in field_names))

    resolved = let(
        drop_nested_spans(F.sort_array(F.flatten(F.transform(rules, match_rule)))),
        resolve_overlaps,
    )
    return F.transform(
        F.filter(resolved, lambda match: match["label"].isNotNull()), to_detection
    )


def _phrase_start_regex(phrase: str) -> str:
    """Build a regex for a phrase's first word, with the rest in a lookahead to allow overlaps."""
    first, space, rest = phrase.partition(" ")
    return f"(?i){_WORD_START}{first}(?={_signature_to_regex(space + rest)}{_WORD_END})"


def scan_licenses(
    docs: DataFrame,
    rules: Sequence[LicenseRule] = RULES,
    phrases: Mapping[str, str] = PHRASES,
) -> DataFrame:
    """Scan the full ``text`` of each row and add license detection columns.

    - ``detections``: ``(label, start, end, confidence)`` in text order, with code point offsets;
    - ``n_words``: the number of words;
    - ``n_phrases``, ``first_word``, ``last_word``, ``phrase_labels``: the number of matches of the
      literal ``phrases``, the 0-based word index of the first and last match (null if none), and
      their labels. Phrase matches are an audit trail that no rule can suppress;
    - ``labels``: the sorted, distinct labels of all detections and phrase matches;
    - ``score``: the highest detection confidence, or 0 if there are no detections.

    Null text is treated as empty. If two rules match the same span, the earlier rule takes
    precedence. All rows are preserved, and existing columns with these names are overwritten.
    """
    text = text_or_empty()
    phrase_keywords = {phrase: max(phrase.split(), key=len) for phrase in phrases}
    keywords = {word for rule in rules for word in rule.keywords.split()}
    all_keywords = F.split(
        F.lit(" ".join(sorted(keywords | {*phrase_keywords.values()}))), " "
    )

    def prefilter(words: Column) -> Column:
        matched_keywords = F.array_intersect(words, all_keywords)
        return F.struct(
            F.size(words).alias("n_words"), matched_keywords.alias("keywords")
        )

    def find_matches(prefiltered: Column) -> Column:
        def has_keyword(keyword: Column | str) -> Column:
            return F.array_contains(prefiltered["keywords"], keyword)

        candidate_rules = F.filter(
            _rules_to_column(rules),
            lambda rule: F.forall(rule["keywords"], has_keyword),
        )
        detections = F.when(
            F.size(prefiltered["keywords"]) > 0,
            let(candidate_rules, lambda candidates: _detect_licenses(text, candidates)),
        )
        phrase_labels = [
            F.when(
                has_keyword(keyword) & text.rlike(_phrase_start_regex(phrase)),
                phrases[phrase],
            )
            for phrase, keyword in phrase_keywords.items()
        ]
        return F.struct(
            prefiltered["n_words"].alias("n_words"),
            detections.otherwise(F.array()).alias("detections"),
            _distinct_labels(F.array(*phrase_labels).cast("array<string>")).alias(
                "phrase_labels"
            ),
        )

    def build_result(matches: Column) -> Column:
        n_words = matches["n_words"].cast("bigint")
        detections = matches["detections"]
        phrase_regex = "|".join(map(_phrase_start_regex, phrases))
        return let(
            F.when(F.size(matches["phrase_labels"]) > 0, F.split(text, phrase_regex)),
            lambda segments: F.struct(
                detections.alias("detections"),
                n_words.alias("n_words"),
                F.coalesce(F.array_size(segments) - 1, F.lit(0))
                .cast("bigint")
                .alias("n_phrases"),
                F.array_size(_extract_words(segments[0]))
                .cast("bigint")
                .alias("first_word"),
                (
                    n_words
                    - F.array_size(_extract_words(F.element_at(segments, -1)))
                    - 1
                ).alias("last_word"),
                matches["phrase_labels"].alias("phrase_labels"),
                _distinct_labels(
                    F.concat(matches["phrase_labels"], detections["label"])
                ).alias("labels"),
                F.coalesce(F.array_max(detections["confidence"]), F.lit(0.0)).alias(
                    "score"
                ),
            ),
        )

    return with_struct_fields(
        docs,
        let(
            let(let(_extract_words(F.lower(text)), prefilter), find_matches),
            build_result,
        ),
    )


def _distinct_labels(labels: Column) -> Column:
    return F.sort_array(
        F.array_distinct(F.filter(labels, lambda label: label.isNotNull()))
    )
