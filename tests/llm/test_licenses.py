"""License scanner tests. The notices are synthetic test data and do not license anything."""

import random
import re

from shoptrail.llm import queries
from shoptrail.llm.license_rules import PHRASES, RULES, LicenseRule
from shoptrail.llm.licenses import scan_licenses
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_extra_columns_preserved,
    make_document,
    documents,
    get_executed_plan,
    collect_records,
    read_sample_table,
    with_conflicting_columns,
)

NOTICES = {
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2"],
    "See https://creativecommons.org/licenses/by-sa/4.0/.": ["cc-by-sa"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2"],
    "under the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "GNU Affero General Public License v3": ["agpl-3"],
    "the GNU General Public License as published by\n * the Free Software Foundation; either"
    " version 3": ["gpl-3"],
    "It is not licensed under the GPL, but BSD-licensed.": ["bsd"],
    "Creative Commons Attribution-NonCommercial-ShareAlike": ["cc-by-nc-sa"],
    "CC BY-NC-ND 4.0": ["cc-by-nc", "cc-by-nc-nd"],
    "Dual: MPL 2.0 or GPLv2. Tous droits réservés.": [
        "all-rights-reserved",
        "gpl-2",
        "mpl-2",
    ],
    "Kaffee mit Milch, an Apache helicopter, and a submit license": [],
}


def brute_force_license_scan(text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    tokenized_phrases = [(phrase.split(), label) for phrase, label in PHRASES.items()]
    matches = [
        (i, label)
        for i, word in enumerate(words)
        for phrase, label in tokenized_phrases
        if word == phrase[0] and words[i : i + len(phrase)] == phrase
    ]
    first, last = (matches[0][0], matches[-1][0]) if matches else (None, None)
    return (
        len(words),
        len(matches),
        first,
        last,
        sorted({label for _, label in matches}),
    )


def test_rule_count_and_signatures_contain_keywords():
    assert len(RULES) > 200
    for rule in RULES:
        re.compile(rule.signature)
        assert all(keyword in rule.signature for keyword in rule.keywords.split()), rule


def test_detects_license_notices(spark):
    actual = collect_records(scan_licenses(documents(spark, list(NOTICES))))
    assert {row["text"]: row["labels"] for row in actual} == NOTICES
    assert all((0 < row["score"] <= 1) == bool(row["labels"]) for row in actual)


def test_keyword_prefilter_span_containment_and_rule_priority(spark):
    rules = [
        LicenseRule("gated", "absent", "red", 1.0),
        LicenseRule("inner", "green", "green", 0.9),
        LicenseRule("right", "blue", "green blue", 0.8),
        LicenseRule("left", "red", "red green", 0.7),
        LicenseRule("twin", "red", "red green", 0.6),
        LicenseRule(None, "not", "not green", 0.0),
    ]
    texts = ["😀 Red, green", "red green blue", "not green; green", "greenish"]
    actual = collect_records(scan_licenses(documents(spark, texts), rules, phrases={}))
    spans = {
        row["doc_id"]: [tuple(d.values()) for d in row["detections"]] for row in actual
    }
    assert spans == {
        0: [("left", 2, 12, 0.7)],
        1: [("right", 4, 14, 0.8)],
        2: [("inner", 11, 16, 0.9)],
        3: [],
    }


def test_phrase_scan_matches_brute_force_on_edge_case_rows(spark):
    rng = random.Random(2)
    fragments = [*" _\n.é2\u212a", "CC-BY-NC", "cc by "]
    fragments += ["Under the MIT license", "apache license version 2"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(500)
    ]
    texts = [*EDGE_CASE_TEXTS, *random_texts, "cc by nc, " * 20_000]
    extra_rows = [make_document(None, "cc by nc", None, None)] * 2
    actual = collect_records(
        scan_licenses(
            with_conflicting_columns(documents(spark, texts, *extra_rows), "labels")
        )
    )
    columns = ("n_words", "n_phrases", "first_word", "last_word", "phrase_labels")
    assert len(actual) == len(texts) + 2
    for row in actual:
        assert tuple(row[name] for name in columns) == brute_force_license_scan(
            row["text"]
        )
        assert set(row["phrase_labels"]) <= set(row["labels"])
    assert_extra_columns_preserved(actual)


def test_empty_input(spark):
    assert collect_sorted_rows(scan_licenses(documents(spark, []))) == []


def test_query_runs_without_shuffles_or_python_udfs(spark, sample_dir):
    result_df = queries.document_licenses(spark, sample_dir)
    assert not re.search("Exchange|EvalPython", get_executed_plan(result_df))
    expected = [
        (
            doc["doc_id"],
            *(stats := brute_force_license_scan(doc["text"]))[:4],
            ",".join(stats[4]),
        )
        for doc in read_sample_table(sample_dir, "documents")
    ]
    actual = collect_sorted_rows(result_df)
    assert [row[:6] for row in actual] == sorted(expected)
    assert {"gpl-3", "all-rights-reserved"} <= {row[6] for row in actual}
