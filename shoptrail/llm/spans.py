"""Column expressions that find and rewrite spans of a text, without leaving the JVM.

Offsets count code points from 0, and ends are exclusive. No expression takes more than
``n log n`` steps for ``n`` spans, so a text that consists of matches is as safe as any other.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, computing ``value`` once however often ``body`` uses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """The running sums or maxima of non-negative numbers, by repeatedly doubling their reach."""

    def double(totals: Column, power: Column) -> Column:
        reach = F.pow(F.lit(2), power).cast("int")
        zero = F.lit(0)
        return F.transform(
            totals,
            lambda total, at: combine(
                total, F.coalesce(F.get(totals, at - reach), zero)
            ),
        )

    def scan(items: Column) -> Column:
        powers = F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(items), F.lit(1))).cast("int")
        )
        return F.aggregate(powers, items, double)

    return let(values, scan)


def map_regex_matches(
    text: Column,
    regex: Column,
    describe: Callable[[Column, Column, Column, Column], Column],
) -> Column:
    """``describe(start, value, before, after)`` for each leftmost non-overlapping match.

    ``before`` and ``after`` reach to the neighbouring matches. ``regex`` must not match nothing.
    """

    def locate(parts: Column) -> Column:
        values, gaps = parts["values"], parts["gaps"]
        strides = F.transform(
            values, lambda value, at: F.length(gaps[at]) + F.length(value)
        )

        def span(end: Column, at: Column) -> Column:
            return describe(
                end - F.length(values[at]), values[at], gaps[at], gaps[at + 1]
            )

        return F.transform(running(strides, operator.add), span)

    values = F.regexp_extract_all(text, regex, 0).alias("values")
    return let(F.struct(values, F.split(text, regex).alias("gaps")), locate)


def drop_nested_spans(spans: Column) -> Column:
    """Drop the spans that lie inside an earlier one. They must come by start, longer ones first."""

    def sweep(ordered: Column) -> Column:
        return let(
            running(ordered["end"], F.greatest),
            lambda reached: F.filter(
                ordered,
                lambda span, at: (at == 0) | (span["end"] > F.get(reached, at - 1)),
            ),
        )

    return let(spans, sweep)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """The text with a ``replacement`` for each span. Spans may overlap and come in any order."""

    def sortable(span: Column) -> Column:
        return F.struct(
            span["start"].alias("start"),
            (-span["end"]).alias("longer_first"),
            span["end"].alias("end"),
            replacement(span).alias("mark"),
        )

    def rewrite(parts: Column) -> Column:
        characters = parts["characters"]
        cuts = parts["cuts"]

        def stretch(cut_number: Column, end: Column) -> Column:
            start = F.coalesce(F.get(cuts, cut_number - 1)["end"], F.lit(0))
            length = F.greatest(end - start, F.lit(0))
            return F.array_join(F.slice(characters, start + 1, length), "")

        pieces = F.transform(
            cuts, lambda cut, at: F.concat(stretch(at, cut["start"]), cut["mark"])
        )
        return F.concat(
            F.array_join(pieces, ""), stretch(F.size(cuts), F.size(characters))
        )

    cuts = drop_nested_spans(F.sort_array(F.transform(spans, sortable))).alias("cuts")
    rewritten = let(F.struct(F.split(text, "").alias("characters"), cuts), rewrite)
    return F.when(F.size(spans) > 0, rewritten).otherwise(text)
