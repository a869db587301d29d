"""A distributed, plain-text Bloom filter, built and probed without collecting it on one machine.

Each line has the format ``<line number>/<line count> <bits>``, with 32 words of 16 hex digits.
The upper 34 bits of a key's XXH64 hash (seed 42) select a word, and the lower 30 select five bits
in that word. A missing line has no bits set. The filter takes under 4 bytes per key and has a
false positive rate below 1%.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.numbers import floor_div

_WORDS_PER_LINE = 32
_KEYS_PER_LINE = 140
_BITS_PER_KEY = 5
_WORD_DIGITS = 16
_BIT_INDEX_WIDTH = 6


def _word_index(key_col: str, line_count: int) -> Column:
    upper_bits = F.shiftrightunsigned(
        F.xxhash64(key_col), _BITS_PER_KEY * _BIT_INDEX_WIDTH
    )
    return upper_bits % (line_count * _WORDS_PER_LINE)


def _bit_mask(key_col: str) -> Column:
    bit_offsets = (
        F.shiftright(F.xxhash64(key_col), index * _BIT_INDEX_WIDTH)
        .bitwiseAND(63)
        .cast("int")
        for index in range(_BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), offset)
        for offset in bit_offsets
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


def build_bloom_filter(keys: DataFrame, key_col: str) -> DataFrame:
    """Build a Bloom filter over the string column ``key_col``, as text lines in ``value``."""
    line_count = max(math.ceil(keys.count() / _KEYS_PER_LINE), 1)
    word_index = _word_index(key_col, line_count)
    key_masks = keys.select(
        floor_div(word_index, _WORDS_PER_LINE).alias("line"),
        (word_index % _WORDS_PER_LINE).alias("place"),
        _bit_mask(key_col).alias("mask"),
    )
    words = (
        F.bit_or(F.when(F.col("place") == word_offset, F.col("mask")).otherwise(0))
        for word_offset in range(_WORDS_PER_LINE)
    )
    bits = F.concat(*(F.lpad(F.hex(word), _WORD_DIGITS, "0") for word in words))
    lines = key_masks.groupBy("line").agg(bits.alias("bits"))
    return lines.select(
        F.format_string(f"%d/{line_count} %s", "line", "bits").alias("value")
    )


def probe_bloom_filter(
    df: DataFrame, key_col: str, filter_lines: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``: true if the key may be in the filter, false if it is definitely absent."""
    fields = F.split("value", "[/ ]")
    header = filter_lines.select(fields[1].cast("bigint")).first()
    if header is None:
        return df.withColumn(output_col, F.lit(False))
    hex_words = F.regexp_extract_all(fields[2], F.lit(f".{{{_WORD_DIGITS}}}"), 0)
    words = filter_lines.select(
        "value", F.posexplode(hex_words).alias("place", "digits")
    ).select(
        (fields[0].cast("bigint") * _WORDS_PER_LINE + F.col("place")).alias("_word"),
        F.conv("digits", 16, -10).cast("bigint").alias("_bits"),
    )
    might_contain = F.zeroifnull("_bits").bitwiseAND(_bit_mask(key_col)) == _bit_mask(
        key_col
    )
    return (
        df.withColumn("_word", _word_index(key_col, header[0]))
        .join(words, "_word", "left")
        .select(*df.columns, might_contain.alias(output_col))
    )
