from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from shoptrail.functions import ids, numbers, text, times
from tests.tables import frame

PAGE_PAIR = {"from_page": 1, "to_page": 2}
REVERSED_PAGE_PAIR = {"from_page": 2, "to_page": 1}

# Case name -> (function, input data type, [(input, expected output), ...]).
CASES = {
    "id_list": (
        ids.id_list,
        "string",
        [
            (None, None),
            ("", []),
            ("3,3,", [3, 3]),
            (" 1 ,x,007,-2,4 5,6\n", [1, 7]),
            ("1" * 19, []),
        ],
    ),
    "has_bad_token": (
        ids.has_bad_token,
        "string",
        [(None, False), (" 1 ,02", False), ("", True), ("1,", True), ("1,x", True)],
    ),
    "adjacent_pairs": (
        ids.adjacent_pairs,
        "array<bigint>",
        [([], []), ([1], []), ([1, 2, 1, 2], [PAGE_PAIR, REVERSED_PAGE_PAIR])],
    ),
    "parse_time": (
        times.parse_time,
        "string",
        [
            ("2024-03-10 02:30:00", datetime(2024, 3, 10, 2, 30)),
            ("2023-02-29 00:00:00", None),
        ],
    ),
    "parse_day": (
        times.parse_day,
        "string",
        [("2024-02-29", date(2024, 2, 29)), ("2024-2-29", None), ("0000-01-01", None)],
    ),
    "epoch_seconds": (
        times.epoch_seconds,
        "timestamp_ntz",
        [
            (datetime(1969, 12, 31, 23, 59, 59), -1),
            (datetime(2024, 3, 10, 2, 30), 1_710_037_800),
        ],
    ),
    "day_of_ms": (
        times.day_of_ms,
        "bigint",
        [
            (1_543_276_799_999, date(2018, 11, 26)),
            (1_543_276_800_000, date(2018, 11, 27)),
        ],
    ),
    "day_of_ms in a zone": (
        lambda ms: times.day_of_ms(ms, "Asia/Shanghai"),
        "bigint",
        [
            (1_543_247_999_999, date(2018, 11, 26)),
            (1_543_248_000_000, date(2018, 11, 27)),
        ],
    ),
    "floor_to": (
        lambda n: numbers.floor_to(n, 10),
        "bigint",
        [(-1, -10), (9, 0), (10, 10)],
    ),
    "truncated_percent": (
        lambda n: numbers.truncated_percent(n, F.lit(100)),
        "bigint",
        [(29, 28), (57, 56), (58, 57), (100, 100)],
    ),
    "stored_count": (
        numbers.stored_count,
        "string",
        [("007", 7), ("", None), ("-1", None), ("1" * 16, None)],
    ),
    "is_not_blank": (
        text.is_not_blank,
        "string",
        [(None, False), (" \t\n\x00", False), (" ", True)],
    ),
    "normalize_keyword": (
        text.normalize_keyword,
        "string",
        [("  Phone   CASÉ ", "phone casé"), ("  ", None), ("\t", "\t")],
    ),
    "split_key": (
        lambda key: text.split_key(key, 2),
        "string",
        [("a:b", ["a", "b"]), ("a:", None), ("a:b:c", None), ("a", None)],
    ),
    "counts_json": (
        text.counts_json,
        "array<struct<k:string, n:bigint>>",
        [([{"k": "4", "n": 2}, {"k": '"广', "n": 1}], '{"4":2,"\\"广":1}')],
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_column_function_returns_expected_values(spark, name):
    function, input_type, examples = CASES[name]
    input_df = frame(spark, [(value,) for value, _ in examples], f"value {input_type}")
    actual = input_df.select(function(F.col("value"))).toArrow().column(0).to_pylist()
    assert actual == [expected for _, expected in examples]
