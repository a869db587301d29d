"""A small shop dataset covering boundary conditions and malformed input.

All data is synthetic, and the invalid values are intentional. The logs are skewed: one session
and one ad user each account for about a third of their log.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from shoptrail.sources import schemas
from shoptrail.sources.keyvalue import CITY_COUNTERS_HASH, USER_AD_HASH
from tests.tables import make_action, make_ad_message, write_tables

HUGE_ID = 999_999_999_999_999_999
LONG_IDS = f"{HUGE_ID},1{HUGE_ID}"

# Sessions start just before the report bounds, a DST transition, the holdout day and the ad log.
SESSION_STARTS = [
    datetime(2024, 3, 4, 23, 59, 58),
    datetime(2024, 3, 6, 12, 14, 58),
    datetime(2024, 3, 10, 1, 59, 0),
    datetime(2024, 3, 17, 9, 0, 0),
    datetime(2024, 3, 24, 23, 59, 0),
    datetime(2024, 3, 27, 23, 30, 0),
    datetime(2024, 3, 29, 0, 0, 0),
    datetime(2024, 3, 30, 23, 59, 58),
]
ACTION_GAPS = [0, 0, 0, 1, 1, 2, 9, 29, 59, 60, 61, 899, 900, 1799, 1800, 1801, 86_400]
EDGE_CASE_TIMES = [
    None,
    "",
    "2024-03-12",
    "2024-03-12T10:00:00",
    "2024-3-12 10:00:00",
    " 2024-03-12 10:00:00",
    "2024-03-12 10:00:00\n",
    "2024-03-12 10:00:00.5",
    "2024-02-30 10:00:00",
    "2024-03-12 24:00:00",
    "2024-03-12 10:00:60",
    "２０２４-03-12 10:00:00",
    "0000-01-01 00:00:00",
    "0001-01-01 00:00:00",
    "1582-10-10 12:00:00",
    "1969-12-31 23:59:59",
    "1970-01-01 00:00:00",
    "9999-12-31 23:59:59",
]
EDGE_CASE_SESSION_IDS = [None, "", " ", "S1", "s_1", "a:b", "�", "\U0001f600"]
EDGE_CASE_ID_LISTS = [
    "",
    ",",
    "x",
    " 2 , 003,,",
    "1,1,1",
    "-4,+5,6.0",
    "7\n",
    "\t8",
    LONG_IDS,
]
KEYWORDS = [
    "phone",
    " Phone ",
    "PHONE  case",
    "phone case",
    "",
    "   ",
    "\t",
    "É",
    "é",
    "手机",
    "a\nb",
]

AD_EPOCH_MS = 1_711_584_000_000
AD_OFFSETS = [
    0,
    1,
    999,
    4_999,
    5_000,
    59_999,
    60_000,
    300_000,
    300_001,
    1_800_000,
    86_400_000,
]
AD_LAGS = [
    0,
    0,
    0,
    1,
    60_000,
    60_001,
    599_999,
    600_000,
    4_200_000,
    172_800_000,
    -1,
    -20_000,
]
AD_USERS = ["1", "2", "3", "4", "07", "7", "anon-1", "a:b", "a", "\U0001f600", "�"]
ADS = ["1", "2", "10", "02", "b:c", "c", 'q"\\', "广告"]
LOCATIONS = ["north oslo", "North oslo", "north bergen", "x:y z", "x y:z", "华北 北京"]
EDGE_CASE_LOG_LINES = [
    None,
    "",
    " ",
    "1711584000000 north oslo 1",
    "1711584000000 north oslo 1 ",
    "1711584000000  oslo 1 1",
    " 1711584000000 north oslo 1 1",
    "1711584000000\tnorth\toslo\t1\t1",
    "-1 north oslo 1 1",
    "17115840000000 north oslo 1 1",
    "1711584000000\n north oslo 1 1",
    "0 north oslo 1 1",
    "0000000000042 north oslo 1 1",
    "42 north oslo 1 1 extra  fields",
    "9999999999999 north oslo 1 1",
    "1711584000000 north os\nlo 1 1\n",
]

CONDITION_FIELDS = [
    {},
    {
        "startDate": "2024-03-05",
        "endDate": "2024-03-31",
        "targetPageFlow": "1,2,3,4,5,6,7",
    },
    {
        "startDate": "2024-03-10 02:00:00",
        "endDate": "2024-03-25 00:00:00",
        "targetPageFlow": "1,2",
    },
    {
        "startDate": " \t",
        "endDate": "2024-03-06 12:14:59",
        "targetPageFlow": "1,1,2,1,2,3",
    },
    {
        "startDate": None,
        "endDate": "",
        "targetPageFlow": " 1, 02,,x,3,",
        "note": {"a": [1]},
    },
    {"startDate": "2024-03-20", "endDate": "2024-03-06", "targetPageFlow": "1,2"},
    {"startDate": "0001-01-01", "targetPageFlow": "5"},
    {"targetPageFlow": [1, 2, 3, 4]},
    {"targetPageFlow": 12},
    {"STARTDATE": "junk", "targetPageFlow": "2,3"},
    {"startDate": 20240305},
    {"startDate": False},
    {"endDate": {}},
    {"endDate": "2024-02-30"},
    {"endDate": "2024-03-05 "},
]
MALFORMED_JSON = [
    None,
    "",
    "null",
    "[]",
    "[{}]",
    '"{}"',
    "{",
    "{} junk",
    "{},{}",
    "{'endDate': ''}",
]
CONDITIONS = [*map(json.dumps, CONDITION_FIELDS), *MALFORMED_JSON]


def _generate_action_fields(rng: random.Random) -> dict:
    def generate_ids(max_id: int) -> str:
        if rng.random() < 0.2:
            return rng.choice(EDGE_CASE_ID_LISTS)
        return ",".join(str(rng.randint(1, max_id)) for _ in range(rng.randint(1, 4)))

    fields_by_kind = [
        {
            "click_category_id": rng.choice([*range(1, 14), 1, 2, 3, -5, HUGE_ID]),
            "click_product_id": rng.choice([*range(1, 25), -1, -7]),
        },
        {"click_product_id": rng.randint(1, 24)},
        {
            "order_category_ids": generate_ids(5),
            "order_product_ids": rng.choice([generate_ids(12), generate_ids(12), None]),
        },
        {"pay_category_ids": generate_ids(15), "pay_product_ids": generate_ids(24)},
        {"search_keyword": rng.choice(KEYWORDS)},
        {},
    ]
    fields, extra_fields = rng.choices(fields_by_kind, [10, 1, 4, 2, 4, 2], k=2)
    return {**fields, **extra_fields} if rng.random() < 0.1 else fields


def _generate_session(
    rng: random.Random, session_id: str | None, length: int
) -> list[tuple]:
    rows = []
    time = rng.choice(SESSION_STARTS)
    page = 0
    user = rng.choice([1, *range(1, 13)])
    for _ in range(length):
        time += timedelta(seconds=rng.choice(ACTION_GAPS[: 17 if length < 100 else 16]))
        alternate_pages = [page, page, 1, 8, 10, -3, HUGE_ID]
        page = page % 7 + 1 if rng.random() < 0.7 else rng.choice(alternate_pages)
        fields = {
            "user_id": user if rng.random() < 0.95 else rng.randint(-1, 14),
            "city_id": rng.randint(-1, 5),
            **_generate_action_fields(rng),
        }
        if rng.random() < 0.3:
            fields["action_date"] = rng.choice(
                [None, "", "unknown", "20240312", "2024-04-02"]
            )
        raw_time = rng.choice(EDGE_CASE_TIMES) if rng.random() < 0.05 else str(time)
        rows += [make_action(session_id, page, raw_time, **fields)] * rng.choice(
            [1] * 12 + [2, 5]
        )
    return rows


def _generate_actions(rng: random.Random) -> list[tuple]:
    rows = _generate_session(rng, "hot", 550)
    for session_id in [*EDGE_CASE_SESSION_IDS, *(f"s{index}" for index in range(130))]:
        rows += _generate_session(rng, session_id, rng.choice([1, 2, 4, 7, 10, 16]))
    for session_id, copies in (("crawler", 30), ("nearly a crawler", 29)):
        rows += [
            make_action(session_id, 9, "2024-03-26 08:00:59", click_category_id=13)
        ] * copies
    product_ranges = [(1, 8), (1, 8), (1, 8), (1, 10), (2, 10), (1, 11), (1, 7)]
    for index, (first, last) in enumerate(product_ranges):
        rows += [
            make_action(f"script{index}", 1, None, click_product_id=100 + product)
            for product in range(first, last + 1)
        ]
    for num_products in (60, 50, 14):
        products = ",".join(map(str, range(num_products)))
        rows.append(
            make_action(
                "bulk", 5, None, order_category_ids="", order_product_ids=products
            )
        )
    rng.shuffle(rows)
    return rows


def _generate_ad_log(rng: random.Random) -> list[tuple]:
    arrivals = [
        (AD_EPOCH_MS + rng.choice(AD_OFFSETS), line) for line in EDGE_CASE_LOG_LINES
    ]

    def add_click(
        click_ms: int, user: str, ad: str, lag: int = 0, location: str | None = None
    ) -> None:
        arrivals.append(
            (
                click_ms + lag,
                f"{click_ms} {location or rng.choice(LOCATIONS)} {user} {ad}",
            )
        )

    for _ in range(900):
        offset = sum(rng.choice([-1, 1]) * rng.choice(AD_OFFSETS) for _ in range(2))
        user, ad = rng.choice(["1"] * 8 + AD_USERS), rng.choice(["1"] * 4 + ADS)
        add_click(AD_EPOCH_MS + offset, user, ad, rng.choice(AD_LAGS))
    for user, count in (
        ("hammer", 140),
        ("just enough", 100),
        ("one short", 99),
        ("listed", 120),
    ):
        for index in range(count):
            add_click(AD_EPOCH_MS - 39_000 + 400 * index, user.replace(" ", "_"), "2")
    for edge in range(6):
        for second in range(3 if edge != 3 else 2):
            for member in (edge, edge + 1):
                click_ms = (
                    AD_EPOCH_MS + 7_000_000 + (10 * edge + second) * 1_000 + member
                )
                add_click(click_ms, f"ring{9 - member}", "ring", location=LOCATIONS[0])
    last_arrival = AD_EPOCH_MS + 5 * 86_400_000 + 3_000
    for lag in (0, 3_000, 3_001, 53_000, 53_001, -6_999, -7_000):
        add_click(last_arrival - lag, "2", rng.choice(ADS), lag)
    add_click(last_arrival, "2", "dated_ahead", -6 * 86_400_000)
    arrivals.append((last_arrival + 3_600_000, "junk after the last click"))

    rows = [
        make_ad_message(message_id, *arrival)
        for message_id, arrival in enumerate(arrivals)
    ]
    rows += rows[:60] + [rows[100]] * 110
    rng.shuffle(rows)
    return rows


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> str:
    """Write all input tables and return their directory."""
    rng = random.Random(seed)
    demographics = zip(
        [0, -1, 999, 1, 9, 10, 35, 39, 119, 120, 50], ["f", "F", "m", "", None, "X"] * 2
    )
    user_counters = {
        "1:1": "5",
        "one_short:2": "1",
        "idle:1": "999999999999999",
        "07:2": "0",
        "2:1": "1234567890123456",
        "2:2": "",
        "3:1": "-1",
        "3:2": "7\n",
        "a:b:c": "100",
        ":1": "100",
        "4": "100",
    }
    city_counters = {
        "2024-03-28:north:oslo:1": "4294967296",
        "2024-03-28:north:bergen:1": "007",
        "2024-03-28:north:oslo:2": "junk",
        "2024-03-28:x:y:z:1": "3",
        "2024-02-30:north:oslo:1": "1",
        "2024-03-01::oslo:1": "1",
        "2024-03-01:north:oslo:1": "2",
    }
    tables = {
        schemas.ACTIONS: _generate_actions(rng),
        schemas.ADS_LOG: _generate_ad_log(rng),
        schemas.USERS: [
            (user_id, f"user{user_id % 3}", None, age, "", gender)
            for user_id, (age, gender) in zip([*range(1, 11), 77], demographics)
        ],
        schemas.PRODUCTS: [
            (
                product_id,
                rng.choice([None, 'a "b", c']),
                rng.choice([None, "", "own_stock"]),
            )
            for product_id in [-1, *range(3, 22), 500, 501, HUGE_ID]
        ],
        schemas.CITIES: [
            (1, "a", "north"),
            (2, "a", "north"),
            (3, None, None),
            (4, "b", ""),
        ],
        schemas.BLOCKED_USERS: [("listed",), ("07",), ("never_clicks",), ("",)],
        schemas.COUNTERS: [
            *((USER_AD_HASH, *entry) for entry in user_counters.items()),
            *((CITY_COUNTERS_HASH, *entry) for entry in city_counters.items()),
            ("another hash", "4:1", "500"),
        ],
        schemas.CONDITIONS: list(enumerate(CONDITIONS)),
    }
    return write_tables(output_dir, tables)
