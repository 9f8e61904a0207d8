"""Random test tables generated from boundary values."""

import json
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from ordertide.schemas import AVERAGE, KEY, METRICS, ORDER, PRODUCTS, REVENUE, VOLUME
from tests.builders import make_message, make_record

CATEGORIES = [
    "Home Audio",
    "Home Audio",
    "Home Audio",
    "Home Audio ",
    "home  audio",
    "Café Supplies",
    "Café Supplies",
    "",
    " ",
    "all",
    "\U0001f33f" * 400,
    "x" * 400 + " ",
]
PRODUCT_NAMES = [
    "pen",
    "Pen",
    "",
    "a,b",
    'q"t',
    "in\\out",
    "tab\tbed\n",
    "～",
    "\U0001f33f",
    "y" * 3000,
]
AMOUNTS = [
    "0.00",
    "0.01",
    "10.00",
    "10.01",
    "-10.00",
    "-10.01",
    "19.99",
    "250.00",
    "3.33",
]
HUGE_AMOUNTS = ["99999999.99", "100000000.00", "9999999999.99", "-9999999999.99"]
PRODUCT_TEXTS = [
    '["pen"]',
    ' [ "pen" , "Pen" ] ',
    '["pen","p\\u0065n"]',
    json.dumps(PRODUCT_NAMES),
    "[]",
    "",
    "pen",
    '["pen",1]',
    '["pen",null]',
    '[["pen"]]',
    '["pen"] x',
    "['pen']",
    '{"pen":"pen"}',
]
# Synthetic corrupt messages for the tests.
MALFORMED_MESSAGES = [
    None,
    b"",
    b" ",
    b"{}",
    b"{bad",
    b"[1]",
    b"\xff{}",
    b'{"amount": "abc"}',
]
# Day boundaries, query range boundaries, and a time in the DST gap of the test session's time zone.
BASE_TIMES = [
    datetime(2024, 3, 2),
    datetime(2024, 3, 2, 18, 0, 30),
    datetime(2024, 3, 3, 18, 1, 30),
    datetime(2024, 3, 4),
    datetime(2024, 3, 5, 18, 1),
    datetime(2024, 3, 7, 18, 0, 45),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 11),
]
STORED_BASE_TIMES = [
    datetime(2024, 2, 24),
    datetime(2024, 2, 28, 18, 0, 30),
    datetime(2024, 3, 1, 17),
    datetime(2024, 3, 1, 18, 1),
    datetime(2024, 3, 1, 19),
    *BASE_TIMES[:4],
    datetime(2024, 3, 10, 2, 30),
]
JITTER_SECONDS = [
    0,
    0,
    0,
    0,
    -1e-6,
    1e-6,
    29.999999,
    30,
    -30,
    60,
    270,
    300,
    -300,
    330,
    3600,
    -3600,
]
DELAY_SECONDS = [0, 0, 0, 0, 1, 30, 59.999999, 60, -45, 4000]


def generate_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    metrics_by_key = {
        (row[KEY[0]], row[KEY[1]]): row
        for row in (_random_stored_metric(rng) for _ in range(400))
    }
    log_records = _random_log_records(rng)
    return {
        "order_events": _with_duplicates(rng, [_random_order(rng) for _ in range(700)]),
        "order_log": log_records,
        "offset_commits": [
            _random_commit(rng, commit_id, rng.choice(log_records))
            for commit_id in range(14)
        ],
        "stored_metrics": list(metrics_by_key.values()),
        "metric_loads": [_staged(rng, row_id) for row_id in range(400)],
        "key_lookups": [_random_key_lookup(rng, lookup_id) for lookup_id in range(200)],
        "range_lookups": [
            _random_range_lookup(rng, request_id) for request_id in range(200)
        ],
    }


def _random_time(rng: Random, base_times: list[datetime]) -> datetime:
    return rng.choice(base_times) + timedelta(seconds=rng.choice(JITTER_SECONDS))


def _with_nulls(rng: Random, row: dict, columns: list[str], probability: float) -> dict:
    return row | {column: None for column in columns if rng.random() < probability}


def _with_duplicates(rng: Random, orders: list[dict]) -> list[dict]:
    retried_orders = [
        row | {"received_at": _random_time(rng, BASE_TIMES)}
        for row in rng.sample(orders, 40)
    ]
    return orders + rng.sample(orders, 40) + retried_orders


def _random_order(rng: Random) -> dict:
    placed_at = _random_time(rng, BASE_TIMES)
    row = {
        "order_id": f"o{rng.randrange(500)}",
        "event_time": (
            placed_at
            if rng.random() < 0.95
            else _random_time(rng, [datetime(1970, 1, 1)])
        ),
        "product": rng.choice(PRODUCT_NAMES),
        "product_category": rng.choice(CATEGORIES),
        "continent": rng.choice(["Asia", "Europe", "asia", ""]),
        "amount": Decimal(rng.choice(AMOUNTS if rng.random() < 0.95 else HUGE_AMOUNTS)),
        "received_at": placed_at + timedelta(seconds=rng.choice(DELAY_SECONDS)),
    }
    return _with_nulls(rng, row, ORDER.names, 0.02)


def _random_log_records(rng: Random) -> list[dict]:
    records, next_offsets = [], {}
    for _ in range(600):
        order = _random_order(rng)
        topic = rng.choice(["orders"] * 8 + ["Orders", "orders_test"])
        partition = rng.choice([0, 0, 1, 2])
        offset = next_offsets.get((topic, partition), 2**31 - 20)
        next_offsets[topic, partition] = offset + rng.choice([1] * 12 + [2, 5, 200_000])
        value = (
            make_message(order)
            if rng.random() < 0.9
            else rng.choice(MALFORMED_MESSAGES)
        )
        metadata = {
            "topic": topic,
            "record_partition": partition,
            "record_time": order["received_at"],
        }
        records.append(
            make_record(
                offset, value, record_key=rng.choice([None, b"", b"k"]), **metadata
            )
        )
    return records


def _random_commit(rng: Random, commit_id: int, last_record: dict) -> dict:
    return {
        "commit_id": commit_id,
        "consumer_group": rng.choice(["metrics_writer", "metrics_writer", "audit"]),
        "topic": last_record["topic"],
        "record_partition": rng.choice([last_record["record_partition"]] * 4 + [9]),
        "next_offset": last_record["record_offset"]
        + rng.choice([0, 1, 1, -(2**31), 2**40]),
        "committed_at": _random_time(rng, BASE_TIMES),
    }


def _random_stored_metric(rng: Random) -> dict:
    window_start = _random_time(rng, STORED_BASE_TIMES)
    row = {
        "window_start": window_start,
        "product_category": rng.choice(CATEGORIES[:-1]),
        REVENUE: Decimal(rng.choice([*AMOUNTS, *AMOUNTS, "20.01", "9999999999999.99"])),
        AVERAGE: Decimal(rng.choice(AMOUNTS)),
        VOLUME: rng.choice([1, 1, 1, 2, 2, 10, 0, -3, 2**31 - 1]),
        PRODUCTS: rng.choice(PRODUCT_TEXTS),
        "loaded_at": window_start
        + timedelta(seconds=rng.choice([*DELAY_SECONDS, 60.000001])),
    }
    return _with_nulls(rng, row, ["loaded_at"], 0.2)


def _staged(rng: Random, row_id: int) -> dict:
    row = _random_stored_metric(rng) | {
        "row_id": row_id,
        "load_id": rng.randrange(150) * 1000,
    }
    if rng.random() < 0.4:
        window_start = datetime(2024, 3, 6) + timedelta(seconds=30 * rng.randrange(25))
        fixed_values = {REVENUE: Decimal(1), AVERAGE: Decimal(1), PRODUCTS: "[]"}
        row |= {"window_start": window_start, "product_category": "new", **fixed_values}
    boundary_values = [
        {REVENUE: Decimal("9999999999999.9949")},
        {REVENUE: Decimal("-9999999999999.9950")},
        {AVERAGE: Decimal("99999999.9950")},
        {AVERAGE: Decimal("-10.0050")},
        {VOLUME: 2**31},
        {VOLUME: -(2**31)},
        {"product_category": CATEGORIES[-1]},
    ]
    row |= rng.choice(boundary_values) if rng.random() < 0.1 else {}
    return _with_nulls(rng, row, METRICS.names, 0.01)


def _random_key_lookup(rng: Random, lookup_id: int) -> dict:
    row = {
        "lookup_id": lookup_id,
        "window_start": _random_time(rng, [datetime(1969, 12, 31), *STORED_BASE_TIMES]),
        "product_category": rng.choice(CATEGORIES),
    }
    return _with_nulls(rng, row, list(KEY), 0.05)


def _random_range_lookup(rng: Random, request_id: int) -> dict:
    row = {
        "request_id": request_id,
        "product_category": rng.choice(CATEGORIES),
        "range_start": _random_time(rng, STORED_BASE_TIMES[:7]),
        "range_end": _random_time(rng, STORED_BASE_TIMES[2:]),
    }
    return _with_nulls(rng, row, ["product_category", "range_start", "range_end"], 0.2)
