"""Tests for decoding and encoding log messages. Malformed messages are synthetic."""

import json
import re
from collections import Counter
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal
from operator import itemgetter

from ordertide.functions.clock import as_utc
from ordertide.plans.transcode import decode_log, publish_orders
from ordertide.queries.log import order_publish
from ordertide.schemas import LANDED_ORDER, LOG_POSITION, LOG_RECORD, ORDER
from ordertide.sources.log import from_kafka, read_log, to_kafka
from ordertide.sources.store import Quarantine
from tests.builders import make_df, order, read_orders, values

ISO_TIME = re.compile(
    r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?"
)


def make_message_body(
    event_time='"2024-03-10T02:30:00Z"', amount="1", extra_fields=""
) -> bytes:
    string_fields = (
        '"order_id": "o", "product": "p", "product_category": "", "continent": "c"'
    )
    return f'{{{extra_fields}{string_fields}, "event_time": {event_time}, "amount": {amount}}}'.encode()


def reference_decode(message: bytes) -> tuple | None:
    """Decode an order with the standard library parsers, returning None for an invalid message."""
    try:
        text = message.decode().lstrip(" \t\r\n")
        payload, _ = json.JSONDecoder(
            parse_float=Decimal, parse_int=Decimal
        ).raw_decode(text)
        amount = payload["amount"].quantize(Decimal("0.01"), ROUND_HALF_UP)
        event_time = as_utc(
            datetime.fromisoformat(ISO_TIME.fullmatch(payload["event_time"])[0])
        )
        fields = itemgetter(*ORDER.names)(
            payload | {"event_time": event_time, "amount": amount}
        )
    except (ArithmeticError, AttributeError, KeyError, TypeError, ValueError):
        return None
    return fields if None not in fields and abs(amount) < 10**10 else None


def test_published_messages_are_standard_json(spark, data_dir):
    published = Counter()
    for topic, key, record_time, value in order_publish(spark, data_dir).collect():
        payload = json.loads(value, parse_float=Decimal)
        event_time = datetime.fromisoformat(payload["event_time"])
        assert list(payload) == ORDER.names and event_time.tzinfo
        assert (topic, key.decode(), record_time) == (
            "orders",
            payload["order_id"],
            as_utc(event_time),
        )
        published[tuple((payload | {"event_time": record_time}).values())] += 1
    assert published == Counter(
        tuple(row[name] for name in ORDER.names) for row in read_orders(data_dir)
    )


def test_publish_appends_at_new_offsets_and_quarantines_incomplete_orders(
    spark, tmp_path
):
    log_dir = str(tmp_path / "log")
    quarantine_dir = str(tmp_path / "quarantine")
    for rows in ([order(0), order(0)], [order(1), order(2, amount=None, product=None)]):
        publish_orders(
            make_df(spark, LANDED_ORDER, rows), log_dir, "orders", quarantine_dir
        )

    assert len(set(values(read_log(spark, log_dir, "orders"), *LOG_POSITION))) == 3
    quarantined_df = Quarantine(spark, quarantine_dir).incomplete_orders.read()
    assert values(quarantined_df, "missing_fields") == [["product", "amount"]]


def test_kafka_rows_map_to_log_records_and_back(spark):
    record_time = datetime(2024, 3, 10, 2, 30, tzinfo=UTC)
    kafka_df = spark.createDataFrame(
        [(b"k", b"v", "orders", 3, 2**40, record_time, 0)],
        "key binary, value binary, topic string, partition int, offset long,"
        " timestamp timestamp, timestampType int",
    )
    records_df = from_kafka(kafka_df)
    assert records_df.schema == LOG_RECORD
    assert values(records_df) == [
        ("orders", 3, 2**40, as_utc(record_time), 0, b"k", b"v")
    ]
    assert values(to_kafka(records_df)) == [("orders", b"k", b"v")]
