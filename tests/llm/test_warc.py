"""Test WARC round trips and global ordering of the capture index. Corruption is simulated."""

import gzip
import io
from datetime import datetime
from hashlib import sha1
from itertools import accumulate
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ordertide.llm.capture_index import build_capture_index, merge_order
from ordertide.llm.warc import list_captures, read_archives, write_archives
from ordertide.llm.warc_format import encode_record, read_records
from tests.builders import time_at, values
from tests.llm.corpora import with_conflicting_columns
from tests.test_lost_executors import fail_first_attempt

PAGES_SCHEMA = "page_id long, url string, html string, fetched timestamp_ntz"
CAPTURES_SCHEMA = "page_id long, url string, captured_at timestamp_ntz"


def payload_length_and_digest(html: str | None) -> tuple[int, str]:
    payload = (html or "").encode()
    return len(payload), sha1(payload).hexdigest()


@given(st.lists(st.lists(st.integers(0, 20)).map(sorted)))
def test_loser_tree_merge_matches_stable_sort(runs):
    keys = [key for run in runs for key in run]
    order = merge_order(keys, [0, *accumulate(map(len, runs))])
    assert order == sorted(range(len(keys)), key=keys.__getitem__)


def test_edge_case_pages_round_trip_with_task_retries(spark, tmp_path, as_if_large):
    at_threshold = "é" * 500
    below_threshold = "x" * 999
    large_html = Random(1).randbytes(2**20).hex()
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00"
    payloads = [
        at_threshold,
        at_threshold,
        below_threshold,
        below_threshold,
        None,
        "",
        large_html,
        warc_like_html,
        at_threshold,
        large_html,
    ]
    rows = [
        (page_id, f"http://a.example/{page_id}", html, time_at(page_id + 0.5))
        for page_id, html in enumerate(payloads)
    ]
    rows += [
        rows[0],
        rows[8],
        (None, "no\r\nurl", at_threshold, None),
        (-1, None, "p", time_at(0)),
    ]
    pages_df = with_conflicting_columns(
        fail_first_attempt(spark.createDataFrame(rows, PAGES_SCHEMA)),
        "digest",
        "response",
    )
    archive_dir = tmp_path / "web archives"

    write_archives(pages_df, str(archive_dir), F.col("fetched"), archive_bytes=1_000)
    captures_df = list_captures(read_archives(spark, str(archive_dir)))

    revisits = {0: 8, 1: 8, 6: 9}
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert sorted(values(captures_df, *columns), key=repr) == sorted(
        (
            (
                page_id,
                *payload_length_and_digest(html),
                "revisit" if page_id in revisits else "response",
                revisits.get(page_id),
            )
            for page_id, _, html, _ in rows
        ),
        key=repr,
    )
    assert values(captures_df, "page_id", "url", "captured_at")[:3] == [
        (None, "no%0D%0Aurl", datetime(1970, 1, 1)),
        (-1, None, time_at(0)),
        (0, "http://a.example/0", time_at(0.5)),
    ]
    ((archive, offset, size),) = values(
        captures_df.filter("page_id = 7"), "archive", "offset", "size"
    )
    record = gzip.decompress(
        (archive_dir / archive).read_bytes()[offset : offset + size]
    )
    assert record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert record.endswith(warc_like_html.encode() + b"\r\n\r\n")


@pytest.mark.parametrize(
    "damage", [lambda b: b[:-3], lambda b: b + b"junk", gzip.compress]
)
def test_corrupt_archive_raises(damage):
    record = encode_record({"WARC-Type": "resource"}, b"content")
    assert [r.payload for r in read_records(io.BytesIO(record * 2))] == [b"content"] * 2
    with pytest.raises(ValueError, match="at byte"):
        list(read_records(io.BytesIO(damage(record))))


def test_capture_index_is_globally_sorted_with_skewed_urls(spark, as_if_large):
    rng = Random(2)
    key_by_url = {
        "https://WWW.Busy.example:443/a?y=2&x=1#top": "example,busy)/a?x=1&y=2",
        "http://busy.example/A?x=1&utm_source=feed&y=2": "example,busy)/a?x=1&y=2",
        "http://blog.busy.example:8080": "example,busy,blog:8080)/",
        "not a url": "not a url",
        None: "",
    }
    timestamps = [
        None,
        datetime.min,
        *(time_at(seconds / 4) for seconds in range(-40, 40)),
    ]
    urls = rng.choices(list(key_by_url), [5, 5, 1, 1, 1], k=400)
    rows = [(rng.randint(-99, 99), url, rng.choice(timestamps)) for url in urls]
    rows += [rows[0], (None, *rows[0][1:])]
    captures_df = with_conflicting_columns(
        spark.createDataFrame(rows, CAPTURES_SCHEMA), "key", "range", "position"
    )

    index_rows = (
        build_capture_index(captures_df, range_rows=40).orderBy("position").collect()
    )

    sort_keys = [
        [(v is not None, v) for v in (r.url_key, r.captured_at, r.page_id)]
        for r in index_rows
    ]
    assert sort_keys == sorted(sort_keys) and [
        row.position for row in index_rows
    ] == list(range(402))
    url_keys = [row.url_key for row in index_rows]
    assert (
        url_keys == [key_by_url[row.url] for row in index_rows]
        and index_rows[0].key == "extra"
    )
    assert all(
        row.capture_number == row.position - url_keys.index(row.url_key)
        for row in index_rows
    )


def test_identical_captures_are_merged_across_multiple_tasks(spark, as_if_large, tasks):
    duplicates_df = spark.range(6_000).selectExpr(
        "CAST(NULL AS long) page_id",
        "'http://a.example/' url",
        "timestamp_ntz'2024' captured_at",
    )
    with tasks() as task_metrics:
        index_df = build_capture_index(duplicates_df, range_rows=200)

    assert values(index_df, "position", "capture_number") == [
        (n, n) for n in range(6_000)
    ]
    shuffle_bytes = [task.shuffled_bytes for task in task_metrics]
    assert max(shuffle_bytes) < 0.6 * sum(shuffle_bytes)
