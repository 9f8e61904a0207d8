"""Write pages to WARC archives with payload deduplication, and read them back.

Tasks access the archives through ``pyarrow.fs``, so the folder must be shared by all executors.
"""

import hashlib
import re
from collections.abc import Callable, Iterator
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ordertide.llm.corpus import get_shuffle_partitions, use_small_batches
from ordertide.llm.warc_format import (
    REVISIT_PROFILE,
    encode_record,
    escape_uri,
    read_records,
)
from ordertide.operators.joins import lookup_join
from ordertide.scratch import materialize_as_parquet

_MANIFEST = "manifest.parquet"
_BATCH_BYTES = 4 * 2**20
_HEADER_BYTES = 512
_ARCHIVE_SCHEMA = pa.schema(
    {"archive": pa.string(), "n_records": pa.int64(), "n_bytes": pa.int64()}
)
_HEADERS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "page_id": "page-id",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "refers_to_record": "warc-refers-to",
}
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "size": pa.int64(),
        "payload": pa.binary(),
    }
    | dict.fromkeys(_HEADERS, pa.string())
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: Column,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 64 * 2**20,
) -> None:
    """Write a record for every row of ``page_id``, ``url`` and ``html``; other columns are ignored.

    ``captured_at`` is each row's timezone-naive UTC timestamp; null becomes the Unix epoch.
    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    ID is the response record, and the others are revisit records that refer to it. A null URL or
    html is written as empty. A page without an ID is always a response and is never referenced.
    Duplicate rows each produce a record.

    The archives are committed by ``manifest.parquet`` in ``folder``, which must not exist yet.
    Files are named by content hash and written atomically, so task retries are idempotent. Empty
    input produces an empty manifest.
    """
    use_small_batches(pages.sparkSession)
    date = F.regexp_replace(
        captured_at.cast("timestamp_ntz").cast("string"), " (.*)", "T$1Z"
    )
    captures = pages.select(
        F.col("page_id").cast("long"),
        "url",
        F.coalesce(date, F.lit("1970-01-01T00:00:00Z")).alias("date"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", F.sha1("payload"))

    page_id = F.col("page_id")
    responses = (
        captures.where(page_id.isNotNull() & (F.length("payload") >= min_revisit_bytes))
        .groupBy("digest")
        .agg(
            F.max(F.struct("page_id", "url", "date")).alias("response"),
            F.count("*").alias("n"),
        )
        .where(F.col("n") > 1)
    )
    joined_df = lookup_join(captures, responses.drop("n"), ["digest"], "left")
    revisit_target = F.when(page_id < F.col("response.page_id"), F.col("response"))
    joined_df = joined_df.withColumn("response", revisit_target)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _build_record(**row) for batch in batches for row in batch.to_pylist()
        )
        for index, archive in enumerate(_batch_by_size(records, len, archive_bytes)):
            yield pa.RecordBatch.from_pylist(
                [_write_archive(folder, index, archive)], _ARCHIVE_SCHEMA
            )

    joined_df.mapInArrow(
        write_partition, from_arrow_schema(_ARCHIVE_SCHEMA)
    ).write.parquet(f"{folder}/{_MANIFEST}")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read every record that :func:`write_archives` wrote to a folder, with its location and payload.

    Revisit records have an empty payload. Tasks stream their archives and fail on a corrupt one.
    """

    def iter_archive_rows(archive: str) -> Iterator[tuple]:
        filesystem, path = _resolve_filesystem(folder)
        with filesystem.open_input_stream(f"{path}/{archive}", None, 2**20) as stream:
            for record in read_records(stream):
                headers = (
                    record.headers.get(name) or None for name in _HEADERS.values()
                )
                yield archive, record.offset, record.size, record.payload, *headers

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = (name for batch in batches for name in batch["archive"].to_pylist())
        rows = (row for name in names for row in iter_archive_rows(name))
        for row_batch in _batch_by_size(
            rows, lambda row: len(row[3]) + _HEADER_BYTES, _BATCH_BYTES
        ):
            yield pa.record_batch(list(zip(*row_batch)), schema=_RECORD_SCHEMA)

    archives = spark.read.parquet(f"{folder}/{_MANIFEST}").repartition(
        get_shuffle_partitions(spark)
    )
    records = archives.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))
    timestamp = F.rtrim("captured_at", F.lit("Z")).try_cast("timestamp_ntz")
    return records.withColumns(
        {"page_id": F.col("page_id").cast("long"), "captured_at": timestamp}
    )


def list_captures(records: DataFrame) -> DataFrame:
    """Replace each record's payload with ``payload_bytes``, ``payload_digest`` and ``refers_to``.

    Size and SHA-1 are computed from the bytes read. A revisit uses those of the response it refers
    to, and ``refers_to`` is that response's page ID. All three are null if the response is missing.
    """
    payload_stats = F.struct(
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
    )
    captures = materialize_as_parquet(
        records.withColumn("payload", payload_stats), "captures"
    )
    responses = captures.select(
        F.col("record_id").alias("refers_to_record"),
        F.col("page_id").alias("refers_to"),
        F.col("payload").alias("revisited"),
    )
    referenced_ids = captures.select("refers_to_record").dropna().distinct()
    responses = responses.join(
        referenced_ids, "refers_to_record", "left_semi"
    ).distinct()
    resolved_df = lookup_join(captures, responses, ["refers_to_record"], "left")
    stats = F.when(F.col("record_type") == "revisit", F.col("revisited")).otherwise(
        F.col("payload")
    )
    metadata_columns = captures.drop("payload", "refers_to_record").columns
    return resolved_df.withColumn("full", stats).select(
        *metadata_columns, "full.*", "refers_to"
    )


def _build_record(
    page_id: int | None,
    url: str | None,
    date: str,
    payload: bytes,
    digest: str,
    response: dict | None,
) -> bytes:
    headers = {
        "WARC-Type": "revisit" if response else "response",
        "WARC-Record-ID": _record_id(digest, page_id, url, date),
        "WARC-Date": date,
        "WARC-Target-URI": escape_uri(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(payload)
    )
    if not response:
        return encode_record(headers, http_headers + payload)
    revisit_headers = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(digest, **response),
        "WARC-Refers-To-Target-URI": escape_uri(response["url"]),
        "WARC-Refers-To-Date": response["date"],
    }
    return encode_record(headers | revisit_headers, http_headers)


def _record_id(digest: str, page_id: int | None, url: str | None, date: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'{url} {date} {page_id} {digest}').urn}>"


def _batch_by_size(
    items: Iterator, size_of: Callable[..., int], limit: int
) -> Iterator[list]:
    """Yield batches of consecutive items, flushing each once its total size reaches ``limit``."""
    batch, size = [], 0
    for item in items:
        batch.append(item)
        size += size_of(item)
        if size >= limit:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _write_archive(folder: str, index: int, records: list[bytes]) -> dict:
    content = b"".join(records)
    partition_id = TaskContext.get().partitionId()
    digest = hashlib.sha1(content).hexdigest()[:16]
    name = f"part-{partition_id:05d}-{index:03d}-{digest}.warc.gz"
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    temp_path = f"{path}/_draft-{uuid4().hex}"
    with filesystem.open_output_stream(temp_path, None) as stream:
        stream.write(content)
    filesystem.move(temp_path, f"{path}/{name}")
    return {"archive": name, "n_records": len(records), "n_bytes": len(content)}


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path or URI to a PyArrow filesystem and path."""
    if not re.match(r"\w+:/", folder):
        return fs.LocalFileSystem(), folder
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", folder), safe=":/@"))
