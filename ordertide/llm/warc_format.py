"""Encode and parse WARC 1.1 records, one per gzip member to allow random access by offset."""

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31
_COMPRESSION_LEVEL = 3
_READ_BYTES = 2**15
_UNSAFE_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")


class Record(NamedTuple):
    offset: int
    size: int
    headers: dict[str, str]
    """Header values keyed by lowercase name."""
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP headers removed."""
        is_http = self.headers.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Encode one gzip-compressed record, omitting headers whose value is ``None``."""
    fields = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    header = f"WARC/1.1\r\n{fields}Content-Length: {len(block)}".encode()
    return zlib.compress(
        header + _BLANK_LINE + block + _BLANK_LINE, _COMPRESSION_LEVEL, _GZIP_WBITS
    )


def escape_uri(url: str | None) -> str:
    """Percent-encode spaces and control characters so the URL is safe to use in a header."""
    return _UNSAFE_URI_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", url or "")


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Stream an archive's records one at a time. Raise ``ValueError`` if the data is corrupt."""
    offset, pending = 0, b""
    while pending := pending or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        size = 0
        while not decompressor.eof:
            if not (data := pending or stream.read(_READ_BYTES)):
                raise ValueError(f"the record at byte {offset} is cut off")
            try:
                chunks.append(decompressor.decompress(data))
            except zlib.error as error:
                raise ValueError(f"the record at byte {offset} is damaged") from error
            pending = decompressor.unused_data
            size += len(data) - len(pending)
        yield _parse_record(offset, size, b"".join(chunks))
        offset += size


def _parse_record(offset: int, size: int, content: bytes) -> Record:
    header, _, body = content.partition(_BLANK_LINE)
    version, *lines = header.decode(errors="replace").split("\r\n")
    fields = (line.partition(":") for line in lines)
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    length = int(headers.get("content-length", -1))
    if not version.startswith("WARC/") or body[length:] != _BLANK_LINE:
        raise ValueError(f"the gzip member at byte {offset} isn't one WARC record")
    return Record(offset, size, headers, body[:length])
