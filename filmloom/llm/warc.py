"""Read and write WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import Any, NamedTuple
from urllib.parse import quote

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# Extension field, ignored by other WARC readers.
PAGE_ID_FIELD = "WARC-Page-ID"
UNKNOWN_URI = "about:blank"
COMPRESSION_LEVEL = 4

_URI_PUNCTUATION = "%:/?#[]@!$&'()*+,;="
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 14


class Capture(NamedTuple):
    """The ID, URL and fetch time of a captured page."""

    page_id: int | None
    url: str | None
    date: str

    @property
    def uri(self) -> str:
        """The URL, percent-encoded for safe use in a header."""
        return quote(self.url, safe=_URI_PUNCTUATION) if self.url else UNKNOWN_URI

    def record_id(self, digest: str) -> str:
        """Return a deterministic ID, so revisits can reference records written by other tasks."""
        name = f"{self.uri} {self.date} {self.page_id} {digest}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _build_gzip_member(fields: Mapping[str, Any], block: bytes) -> bytes:
    block_fields = {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    lines = (
        f"{name}: {value}"
        for name, value in {**fields, **block_fields}.items()
        if value is not None
    )
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return gzip.compress(
        _BLANK_LINE.join([header, block, b""]), COMPRESSION_LEVEL, mtime=0
    )


def build_warcinfo_member(date: str) -> bytes:
    """Build the `warcinfo` record that starts an archive."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        fields, b"software: filmloom\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_member(
    capture: Capture, digest: str, size: int, payload: bytes, original: Capture | None
) -> bytes:
    """Build a `response` record with `payload`, or a headers-only `revisit` of `original`."""
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture.record_id(digest),
        "WARC-Date": capture.date,
        "WARC-Target-URI": capture.uri,
        PAGE_ID_FIELD: capture.page_id,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": original.record_id(digest),
            "WARC-Refers-To-Target-URI": original.uri,
            "WARC-Refers-To-Date": original.date,
            "WARC-Truncated": "length",
        }
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}"
    return _build_gzip_member(
        fields, http_headers.encode() + _BLANK_LINE + (b"" if original else payload)
    )


class Record(NamedTuple):
    """A parsed WARC record and the byte `offset` of its gzip member. Field names are lowercase."""

    offset: int
    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP headers stripped."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


def read_records(archive: memoryview) -> Iterator[Record]:
    """Decompress and yield records one at a time. Raise `ValueError` if the archive is corrupt."""
    position = 0
    while position < len(archive):
        offset = position
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        chunks = []
        while not decompressor.eof:
            if not (data := archive[position : position + _READ_BYTES]):
                raise ValueError(f"the record at byte {offset} is cut short")
            try:
                chunks.append(decompressor.decompress(data))
            except zlib.error as error:
                raise ValueError(f"the record at byte {offset} is damaged") from error
            position += len(data) - len(decompressor.unused_data)
        yield _parse_record(offset, b"".join(chunks))


def _parse_record(offset: int, member: bytes) -> Record:
    header, _, body = member.partition(_BLANK_LINE)
    version, *lines = header.decode(errors="replace").split("\r\n")
    pairs = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip() for name, _, value in pairs}
    length = int(fields.get("content-length", len(body)))
    if not version.startswith("WARC/") or body[length:] != _BLANK_LINE:
        raise ValueError(f"the gzip member at byte {offset} is not one WARC record")
    return Record(offset, fields, body[:length])
