"""Serialize and parse WARC 1.1 records, each compressed as a separate gzip member."""

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Mapping
from urllib.parse import quote

# Standard WARC profile for a revisit whose payload is identical to that of an earlier record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_GZIP = 16 + zlib.MAX_WBITS
_COMPRESSION_LEVEL = 3
_BLANK_LINE = b"\r\n\r\n"


def sha1_digest(content: bytes) -> str:
    """Return the SHA-1 digest in uppercase base32, the convention in web archives."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def record_id(*key_parts: object) -> str:
    """Return a deterministic record id, so that a retried task writes identical bytes."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts))}>"


def target_uri(url: str) -> str:
    """Percent-encode a URL as header-safe printable ASCII. An empty URL becomes ``about:blank``."""
    return quote(url, safe=string.punctuation) or "about:blank"


def http_head(payload_bytes: int) -> bytes:
    """Build the HTTP status line and headers for a payload of the given size."""
    headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": payload_bytes,
    }
    return _format_headers("HTTP/1.1 200 OK", headers)


def pack_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize and compress a record, omitting headers whose value is None."""
    integrity_headers = {
        "WARC-Block-Digest": f"sha1:{sha1_digest(block)}",
        "Content-Length": len(block),
    }
    record = (
        _format_headers("WARC/1.1", {**headers, **integrity_headers})
        + block
        + _BLANK_LINE
    )
    return zlib.compress(record, _COMPRESSION_LEVEL, _GZIP)


def unpack_record(compressed: bytes) -> tuple[dict[str, str], bytes]:
    """Decompress a record into its headers and content block. Raise an error if it is corrupt."""
    headers, body = parse_message(zlib.decompress(compressed, _GZIP))
    content_length = int(headers["Content-Length"])
    if body[content_length:] != _BLANK_LINE:
        raise ValueError(
            f"record {headers.get('WARC-Record-ID')} does not have its stated length"
        )
    return headers, body[:content_length]


def parse_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC or HTTP message into its headers and body, skipping the start line."""
    head, _, body = message.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:]), body


def _format_headers(start_line: str, headers: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE
