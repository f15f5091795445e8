"""Encode and decode WARC 1.1 records (ISO 28500) as independently readable gzip members."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Mapping
from string import punctuation
from urllib.parse import quote

RESPONSE = "response"
REVISIT = "revisit"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_page(page: Mapping, digest: str, date: str, compression_level: int) -> bytes:
    """Encode a page (``page_id``, ``url``, ``payload``, ``refers_to``) as a gzipped WARC record.

    A non-null ``refers_to`` produces a revisit record, which omits the payload but keeps the HTTP
    header, including the original payload length.
    """
    is_revisit = page["refers_to"] is not None
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["payload"]),
    }
    block = _encode_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else page["payload"]
    )
    warc_headers = {
        "WARC-Type": REVISIT if is_revisit else RESPONSE,
        "WARC-Record-ID": _format_record_id(page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        warc_headers["WARC-Profile"] = _REVISIT_PROFILE
        warc_headers["WARC-Refers-To"] = _format_record_id(page["refers_to"], digest)
    return zlib.compress(
        _encode_header("WARC/1.1", warc_headers) + block + _BLANK_LINE,
        compression_level,
        _GZIP_WBITS,
    )


def decode_page(member: bytes | memoryview) -> dict:
    """Decode a record from :func:`encode_page`. Raises on a payload length or digest mismatch."""
    warc_headers, body = _split_header(zlib.decompress(member, _GZIP_WBITS))
    http_headers, payload = _split_header(body[: int(warc_headers["Content-Length"])])
    digest = warc_headers["WARC-Payload-Digest"].removeprefix("sha1:")
    payload_size = int(http_headers["Content-Length"])
    is_revisit = warc_headers["WARC-Type"] == REVISIT
    if not is_revisit and (len(payload), payload_digest(payload)) != (
        payload_size,
        digest,
    ):
        raise ValueError(
            f"The payload of record {warc_headers['WARC-Record-ID']} is damaged."
        )
    return {
        "page_id": _parse_page_id(warc_headers["WARC-Record-ID"]),
        "url": warc_headers["WARC-Target-URI"],
        "record_type": warc_headers["WARC-Type"],
        "refers_to": (
            _parse_page_id(warc_headers["WARC-Refers-To"]) if is_revisit else None
        ),
        "payload_digest": digest,
        "payload_bytes": payload_size,
        "payload": None if is_revisit else payload,
    }


def _format_record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:x-page:{'' if page_id is None else page_id}:{digest}>"


def _parse_page_id(record_id: str) -> int | None:
    raw_page_id = record_id.split(":")[2]
    return int(raw_page_id) if raw_page_id else None


def _encode_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [first_line, *(f"{name}: {value}" for name, value in fields.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _split_header(content: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = content.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body
