"""Parse and serialize WARC 1.1 records."""

from __future__ import annotations

import re
from base64 import b32encode
from collections.abc import Mapping
from hashlib import sha1
from typing import NamedTuple

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")


class Record(NamedTuple):
    # WARC header fields, keyed by lowercase name.
    headers: dict[str, str]
    # Raw content as transferred, excluding any HTTP headers.
    payload: bytes


def payload_digest(payload: bytes) -> str:
    return f"sha1:{b32encode(sha1(payload).digest()).decode()}"


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return (
        f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def parse_header(data: bytes) -> tuple[dict[str, str], int]:
    """Parse the WARC header at the start of `data`, returning its fields and the content offset."""
    header_end = _BLANK_LINE.search(data)
    if not header_end or not data.startswith(b"WARC/"):
        raise ValueError("No WARC record starts here")
    lines = _HEADER_CONTINUATION.sub(
        " ", data[: header_end.start()].decode(errors="replace")
    ).split("\n")[1:]
    fields = (line.partition(":") for line in lines)
    headers = {name.lower(): value.strip() for name, _, value in fields}
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("A WARC record has no length")
    return headers, header_end.end()


def parse_record(data: bytes) -> Record:
    headers, start = parse_header(data)
    end = start + int(headers["content-length"])
    if len(data) < end or data[end:].strip(b"\r\n"):
        raise ValueError("A WARC record does not have its stated length")
    if headers.get("content-type", "").startswith("application/http"):
        http_end = _BLANK_LINE.search(data, start, end)
        start = http_end.end() if http_end else end
    return Record(headers, data[start:end])
