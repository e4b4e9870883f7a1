"""Format, parse and validate individual WARC records according to ISO 28500."""

from __future__ import annotations

import hashlib
import re
from base64 import b32encode
from collections.abc import Mapping
from typing import NamedTuple
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

from tillhouse.llm.warc_frames import CorruptArchiveError

_BLANK_LINE = b"\r\n\r\n"
_SUPPORTED_VERSIONS = ("WARC/1.0", "WARC/1.1")
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_URL_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]~"
_HEADER_FIELD_PATTERN = re.compile(r"([\w!#$%&'*+.^`|~-]+):(.*)", re.ASCII)
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")

# Header fields required in every record, and the patterns their values must match.
_REQUIRED_FIELD_PATTERNS = {
    "warc-type": r"[\w-]+",
    "warc-record-id": r"<\S+:\S+>",
    "warc-date": r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?",
    "content-length": r"\d{1,18}",
}
# Additional header fields required for specific record types.
_REQUIRED_FIELDS_BY_TYPE = {
    "response": ["warc-target-uri"],
    "request": ["warc-target-uri"],
    "resource": ["warc-target-uri"],
    "conversion": ["warc-target-uri"],
    "revisit": ["warc-target-uri", "warc-profile"],
}

RECORD_SCHEMA = (
    "record_type string, record_id string, page_id bigint, url string, captured_at string, "
    "refers_to_record string, payload binary, payload_bytes bigint, payload_digest string, "
    "error string"
)


class Record(NamedTuple):
    """A row of `RECORD_SCHEMA`. `payload_digest` is the Base32-encoded SHA-1 of the payload."""

    record_type: str | None = None
    record_id: str | None = None
    page_id: int | None = None
    url: str | None = None
    captured_at: str | None = None
    refers_to_record: str | None = None
    payload: bytes | None = None
    payload_bytes: int | None = None
    payload_digest: str | None = None
    error: str | None = None


def format_record(
    page_id: int | None,
    url: bytes | None,
    payload: bytes,
    original: Mapping | None,
    date: str,
) -> bytes:
    """Serialize a page as a response record, or as a revisit of `original` (page_id, url) if given."""
    digest = _sha1_base32(payload)
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    block += b"Content-Length: %d%b%b" % (
        len(payload),
        _BLANK_LINE,
        b"" if original else payload,
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page_id, url, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _format_target_uri(url),
        "Page-ID": page_id,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{_sha1_base32(block)}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _make_record_id(
                original["page_id"], original["url"], digest, date
            ),
            "WARC-Refers-To-Target-URI": _format_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join([_SUPPORTED_VERSIONS[-1], *lines]).encode()
        + _BLANK_LINE
        + block
        + _BLANK_LINE
    )


def parse_record(content: bytes) -> Record:
    """Parse a decompressed frame as exactly one record. Raises `CorruptArchiveError` if invalid."""
    header, _, rest = content.partition(_BLANK_LINE)
    fields = _parse_header_fields(header.decode(errors="replace"))
    length = int(fields["content-length"])
    if rest[length:] != _BLANK_LINE:
        raise CorruptArchiveError("the frame does not end where Content-Length says")
    block = rest[:length]
    _verify_digest(fields, "warc-block-digest", block)

    page_id = fields.get("page-id", "")
    is_valid_id = (
        re.fullmatch(r"-?[0-9]{1,19}", page_id) and -(2**63) <= int(page_id) < 2**63
    )
    record = Record(
        record_type=fields["warc-type"],
        record_id=fields["warc-record-id"],
        page_id=int(page_id) if is_valid_id else None,
        url=fields.get("warc-target-uri", "").strip("<>") or None,
        captured_at=fields["warc-date"],
        refers_to_record=fields.get("warc-refers-to"),
    )
    if record.record_type == "revisit":
        algorithm, _, declared = (
            fields.get("warc-payload-digest", "").upper().partition(":")
        )
        return record._replace(payload_digest=declared if algorithm == "SHA1" else None)

    is_http = fields.get("content-type", "").lower().startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    # Truncated or segmented records may declare the digest of the full payload, so skip the check.
    if not fields.keys() & {"warc-truncated", "warc-segment-number"}:
        _verify_digest(fields, "warc-payload-digest", payload)
    return record._replace(
        payload=payload,
        payload_bytes=len(payload),
        payload_digest=_sha1_base32(payload),
    )


def _parse_header_fields(header: str) -> dict[str, str]:
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header).split("\r\n")
    if version not in _SUPPORTED_VERSIONS:
        raise CorruptArchiveError("the record does not start with a known WARC version")
    fields = {}
    for line in lines:
        if not (field := _HEADER_FIELD_PATTERN.fullmatch(line)):
            raise CorruptArchiveError("a header line is no field")
        name = field[1].lower()
        if name in fields and name in _REQUIRED_FIELD_PATTERNS:
            raise CorruptArchiveError(f"{name} is given twice")
        fields[name] = field[2].strip()
    required = _REQUIRED_FIELD_PATTERNS | dict.fromkeys(
        _REQUIRED_FIELDS_BY_TYPE.get(fields.get("warc-type"), ()), ".+"
    )
    for name, pattern in required.items():
        if not re.fullmatch(pattern, fields.get(name, ""), re.ASCII):
            raise CorruptArchiveError(f"{name} is missing or malformed")
    return fields


def _verify_digest(fields: Mapping[str, str], name: str, data: bytes) -> None:
    """Verify `data` against the declared Base32 or hex digest, unless it is absent or unsupported."""
    algorithm, _, declared = fields.get(name, "").lower().partition(":")
    if algorithm in _DIGEST_ALGORITHMS:
        actual = hashlib.new(algorithm, data).digest()
        encoded_digests = actual.hex(), b32encode(actual).decode().lower().rstrip("=")
        if declared.rstrip("=") not in encoded_digests:
            raise CorruptArchiveError(f"{name} does not match")


def _sha1_base32(data: bytes) -> str:
    return b32encode(hashlib.sha1(data).digest()).decode()


def _format_target_uri(url: bytes | None) -> str:
    return quote(url, _URL_SAFE_CHARS) if url else "about:blank"


def _make_record_id(
    page_id: int | None, url: bytes | None, digest: str, date: str
) -> str:
    """Build a deterministic id, so revisits can derive their response's id and retries reproduce it."""
    return f"<{uuid5(NAMESPACE_URL, f'{_format_target_uri(url)} {page_id} {digest} {date}').urn}>"
