"""Serialization of WARC 1.1 (ISO 28500) records, each compressed as one gzip member."""

import gzip
import hashlib
from base64 import b32encode
from collections.abc import Mapping
from dataclasses import dataclass

RESPONSE, REVISIT = "response", "revisit"

# Standard profile URI for a revisit whose payload is identical to an earlier record's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_VERSION = "WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"


@dataclass(frozen=True)
class Record:
    """A WARC record's header fields and HTTP response body."""

    fields: Mapping[str, str | int | None]
    payload: bytes

    def pack(self, payload_size: int, compression_level: int) -> bytes:
        """Serialize and compress the record, omitting null fields.

        A revisit record declares the payload size but has no body.
        """
        http_header = (
            "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {payload_size}"
        )
        block = http_header.encode() + _BLANK_LINE + self.payload
        fields = {
            **self.fields,
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": len(block),
        }
        lines = [
            f"{name}: {value}" for name, value in fields.items() if value is not None
        ]
        header = "\r\n".join([_VERSION, *lines]).encode()
        return gzip.compress(
            _BLANK_LINE.join([header, block, b""]), compression_level, mtime=0
        )

    @classmethod
    def unpack(cls, member: bytes) -> "Record":
        """Decompress and parse one record, raising if it is truncated or has trailing data."""
        header, _, rest = gzip.decompress(member).partition(_BLANK_LINE)
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        size = int(fields["Content-Length"])
        if version != _VERSION or rest[size:] != _BLANK_LINE:
            raise ValueError(f"record {fields.get('WARC-Record-ID')} is malformed")
        return cls(fields, rest[:size].partition(_BLANK_LINE)[2])


def hex_to_base32(hex_digest: str) -> str:
    """Convert a hex digest to the Base32 encoding used in WARC headers."""
    return b32encode(bytes.fromhex(hex_digest)).decode()


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest of a payload."""
    return hex_to_base32(hashlib.sha1(payload).hexdigest())
