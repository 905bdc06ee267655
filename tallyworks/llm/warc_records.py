"""Serialize and parse individual WARC 1.1 (ISO 28500) HTTP response and revisit records."""

from __future__ import annotations

import re
import zlib
from collections.abc import Mapping

from tallyworks.llm.zip_members import ArchiveError

GZIP_MAGIC = b"\x1f\x8b"
GZIP_WBITS = 16 + zlib.MAX_WBITS
# Standard profile URI for a revisit record that omits its payload because it duplicates an earlier record's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_BLANK_LINE = b"\r\n\r\n"
_HEADER_FOLD = re.compile(r"\r\n[ \t]+")


def pack_record(
    fields: Mapping[str, str | None], block: bytes, compression_level: int
) -> bytes:
    """Serialize a record as an independently readable gzip member, omitting null fields."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    header = "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode()
    compressor = zlib.compressobj(compression_level, wbits=GZIP_WBITS)
    return (
        compressor.compress(_BLANK_LINE.join([header, block, b""])) + compressor.flush()
    )


def unpack_record(data: bytes) -> tuple[dict[str, str], str | None, bytes]:
    """Parse a record into its fields (keyed by lowercase name), its HTTP header if any, and its raw payload."""
    try:
        record = (
            zlib.decompress(data, GZIP_WBITS) if data.startswith(GZIP_MAGIC) else data
        )
    except zlib.error as error:
        raise ArchiveError(f"the record can't be decompressed: {error}") from None
    header, _, body = record.partition(_BLANK_LINE)
    version, *lines = _HEADER_FOLD.sub(" ", header.decode(errors="replace")).split(
        "\r\n"
    )
    fields = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = fields.get("content-length", "")
    if (
        not version.startswith("WARC/")
        or not length.isdecimal()
        or int(length) > len(body)
    ):
        raise ArchiveError("there is no whole WARC record")
    block = body[: int(length)]
    if not fields.get("content-type", "").startswith("application/http"):
        return fields, None, block
    http_header, _, payload = block.partition(_BLANK_LINE)
    return fields, http_header.decode("latin-1"), payload
