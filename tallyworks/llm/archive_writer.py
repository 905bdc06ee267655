"""Write web pages to WACZ archives: ZIP files containing a WARC file (without ZIP compression) and its index."""

from __future__ import annotations

import datetime
import hashlib
import itertools
import json
import re
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.archive_reader import CATALOG, list_archives
from tallyworks.llm.corpus import stored
from tallyworks.llm.warc_records import IDENTICAL_PAYLOAD_PROFILE, pack_record
from tallyworks.operators.joins import lookup_join
from tallyworks.sources.files import arrow_file_system

_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_WARC_NAME = "data.warc.gz"
# Each archive's index is sorted in memory; this many entries take about 80 MB.
_RECORDS_PER_ARCHIVE = 200_000
_URL = re.compile(r"\w+://(?:www\.)?([^/?#:]*)([^/?#]*)/?([^#]*)")


def write_archives(
    pages: DataFrame,
    location: str,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 2**30,
    captured_at: datetime.datetime | None = None,
    gzip_level: int = 4,
) -> DataFrame:
    """Write one WARC record per ``(page_id, url, html)`` row to a new ``location`` and return the archive paths.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written as
    a response and the rest as revisits with no payload. Each task rolls over to a new archive after about
    ``archive_bytes``. Spark then commits a catalog of the archives, so orphaned files from failed or retried tasks
    are never read.

    Null HTML becomes an empty payload, and HTML is never truncated. A null or empty URL becomes ``about:blank``, and
    spaces and control characters in URLs are percent-encoded. Every row gets a record, including duplicates. Rows tied
    on the smallest id are all responses, and null ids sort last. Other columns are ignored regardless of their names.
    Empty input produces no archives.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    df = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"))
    df = df.withColumn("digest", F.sha2("payload", 256))
    original = F.min(
        F.struct(F.isnull("page_id").alias("lacks_id"), "page_id", "url")
    ).alias("original")
    groups = (
        df.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(original, F.count("*").alias("n"))
    )
    pages_with_original = lookup_join(
        df, stored(groups.filter("n > 1").drop("n")), "digest", ["page_id", "url"]
    )
    capture_time = (captured_at or datetime.datetime.now()).astimezone(
        datetime.timezone.utc
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page_iter = (page for batch in batches for page in batch.to_pylist())
        for page in page_iter:
            name = f"{uuid.uuid4().hex}.wacz"
            _write_archive(
                f"{location}/{name}",
                itertools.chain([page], page_iter),
                capture_time,
                archive_bytes,
                gzip_level,
            )
            yield pa.record_batch({"name": [name]})

    pages_with_original.mapInArrow(write_partition, "name string").write.parquet(
        f"{location}/{CATALOG}"
    )
    return list_archives(pages.sparkSession, location)


def _write_archive(
    archive: str,
    pages: Iterator[dict[str, Any]],
    capture_time: datetime.datetime,
    target_bytes: int,
    gzip_level: int,
) -> None:
    """Write pages until the archive reaches its size or record limit. Writes are sequential, as object stores require."""
    warc_date = f"{capture_time:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{capture_time:%Y%m%d%H%M%S}"
    index = []

    def iter_records() -> Iterator[bytes]:
        offset = 0
        for page in itertools.islice(pages, _RECORDS_PER_ARCHIVE):
            fields, block = _build_record(page, warc_date)
            record = pack_record(fields, block, gzip_level)
            url = fields["WARC-Target-URI"]
            mime = "text/html" if fields["WARC-Type"] == "response" else "warc/revisit"
            entry = {
                "url": url,
                "mime": mime,
                "status": "200",
                "digest": fields["WARC-Payload-Digest"],
            }
            entry |= {"filename": _WARC_NAME, "offset": offset, "length": len(record)}
            index.append(
                (f"{_surt_key(url)} {timestamp} {json.dumps(entry)}\n".encode(), url)
            )
            yield record
            offset += len(record)
            if offset >= target_bytes:
                return

    fs, path = arrow_file_system(archive)
    fs.create_dir(path.rpartition("/")[0])
    with fs.open_output_stream(path, buffer_size=2**20) as stream, zipfile.ZipFile(
        stream, "w"
    ) as zip_file:
        resources = [_add_member(zip_file, f"archive/{_WARC_NAME}", iter_records())]
        resources.append(
            _add_member(
                zip_file, "indexes/index.cdxj", (line for line, _ in sorted(index))
            )
        )
        page_entries = [{"format": "json-pages-1.0", "id": "pages"}], (
            {"url": url, "ts": warc_date} for _, url in index
        )
        lines = (
            f"{json.dumps(line)}\n".encode() for line in itertools.chain(*page_entries)
        )
        resources.append(_add_member(zip_file, "pages/pages.jsonl", lines))
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "created": warc_date,
            "resources": resources,
        }
        zip_file.writestr("datapackage.json", json.dumps(manifest))


def _add_member(
    zip_file: zipfile.ZipFile, path: str, chunks: Iterable[bytes]
) -> dict[str, Any]:
    digest, size = hashlib.sha256(), 0
    with zip_file.open(path, "w", force_zip64=True) as member:
        for chunk in chunks:
            size += member.write(chunk)
            digest.update(chunk)
    return {
        "name": path.rpartition("/")[2],
        "path": path,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": size,
    }


def _build_record(
    page: dict[str, Any], warc_date: str
) -> tuple[dict[str, str | None], bytes]:
    original = page["original"]
    http_header = _HTTP_HEADER % len(page["payload"])
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page, page["digest"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original is None or original["page_id"] == page["page_id"]:
        return fields, http_header + page["payload"]
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _record_id(original, page["digest"]),
        "WARC-Refers-To-Target-URI": _target_uri(original),
        "WARC-Refers-To-Date": warc_date,
    }
    return fields | revisit_fields, http_header


def _record_id(page: dict[str, Any], digest: str) -> str:
    """Derive a deterministic record id from the page, so a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, json.dumps([page['page_id'], page['url'], digest])).urn}>"


def _target_uri(page: dict[str, Any]) -> str:
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"] or "about:blank"
    )


def _surt_key(url: str) -> str:
    """Return the SURT key (host labels reversed, e.g. ``org,example)/page``) so that a site's pages sort together."""
    parts = _URL.match(url.lower())
    return (
        f"{','.join(parts[1].split('.')[::-1])}{parts[2]})/{parts[3]}" if parts else url
    )
