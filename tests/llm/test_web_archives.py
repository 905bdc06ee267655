"""Tests for web archive I/O. All pages and URLs are synthetic, and some archives are deliberately corrupted."""

import gzip
import hashlib
import json
import zipfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException

from tallyworks.llm.archive_reader import (
    list_archives,
    page_manifest,
    read_index,
    read_records,
)
from tallyworks.llm.archive_writer import write_archives
from tallyworks.llm.queries import web_archive_export
from tallyworks.llm.zip_members import ArchiveError, read_directory
from tests.support.compare import assert_rows


def expected_manifest(pages):
    page_ids_by_html, rows = {}, []
    for page_id, html in pages:
        page_ids_by_html.setdefault(html or "", set()).add(page_id)
    for page_id, html in pages:
        payload = (html or "").encode()
        canonical_id = min(page_ids_by_html[html or ""] - {None}, default=None)
        type_and_ref = (
            ("revisit", canonical_id)
            if len(payload) >= 100 and page_id != canonical_id
            else ("response", None)
        )
        rows.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref)
        )
    return rows


def resource(url, body):
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n {url}\r\nContent-Length: {len(body)}"
    return header.encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def make_index_line(url, filename, offset, record):
    entry = {
        "url": url,
        "filename": filename,
        "offset": str(offset),
        "length": str(len(record)),
    }
    return f"key 20250101000000 {json.dumps(entry)}\n".encode()


@pytest.mark.parametrize("zip64_from", [zipfile.ZIP64_LIMIT, 20])
def test_central_directory_locates_all_members_with_and_without_zip64(
    tmp_path, monkeypatch, zip64_from
):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    contents = {
        "first": b"stored " * 9,
        "tiny": b"x",
        "thứ ba": b"deflated " * 99,
        "empty": b"",
    }
    with zipfile.ZipFile(tmp_path / "a.zip", "w") as archive:
        for name, content in contents.items():
            archive.writestr(
                name,
                content,
                zipfile.ZIP_DEFLATED if b"deflated" in content else zipfile.ZIP_STORED,
            )
        archive.comment = b"a comment with PK\x05\x06 in it, which is no directory"

    with pa.OSFile(str(tmp_path / "a.zip")) as file:
        assert {
            member.name: b"".join(member.chunks(file))
            for member in read_directory(file)
        } == contents
    assert (b"PK\x06\x06" in (tmp_path / "a.zip").read_bytes()) == (zip64_from == 20)
    with pytest.raises(ArchiveError, match="no ZIP directory"):
        read_directory(pa.BufferReader((tmp_path / "a.zip").read_bytes()[:-1]))


def test_reads_only_requested_byte_ranges_from_third_party_archive(spark, tmp_path):
    raw_record = resource("a:1", b"one\r\n\r\nWARC/1.0")
    gzipped_record = gzip.compress(resource("a:2", b"\x00\xff"))
    with zipfile.ZipFile(tmp_path / "their crawl.wacz", "w") as archive:
        archive.writestr("archive/a.warc", raw_record)
        archive.writestr("archive/b.warc.gz", b"damaged" + gzipped_record)
        archive.writestr(
            "indexes/a.cdx",
            b"!meta 0 {}\n" + make_index_line("a:1", "a.warc", 0, raw_record),
            zipfile.ZIP_DEFLATED,
        )
        lines = [
            make_index_line("a:2", "b.warc.gz", 7, gzipped_record),
            make_index_line("a:3", "b.warc.gz", 0, b"damaged"),
        ]
        archive.writestr("indexes/b.cdx.gz", b"".join(map(gzip.compress, lines)))
    index = read_index(list_archives(spark, str(tmp_path)))

    records = read_records(index.filter("url < 'a:3'")).selectExpr(
        "record_type", "url", "hex(payload)"
    )
    assert_rows(
        records,
        [
            ("resource", "a:1", b"one\r\n\r\nWARC/1.0".hex().upper()),
            ("resource", "a:2", "00FF"),
        ],
    )
    with pytest.raises(
        PySparkException, match="their crawl.wacz: there is no whole WARC record"
    ):
        read_records(index).collect()


def test_edge_case_pages_round_trip_through_interoperable_archives(
    odd_documents, tmp_path, as_if_large
):
    url_expr = "CASE doc_id WHEN 3 THEN 'https://example.org/é \\r\\nWARC-Type: x' WHEN 5 THEN '' END AS url"
    pages = odd_documents.selectExpr(
        "*",
        "doc_id AS page_id",
        url_expr,
        "text AS html",
        "1 AS digest",
        "2 AS payload",
    )
    records = read_records(
        read_index(write_archives(pages, str(tmp_path), archive_bytes=900)),
        stretch_bytes=500,
    )

    expected = expected_manifest(pages.select("page_id", "html").collect())
    assert "revisit" in {row[3] for row in expected}
    assert_rows(page_manifest(records), expected)
    assert_rows(
        records.select("url").distinct(),
        [("about:blank",), ("https://example.org/é%20%0D%0AWARC-Type:%20x",)],
    )
    n_records = 0
    for path in tmp_path.glob("*.wacz"):
        with zipfile.ZipFile(path) as archive:
            for entry in json.loads(archive.read("datapackage.json"))["resources"]:
                assert (
                    entry["hash"]
                    == f"sha256:{hashlib.sha256(archive.read(entry['path'])).hexdigest()}"
                )
            n_records += gzip.decompress(archive.read("archive/data.warc.gz")).count(
                b"WARC/1.1\r\n"
            )
    assert n_records == len(expected)


def test_deduplicates_payloads_of_at_least_100_bytes_and_ignores_failed_attempts(
    spark, frame, tmp_path
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    rows = [
        (page_id, ["é" * 50, "e" * 99, None][page_id % 3])
        for page_id in range(30, 0, -1)
    ]
    pages = frame("page_id long, html string", rows).selectExpr(
        "*", "'https://example.org/' AS url"
    )
    spark.sparkContext.setLogLevel("OFF")
    write_archives(pages.mapInArrow(fail_first_attempt, pages.schema), str(tmp_path))
    spark.sparkContext.setLogLevel("ERROR")
    (tmp_path / "left behind.wacz").write_bytes(b"half an archive")

    assert_rows(
        page_manifest(read_records(read_index(list_archives(spark, str(tmp_path))))),
        expected_manifest(rows),
    )


def test_empty_input_produces_empty_manifest(frame, tmp_path):
    archives = write_archives(
        frame("page_id long, url string, html string", []), str(tmp_path)
    )
    assert page_manifest(read_records(read_index(archives))).isEmpty()


def test_sample_pages_round_trip(spark, sample):
    pages = pq.read_table(
        f"{sample}/pages.parquet", columns=["page_id", "html"]
    ).to_pydict()
    assert_rows(
        web_archive_export(spark, sample), expected_manifest(list(zip(*pages.values())))
    )
