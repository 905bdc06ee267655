"""Read ZIP-packaged web archives (WACZ) without extracting them.

:func:`read_index` locates each archive's WARC files and CDXJ indexes in its ZIP directory and parses the indexes into
a DataFrame of byte ranges. Filter it as needed: :func:`read_records` fetches only the remaining ranges and splits
large archives across tasks. Tasks open the files with PyArrow, so they can be on HDFS, an object store or a shared
file system. A corrupt archive fails the job with an error that includes its path.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm.arrays import run_offsets
from tallyworks.llm.corpus import stored
from tallyworks.llm.warc_records import GZIP_WBITS, unpack_record
from tallyworks.llm.zip_members import STORED, ArchiveError, read_directory
from tallyworks.operators.joins import lookup_join
from tallyworks.session import get_shuffle_partitions
from tallyworks.sources.files import Folder, arrow_file_system

# Subdirectory where the writer records completed archives.
CATALOG = "catalog"

_WARC_MEMBER = re.compile(r"archive/(.+\.warc(\.gz)?)")
_INDEX_MEMBER = re.compile(r"indexes/.+\.cdxj?(\.gz)?")
_INDEX_ENTRY_SCHEMA = "url string, mime string, status string, digest string, filename string, offset string, length string"
_HEADER_FIELDS_TYPE = pa.map_(pa.string(), pa.string())
# Reading through a gap of up to this size is cheaper than issuing another request.
_MAX_RANGE_GAP_BYTES = 2**16


def list_archives(spark: SparkSession, location: str) -> DataFrame:
    """List the ``archive`` paths in the directory's catalog, or its ``*.wacz`` files if it has no catalog."""
    if Folder(spark, location).names(CATALOG):
        catalog = spark.read.schema("name string").parquet(f"{location}/{CATALOG}")
        return catalog.select(F.concat(F.lit(f"{location}/"), "name").alias("archive"))
    return spark.read.load(location, "binaryFile", pathGlobFilter="*.wacz").selectExpr(
        "path AS archive"
    )


def read_index(archives: DataFrame) -> DataFrame:
    """Return each record's ``archive``, byte range (``start`` and ``length``) and index metadata.

    The metadata columns are ``url``, ``timestamp``, ``mime``, ``status`` and ``digest``. An archive may have multiple
    indexes, each stored, deflated or gzipped.
    """
    partitioned = archives.select("archive").repartition(
        get_shuffle_partitions(archives.sparkSession), "archive"
    )
    entries = (
        partitioned.mapInArrow(
            _read_index_lines,
            "archive string, members map<string, array<long>>, lines array<string>",
        )
        .withColumn("line", F.explode("lines"))
        .filter("trim(line) <> '' AND NOT startswith(line, '!')")
        .withColumn(
            "entry",
            F.from_json(
                F.expr("substring(line, instr(line, ' {'))"), _INDEX_ENTRY_SCHEMA
            ),
        )
        .withColumn("member", F.expr("members[entry.filename]"))
        .withColumns(
            {
                "offset": F.expr("bigint(entry.offset)"),
                "length": F.expr("bigint(entry.length)"),
            }
        )
    )
    start_expr = """IF(offset >= 0 AND length > 0 AND offset + length <= member[1], member[0] + offset,
                  raise_error(archive || ': the index points outside its WARC files in ' || line)) AS start"""
    timestamp_expr = "get(split(line, ' ', 3), 1) AS timestamp"
    return entries.selectExpr(
        "archive",
        start_expr,
        "length",
        "entry.url",
        timestamp_expr,
        "entry.mime",
        "entry.status",
        "entry.digest",
    )


def read_records(index: DataFrame, stretch_bytes: int = 2 * 2**20) -> DataFrame:
    """Fetch the records referenced by :func:`read_index` rows, reading each ``stretch_bytes`` file split in one task.

    Returns ``record_type``, ``record_id``, ``url``, ``refers_to`` (a record id), all WARC ``fields`` keyed by
    lowercase name, ``http_header`` and ``payload`` (null for revisits). Records are never truncated.
    """
    byte_ranges = index.select(
        "archive", F.expr(f"start div {stretch_bytes} AS stretch"), "start", "length"
    )
    partitioned = byte_ranges.repartition(
        get_shuffle_partitions(index.sparkSession), "archive", "stretch"
    )
    records = partitioned.sortWithinPartitions("archive", "start").mapInArrow(
        _fetch_records, "fields map<string, string>, http_header string, payload binary"
    )
    return records.selectExpr(
        "fields['warc-type'] AS record_type",
        "fields['warc-record-id'] AS record_id",
        "fields['warc-target-uri'] AS url",
        "fields['warc-refers-to'] AS refers_to",
        "fields",
        "http_header",
        "IF(fields['warc-type'] = 'revisit', NULL, payload) AS payload",
    )


def page_manifest(records: DataFrame) -> DataFrame:
    """Build a manifest with one row per response or revisit record, including duplicates.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``. Size and SHA-256 are
    computed from the payloads as read. A revisit inherits both from its original response, and ``refers_to`` is that
    response's page id; all three are null if the response is not in ``records``.
    """
    metadata = stored(
        records.filter("record_type IN ('response', 'revisit')").selectExpr(
            "try_cast(fields['warc-page-id'] AS BIGINT) AS page_id",
            "bigint(length(payload)) AS payload_bytes",
            "sha2(payload, 256) AS payload_digest",
            "record_type",
            "record_id",
            "refers_to AS original_id",
        )
    )
    responses, revisits = (
        metadata.filter(F.col("record_type") == warc_type)
        for warc_type in ("response", "revisit")
    )
    payload_cols = ["payload_bytes", "payload_digest"]
    originals = responses.selectExpr(
        "record_id AS original_id", "page_id AS refers_to", *payload_cols
    )
    originals = originals.join(
        revisits.select("original_id").distinct(), "original_id", "left_semi"
    )
    resolved = lookup_join(
        revisits.drop(*payload_cols),
        originals.dropDuplicates(["original_id"]),
        "original_id",
        ["record_id"],
    )
    manifest = responses.unionByName(resolved, allowMissingColumns=True)
    return manifest.select("page_id", *payload_cols, "record_type", "refers_to")


@contextmanager
def _open_archive(archive: str) -> Iterator[pa.NativeFile]:
    fs, path = arrow_file_system(archive)
    try:
        with fs.open_input_file(path) as file:
            yield file
    except (ArchiveError, zlib.error) as error:
        raise ArchiveError(f"{archive}: {error}") from None


def _read_index_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batches of index lines, along with the offset and size of each WARC file in their archive."""
    for archive in (
        archive for batch in batches for archive in batch["archive"].to_pylist()
    ):
        with _open_archive(archive) as file:
            members = read_directory(file)
            warcs = {
                match[1]: member
                for member in members
                if (match := _WARC_MEMBER.fullmatch(member.name))
            }
            indexes = [
                member for member in members if _INDEX_MEMBER.fullmatch(member.name)
            ]
            if not indexes:
                raise ArchiveError("there is no index")
            if any(member.method != STORED for member in warcs.values()):
                raise ArchiveError(
                    "a WARC file is compressed by ZIP, so its records can't be read by range"
                )
            warc_ranges = [
                (name, [member.data_offset(file), member.size])
                for name, member in warcs.items()
            ]
            row = {
                "archive": [archive],
                "members": pa.array(
                    [warc_ranges], pa.map_(pa.string(), pa.list_(pa.int64()))
                ),
            }
            for index in indexes:
                chunks = index.chunks(file)
                for lines in _split_lines(
                    _decompress_gzip(chunks) if index.name.endswith(".gz") else chunks
                ):
                    yield pa.record_batch(
                        row | {"lines": pa.array([lines], pa.list_(pa.string()))}
                    )


def _decompress_gzip(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Decompress a stream of concatenated gzip members, the format used by compressed indexes."""
    decompressor = zlib.decompressobj(GZIP_WBITS)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
            decompressor = (
                zlib.decompressobj(GZIP_WBITS) if decompressor.eof else decompressor
            )


def _split_lines(chunks: Iterable[bytes]) -> Iterator[list[bytes]]:
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield lines
    yield [partial_line]


def _fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fetch and parse records, coalescing nearby byte ranges into a single read."""
    for batch in batches:
        archives = batch["archive"].dictionary_encode()
        starts = batch["start"].to_numpy()
        ends = starts + batch["length"].to_numpy()
        range_ids = np.append(0, starts[1:] - ends[:-1] > _MAX_RANGE_GAP_BYTES).cumsum()
        group_offsets = run_offsets(
            archives.indices.to_numpy(), batch["stretch"].to_numpy(), range_ids
        )
        for lo, hi in zip(group_offsets[:-1], group_offsets[1:]):
            bounds = np.column_stack([starts[lo:hi], ends[lo:hi]]) - starts[lo]
            with _open_archive(archives[lo].as_py()) as file:
                data = file.read_at(bounds.max(), starts[lo])
                fields, headers, payloads = zip(
                    *(unpack_record(data[start:end]) for start, end in bounds.tolist())
                )
            columns = [
                pa.array(fields, _HEADER_FIELDS_TYPE),
                pa.array(headers, pa.string()),
                pa.array(payloads, pa.binary()),
            ]
            yield pa.record_batch(columns, ["fields", "http_header", "payload"])
