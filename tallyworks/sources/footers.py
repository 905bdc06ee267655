"""Validate every Parquet file of a table against the declared schema, reading only the footers.

Spark infers a table's schema from one file, and silently reads a column as null in files that lack it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import PySparkTypeError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from tallyworks.operators.sizing import create_local_df
from tallyworks.sources.files import (
    FileTailReader,
    arrow_can_open,
    read_tail_with_arrow,
)

# Maximum number of schema errors listed in an exception or log message.
MAX_REPORTED_ERRORS = 20
# Reading up to this many footers sequentially on the driver is faster than launching a Spark job.
FOOTERS_WITHOUT_JOB = 32

_FOOTERS_PER_TASK = 256
_ERRORS_SCHEMA = (
    "file_name string, column_name string, fault string, declared string, stored string"
)
# A Parquet file ends with the length of its footer and four magic bytes.
_TRAILER_BYTES, _USUAL_FOOTER_BYTES = 8, 2**14


class SchemaError(ValueError):
    """A stored table is missing a declared column or has a column type mismatch."""


def input_files(table: DataFrame) -> list[str]:
    """Return the DataFrame's input files, fetched in a single JVM call instead of one call per file."""
    joined_uris = getattr(
        table.sparkSession._jvm, "org.apache.hadoop.util.StringUtils"
    ).join("\n", table._jdf.inputFiles())
    return sorted(unquote(uri) for uri in joined_uris.split("\n") if uri)


def find_schema_errors(
    spark: SparkSession, files: Sequence[str], schema: StructType
) -> DataFrame:
    """Return ``file_name``, ``column_name``, ``fault``, and the ``declared`` and ``stored`` types for each error.

    ``fault`` is ``missing`` or ``type`` for a column, or ``unreadable`` for a whole file. Columns are matched by name;
    order, nullability and undeclared columns are ignored. Executors read the footers with PyArrow. Short file lists,
    and files on a file system that only Spark can open, are read sequentially on the driver.
    """
    declared_types = {field.name: field.dataType.simpleString() for field in schema}
    if len(files) <= FOOTERS_WITHOUT_JOB or not arrow_can_open(files[0]):
        reader = FileTailReader(spark)
        return create_local_df(
            spark,
            [
                row
                for file in files
                for row in _check_file_schema(file, reader.read, declared_types)
            ],
            _ERRORS_SCHEMA,
        )

    def check_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            errors = [
                row
                for file in batch[0].to_pylist()
                for row in _check_file_schema(
                    file, read_tail_with_arrow, declared_types
                )
            ]
            if errors:
                yield pa.record_batch(
                    [pa.array(column, pa.string()) for column in zip(*errors)],
                    column_names,
                )

    column_names = StructType.fromDDL(_ERRORS_SCHEMA).names
    files_df = create_local_df(spark, zip(files), "file_name string")
    return files_df.repartition(-(-len(files) // _FOOTERS_PER_TASK)).mapInArrow(
        check_partition, _ERRORS_SCHEMA
    )


def format_schema_errors(errors_df: DataFrame) -> list[str]:
    """Format up to ``MAX_REPORTED_ERRORS`` rows from :func:`find_schema_errors` as messages."""
    return [
        (
            f"{column} should be {declared} but is {stored or error_type} in {file}"
            if column
            else f"{file} is no Parquet file"
        )
        for file, column, error_type, declared, stored in errors_df.take(
            MAX_REPORTED_ERRORS
        )
    ]


def require_schema(
    spark: SparkSession, files: Sequence[str], schema: StructType, table: str
) -> None:
    if error_messages := format_schema_errors(find_schema_errors(spark, files, schema)):
        raise SchemaError(
            f"Table {table} does not match its schema: {'; '.join(error_messages)}"
        )


def _check_file_schema(
    file: str, read_tail: Callable[[str, int], bytes], declared_types: Mapping[str, str]
) -> list[tuple]:
    try:
        stored_types = _read_stored_types(partial(read_tail, file))
    except pa.ArrowInvalid:
        return [(file, None, "unreadable", None, None)]
    return [
        (
            file,
            column,
            "type" if column in stored_types else "missing",
            declared_type,
            stored_types.get(column),
        )
        for column, declared_type in declared_types.items()
        if stored_types.get(column) != declared_type
    ]


def _read_stored_types(read_tail: Callable[[int], bytes]) -> dict[str, str]:
    tail = read_tail(_USUAL_FOOTER_BYTES)
    required_bytes = int.from_bytes(tail[-_TRAILER_BYTES:-4], "little") + _TRAILER_BYTES
    if required_bytes > len(tail) and tail.endswith(b"PAR1"):
        tail = read_tail(required_bytes)
    schema = pq.read_metadata(pa.BufferReader(tail)).schema
    # Arrow reads legacy INT96 timestamps as timezone-naive, which would map to timestamp_ntz.
    int96_overrides = {
        column.path: "timestamp" for column in schema if column.physical_type == "INT96"
    }
    return {
        field.name: _to_spark_type_name(field.type)
        for field in schema.to_arrow_schema()
    } | int96_overrides


def _to_spark_type_name(kind: pa.DataType) -> str:
    try:
        return from_arrow_type(kind, prefer_timestamp_ntz=True).simpleString()
    except PySparkTypeError:
        return str(kind)
