"""Readers for CSV files with a header row, as exported by spreadsheets and other systems.

Columns are resolved against each file's own header and every record's field count is validated, so schema drift
never misaligns or drops values.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyworks.functions.csv import (
    BOOLEAN_PATTERN,
    NA_VALUES,
    NUMBER_PATTERN,
    INTEGER_PATTERN,
)
from tallyworks.operators.columns import with_column_evaluated_once
from tallyworks.operators.ordering import add_row_numbers
from tallyworks.session import run_concurrently
from tallyworks.sources.csv_scan import CsvScan
from tallyworks.sources.footers import MAX_REPORTED_ERRORS, SchemaError
from tallyworks.sources.store import Release, publish

log = logging.getLogger(__name__)

_INFINITY_PATTERN = r"\A *[-+]?(?i:inf|infinity) *\z"
# Name blank headers by position and suffix duplicates, e.g. the second ``a`` becomes ``a.1``.
_UNIQUE_HEADERS_EXPR = """transform(headings, (heading, i) -> IF(heading = '', 'Unnamed: ' || i, concat_ws('.', heading,
    nullif(size(filter(slice(headings, 1, i), earlier -> lower(earlier) = lower(heading))), 0))))"""


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    na_values: Sequence[str] = NA_VALUES,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files with multiple null markers; Spark's built-in reader supports only one.

    Short rows are padded with nulls. Malformed quoting, extra fields and missing ``schema`` columns raise errors that
    identify the file. Without a schema, columns are unioned by name across files, and an extra pass infers
    ``boolean``, ``bigint`` or ``double`` where all of a column's values match. Integers that overflow ``bigint``
    remain strings so that IDs don't lose precision. ``multi_line`` allows line breaks in quoted fields.
    """
    scan = CsvScan.of(spark, path, multi_line)
    headers_df = scan.headers.withColumn("headings", F.expr(_UNIQUE_HEADERS_EXPR))
    col_names = (
        _collect_header_names(headers_df) if schema is None else _fields(schema).names
    )
    headers_df = _resolve_column_positions(headers_df, col_names, F.lower)
    if schema is not None:
        _require_all_columns(headers_df)
    assertion_expr = """assert_true(size(fields) <= size(headings), file_name || ': ' || IF(
        fields IS NULL OR headings IS NULL, 'A row or its header has a misplaced quote: ' || raw_record,
        'A row has a value beyond its last heading: ' || array_join(slice(fields, size(headings) + 1, 9), ',')))"""
    df = scan.rows(headers_df).filter(F.expr(assertion_expr).isNull())
    text_df = df.select(
        *(
            _nullify_na_values(_get_cell(i), na_values).alias(name)
            for i, name in enumerate(col_names)
        )
    )
    col_types = (
        _infer_column_types(text_df)
        if schema is None
        else [field.dataType for field in _fields(schema)]
    )
    return text_df.select(
        *(
            _quoted_col(name).cast(data_type)
            for name, data_type in zip(col_names, col_types)
        )
    )


def load_tables(
    spark: SparkSession,
    folder: str,
    schemas: Mapping[str, str],
    multi_line: bool = False,
) -> dict[str, DataFrame]:
    """Read ``<name>.csv`` (a file or directory) for each named schema, then rename, trim and cast its columns.

    Header matching ignores case and separators, so ``Store Name`` and ``StoreName`` both map to ``store_name``. A
    missing column raises an error. Rows with a failed cast, malformed quoting or extra fields are routed to
    ``<name>_rejected`` as strings, along with ``reject_reason``, ``file_name`` and ``raw_record``.
    """
    tables = {}
    for name, schema in schemas.items():
        scan = CsvScan.of(spark, f"{folder}/{name}.csv", multi_line)
        fields = _fields(schema)
        headers_df = _resolve_column_positions(
            scan.headers, fields.names, _normalize_name
        )
        _require_all_columns(headers_df)
        df = _validate_records(
            scan.rows(headers_df),
            fields,
            lambda cell: _nullify_na_values(F.trim(cell), NA_VALUES),
            pad=True,
        )
        tables[name] = df.filter("fault IS NULL").select("values.*")
        error_cols = "fault.reason AS reject_reason", "file_name", "raw_record"
        tables[f"{name}_rejected"] = df.filter("fault IS NOT NULL").selectExpr(
            "cells.*", *error_cols
        )
    return tables


def load_folder(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    location: str | None,
    key: Sequence[str] = (),
) -> Release:
    """Load all RFC 4180 files in a directory without normalizing their values, and publish three tables.

    * ``records``: valid records. Only empty fields become null, and undeclared columns are ignored.
    * ``quarantine``: invalid records, with their ``key`` columns where parseable, ``file_name``, ``raw_record``,
      ``reason``, and a ``status`` of ``missing_column``, ``bad_quotes``, ``bad_shape`` or ``bad_value``.
    * ``refused_files``: files whose header omits or duplicates declared columns, listed in ``missing_columns``.

    Each run overwrites all three atomically, so reruns are idempotent and an interrupted run changes nothing.
    """
    scan = CsvScan.of(spark, folder, multi_line=True)
    fields = _fields(schema)
    headers_df = _resolve_column_positions(scan.headers, fields.names, _normalize_name)
    validate = partial(
        _validate_records,
        fields=fields,
        clean=lambda cell: _nullify_na_values(cell, [""]),
        pad=False,
    )
    rejection_expr = "IF(fault IS NULL, NULL, struct(fault.status, fault.reason, file_name, raw_record)) AS rejection"
    df = scan.materialize_rows(headers_df, validate, ["values", rejection_expr])
    rejected_df = df.filter("rejection IS NOT NULL").select(
        *(F.col("values")[c].alias(c) for c in key), "rejection.*"
    )
    with publish(spark, location) as release:
        *_, rejected_files_df = run_concurrently(
            spark,
            lambda: release.write(
                "records", df.filter("rejection IS NULL").select("values.*")
            ),
            lambda: release.write("quarantine", rejected_df),
            lambda: release.write("refused_files", _get_rejected_files(headers_df)),
        )
    for error in _format_header_errors(rejected_files_df):
        log.warning("Refused: %s", error)
    return release


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read uploaded files as raw lines with the ``student_csv_lines`` schema, preserving malformed lines.

    ``line_id`` is a hash of the file path and line number, so it remains stable as files are added.
    """
    lines_df = spark.read.text(path).selectExpr(
        "_metadata.file_path AS file_name",
        "CAST(_metadata.file_modification_time AS TIMESTAMP_NTZ) AS received_at",
        "value AS raw_line",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS place",
    )
    return add_row_numbers(lines_df, ["block", "place"], by=["file_name"]).selectExpr(
        "xxhash64(file_name, row_no) AS line_id",
        "file_name",
        "int(row_no) AS line_no",
        "received_at",
        "raw_line",
    )


def _fields(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _collect_header_names(headers_df: DataFrame) -> list[str]:
    """Return the distinct column names across files, keeping the order and case of their first occurrence."""
    exploded_df = headers_df.select(
        "file_name", F.posexplode("headings").alias("position", "heading")
    )
    first_seen_df = exploded_df.groupBy(F.lower("heading")).agg(
        F.min(F.struct(*exploded_df.columns))
    )
    return [row.heading for row in sorted(row for _, row in first_seen_df.collect())]


def _resolve_column_positions(
    headers_df: DataFrame,
    col_names: Sequence[str],
    normalize: Callable[[Column], Column],
) -> DataFrame:
    """Add each file's ``positions`` for ``col_names``, listing absent or duplicate names in ``missing_columns``."""
    header_names = F.col("spelled")
    expected_names = F.lit(list(col_names)).cast("array<string>")

    def find_position(name: Column) -> Column:
        is_unique = (
            F.size(F.array_remove(header_names, normalize(name)))
            == F.size(header_names) - 1
        )
        return F.when(
            is_unique, F.array_position(header_names, normalize(name)).cast("int") - 1
        )

    return (
        headers_df.withColumn(
            "spelled", F.transform("headings", lambda name: normalize(name))
        )
        .withColumn("positions", F.transform(expected_names, find_position))
        .withColumn(
            "missing_columns",
            F.filter(expected_names, lambda _, i: F.get("positions", i).isNull()),
        )
        .drop("spelled")
    )


def _get_rejected_files(headers_df: DataFrame) -> DataFrame:
    return headers_df.filter("size(missing_columns) > 0").select(
        "file_name", "missing_columns"
    )


def _format_header_errors(rejected_files_df: DataFrame) -> list[str]:
    sample_rows = rejected_files_df.take(MAX_REPORTED_ERRORS)
    return [
        f"{file} has no heading for {', '.join(columns)}, or more than one"
        for file, columns in sample_rows
    ]


def _require_all_columns(headers_df: DataFrame) -> None:
    if errors := _format_header_errors(_get_rejected_files(headers_df)):
        raise SchemaError("; ".join(errors))


def _validate_records(
    rows: DataFrame, fields: StructType, clean: Callable[[Column], Column], pad: bool
) -> DataFrame:
    """Add the declared columns as string ``cells`` and typed ``values``, and the first error, if any, as ``fault``."""

    def build_check(condition: Column, status: str, reason: Column | str) -> Column:
        return F.when(
            condition,
            F.struct(F.lit(status).alias("status"), F.lit(reason).alias("reason")),
        )

    cells = F.col("cells")
    values = F.col("values")
    field_count_diff = F.size("fields") - F.size("headings")
    missing_message = F.expr(
        "'no heading for ' || coalesce(array_join(missing_columns, ', '), 'any column')"
    )
    checks = [
        build_check(
            F.expr("size(missing_columns) IS DISTINCT FROM 0"),
            "missing_column",
            missing_message,
        ),
        build_check(F.isnull("fields"), "bad_quotes", "a quote is misplaced"),
        build_check(field_count_diff > 0, "bad_shape", "too many values"),
        build_check((field_count_diff < 0) & (not pad), "bad_shape", "too few values"),
    ]
    for field in fields:
        cast_failed = cells[field.name].isNotNull() & values[field.name].isNull()
        checks.append(
            build_check(
                cast_failed,
                "bad_value",
                f"{field.name} is not a valid {field.dataType.simpleString()}",
            )
        )
    text_struct = F.struct(
        *(clean(_get_cell(i)).alias(name) for i, name in enumerate(fields.names))
    )
    typed_struct = F.struct(
        *(
            cells[field.name].try_cast(field.dataType).alias(field.name)
            for field in fields
        )
    )
    for name, column in {
        "cells": text_struct,
        "values": typed_struct,
        "fault": F.coalesce(*checks),
    }.items():
        rows = with_column_evaluated_once(rows, name, column)
    return rows


def _get_cell(index: int) -> Column:
    return F.expr(f"get(fields, positions[{index}])")


def _quoted_col(name: str) -> Column:
    return F.col(f"`{name.replace('`', '``')}`")


def _nullify_na_values(cell: Column, na_values: Sequence[str]) -> Column:
    return F.when(~cell.isin(list(na_values)), cell)


def _normalize_name(name: Column) -> Column:
    return F.lower(F.regexp_replace(name, r"[^\p{L}\p{N}]", ""))


def _infer_column_types(text_df: DataFrame) -> list[str]:
    """Infer column types by regex. A failed ``try_cast`` throws internally, which is about 100x more expensive."""
    cells_df = text_df.select(
        F.posexplode(F.array("*")).alias("position", "value")
    ).dropna()
    type_expr = f"""
        CASE WHEN value RLIKE r'{INTEGER_PATTERN}' THEN
                  IF(length(value) <= 18 OR try_cast(value AS BIGINT) IS NOT NULL, 'bigint', 'overlong')
             WHEN value RLIKE r'{NUMBER_PATTERN}|{_INFINITY_PATTERN}' THEN 'double'
             WHEN value RLIKE r'{BOOLEAN_PATTERN}' THEN 'boolean'
             ELSE 'string' END"""
    types_by_position = dict(
        cells_df.groupBy("position").agg(F.collect_set(F.expr(type_expr))).collect()
    )
    return [
        _common_type(set(types_by_position.get(i, ["double"])))
        for i in range(len(text_df.columns))
    ]


def _common_type(types: set[str]) -> str:
    if types in ({"bigint"}, {"boolean"}):
        return types.pop()
    return (
        "double"
        if "double" in types and types <= {"bigint", "overlong", "double"}
        else "string"
    )
