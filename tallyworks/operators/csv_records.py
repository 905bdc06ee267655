"""Validate and profile CSV lines from a landing table with ``line_no`` and ``raw_line`` columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, NumericType, StructType

from tallyworks.functions.csv import (
    ANY_FIELD,
    MISSING_VALUES,
    nullable_field_pattern,
    is_valid_record,
    parse_fields,
)
from tallyworks.operators.columns import with_column_evaluated_once

# Numeric formats: integers accepted for any integral column, integers that fit a bigint, and decimals.
_INT_PATTERN = "-?[0-9]{1,9}"
_LONG_PATTERN = "-?[0-9]{1,18}"
_DECIMAL_PATTERN = r"-?[0-9]+\.[0-9]+"


def parse_records(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse lines into the schema's string and numeric columns and add a ``status``, skipping headers and empty lines.

    ``bad_shape`` means a wrong field count or malformed quoting. ``bad_number`` means a numeric field is neither
    valid for its type nor missing. Only ``ok`` records have parsed values. Fields are never trimmed.
    """
    line = F.col("raw_line")
    status = (
        F.when(
            is_valid_record(line, [_field_pattern(field.dataType) for field in schema]),
            "ok",
        )
        .when(is_valid_record(line, [ANY_FIELD] * len(schema)), "bad_number")
        .otherwise("bad_shape")
    )
    records_df = with_column_evaluated_once(
        lines_df.filter("line_no <> 1 AND raw_line <> ''"), "status", status
    )
    fields = F.transform(
        parse_fields(line),
        lambda value: F.when(~value.isin(list(MISSING_VALUES)), value),
    )
    casts = (
        f"CAST(get(_texts, {i}) AS {f.dataType.simpleString()}) AS `{f.name}`"
        for i, f in enumerate(schema)
    )
    return records_df.withColumn(
        "_texts", F.when(F.col("status") == "ok", fields)
    ).selectExpr("* EXCEPT (_texts)", *casts)


def infer_columns(lines_df: DataFrame, n_columns: int, id_col: str) -> DataFrame:
    """Infer column names from the first header and column types from the values in all well-formed records.

    As in common DataFrame libraries, a column with no values defaults to ``double``.
    """
    line = F.col("raw_line")
    kind_expr = rf"""
        CASE WHEN line_no = 1 THEN 'header'
             WHEN field IN {MISSING_VALUES} THEN 'missing'
             WHEN field RLIKE r'\A{_LONG_PATTERN}\z' THEN 'integer'
             WHEN field RLIKE r'\A{_DECIMAL_PATTERN}\z' THEN 'decimal'
             ELSE 'text' END"""
    value_kinds = ("missing", "integer", "decimal", "text")
    cells_df = lines_df.filter(is_valid_record(line, [ANY_FIELD] * n_columns)).select(
        id_col, "line_no", F.posexplode(parse_fields(line)).alias("position", "field")
    )
    positions_df = lines_df.sparkSession.range(n_columns, numPartitions=1).selectExpr(
        "int(id) AS position"
    )
    names_df = (
        cells_df.filter("line_no = 1")
        .groupBy("position")
        .agg(F.min_by("field", id_col).alias("column_name"))
    )
    counts_df = (
        cells_df.withColumn("kind", F.expr(kind_expr))
        .groupBy("position")
        .agg(
            *(F.expr(f"count_if(kind = '{kind}') AS n_{kind}") for kind in value_kinds)
        )
    )
    return (
        positions_df.join(F.broadcast(names_df), "position", "left")
        .join(F.broadcast(counts_df), "position", "left")
        .fillna(0)
        .selectExpr(
            "position + 1 AS column_no",
            "column_name",
            "IF(n_text > 0, 'string', IF(n_integer > 0 AND n_decimal = 0, 'bigint', 'double')) AS inferred_type",
            *(f"n_{kind}" for kind in value_kinds),
        )
    )


def _field_pattern(data_type: DataType) -> str:
    if isinstance(data_type, IntegralType):
        return nullable_field_pattern(_INT_PATTERN)
    return (
        nullable_field_pattern(f"{_LONG_PATTERN}|{_DECIMAL_PATTERN}")
        if isinstance(data_type, NumericType)
        else ANY_FIELD
    )
