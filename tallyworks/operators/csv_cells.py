"""Parse landed CSV lines without a declared schema, inferring the header and column types per file.

Lines are joined to their file's header and types before being exploded into cells, so cells are never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.csv import (
    BOOLEAN_PATTERN,
    NA_VALUES,
    NUMBER_PATTERN,
    INTEGER_PATTERN,
    is_well_quoted,
    parse_fields,
)
from tallyworks.operators.columns import with_column_evaluated_once
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.sizing import freeze
from tallyworks.workspace import materialize

# Bit flags for the non-string types a value can have, in order of precedence.
_TYPE_BITS = {"bigint": 1, "double": 2, "boolean": 4}


@dataclass(frozen=True)
class CsvFiles:
    """Per-file ``headers`` and data ``lines``. Each line has either parsed ``fields`` or a rejection ``reason``."""

    headers: DataFrame
    lines: DataFrame

    @classmethod
    def of(cls, lines_df: DataFrame) -> CsvFiles:
        """Parse rows of ``line_id``, ``file_name``, ``line_no`` and ``raw_line``, skipping blank lines.

        A file's header is its first line with valid quoting, ordered by line number and then ID.
        """
        line = F.col("raw_line")
        lines_df = lines_df.select(
            "line_id", "file_name", "line_no", "raw_line"
        ).filter(F.trim(line) != "")
        first_line = F.min(F.struct("line_no", "line_id", "raw_line"))
        headers_df = freeze(
            lines_df.filter(is_well_quoted(line))
            .groupBy("file_name")
            .agg(first_line.alias("first"))
            .select("file_name", "first.*")
            .select(
                "file_name",
                F.col("line_id").alias("header_id"),
                parse_fields(line).alias("names"),
            )
        )
        widths_df = headers_df.selectExpr(
            "file_name", "header_id", "size(names) AS width"
        )
        fields = F.when(is_well_quoted(line), parse_fields(line))
        parsed_df = with_column_evaluated_once(
            lookup_join(lines_df, widths_df, "file_name", ["line_id"]), "fields", fields
        )
        reason = F.when(F.isnull("fields"), "bad_quotes").when(
            F.size("fields") > F.col("width"), "too_many_fields"
        )
        validated_df = parsed_df.filter(
            "line_id IS DISTINCT FROM header_id"
        ).withColumn("reason", reason)
        payload_exprs = (
            "IF(reason IS NULL, NULL, raw_line) AS raw_line",
            "IF(reason IS NULL, fields, NULL) AS fields",
        )
        return cls(
            headers_df,
            materialize(
                validated_df.selectExpr(
                    "line_id", "file_name", "line_no", *payload_exprs, "reason"
                )
            ),
        )

    def rejected(self) -> DataFrame:
        """Return lines with misplaced or unclosed quotes, or with more fields than their header."""
        return self.lines.filter("reason IS NOT NULL").drop("fields")

    def schemas(self) -> DataFrame:
        """Infer the narrowest type for each column of each file. Columns with no values default to ``double``."""
        values_df = self.lines.select(
            "file_name", F.posexplode("fields").alias("position", "value")
        )
        type_masks_df = (
            values_df.filter(~F.col("value").isin(list(NA_VALUES)))
            .groupBy("file_name", "position")
            .agg(F.bit_and(_compatible_types(F.col("value"))).alias("fits"))
        )
        candidate_types = (
            F.when(F.col("fits").bitwiseAND(bit) > 0, dtype)
            for dtype, bit in _TYPE_BITS.items()
        )
        inferred_type = F.when(F.isnull("fits"), "double").otherwise(
            F.coalesce(*candidate_types, F.lit("string"))
        )
        return (
            self.headers.select(
                "file_name", F.posexplode("names").alias("position", "column_name")
            )
            .join(type_masks_df, ["file_name", "position"], "left")
            .withColumn("inferred_type", inferred_type)
            .selectExpr(
                "file_name", "position + 1 AS column_no", "column_name", "inferred_type"
            )
        )

    def cells(self, schemas_df: DataFrame) -> DataFrame:
        """Return one row per valid record and column in its file's :meth:`schemas`, with the value in ``<type>_value``.

        Missing values and fields absent from short records are null. Strings are never trimmed.
        """
        columns = F.collect_list(
            F.struct("column_no", "column_name", "inferred_type")
        ).alias("columns")
        valid_df = self.lines.filter("reason IS NULL").select(
            "line_id", "file_name", "fields"
        )
        raw_value = F.get("fields", F.col("column_no") - 1)
        typed_values = (
            F.when(F.col("inferred_type") == dtype, F.col("value"))
            .cast(dtype)
            .alias(f"{dtype}_value")
            for dtype in (*_TYPE_BITS, "string")
        )
        return (
            lookup_join(
                valid_df,
                freeze(schemas_df.groupBy("file_name").agg(columns)),
                "file_name",
                ["line_id"],
            )
            .select("line_id", "file_name", "fields", F.inline("columns"))
            .withColumn("value", F.when(~raw_value.isin(list(NA_VALUES)), raw_value))
            .select(
                "line_id",
                "column_no",
                "file_name",
                "column_name",
                "inferred_type",
                *typed_values,
            )
        )


def _compatible_types(value: Column) -> Column:
    """Return a bitmask of compatible types. Check by regex first, as a failed ``try_cast`` has exception overhead."""
    is_bigint = value.rlike(INTEGER_PATTERN) & value.try_cast("bigint").isNotNull()
    return (
        F.when(is_bigint, _TYPE_BITS["bigint"] | _TYPE_BITS["double"])
        .when(value.rlike(NUMBER_PATTERN), _TYPE_BITS["double"])
        .when(value.rlike(BOOLEAN_PATTERN), _TYPE_BITS["boolean"])
        .otherwise(0)
    )
