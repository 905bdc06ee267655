"""Strict parsing of individual CSV records.

Spark's built-in parser repairs misplaced quotes, which would let malformed records through.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings treated as missing values.
MISSING_VALUES = ("", "NA", "N/A", "null", "None")

# Missing-value markers written by spreadsheets and dataframe libraries.
NA_VALUES = (
    *(
        "",
        "NA",
        "N/A",
        "n/a",
        "<NA>",
        "#NA",
        "#N/A",
        "#N/A N/A",
        "NULL",
        "null",
        "None",
    ),
    *("NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"),
)

# Type inference patterns for values with no declared type.
INTEGER_PATTERN = r"\A *[-+]?[0-9]+ *\z"
NUMBER_PATTERN = r"\A *[-+]?([0-9]++\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)? *\z"
BOOLEAN_PATTERN = r"\A(?i:true|false)\z"

# An RFC 4180 field. Possessive quantifiers prevent backtracking, so a line of any length matches in a single pass.
ANY_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'
# Like ANY_FIELD, but also allows line-break characters outside quotes.
_LENIENT_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
# Like _LENIENT_FIELD, but also allows quotes inside an unquoted field, e.g. 5" disk
_LOOSE_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'


def nullable_field_pattern(value_pattern: str) -> str:
    """Build a regex for an optionally quoted field that is a missing value or matches ``value_pattern``."""
    content = "|".join([value_pattern, *map(re.escape, MISSING_VALUES)])
    return f'(?:{content}|"(?:{content})")'


def is_valid_record(line: Column, fields: Sequence[str]) -> Column:
    """Check that the line has exactly one matching field per pattern in ``fields``, in order."""
    return line.rlike(rf"\A{','.join(fields)}\z")


def is_well_quoted(line: Column, allow_bare_quotes: bool = False) -> Column:
    """Check that the line has no misplaced or unclosed quotes, regardless of its field count."""
    field_pattern = _LOOSE_FIELD if allow_bare_quotes else _LENIENT_FIELD
    return ~line.contains('"') | line.rlike(
        rf"\A{field_pattern}(?:,{field_pattern})*+\z"
    )


def parse_fields(line: Column) -> Column:
    """Split a line accepted by :func:`is_valid_record` or :func:`is_well_quoted` into unquoted fields."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_LOOSE_FIELD}),")
    )
    return F.when(line.contains('"'), F.transform(quoted_fields, unquote)).otherwise(
        F.split(line, ",")
    )
