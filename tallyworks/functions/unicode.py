"""Unicode-aware text normalization and tokenization."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# A run of letters, marks and numbers, or any other single non-space character.
_TOKEN = r"(?:[\p{L}\p{M}\p{N}]++|[^ ])"
# Text uses several times more memory as Python strings, so limit how many values are converted at once.
_NFC_BATCH_SIZE = 64


def collapse_whitespace(text: Column | str) -> Column:
    """Collapse each run of Unicode whitespace to a single space and trim both ends."""
    # The pattern skips single spaces, by far the most common case.
    return F.trim(
        F.regexp_replace(text, r"\p{IsWhite_Space}(?:\p{IsWhite_Space}++|(?<! ))", " ")
    )


def drop_invisible(text: Column | str) -> Column:
    """Remove control and format characters other than whitespace."""
    return F.regexp_replace(text, r"[\p{Cc}\p{Cf}&&\P{IsWhite_Space}]", "")


def normalize_nfc(text: Column | str) -> Column:
    """Apply Unicode NFC normalization with a UDF, since Spark has no built-in function for it."""

    @F.arrow_udf("string")
    def compose(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(list(_iter_nfc_batches(texts)))

    return compose(text)


def tokens(text: Column | str) -> Column:
    """Tokenize text into words and punctuation marks. Whitespace must already be collapsed."""
    return F.regexp_extract_all(text, F.lit(_TOKEN), 0)


def spaced_tokens(text: Column | str) -> Column:
    """Tokenize like :func:`tokens`, but keep leading spaces so that concatenating the tokens restores the text."""
    return F.regexp_extract_all(text, F.lit(f" ?{_TOKEN}"), 0)


def _iter_nfc_batches(texts: pa.Array) -> Iterator[pa.Array]:
    for start in range(0, max(len(texts), 1), _NFC_BATCH_SIZE):
        values = texts.slice(start, _NFC_BATCH_SIZE).to_pylist()
        yield pa.array(
            [value and unicodedata.normalize("NFC", value) for value in values],
            texts.type,
        )
