"""Cleaning of short user-entered strings, such as names and categories."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_label(label: Column | str) -> Column:
    """Trim surrounding spaces, returning null if the result is empty. Case and accents are preserved."""
    trimmed = F.trim(label)
    return F.when(trimmed != "", trimmed)
