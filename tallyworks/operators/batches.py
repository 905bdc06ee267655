"""Find the rows of a large table that match a batch's keys, without shuffling the whole table."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.joins import join_null_safe
from tallyworks.operators.key_filter import KeyBloomFilter
from tallyworks.operators.sizing import get_broadcast_threshold

_ROW_OVERHEAD_BYTES = 16


class BatchKeys:
    """The key columns of a batch, with their size and min/max bounds computed once.

    The bounds are pushed down to the Parquet scan to skip row groups outside them, such as those with older orders
    or timestamps. Small key sets are also broadcast. For larger ones a Bloom filter is broadcast instead, so that
    one old key in a large batch does not cause a shuffle of the entire history.
    """

    def __init__(self, keys: DataFrame):
        self._keys = keys
        # Collect the bounds as strings to avoid converting wall-clock timestamps through Python's time zone.
        bounds = (
            F.array(F.min(column), F.max(column)).cast("array<string>")
            for column in keys.columns
        )
        row_bytes = F.octet_length(F.concat_ws("", *keys.columns)) + _ROW_OVERHEAD_BYTES
        total_bytes, *self._ranges = keys.agg(F.sum(row_bytes), *bounds).first()
        self._are_few = (total_bytes or 0) <= get_broadcast_threshold(keys.sparkSession)

    def matching(self, table: DataFrame) -> DataFrame:
        """Return exactly the rows that match a batch key. Assumes the table has few rows per key."""
        if self._are_few:
            return join_null_safe(
                self._in_range(table),
                F.broadcast(self._keys),
                self._keys.columns,
                "left_semi",
            )
        return join_null_safe(
            self.near(table), self._keys.distinct(), self._keys.columns, "left_semi"
        )

    def near(self, table: DataFrame) -> DataFrame:
        """Return all matching rows, possibly with false positives. Never shuffles, so hot keys are safe."""
        return (
            self.matching(table)
            if self._are_few
            else self._filter.passing(self._in_range(table))
        )

    @cached_property
    def _filter(self) -> KeyBloomFilter:
        return KeyBloomFilter(self._keys)

    def _in_range(self, table: DataFrame) -> DataFrame:
        for field, bounds in zip(self._keys.schema, self._ranges):
            low, high = (F.lit(bound).cast(field.dataType) for bound in bounds)
            table = table.filter(
                F.isnull(field.name) | F.col(field.name).between(low, high)
            )
        return table
