"""A Bloom filter in Spark SQL that prunes wide rows with no possible match before a join's shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.sizing import get_broadcast_threshold
from tallyworks.workspace import materialize

_BYTES_PER_BLOCK, _BITS_PER_KEY = 16, 4


class KeyBloomFilter:
    """A blocked Bloom filter that tests whether rows may match one of the given keys. Null is treated as a value.

    Each key sets four bits in one 64-bit block (Putze, Sanders and Singler 2007). The block count depends on the
    session's broadcast threshold, not on the keys, and only non-empty blocks are broadcast. With five million keys,
    the default 10 MB rejects 96% of non-matching rows. More keys raise the false positive rate until every row
    passes, but there are never false negatives.
    """

    def __init__(self, keys: DataFrame):
        self._fields = keys.schema.fields
        self._n_blocks = get_broadcast_threshold(keys.sparkSession) // _BYTES_PER_BLOCK
        self._blocks = None
        if self._n_blocks > 0:
            block_id, mask = self._place()
            self._blocks = materialize(
                keys.groupBy(block_id.alias("_block")).agg(
                    F.bit_or(mask).alias("_bits")
                )
            )

    def passing(self, df: DataFrame) -> DataFrame:
        """Return the rows that may match a key, without a shuffle. Key columns are resolved by name."""
        return df if self._blocks is None else self._tested(df, "left_semi")

    def rejected(self, df: DataFrame) -> DataFrame:
        """Return the rows the filter rules out, the exact complement of :meth:`passing`."""
        return df.limit(0) if self._blocks is None else self._tested(df, "left_anti")

    def _tested(self, df: DataFrame, how: str) -> DataFrame:
        (block_id, mask), blocks = self._place(), F.broadcast(self._blocks)
        return df.join(
            blocks,
            (blocks["_block"] == block_id) & (blocks["_bits"].bitwiseAND(mask) == mask),
            how,
        )

    def _place(self) -> tuple[Column, Column]:
        """Return a key's block ID and bit mask. Hashes are type-dependent, so cast to the filter's key types first."""
        key_hash = F.xxhash64(
            *(
                F.col(f"`{field.name}`").try_cast(field.dataType)
                for field in self._fields
            )
        )
        mask = F.lit(0).cast("long")
        for i in range(_BITS_PER_KEY):
            bit_position = (
                F.shiftrightunsigned(key_hash, 6 * i).bitwiseAND(63).cast("int")
            )
            mask = mask.bitwiseOR(
                F.call_function("shiftleft", F.lit(1).cast("long"), bit_position)
            )
        return F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % self._n_blocks, mask
