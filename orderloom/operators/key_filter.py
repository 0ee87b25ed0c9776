"""Bloom filter for prefiltering rows, without a shuffle, against a key set too large to broadcast."""

import math
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.frames import materialize
from orderloom.operators.joins import broadcast_limit

# Each key sets four bits in one 64-bit word. At four keys per word, the false positive rate is about 1 in 200.
_BITS_PER_KEY = 4
_KEYS_PER_WORD = 4
_WORDS_PER_BLOCK = 16
_BLOCK_BYTES = 192


@dataclass(frozen=True, eq=False)
class KeyFilter:
    """A null-safe Bloom filter that splits rows into `candidates`, which need an exact check, and `others`.

    Its size is capped at the broadcast limit. Exceeding its capacity only raises the false positive rate.
    """

    blocks: DataFrame | None
    block: Column
    may_match: Column

    @classmethod
    def of(cls, keys: DataFrame) -> Self:
        """Build a filter from keys that are cheap to recompute. Duplicates are allowed."""
        required_blocks = max(
            1, math.ceil(keys.count() / (_KEYS_PER_WORD * _WORDS_PER_BLOCK))
        )
        num_blocks = min(
            required_blocks, broadcast_limit(keys.sparkSession) // _BLOCK_BYTES
        )
        if num_blocks < 1:
            return cls(None, F.lit(0), F.lit(True))

        key_hash = F.xxhash64(
            *(F.col(field.name).try_cast(field.dataType) for field in keys.schema)
        )
        bit_indexes = (
            F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
            for i in range(_BITS_PER_KEY)
        )
        mask = reduce(
            lambda acc, x: acc.bitwiseOR(x),
            (_bit_mask(bit_index) for bit_index in bit_indexes),
        )
        word_index = F.pmod(
            F.shiftright(key_hash, 6 * _BITS_PER_KEY), F.lit(_WORDS_PER_BLOCK)
        ).cast("int")
        block_index = F.shiftrightunsigned(key_hash, 32) % num_blocks

        masks_df = keys.select(
            block_index.alias("_block"), word_index.alias("slot"), mask.alias("mask")
        )
        words = (
            F.bit_or(F.when(F.col("slot") == i, F.col("mask")).otherwise(0))
            for i in range(_WORDS_PER_BLOCK)
        )
        blocks_df = materialize(
            masks_df.groupBy("_block").agg(F.array(*words).alias("_words"))
        )
        return cls(
            blocks_df,
            block_index,
            F.get("_words", word_index).bitwiseAND(mask).eqNullSafe(mask),
        )

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key is in the set, plus any false positives."""
        return self._where(df, self.may_match)

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows that are not `candidates` and so definitely do not match."""
        return self._where(df, ~self.may_match)

    def _where(self, df: DataFrame, condition: Column) -> DataFrame:
        if self.blocks is not None:
            df = df.join(
                F.broadcast(self.blocks), self.block == F.col("_block"), "left"
            )
        return df.where(condition).drop("_block", "_words")


def _bit_mask(bit_index: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
