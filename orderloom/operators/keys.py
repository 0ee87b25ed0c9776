"""Deduplication by key and key uniqueness checks."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from orderloom.functions import named

# Each bitmap word represents up to 2**6 consecutive integers.
_WORD_BITS = 6


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the latest row for each key according to `order_by`. Nulls sort first; null keys form one group.

    Uses an aggregate instead of a window, so each input partition shuffles at most one row per key
    regardless of skew. It also works on streaming DataFrames.
    """
    value_cols = [named(name) for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_latest")
    )
    return latest_df.select(
        *(
            name if name in keys else F.col("_latest")[name].alias(name)
            for name in df.columns
        )
    )


def repeated_keys(
    df: DataFrame, keys: Sequence[str], count_col: str, *aggregates: Column
) -> DataFrame:
    """The keys that occur more than once, with their number of rows. Null keys form one group."""
    counts_df = df.groupBy(*keys).agg(F.count("*").alias(count_col), *aggregates)
    return counts_df.where(F.col(count_col) > 1)


@dataclass(frozen=True)
class KeyCheckResult:
    """The result of a uniqueness check. As in a unique index, null keys do not count as duplicates."""

    row_count: int
    null_key_rows: int
    repeated_keys: int


def count_keys(df: DataFrame, key: str) -> tuple[int, int, int]:
    """Return the exact counts of rows, non-null keys and distinct keys.

    Integer keys are shuffled as bitmaps, so nearby keys share a row. Sparse keys take one row each.
    """
    word_index = F.col(key)
    bit_index = F.when(F.col(key).isNotNull(), 0)
    if isinstance(df.select(key).schema[0].dataType, IntegralType):
        word_index = F.shiftright(key, _WORD_BITS)
        bit_index = F.col(key).bitwiseAND(2**_WORD_BITS - 1).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
    counts_df = df.groupBy(word_index.alias("word")).agg(
        F.count("*").alias("rows"),
        F.count(key).alias("keyed"),
        F.bit_count(F.bit_or(mask)).alias("keys"),
    )
    return tuple(
        total or 0
        for total in counts_df.agg(F.sum("rows"), F.sum("keyed"), F.sum("keys")).first()
    )


def check_key_uniqueness(df: DataFrame, key: str) -> KeyCheckResult:
    """Count rows, null keys and duplicate keys. A second, per-key pass runs only if there are duplicates."""
    row_count, non_null, distinct = count_keys(df, key)
    duplicates = (
        repeated_keys(df.where(F.col(key).isNotNull()), [key], "_copies").count()
        if distinct < non_null
        else 0
    )
    return KeyCheckResult(row_count, row_count - non_null, duplicates)
