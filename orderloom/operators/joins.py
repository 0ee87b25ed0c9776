"""Broadcast and salted joins between a large, possibly skewed table and a lookup of known size."""

import math
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from orderloom.operators.frames import materialize_observed, union_all
from orderloom.operators.heavy_keys import MIN_SHARE, find_heavy_keys
from orderloom.session import heap_bytes, shuffle_partitions

BROADCAST_LIMIT_SETTING = "spark.orderloom.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

# Building a hash table takes several times the size of its rows, and a job holds a few of them at once.
_HEAP_PER_BROADCAST_BYTE = 24
_SLOT_BYTES = 8
_HEADER_BYTES = 24


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size of a single broadcast, in bytes."""
    default = min(
        DEFAULT_BROADCAST_LIMIT, heap_bytes(spark) // _HEAP_PER_BROADCAST_BYTE
    )
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(default)))


def total_bytes(rows: DataFrame) -> Column:
    """Return an aggregate expression that estimates in-memory size in bytes from actual value lengths."""
    return F.coalesce(
        F.sum(_value_bytes(F.struct(*rows.columns), rows.schema)), F.lit(0)
    )


def _value_bytes(value: Column, data_type: DataType) -> Column | int:
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return (
            F.coalesce(F.array_size(value), F.lit(0)).cast("bigint") * _SLOT_BYTES
            + _HEADER_BYTES
        )
    if isinstance(data_type, ArrayType | MapType):
        raise TypeError(f"Cannot measure a value of type {data_type.simpleString()}")
    if isinstance(data_type, StructType):
        header_bytes = F.lit(_HEADER_BYTES).cast("bigint")
        return sum(
            (_value_bytes(value[field.name], field.dataType) for field in data_type),
            header_bytes,
        )
    if isinstance(data_type, StringType | BinaryType):
        return F.coalesce(F.octet_length(value), F.lit(0)) + 2 * _SLOT_BYTES
    return _SLOT_BYTES


@dataclass(frozen=True)
class Lookup:
    """The right side of a `lookup_join`, together with its measured size."""

    rows: DataFrame
    size_bytes: int

    @classmethod
    def stored(cls, rows: DataFrame) -> Self:
        """Materialize a DataFrame that is expensive to compute, measuring its size in the same pass."""
        materialized_df, metrics = materialize_observed(rows, size=total_bytes(rows))
        return cls(materialized_df, metrics["size"])

    @classmethod
    def measured(cls, rows: DataFrame) -> Self:
        """Measure a DataFrame that is cheap to recompute, without materializing it."""
        return cls(rows, rows.agg(total_bytes(rows)).first()[0])

    @property
    def fits_broadcast(self) -> bool:
        return self.size_bytes <= broadcast_limit(self.rows.sparkSession)

    def select(self, *columns: Column | str) -> Self:
        """Select or rename columns. The size estimate is reused, so rows must not get much wider."""
        return type(self)(self.rows.select(*columns), self.size_bytes)

    def where(self, condition: Column) -> Self:
        """Filter rows. The size estimate is reused as an upper bound."""
        return type(self)(self.rows.where(condition), self.size_bytes)


def lookup_join(
    rows: DataFrame,
    lookup: Lookup,
    keys: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    condition: Column | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join `rows` to `lookup` on `keys`; `how` is `left`, `inner`, `left_semi` or `left_anti`.

    A lookup within the broadcast limit is broadcast, so `rows` is not shuffled. A larger one uses a
    sort-merge join in which each hot key in `rows` is salted in proportion to its frequency.
    The result has the columns of `rows`, then the lookup's non-key columns. With `null_safe`, null keys
    match each other. `condition` is an additional join predicate.

    Detecting hot keys takes a separate pass. If `rows` is the result of upstream joins, pass the input of
    those joins as `keys_from` to avoid recomputing them.
    """
    use_broadcast = lookup.fits_broadcast
    left_df, right_df = rows, lookup.rows
    if not use_broadcast:
        # Hot keys cannot be detected in advance on a stream.
        num_salts = (
            F.lit(1)
            if rows.isStreaming
            else salt_count(rows if keys_from is None else keys_from, keys)
        )
        # Salt by input partition ID: unlike a random number it is stable across task retries, and unlike a
        # row hash it also distributes exact duplicates. Rows that cannot match may go to any partition.
        is_unmatchable = F.lit(not null_safe) & reduce(
            operator.or_, map(F.isnull, keys)
        )
        partition_id = F.spark_partition_id()
        left_df = left_df.withColumn(
            "_salt",
            F.when(is_unmatchable, partition_id).otherwise(partition_id % num_salts),
        )
        right_df = right_df.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        keys = [*keys, "_salt"]

    key_aliases = {key: f"_lookup_{key}" for key in keys}
    keys_equal = (lambda a, b: a.eqNullSafe(b)) if null_safe else operator.eq
    predicates = [
        keys_equal(F.col(key), F.col(alias)) for key, alias in key_aliases.items()
    ]
    if condition is not None:
        predicates.append(condition)
    right_df = right_df.withColumnsRenamed(key_aliases).hint(
        "broadcast" if use_broadcast else "merge"
    )
    return left_df.join(right_df, reduce(operator.and_, predicates), how).drop(
        "_salt", *key_aliases.values()
    )


def salt_count(
    rows: DataFrame, keys: Sequence[str], num_partitions: int | None = None
) -> Column:
    """Return an expression for the number of salt buckets per key; each fills at most half a partition."""
    num_buckets = 2 * (num_partitions or shuffle_partitions(rows.sparkSession))
    key_hash = F.xxhash64(
        *(F.col(key).cast(rows.schema[key].dataType.simpleString()) for key in keys)
    )
    # This collects at most 1 / MIN_SHARE hashes, regardless of table size or key length.
    hot_keys = find_heavy_keys(
        rows, key_hash, max(1 / num_buckets, MIN_SHARE)
    ).collect()
    if not hot_keys:
        return F.lit(1)
    salt_counts = F.map_from_arrays(
        F.lit([row.key for row in hot_keys]).cast("array<bigint>"),
        F.lit([math.ceil(num_buckets * row.estimate / row.total) for row in hot_keys]),
    )
    return F.coalesce(F.try_element_at(salt_counts, key_hash), F.lit(1))


def with_match_flag(
    rows: DataFrame, lookup: Lookup, flag_col: str, *, null_safe: bool = False
) -> DataFrame:
    """Add a boolean column indicating whether the row's key is in a lookup of distinct keys."""
    keys = lookup.rows.columns
    flagged_df = lookup_join(
        rows,
        lookup.select(*keys, F.lit(True).alias(flag_col)),
        keys,
        null_safe=null_safe,
    )
    return flagged_df.withColumn(flag_col, F.col(flag_col).isNotNull())


def with_match_flags(rows: DataFrame, lookups: Mapping[str, Lookup]) -> DataFrame:
    """Apply a null-safe `with_match_flag` for each named lookup, shuffling the full rows at most once.

    Multiple lookups too large to broadcast are joined to the key columns only, and their matches joined back together.
    """
    oversized = {
        name: lookup for name, lookup in lookups.items() if not lookup.fits_broadcast
    }
    if len(oversized) == 1:
        [(name, lookup)] = oversized.items()
        rows = with_match_flag(rows, lookup, name, null_safe=True)
    elif oversized:
        keys = list(
            dict.fromkeys(
                key for lookup in oversized.values() for key in lookup.rows.columns
            )
        )
        matches_df = union_all(
            lookup_join(
                rows.select(keys),
                lookup,
                lookup.rows.columns,
                "left_semi",
                null_safe=True,
            ).withColumns({flag: F.lit(flag == name) for flag in oversized})
            for name, lookup in oversized.items()
        )
        flags_lookup = Lookup.stored(
            matches_df.groupBy(keys).agg(
                *(F.max(name).alias(name) for name in oversized)
            )
        )
        rows = lookup_join(rows, flags_lookup, keys, null_safe=True).fillna(
            False, list(oversized)
        )
    for name, lookup in lookups.items():
        if name not in oversized:
            rows = with_match_flag(rows, lookup, name, null_safe=True)
    return rows


def find_unmatched_keys(
    rows: DataFrame, parent_df: DataFrame, key: str, *, null_safe: bool = False
) -> Lookup:
    """Return the distinct `key` values missing from `parent_df`. A null key can only match with `null_safe`."""
    child_keys_df = rows.select(key).distinct()
    parent_keys_df = parent_df.select(F.col(key).alias("_known")).distinct()
    join_condition = (
        F.col(key).eqNullSafe(F.col("_known"))
        if null_safe
        else F.col(key) == F.col("_known")
    )
    return Lookup.stored(
        child_keys_df.join(parent_keys_df, join_condition, "left_anti")
    )


def find_orphans(
    rows: DataFrame, parent_df: DataFrame, key: str, *, null_safe: bool = False
) -> DataFrame:
    """Return the rows whose `key` has no match in `parent_df`.

    The anti join runs on distinct keys, so a hot key costs one row per input partition. The unmatched
    keys are usually few enough to broadcast, in which case the full rows are never shuffled.
    """
    unmatched_keys = find_unmatched_keys(rows, parent_df, key, null_safe=null_safe)
    return lookup_join(rows, unmatched_keys, [key], "left_semi", null_safe=True)
