"""Key lookups on a large sorted table, using range predicate pushdown to avoid a full scan."""

import operator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import Lookup, lookup_join, total_bytes

# Log-scale key buckets per power of two, giving at most 33,000 buckets across all 64-bit integers.
_STEPS_PER_DOUBLING = 256
_RANGES = 16


@dataclass(frozen=True, eq=False)
class KeyRangeFilter:
    """A key set with a range predicate, `cover`, on its first column, which must be an integer.

    The predicate is pushed down to the scan, so Parquet skips files, row groups and pages outside its ranges. This
    helps when the keys are few or clustered; many scattered keys still require a full scan of that column.
    """

    lookup: Lookup
    cover: Column

    @classmethod
    def of(cls, keys: DataFrame) -> Self:
        """Build a filter from keys that are cheap to recompute, finding their size and ranges in one pass."""
        key = F.col(keys.columns[0])
        bucket = F.signum(key) * F.floor(
            F.log2(F.abs(key.cast("double")) + 1) * _STEPS_PER_DOUBLING
        )
        bucket_stats = (
            keys.groupBy(bucket)
            .agg(F.min(key), F.max(key), total_bytes(keys))
            .collect()
        )

        ranges = sorted(
            (low, high) for _, low, high, _ in bucket_stats if low is not None
        )
        indexes_by_gap = sorted(
            range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
        )
        split_points = sorted({0, *indexes_by_gap[: _RANGES - 1], len(ranges)})
        predicates = [
            key.between(ranges[start][0], ranges[end - 1][1])
            for start, end in pairwise(split_points)
        ]
        condition = reduce(
            operator.or_,
            predicates,
            key.isNull() if len(ranges) < len(bucket_stats) else F.lit(False),
        )
        return cls(Lookup(keys, sum(size for *_, size in bucket_stats)), condition)

    def __bool__(self) -> bool:
        return self.lookup.size_bytes > 0

    def pick(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set, using null-safe equality."""
        return lookup_join(
            df.where(self.cover),
            self.lookup,
            self.lookup.rows.columns,
            "left_semi",
            null_safe=True,
        )
