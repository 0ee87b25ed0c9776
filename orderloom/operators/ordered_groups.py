"""Running aggregates and lag/lead values for groups that may be too large for one task.

A window partitioned by key would sort each group in a single task. Instead, rows are range-partitioned into even
slices by key and sort order, so a large group spans many slices. Windows run within each slice, and carry-over
values from earlier or later slices come from a lookup with one row per slice of each boundary key.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.operators.frames import materialize
from orderloom.operators.joins import Lookup, lookup_join
from orderloom.session import shuffle_partitions


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by a non-null `key` and sorted by the `order` columns, ascending with nulls first."""

    sliced: DataFrame
    key: str
    order: Sequence[str]
    # Boundary keys: the last key of each slice, at most one per shuffle partition. Only these can span slices.
    cut_keys: Sequence[Any]
    # Whether the data already has one partition per slice, as the windows require.
    placed: bool = False

    @classmethod
    def of(cls, df: DataFrame, key: str, order: Sequence[str]) -> Self:
        # The input partition ID is the last range column, so even identical rows can be split. They compress
        # so well that Spark would coalesce their slices without an explicit partition count.
        slices = shuffle_partitions(df.sparkSession)
        ranged_df = df.withColumn("_origin", F.spark_partition_id()).repartitionByRange(
            slices, key, *order, "_origin"
        )
        # Range bounds are resampled for every action, so materialize to keep the slices stable.
        sliced_df = materialize(
            ranged_df.withColumn("_slice", F.spark_partition_id()).drop("_origin")
        )
        boundaries = sliced_df.groupBy("_slice").agg(F.max(key)).collect()
        return cls(
            sliced_df, key, order, sorted({last_key for _, last_key in boundaries})
        )

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop("_slice")

    def where(self, condition: Column) -> Self:
        """Filter rows. Slice assignments remain valid."""
        return replace(self, sliced=self.sliced.where(condition))

    def annotate(
        self,
        *,
        running_sums: Mapping[str, Column] | None = None,
        running_maxima: Mapping[str, Column] | None = None,
        previous: Mapping[str, Column] | None = None,
        following: Mapping[str, Column] | None = None,
    ) -> Self:
        """Add window columns. Each argument maps output column names to expressions that must never be null.

        `running_sums` and `running_maxima` aggregate from the start of the group through the current row.
        `previous` and `following` are lag and lead values, and are null at the group boundaries.
        """
        within_slice = Window.partitionBy(self.key, "_slice").orderBy(*self.order)
        across_slices = Window.partitionBy(self.key).orderBy("_slice")
        start = Window.unboundedPreceding
        sort_key = F.struct(*self.order)

        # For each new column, compute the carry-over from other slices and combine it with the slice-local result.
        carry_exprs, output_cols = [], {}
        for name, expr in (running_sums or {}).items():
            carry_exprs.append(
                F.sum(F.sum(expr))
                .over(across_slices.rowsBetween(start, -1))
                .alias(f"_{name}")
            )
            output_cols[name] = F.sum(expr).over(
                within_slice.rowsBetween(start, 0)
            ) + F.coalesce(f"_{name}", F.lit(0))
        for name, expr in (running_maxima or {}).items():
            carry_exprs.append(
                F.max(F.max(expr))
                .over(across_slices.rowsBetween(start, -1))
                .alias(f"_{name}")
            )
            output_cols[name] = F.greatest(
                F.max(expr).over(within_slice.rowsBetween(start, 0)), f"_{name}"
            )
        for name, expr in (previous or {}).items():
            carry_exprs.append(
                F.lag(F.max_by(expr, sort_key)).over(across_slices).alias(f"_{name}")
            )
            output_cols[name] = F.coalesce(F.lag(expr).over(within_slice), f"_{name}")
        for name, expr in (following or {}).items():
            carry_exprs.append(
                F.lead(F.min_by(expr, sort_key)).over(across_slices).alias(f"_{name}")
            )
            output_cols[name] = F.coalesce(F.lead(expr).over(within_slice), f"_{name}")

        boundary_groups_df = self.sliced.where(F.col(self.key).isin(self.cut_keys))
        carry_lookup = Lookup.stored(
            boundary_groups_df.groupBy(self.key, "_slice").agg(*carry_exprs)
        )
        # Partition directly by slice ID, since hash collisions would put several slices in one task.
        slices = shuffle_partitions(self.sliced.sparkSession)
        partitioned_df = (
            self.sliced
            if self.placed
            else self.sliced.repartitionById(slices, "_slice")
        )
        annotated_df = lookup_join(
            partitioned_df, carry_lookup, [self.key, "_slice"]
        ).withColumns(output_cols)
        return replace(
            self,
            sliced=annotated_df.drop(*(f"_{name}" for name in output_cols)),
            placed=True,
        )
