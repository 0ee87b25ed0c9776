"""Exact ranks, cumulative shares and medians without a single-partition sort.

Rows are first counted per distinct value, which collapses ties of any size into one row. The values are
integers, so a fixed-width band contains a bounded number of them. Running totals are computed within each band
and across the band totals, then added together.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.operators.frames import materialize
from orderloom.operators.joins import Lookup, lookup_join
from orderloom.sources.files import COMPACT_PARQUET

# A band holds at most 2**14 values. Non-negative values whose sum fits in 64 bits fill at most 2**25 bands.
_BAND_BITS = 14
# The ranks of up to 2**9 consecutive values are packed into one lookup row.
_RUN_BITS = 9


def value_distribution(
    df: DataFrame, value_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group and distinct value of `value_col`, which must be a non-null integer column.

    `rows_at`, `rows_above` and `rows_total` count the group's rows with this value, with a higher value, and
    overall. `sum_at`, `sum_above` and `sum_total` are the corresponding sums of the values.
    """
    measures = ("rows", "sum")
    counts_df = (
        df.groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("rows_at"), F.sum(value_col).alias("sum_at"))
        .withColumn(
            "_band",
            F.struct(*group_cols, F.shiftright(value_col, _BAND_BITS).alias("number")),
        )
    )
    band_totals_df = counts_df.groupBy("_band").agg(
        *(F.sum(f"{name}_at").alias(name) for name in measures)
    )

    group_window = Window.partitionBy(
        *(F.col("_band")[name] for name in group_cols)
    ).orderBy(F.desc("_band.number"))
    cumulative_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = band_totals_df.select(
        "_band",
        *(
            (F.sum(name).over(cumulative_window) - F.col(name)).alias(f"{name}_above")
            for name in measures
        ),
        *(F.sum(name).over(total_window).alias(f"{name}_total") for name in measures),
    )

    band_window = (
        Window.partitionBy("_band")
        .orderBy(F.desc(value_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals_above = {
        f"{name}_above": F.col(f"{name}_above")
        + F.coalesce(F.sum(f"{name}_at").over(band_window), F.lit(0))
        for name in measures
    }
    return counts_df.join(offsets_df, "_band").withColumns(totals_above).drop("_band")


def with_rank_stats(
    df: DataFrame, stats_by_col: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Add rank statistics computed over the entire DataFrame.

    `stats_by_col` maps each value column to its output columns, given as expressions over its
    `value_distribution`.
    """
    result_df = base_df = materialize(df, **COMPACT_PARQUET)
    stat_cols = [
        expr.alias(name)
        for stats in stats_by_col.values()
        for name, expr in stats.items()
    ]
    lookup = Lookup.stored(
        _distributions(base_df, list(stats_by_col)).select(
            "_measure", "_value", *stat_cols
        )
    )
    for value_col, stats in stats_by_col.items():
        stats_lookup = lookup.where(F.col("_measure") == value_col).select(
            F.col("_value").alias(value_col), *stats
        )
        result_df = lookup_join(result_df, stats_lookup, [value_col], keys_from=base_df)
    return result_df


def with_ranks(df: DataFrame, **value_col_by_rank: str) -> DataFrame:
    """Add each named rank column: 1 plus the number of rows with a higher value. Ties share a rank and leave gaps.

    Ranks are packed into short arrays, so several times as many fit in a broadcast, which avoids shuffling `df`.
    """
    result_df = base_df = materialize(df, **COMPACT_PARQUET)
    packed_ranks_df = (
        _distributions(base_df, sorted(set(value_col_by_rank.values())))
        .groupBy("_measure", F.shiftright("_value", _RUN_BITS).alias("_run"))
        .agg(
            F.collect_list(
                F.struct("_value", (F.col("rows_above") + 1).alias("_rank"))
            ).alias("entries")
        )
    )
    lookup = Lookup.stored(
        packed_ranks_df.select("_measure", "_run", "entries._value", "entries._rank")
    )
    for rank_col, value_col in value_col_by_rank.items():
        run_key = {"_run": F.shiftright(value_col, _RUN_BITS)}
        ranks = lookup.where(F.col("_measure") == value_col).select(
            "_run", "_value", "_rank"
        )
        joined_df = lookup_join(
            result_df.withColumns(run_key),
            ranks,
            ["_run"],
            keys_from=base_df.withColumns(run_key),
        )
        index = F.array_position("_value", F.col(value_col)).cast("int") - 1
        result_df = joined_df.withColumn(rank_col, F.get("_rank", index)).drop(
            "_run", "_value", "_rank"
        )
    return result_df


def _distributions(df: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Compute each column's `value_distribution`, with its name in `_measure` and its values in `_value`."""
    return value_distribution(
        df.unpivot([], value_cols, "_measure", "_value"), "_value", ["_measure"]
    )


def exact_medians(
    df: DataFrame, value_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the exact `median` of `value_col` per group, averaging the two middle values for an even count."""
    start = F.col("rows_above")
    end = F.col("rows_above") + F.col("rows_at")
    middle_df = value_distribution(df, value_col, group_cols).where(
        F.col("rows_total").between(2 * start, 2 * end)
    )
    return middle_df.groupBy(*group_cols).agg(F.avg(value_col).alias("median"))
