"""Distribution drift between old and new orders, which row-level checks cannot detect."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.money import is_positive, normalized_currency
from orderloom.operators.frames import create_small_dataframe, materialize, union_all
from orderloom.operators.joins import Lookup, lookup_join
from orderloom.operators.ordered_groups import OrderedGroups

CATEGORICAL_CHECKS = {"currency_mix": "currency", "status_mix": "status"}

_SIDES = ("old", "new")
_COUNT_COLUMNS = [f"{side}_count" for side in _SIDES]


def order_drift(old_orders: DataFrame, new_orders: DataFrame) -> DataFrame:
    """Compute exact distribution distances (0 to 1) between two sets of orders; null where either side is empty.

    Uses total variation distance for currency and status, and Kolmogorov-Smirnov distance for the valid amounts in
    each currency. Orders are pre-aggregated by value, so hot values do not skew later stages.
    """
    amount = F.when(is_positive("total_amount"), F.col("total_amount")).alias("amount")
    combined = union_all(
        orders.select(
            normalized_currency("currency").alias("currency"),
            "status",
            amount,
            F.lit(side).alias("side"),
        )
        for side, orders in zip(_SIDES, (old_orders, new_orders))
    )
    side_counts = (F.count_if(F.col("side") == side).alias(side) for side in _SIDES)
    counts = materialize(
        combined.groupBy("currency", "status", "amount").agg(*side_counts)
    )
    return _total_variation_distances(counts).unionByName(_amount_distances(counts))


def _sum_by_side(aliases: list[str] | tuple[str, ...]) -> list[Column]:
    return [F.sum(side).alias(name) for side, name in zip(_SIDES, aliases)]


def _share_difference(old_column: str, new_column: str) -> Column:
    return F.abs(
        F.try_divide(old_column, "old_count") - F.try_divide(new_column, "new_count")
    )


def _total_variation_distances(counts: DataFrame) -> DataFrame:
    # Add a zero-count row per check so it appears in the result even when there are no orders.
    zero_rows = [(name, None, 0, 0) for name in CATEGORICAL_CHECKS]
    dfs = [
        create_small_dataframe(
            counts.sparkSession,
            zero_rows,
            "check_name string, value string, old bigint, new bigint",
        )
    ]
    for name, column in CATEGORICAL_CHECKS.items():
        dfs.append(
            counts.select(
                F.lit(name).alias("check_name"), F.col(column).alias("value"), *_SIDES
            )
        )
    value_counts = (
        union_all(dfs).groupBy("check_name", "value").agg(*_sum_by_side(_SIDES))
    )
    totals = Lookup.stored(
        value_counts.groupBy("check_name").agg(*_sum_by_side(_COUNT_COLUMNS))
    )
    return (
        lookup_join(value_counts, totals, ["check_name"])
        .groupBy(
            "check_name", F.lit(None).cast("string").alias("currency"), *_COUNT_COLUMNS
        )
        .agg((F.sum(_share_difference(*_SIDES)) / 2).alias("distance"))
    )


def _amount_distances(counts: DataFrame) -> DataFrame:
    # A normalized currency is never empty, so the empty string is a safe sentinel for null.
    amount_counts = (
        counts.dropna(subset="amount")
        .fillna("", "currency")
        .groupBy("currency", "amount")
        .agg(*_sum_by_side(_SIDES))
    )
    ordered = OrderedGroups.of(amount_counts, "currency", ["amount"])
    totals = Lookup.stored(
        ordered.rows.groupBy("currency").agg(*_sum_by_side(_COUNT_COLUMNS))
    )
    cumulative = ordered.annotate(
        running_sums={f"{side}_so_far": F.col(side) for side in _SIDES}
    ).rows
    return (
        lookup_join(cumulative, totals, ["currency"], keys_from=ordered.rows)
        .groupBy(
            F.lit("amount").alias("check_name"),
            F.nullif("currency", F.lit("")).alias("currency"),
            *_COUNT_COLUMNS,
        )
        .agg(F.max(_share_difference("old_so_far", "new_so_far")).alias("distance"))
    )
