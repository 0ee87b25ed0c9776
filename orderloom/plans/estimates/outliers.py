"""Per-currency outlier detection using iterative sigma clipping of log amounts."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.money import normalized_currency
from orderloom.operators.frames import materialize, materialize_observed, union_all
from orderloom.operators.joins import Lookup, lookup_join, total_bytes
from orderloom.plans.load.orders import valid_orders

OUTLIER_STDDEVS = 3
# Prevents floating-point error from clipping values exactly on a bound, such as when all amounts are equal.
_BOUNDS_TOLERANCE = 1e-9


def amount_bounds(orders_df: DataFrame) -> DataFrame:
    """Compute the typical amount, three-sigma bounds and outlier count for each currency.

    Each iteration permanently excludes amounts outside the bounds of the remaining inliers, until none are
    excluded. The orders are read once. Iterations run on the counts of distinct amounts and process all
    unconverged currencies together.
    """
    amounts_df = materialize(
        valid_orders(orders_df)
        .where(F.col("total_amount") < math.inf)
        .groupBy(normalized_currency("currency").alias("currency"), "total_amount")
        .agg(F.count("*").alias("orders"))
        .select("currency", F.ln("total_amount").alias("log"), "orders")
    )
    bounded_df = amounts_df.withColumns(
        {"low": F.lit(-math.inf), "high": F.lit(math.inf), "mean": F.lit(0.0)}
    )
    converged_dfs = []
    while True:
        summary_df = _summarize_within_bounds(bounded_df)
        summary_df, metrics = materialize_observed(
            summary_df, clipping=F.count_if("clips"), size=total_bytes(summary_df)
        )
        converged_dfs.append(summary_df.where(~F.col("clips")))
        if not metrics["clipping"]:
            break
        bounds = Lookup(
            summary_df.where(F.col("clips")).select("currency", "low", "high", "mean"),
            metrics["size"],
        )
        bounded_df = lookup_join(
            amounts_df, bounds, ["currency"], "inner", null_safe=True
        )

    mean = F.col("mean")
    margin = OUTLIER_STDDEVS * F.col("deviation")
    return union_all(converged_dfs).select(
        "currency",
        "order_count",
        (F.col("order_count") - F.col("kept")).alias("outlier_count"),
        F.exp(mean).alias("typical_amount"),
        F.exp(mean - margin).alias("lower_bound"),
        F.exp(mean + margin).alias("upper_bound"),
    )


def find_outlier_orders(orders_df: DataFrame) -> DataFrame:
    """Return the valid orders that fall outside the `amount_bounds` for their currency.

    `likely_amount` is the amount with its decimal point shifted two places, if that brings it within bounds.
    """
    amount = F.col("total_amount")
    lower_bound = F.col("lower_bound")
    upper_bound = F.col("upper_bound")
    bounds = Lookup.stored(
        amount_bounds(orders_df).drop("order_count", "outlier_count")
    )
    normalized_df = valid_orders(orders_df).withColumn(
        "currency", normalized_currency("currency")
    )

    def is_within_bounds(value: Column) -> Column:
        return value.between(
            lower_bound * (1 - _BOUNDS_TOLERANCE), upper_bound * (1 + _BOUNDS_TOLERANCE)
        )

    rescaled_amount = F.when(amount > upper_bound, amount / 100).otherwise(amount * 100)
    return (
        lookup_join(normalized_df, bounds, ["currency"], "inner", null_safe=True)
        .where(~is_within_bounds(amount))
        .withColumn(
            "likely_amount", F.when(is_within_bounds(rescaled_amount), rescaled_amount)
        )
    )


def _summarize_within_bounds(bounded_df: DataFrame) -> DataFrame:
    """Compute the inlier mean and standard deviation, tighten the bounds, and set `clips` if they exclude an inlier."""
    inlier_log = F.when(F.col("log").between(F.col("low"), F.col("high")), F.col("log"))
    # Center the moments on the previous iteration's mean to avoid catastrophic cancellation.
    offset = inlier_log - F.col("mean")
    weight = F.col("orders")
    inlier_count = F.sum(F.when(inlier_log.isNotNull(), weight))
    moments_df = bounded_df.groupBy("currency", "low", "high", "mean").agg(
        F.sum(weight).alias("order_count"),
        inlier_count.alias("kept"),
        (F.sum(weight * offset) / inlier_count).alias("shift"),
        (F.sum(weight * offset * offset) / inlier_count).alias("square"),
        F.min(inlier_log).alias("least"),
        F.max(inlier_log).alias("greatest"),
    )
    variance = F.greatest(F.col("square") - F.col("shift") ** 2, F.lit(0.0))
    stddev = F.when(F.col("least") == F.col("greatest"), 0.0).otherwise(
        F.sqrt(variance)
    )
    margin = OUTLIER_STDDEVS * F.col("deviation") + _BOUNDS_TOLERANCE
    return (
        moments_df.withColumns(
            {"mean": F.col("mean") + F.col("shift"), "deviation": stddev}
        )
        .withColumns(
            {
                "low": F.greatest("low", F.col("mean") - margin),
                "high": F.least("high", F.col("mean") + margin),
            }
        )
        .withColumn(
            "clips",
            (F.col("least") < F.col("low")) | (F.col("greatest") > F.col("high")),
        )
    )
