"""Combined order validation: one flag column per defect, used to build the quarantine table and scorecards."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import parse_month, parse_time
from orderloom.functions.money import USD, is_positive, nan_to_null, normalized_currency
from orderloom.operators.concurrency import run_concurrently
from orderloom.operators.frames import materialize
from orderloom.operators.joins import (
    Lookup,
    find_unmatched_keys,
    with_match_flag,
    with_match_flags,
)
from orderloom.plans.load.warehouse import Warehouse
from orderloom.plans.quality.orders import duplicate_orders

# Defects in reporting order. Value defects can be detected per row, independently of other orders.
KEY_DEFECTS = ("missing_id", "repeated_id", "unknown_customer")
VALUE_DEFECTS = ("bad_date", "bad_amount", "missing_currency", "missing_rate")
DEFECTS = KEY_DEFECTS + VALUE_DEFECTS

QUARANTINE_TABLE = "orders_quarantine"
PASSED_TABLE = "orders_passed"


def build_rate_key_lookup(rates: DataFrame) -> Lookup:
    """Build a lookup of the distinct (currency, time) keys in the prepared rates. Duplicate input keys are allowed."""
    return Lookup.measured(
        rates.select("currency", "rate_date").distinct().toDF("_currency", "_time")
    )


def flag_value_defects(orders: DataFrame, rate_keys: Lookup) -> DataFrame:
    """Add a boolean column for each of `VALUE_DEFECTS`, using a `build_rate_key_lookup` result. Supports streaming."""
    return _with_value_flags(
        with_match_flag(_with_rate_key(orders), rate_keys, "_quoted")
    )


def flag_defects(
    orders: DataFrame, customers: DataFrame, rates: DataFrame, *, reused: bool = False
) -> DataFrame:
    """Add a boolean column for each of `DEFECTS`, without dropping or duplicating orders.

    Only the invalid ids are joined back to the orders. If the lookups can be broadcast, orders are not shuffled;
    otherwise they are shuffled once, and setting `reused` materializes the result to avoid repeating that shuffle.
    """
    lookups = run_concurrently(
        orders.sparkSession,
        lambda: Lookup.stored(duplicate_orders(orders).select("order_id").dropna()),
        lambda: find_unmatched_keys(orders, customers, "customer_id"),
        lambda: build_rate_key_lookup(rates),
    )
    lookups_by_flag = dict(
        zip(["repeated_id", "unknown_customer", "_quoted"], lookups, strict=True)
    )
    joined = with_match_flags(_with_rate_key(orders), lookups_by_flag)
    flagged = _with_value_flags(joined).withColumn(
        "missing_id", F.col("order_id").isNull()
    )
    return (
        materialize(flagged)
        if reused and not all(lookup.fits_broadcast for lookup in lookups)
        else flagged
    )


def _with_rate_key(orders: DataFrame) -> DataFrame:
    return orders.withColumns(
        {
            "_currency": normalized_currency("currency"),
            "_time": parse_time("order_date"),
        }
    )


def _with_value_flags(orders: DataFrame) -> DataFrame:
    currency = F.col("_currency")
    flags = {
        "bad_date": F.col("_time").isNull(),
        "bad_amount": ~is_positive("total_amount"),
        "missing_currency": currency.isNull(),
        "missing_rate": currency.isNotNull() & (currency != USD) & ~F.col("_quoted"),
    }
    return orders.withColumns(flags).drop("_currency", "_time", "_quoted")


def defect_counts(defects: Sequence[str]) -> list[Column]:
    """Return aggregate expressions that count the flagged rows for each defect."""
    return [F.count_if(name).alias(name) for name in defects]


def quarantine_orders(flagged: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write invalid orders with their `reasons` to the quarantine table, and valid orders to the passed table.

    Both tables are overwritten, and each input row is written to exactly one. Returns the quarantined orders.
    """
    reasons = F.concat_ws(",", *(F.when(F.col(name), name) for name in DEFECTS))
    with_reasons = flagged.withColumns(
        {"total_amount": nan_to_null("total_amount"), "reasons": reasons}
    ).drop(*DEFECTS)
    is_valid = F.col("reasons") == ""
    _, quarantined = run_concurrently(
        warehouse.spark,
        lambda: warehouse.store(
            PASSED_TABLE, with_reasons.where(is_valid).drop("reasons")
        ),
        lambda: warehouse.store(QUARANTINE_TABLE, with_reasons.where(~is_valid)),
    )
    return quarantined


def monthly_scorecard(flagged: DataFrame) -> DataFrame:
    """Compute defect counts and the share of clean orders per month. Undated orders are grouped under a null month."""
    return flagged.groupBy(parse_month("order_date").alias("order_month")).agg(
        F.count("*").alias("order_count"),
        *defect_counts(DEFECTS),
        (F.count_if(~F.greatest(*DEFECTS)) / F.count("*")).alias("clean_share"),
    )
