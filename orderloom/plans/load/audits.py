"""Data quality audits for the load: cleaning metrics, missing rates, orphaned orders and reconciliation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.contacts import PLACEHOLDER_EMAIL
from orderloom.functions.money import is_positive, sum_cents, to_dollars
from orderloom.operators.frames import create_small_dataframe
from orderloom.operators.joins import Lookup, find_orphans
from orderloom.plans.load.orders import (
    ASSUMED_USD,
    EXACT,
    NATIVE_USD,
    convert_orders,
    is_assumed,
    is_completed,
    valid_orders,
)

RECONCILIATION_BUCKETS = (
    "invalid_amount",
    "unknown_customer",
    "not_completed",
    "counted_assumed",
    "counted",
)


def contact_audit_aggregates() -> dict[str, Column]:
    """Return aggregate expressions that count placeholder emails and missing phones in the dimension."""
    return {
        "placeholder_emails": F.count_if(F.col("email") == PLACEHOLDER_EMAIL),
        "missing_phones": F.count_if(F.col("phone").isNull()),
    }


def customer_metrics(raw_customers: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return one row counting raw records, customers, removed duplicates, placeholder emails and missing phones."""
    audit_exprs = (
        expr.alias(name) for name, expr in contact_audit_aggregates().items()
    )
    dim_counts = dimension.agg(F.count("*").alias("unique_customers"), *audit_exprs)
    counts = raw_customers.agg(F.count("*").alias("raw_rows")).unionByName(
        dim_counts, allowMissingColumns=True
    )
    return counts.agg(*(F.sum(name).alias(name) for name in counts.columns)).select(
        "raw_rows",
        "unique_customers",
        (F.col("raw_rows") - F.col("unique_customers")).alias("duplicates_removed"),
        "placeholder_emails",
        "missing_phones",
    )


def order_metrics(orders: DataFrame) -> DataFrame:
    """Return one row counting raw, valid and removed orders."""
    is_valid = is_positive("total_amount")
    return orders.agg(
        F.count("*").alias("raw_rows"),
        F.count_if(is_valid).alias("valid_orders"),
        F.count_if(~is_valid).alias("removed_orders"),
    )


def rate_source_counts(facts: DataFrame) -> DataFrame:
    """Count facts by exchange rate source."""
    return facts.groupBy("fx_rate_source").agg(F.count("*").alias("order_count"))


def _is_missing_rate() -> Column:
    return is_assumed() & F.col("currency").isNotNull()


def facts_without_rate(facts: DataFrame) -> DataFrame:
    """Return foreign-currency facts that were treated as USD because no rate was found."""
    return facts.where(_is_missing_rate()).select(
        "order_id", "order_date", "currency", "total_amount"
    )


def orphaned_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return valid orders with no match in `customers`, using null-safe matching on the customer id."""
    order_keys = valid_orders(orders).select("order_id", "customer_id")
    return find_orphans(order_keys, customers, "customer_id", null_safe=True)


def conversion_audit_aggregates() -> dict[str, Column]:
    """Return aggregate expressions for fact counts by rate source, plus a missing-rate count and example order id."""
    counts = {
        source: F.count_if(F.col("fx_rate_source") == source)
        for source in (NATIVE_USD, EXACT, ASSUMED_USD)
    }
    example_id = F.min(F.when(_is_missing_rate(), F.col("order_id")))
    return counts | {
        "without_rate": F.count_if(_is_missing_rate()),
        "without_rate_example": example_id,
    }


def count_orphans(orders: DataFrame, customers: DataFrame) -> tuple[int, int | None]:
    """Return the count of `orphaned_orders` and an example id, in one pass without shuffling individual orders."""
    by_customer = valid_orders(orders).groupBy("customer_id")
    order_counts = by_customer.agg(
        F.count("*").alias("n"), F.min("order_id").alias("id")
    )
    known_ids = customers.select(F.col("customer_id").alias("known_id")).distinct()
    orphan_counts = order_counts.join(
        known_ids, F.col("customer_id").eqNullSafe(F.col("known_id")), "left_anti"
    )
    return tuple(
        orphan_counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.min("id")).first()
    )


def reconcile_orders(
    orders: DataFrame, customers: DataFrame, rates: Lookup
) -> DataFrame:
    """Assign each raw order to the first matching bucket in `RECONCILIATION_BUCKETS` and aggregate by bucket.

    The counts sum to the raw order count, and the last two totals sum to the lifetime value report's total.
    Orders are pre-aggregated per customer before the customer join, so a skewed key contributes only a few rows.
    """
    invalid, unknown, not_completed, counted_assumed, counted = RECONCILIATION_BUCKETS
    is_valid = is_positive("total_amount")
    initial_bucket = (
        F.when(~is_valid, invalid)
        .when(is_completed() & is_assumed(), counted_assumed)
        .when(is_completed(), counted)
        .otherwise(not_completed)
    )
    customer_totals = (
        convert_orders(orders, rates)
        .groupBy("customer_id", initial_bucket.alias("bucket"))
        .agg(
            F.count("*").alias("orders"),
            sum_cents("usd_amount", is_valid).alias("cents"),
        )
    )
    known_ids = (
        customers.select("customer_id").distinct().withColumn("known", F.lit(True))
    )
    is_invalid = F.col("bucket") == invalid
    classified_totals = customer_totals.join(known_ids, "customer_id", "left").select(
        F.when(is_invalid | F.col("known"), F.col("bucket"))
        .otherwise(unknown)
        .alias("bucket"),
        "orders",
        "cents",
    )
    zero_totals = create_small_dataframe(
        orders.sparkSession,
        [(bucket, 0, 0) for bucket in RECONCILIATION_BUCKETS],
        "bucket string, orders bigint, cents bigint",
    )
    return (
        classified_totals.unionByName(zero_totals)
        .groupBy("bucket")
        .agg(
            F.sum("orders").alias("order_count"),
            F.when(~is_invalid, to_dollars(F.sum("cents"))).alias("usd_total"),
        )
    )
