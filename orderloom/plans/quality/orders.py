"""Data quality checks for raw orders, one per defect type."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import is_plain_day
from orderloom.functions.money import is_positive, nan_to_null
from orderloom.functions.text import wrap_in_brackets
from orderloom.operators.frames import sort_with_salt
from orderloom.operators.joins import find_orphans
from orderloom.operators.keys import repeated_keys


def amount_or_null() -> Column:
    """Return `total_amount` with NaN replaced by null, for use in check results."""
    return nan_to_null("total_amount").alias("total_amount")


def bad_amounts(orders: DataFrame) -> DataFrame:
    """Return the orders that cleaning drops, sorted by amount: missing, then negative, then zero."""
    columns = ["order_id", "customer_id", amount_or_null(), "currency", "status"]
    return sort_with_salt(
        orders.where(~is_positive("total_amount")).select(columns), "total_amount"
    )


def status_breakdown(orders: DataFrame) -> DataFrame:
    """Count orders and non-positive amounts per raw status. The latter count is null if all amounts are missing."""
    non_positive = (nan_to_null("total_amount") <= 0).cast("bigint")
    return (
        orders.groupBy("status")
        .agg(
            F.count("*").alias("order_count"),
            F.sum(non_positive).alias("non_positive_amounts"),
        )
        .orderBy(F.desc("order_count"))
    )


def currency_values(orders: DataFrame) -> DataFrame:
    """Count orders per raw currency value. Null and the string `NULL` share a label but remain separate rows."""
    counts = orders.groupBy("currency").agg(F.count("*").alias("order_count"))
    label = wrap_in_brackets(F.coalesce("currency", F.lit("NULL")))
    return counts.select(label.alias("currency_raw"), "order_count").orderBy(
        F.desc("order_count")
    )


def orders_without_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return orders with no matching customer record. Orders with a null customer id are always included."""
    return find_orphans(
        orders.select("order_id", "customer_id", amount_or_null(), "currency"),
        customers,
        "customer_id",
    )


def duplicate_orders(orders: DataFrame) -> DataFrame:
    """Return order ids that occur more than once. Null ids form one group."""
    return repeated_keys(orders, ["order_id"], "record_count")


def bad_order_dates(orders: DataFrame) -> DataFrame:
    """Return orders whose date is missing or not a plain `YYYY-MM-DD` date."""
    return orders.where(~is_plain_day("order_date")).select("order_id", "order_date")
