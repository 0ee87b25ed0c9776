"""Data quality checks for raw exchange rates. Strings are compared as stored, to show what cleaning must fix."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.money import USD, nan_to_null
from orderloom.operators.joins import Lookup, lookup_join
from orderloom.operators.keys import repeated_keys
from orderloom.plans.quality.orders import amount_or_null


def rate_coverage(raw_rates: DataFrame) -> DataFrame:
    """Return the minimum and maximum date string and the row count per raw currency value."""
    return raw_rates.groupBy("currency").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count("*").alias("rate_days"),
    )


def duplicate_rates(raw_rates: DataFrame) -> DataFrame:
    """Return raw (currency, date) keys that occur more than once."""
    return repeated_keys(raw_rates, ["currency", "date"], "rate_count")


def missing_rates(orders: DataFrame, raw_rates: DataFrame) -> DataFrame:
    """Return non-USD orders with a missing rate: one row if unmatched, otherwise one per matching null or NaN rate.

    Rates are pre-aggregated by join key, so duplicate keys do not fan out the orders that have a rate.
    """
    null_counts = raw_rates.groupBy("currency", F.col("date").alias("order_date")).agg(
        F.count_if(nan_to_null("rate_to_usd").isNull()).cast("int").alias("empty_rates")
    )
    non_usd_orders = orders.where(F.col("currency") != USD).select(
        "order_id", "order_date", "currency", amount_or_null()
    )
    joined = lookup_join(
        non_usd_orders, Lookup.measured(null_counts), ["currency", "order_date"]
    )
    violations = F.array_repeat(F.lit(True), F.coalesce("empty_rates", F.lit(1)))
    return joined.withColumn("finding", F.explode(violations)).select(
        non_usd_orders.columns
    )
