"""Order facts: valid orders converted to USD, each tagged with its exchange rate source."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import parse_time
from orderloom.functions.money import (
    USD,
    is_positive,
    normalized_currency,
    rounded_to_cent,
)
from orderloom.operators.frames import with_non_null_column
from orderloom.operators.joins import Lookup, lookup_join
from orderloom.sources.schemas import ROLE_COLUMNS

# Values of `fx_rate_source`: the order was already in USD, matched a rate at its exact timestamp, or had no rate.
NATIVE_USD = "native_usd"
EXACT = "exact"
ASSUMED_USD = "assumed_usd"

# The only status that counts as revenue. Matching is case- and whitespace-sensitive.
COMPLETED = "COMPLETED"

FACT_COLUMNS = ROLE_COLUMNS["orders"] | {
    "exchange_rate": "double",
    "usd_amount": "double",
    "fx_rate_source": "string",
}


def is_completed() -> Column:
    return F.col("status") == COMPLETED


def is_assumed() -> Column:
    return F.col("fx_rate_source") == ASSUMED_USD


def valid_orders(orders: DataFrame) -> DataFrame:
    """Return orders with a positive amount, regardless of status, customer or date."""
    return orders.where(is_positive("total_amount"))


def filter_dated_orders(orders: DataFrame) -> DataFrame:
    """Return orders or facts with a parseable date, adding it as `order_time` and `order_day`."""
    timestamped_orders = with_non_null_column(
        orders, "order_time", parse_time("order_date")
    )
    return timestamped_orders.withColumn("order_day", F.col("order_time").cast("date"))


def filter_sales(
    orders: DataFrame, since: date | None = None, before: date | None = None
) -> DataFrame:
    """Apply `filter_dated_orders` to valid, completed orders or facts in the date range [`since`, `before`)."""
    # Parseable dates sort lexicographically, so filter on the string to allow predicate pushdown and data skipping.
    if since is not None:
        orders = orders.where(F.col("order_date") >= since.isoformat())
    if before is not None:
        orders = orders.where(F.col("order_date") < before.isoformat())
    return filter_dated_orders(valid_orders(orders).where(is_completed()))


def with_conversion_columns(
    orders: DataFrame, rate: Column, rate_source: Column
) -> DataFrame:
    """Set the three currency conversion columns from a rate and its source label."""
    return orders.withColumns(
        {
            "exchange_rate": rate,
            "usd_amount": rounded_to_cent(F.col("total_amount") * rate),
            "fx_rate_source": rate_source,
        }
    )


def convert_orders(orders: DataFrame, rates: Lookup) -> DataFrame:
    """Normalize the currency and add `exchange_rate`, `usd_amount` and `fx_rate_source` to every row.

    `rates` comes from `build_rate_lookup`, so the join cannot fan out. A foreign-currency order needs a rate at its
    exact timestamp: one placed at 10:30 does not match that day's midnight rate. If the rate or currency is missing,
    the amount is assumed to be USD and flagged. USD orders ignore the rates. Also supports streaming DataFrames.
    """
    is_foreign = F.col("currency") != USD
    keyed_orders = orders.withColumn(
        "currency", normalized_currency("currency")
    ).withColumn("_rate_time", F.when(is_foreign, parse_time("order_date")))
    rate_lookup = rates.select(
        "currency",
        F.col("rate_date").alias("_rate_time"),
        F.col("rate_to_usd").alias("_rate"),
    )
    joined = lookup_join(keyed_orders, rate_lookup, ["currency", "_rate_time"])
    rate_source = (
        F.when(F.col("_rate").isNotNull(), EXACT)
        .when(~is_foreign, NATIVE_USD)
        .otherwise(ASSUMED_USD)
    )
    return with_conversion_columns(
        joined, F.coalesce("_rate", F.lit(1.0)), rate_source
    ).drop("_rate_time", "_rate")


def build_facts(orders: DataFrame, rates: Lookup) -> DataFrame:
    """Build one converted row per valid order, preserving duplicates, orphaned orders and extra columns."""
    return convert_orders(valid_orders(orders), rates)
