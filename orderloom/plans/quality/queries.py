"""Data quality."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators.concurrency import run_concurrently
from orderloom.plans.incremental.facts import get_latest_versions
from orderloom.plans.load.warehouse import Warehouse
from orderloom.plans.quality import (
    customers,
    defects,
    drift,
    feeds,
    orders,
    rates,
    tables,
)
from orderloom.plans.shop import Shop
from orderloom.sources.readers import Source
from orderloom.sources.schemas import FEED_TABLES


def dq_column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Describe the columns of the three raw sources and count their missing values."""
    return tables.column_profile(Source(spark, source).snapshots())


def dq_sample_rows(spark: SparkSession, source: str) -> DataFrame:
    """Preview ten rows of each raw source."""
    return tables.sample_rows(Source(spark, source).snapshots())


def dq_row_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows of each raw source, to compare with what later steps keep."""
    return tables.row_counts(Source(spark, source).snapshots())


def dq_duplicate_customers(spark: SparkSession, source: str) -> DataFrame:
    """Find the customer ids with several raw records, and show their signup dates."""
    return customers.duplicate_customers(Shop(spark, source).raw_customers)


def dq_duplicate_customer_records(spark: SparkSession, source: str) -> DataFrame:
    """List every raw record of the customer ids that have several, for accounts too large to show in one row."""
    return customers.duplicate_customer_records(Shop(spark, source).raw_customers)


def dq_email_quality(spark: SparkSession, source: str) -> DataFrame:
    """Count the missing, blank and malformed raw emails."""
    return customers.email_quality(Shop(spark, source).raw_customers)


def dq_phone_patterns(spark: SparkSession, source: str) -> DataFrame:
    """Label every raw phone number by its format."""
    return customers.phone_patterns(Shop(spark, source).raw_customers)


def dq_bad_signup_dates(spark: SparkSession, source: str) -> DataFrame:
    """List the raw customer records whose signup date is missing or not a plain ISO day."""
    return customers.bad_signup_dates(Shop(spark, source).raw_customers)


def dq_bad_names(spark: SparkSession, source: str) -> DataFrame:
    """List the raw customer names that are missing or padded with spaces."""
    return customers.bad_names(Shop(spark, source).raw_customers)


def dq_bad_amounts(spark: SparkSession, source: str) -> DataFrame:
    """List the raw orders that cleaning drops for a zero, negative or missing amount."""
    return orders.bad_amounts(Shop(spark, source).raw_orders)


def dq_status_breakdown(spark: SparkSession, source: str) -> DataFrame:
    """Count the raw orders per status, and those among them with a zero or negative amount."""
    return orders.status_breakdown(Shop(spark, source).raw_orders)


def dq_currency_values(spark: SparkSession, source: str) -> DataFrame:
    """Count each raw currency spelling, in brackets that show case and padding."""
    return orders.currency_values(Shop(spark, source).raw_orders)


def dq_orphan_orders(spark: SparkSession, source: str) -> DataFrame:
    """List the raw orders whose customer has no raw record."""
    shop = Shop(spark, source)
    return orders.orders_without_customer(shop.raw_orders, shop.raw_customers)


def dq_duplicate_orders(spark: SparkSession, source: str) -> DataFrame:
    """Find the order ids that occur more than once in the raw orders."""
    return orders.duplicate_orders(Shop(spark, source).raw_orders)


def dq_bad_order_dates(spark: SparkSession, source: str) -> DataFrame:
    """List the raw orders whose date is missing or not a plain ISO day."""
    return orders.bad_order_dates(Shop(spark, source).raw_orders)


def dq_rate_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Show the date range and number of raw rates per currency spelling."""
    return rates.rate_coverage(Shop(spark, source).raw_rates)


def dq_duplicate_rates(spark: SparkSession, source: str) -> DataFrame:
    """Find the raw pairs of currency and date with more than one rate row."""
    return rates.duplicate_rates(Shop(spark, source).raw_rates)


def dq_missing_rates(spark: SparkSession, source: str) -> DataFrame:
    """List the raw non-dollar orders that have no exchange rate on their date."""
    shop = Shop(spark, source)
    return rates.missing_rates(shop.raw_orders, shop.raw_rates)


PROFILE_CHECKS = (
    dq_column_profile,
    dq_sample_rows,
    dq_row_counts,
    dq_duplicate_customers,
    dq_email_quality,
    dq_phone_patterns,
    dq_bad_signup_dates,
    dq_bad_names,
    dq_bad_amounts,
    dq_status_breakdown,
    dq_currency_values,
    dq_orphan_orders,
    dq_duplicate_orders,
    dq_bad_order_dates,
    dq_rate_coverage,
    dq_duplicate_rates,
    dq_missing_rates,
)


def dq_profile_run(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Run all checks of the raw sources, store each result under its name, and count the stored rows."""
    # A missing table or column stops the run here, before any earlier result is replaced.
    Source(spark, source).snapshots()
    warehouse = Warehouse(spark, target)

    def run(check: Callable[[SparkSession, str], DataFrame]) -> tuple[str, DataFrame]:
        return check.__name__, warehouse.store(check.__name__, check(spark, source))

    results = dict(
        run_concurrently(spark, *(partial(run, check) for check in PROFILE_CHECKS))
    )
    return tables.row_counts(results).toDF("check_name", "result_rows")


def orders_quarantine(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Test every raw order for all defects at once, and set the failing ones aside with their reasons."""
    return defects.quarantine_orders(
        _flagged_orders(Shop(spark, source), reused=True), Warehouse(spark, target)
    )


def dq_monthly_scorecard(spark: SparkSession, source: str) -> DataFrame:
    """Count every order defect month by month, to see when the source got worse."""
    return defects.monthly_scorecard(_flagged_orders(Shop(spark, source)))


def dq_order_drift(spark: SparkSession, source: str) -> DataFrame:
    """Measure how far the orders in the feed differ from the history in currency mix, status mix and amounts."""
    shop = Shop(spark, source)
    return drift.order_drift(
        shop.raw_orders, get_latest_versions(shop.source.feed("orders"))
    )


def dq_feed_delivery(spark: SparkSession, source: str) -> DataFrame:
    """Measure how often and how late each change feed delivers rows out of order."""
    return feeds.measure_lateness(
        {table: Source(spark, source).feed(role) for role, table in FEED_TABLES.items()}
    )


def order_status_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Count how orders in the feed move from status to status, and how long each step takes."""
    return feeds.status_transitions(Source(spark, source).feed("orders"))


def _flagged_orders(shop: Shop, reused: bool = False) -> DataFrame:
    return defects.flag_defects(
        shop.raw_orders, shop.raw_customers, shop.usable_rates, reused=reused
    )
