"""Customer lifetime value and revenue queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators.concurrency import run_concurrently
from orderloom.operators.ranking import with_ranks
from orderloom.plans.load.job import prepare_load_steps
from orderloom.plans.load.warehouse import DIMENSION, FACTS, Warehouse
from orderloom.plans.shop import Shop
from orderloom.plans.value import (
    activity,
    cohorts,
    lifetime,
    repeat_purchases,
    revenue,
    rfm,
)


def stored_clv_report(
    spark: SparkSession, target: str, fallback: str | None = None
) -> DataFrame:
    """Report lifetime value from the tables already loaded at `target`, without modifying them."""
    warehouse = Warehouse(spark, target, fallback)
    return lifetime.value_report(warehouse.read(DIMENSION), warehouse.read(FACTS))


def clv_report(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    fallback: str | None = None,
) -> DataFrame:
    """Load the tables, then report each customer's lifetime value, cohort, rank and value at an assumed FX rate.

    The report uses the rows written by this load, even if the write fell back to CSV and the table is stale.
    """
    warehouse = Warehouse(spark, target, fallback)
    load_steps = prepare_load_steps(Shop(spark, source), warehouse)
    return lifetime.value_report(
        *map(
            warehouse.read_written,
            load_steps,
            run_concurrently(spark, *load_steps.values()),
        )
    )


def customer_order_totals(spark: SparkSession, source: str) -> DataFrame:
    """Compute order counts and USD totals for every customer id in the facts, including unknown customers."""
    return lifetime.totals_in_dollars(lifetime.order_totals(Shop(spark, source).facts))


def clv_rank(spark: SparkSession, source: str) -> DataFrame:
    """Rank all customers by lifetime value, directly from the raw sources."""
    clv_df = Shop(spark, source).customer_values().select("customer_id", "value_cents")
    return with_ranks(clv_df, clv_rank="value_cents").select(
        "customer_id", lifetime.value_usd(), "clv_rank"
    )


def clv_pareto_classes(spark: SparkSession, source: str) -> DataFrame:
    """Classify customers as A, B or C by cumulative share of lifetime value."""
    return lifetime.pareto_classes(Shop(spark, source).customer_values())


def cohort_value_summary(spark: SparkSession, source: str) -> DataFrame:
    """Compare the signup cohorts by size, order count and lifetime value."""
    return cohorts.summarize_cohort_values(Shop(spark, source).customer_values())


def cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Report monthly retention and cumulative value for each signup cohort."""
    shop = Shop(spark, source)
    return cohorts.compute_retention(shop.accounts(), shop.facts)


def top_customers_per_cohort(
    spark: SparkSession, source: str, places: int = 10
) -> DataFrame:
    """List the top customers by lifetime value in each signup cohort."""
    return cohorts.top_customers(
        Shop(spark, source).customer_values("full_name"), places
    )


def rfm_scores(
    spark: SparkSession, source: str, as_of: date = rfm.REPORT_DAY
) -> DataFrame:
    """Score buyers from 1 to 5 on recency, frequency and monetary value."""
    shop = Shop(spark, source)
    return rfm.compute_rfm_scores(
        rfm.compute_rfm_metrics(shop.facts, shop.raw_customers, as_of)
    )


def revenue_cube(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate orders, customers and USD amounts by month, currency and status, with all subtotals."""
    return revenue.build_revenue_cube(Shop(spark, source).facts)


def daily_revenue_trend(spark: SparkSession, source: str) -> DataFrame:
    """Report daily revenue with trailing one-week and four-week totals and active customers."""
    return revenue.daily_trend(Shop(spark, source).facts)


def customer_running_value(spark: SparkSession, source: str) -> DataFrame:
    """Report each customer's running lifetime value per order, with the days between purchases."""
    return activity.running_values(Shop(spark, source).facts)


def monthly_customer_flows(spark: SparkSession, source: str) -> DataFrame:
    """Count new, retained, returning and lapsed buyers per month."""
    return activity.monthly_buyer_activity(Shop(spark, source).raw_orders)


def repeat_purchase_curve(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the time from first to second purchase, accounting for right-censored customers."""
    return repeat_purchases.build_survival_curves(Shop(spark, source).raw_orders)
