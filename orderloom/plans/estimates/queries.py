"""Approximate aggregation and sampling queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.heavy_keys import find_heavy_keys
from orderloom.operators.sampling import repeatable_sample
from orderloom.plans.estimates import distinct, outliers, quantiles
from orderloom.plans.load.orders import ASSUMED_USD, EXACT, NATIVE_USD
from orderloom.plans.load.warehouse import Warehouse
from orderloom.plans.shop import Shop
from orderloom.sources.readers import Source

# Audit sampling fraction per rate source. Less reliable sources are sampled more heavily.
AUDIT_SAMPLE_FRACTIONS = {ASSUMED_USD: 0.1, EXACT: 0.02, NATIVE_USD: 0.01}


def approx_column_cardinality(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the cardinality of every raw column to cheaply identify keys and categorical columns."""
    return distinct.column_cardinality(Source(spark, source).snapshots())


def approx_active_customers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Store monthly customer sketches and use them to estimate distinct customers per month, per year and overall."""
    sketches = distinct.monthly_summaries(Shop(spark, source).raw_orders)
    return distinct.customers_per_period(
        Warehouse(spark, target).store("monthly_customer_sketches", sketches)
    )


def approx_order_value_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate order value quantiles per currency and rate source to detect amounts wrongly assumed to be USD."""
    return quantiles.order_value_quantiles(Shop(spark, source).facts)


def approx_clv_percentile(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each customer's lifetime value percentile, which is cheaper than computing an exact rank."""
    return quantiles.value_percentiles(Shop(spark, source).customer_values())


def approx_heavy_customers(
    spark: SparkSession, source: str, min_share: float = 0.0015
) -> DataFrame:
    """Find heavy hitters: shared and reseller accounts with a disproportionate share of orders.

    The default `min_share` returns every account with at least 0.2% of orders and none with less than 0.1%.
    """
    heavy_keys = find_heavy_keys(
        Shop(spark, source).raw_orders, F.col("customer_id"), min_share
    )
    return heavy_keys.select(
        F.col("key").alias("customer_id"), F.col("estimate").alias("order_estimate")
    )


def audit_sample_orders(spark: SparkSession, source: str, seed: int = 42) -> DataFrame:
    """Draw a deterministic audit sample of converted orders, oversampling those without a rate."""
    fractions = (
        F.when(F.col("fx_rate_source") == name, fraction)
        for name, fraction in AUDIT_SAMPLE_FRACTIONS.items()
    )
    return repeatable_sample(Shop(spark, source).facts, F.coalesce(*fractions), seed)


def amount_outlier_bounds(spark: SparkSession, source: str) -> DataFrame:
    """Compute outlier bounds per currency to detect amounts that are positive but mistyped."""
    return outliers.amount_bounds(Shop(spark, source).raw_orders)


def amount_outlier_orders(spark: SparkSession, source: str) -> DataFrame:
    """List orders outside their currency's outlier bounds, with the likely intended amount."""
    return outliers.find_outlier_orders(Shop(spark, source).raw_orders)
