"""Exchange rate queries."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.plans.fx import asof, constant_currency, diagnostics
from orderloom.plans.shop import Shop


def fct_orders_asof(spark: SparkSession, source: str) -> DataFrame:
    """Convert orders using the latest rate at or before the order time, so rate gaps do not default to USD."""
    shop = Shop(spark, source)
    return asof.apply_asof_rates(shop.facts, shop.rates)


def clv_asof_impact(spark: SparkSession, source: str) -> DataFrame:
    """Measure how assuming USD for orders without a rate distorts each customer's lifetime value and rank."""
    shop = Shop(spark, source)
    return asof.compute_asof_value_impact(shop.accounts(), shop.facts, shop.rates)


def assumed_fx_causes(spark: SparkSession, source: str) -> DataFrame:
    """Summarize per currency why orders were assumed to be USD, and the impact of each cause."""
    shop = Shop(spark, source)
    return diagnostics.summarize_assumed_usd_causes(shop.facts, shop.rates)


def rate_gap_ranges(spark: SparkSession, source: str) -> DataFrame:
    """List the date ranges for which rates must be backfilled to cover every order date."""
    shop = Shop(spark, source)
    return diagnostics.find_rate_gaps(shop.raw_orders, shop.usable_rates)


def rate_spike_impact(
    spark: SparkSession, source: str, factor: float = diagnostics.SPIKE_FACTOR
) -> DataFrame:
    """Find inverted or mistyped exchange rates, and total the orders that were converted with them."""
    shop = Shop(spark, source)
    return diagnostics.with_converted_order_totals(
        diagnostics.find_rate_spikes(shop.rates.rows, factor), shop.facts
    )


def constant_currency_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Restate monthly revenue at prior-year rates to separate growth from exchange rate effects."""
    shop = Shop(spark, source)
    return constant_currency.monthly_revenue(
        asof.apply_asof_rates(shop.facts, shop.rates), shop.rates.rows
    )
