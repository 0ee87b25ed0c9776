"""Query entry points for the predictive models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderloom.plans.fx.asof import apply_asof_rates
from orderloom.plans.models import (
    currency,
    projection,
    propensity,
    recency_states,
    segments,
    volume,
)
from orderloom.plans.shop import Shop
from orderloom.plans.value import rfm

# By default, the last six months of order history are held out for evaluation.
HOLDOUT_START = date(2024, 7, 1)
HOLDOUT_MONTHS = 6
# Discount factor: the present value of a dollar received one month from now.
MONTHLY_DISCOUNT = 0.99


def churn_prediction(
    spark: SparkSession,
    source: str,
    cutoff: date = HOLDOUT_START,
    months: int = HOLDOUT_MONTHS,
) -> DataFrame:
    """Predict each customer's probability of making no purchase in the months after the cutoff."""
    return propensity.predict_churn(Shop(spark, source).raw_orders, cutoff, months)


def future_value_prediction(
    spark: SparkSession,
    source: str,
    cutoff: date = HOLDOUT_START,
    months: int = HOLDOUT_MONTHS,
) -> DataFrame:
    """Predict each customer's USD spend in the months after the cutoff."""
    return propensity.predict_future_value(Shop(spark, source).facts, cutoff, months)


def lifetime_value_projection(
    spark: SparkSession,
    source: str,
    as_of: date = rfm.REPORT_DAY,
    months: int = projection.LIFETIME_HORIZON_MONTHS,
    discount: float = MONTHLY_DISCOUNT,
) -> DataFrame:
    """Project each customer's remaining lifetime value and probability of still being active."""
    shop = Shop(spark, source)
    facts = apply_asof_rates(shop.facts, shop.rates)
    return projection.project_values(shop.accounts(), facts, as_of, months, discount)


def recency_state_value(
    spark: SparkSession,
    source: str,
    first_day: date = date(2022, 1, 1),
    last_day: date = date(2024, 12, 31),
    discount: float = MONTHLY_DISCOUNT,
) -> DataFrame:
    """Estimate a customer's discounted future revenue by months since their last purchase."""
    return recency_states.compute_state_values(
        Shop(spark, source).facts, first_day, last_day, discount
    )


def customer_segments(
    spark: SparkSession, source: str, as_of: date = rfm.REPORT_DAY, count: int = 5
) -> DataFrame:
    """Cluster customers into segments by recency, frequency and monetary value."""
    shop = Shop(spark, source)
    return segments.segment(
        rfm.compute_rfm_metrics(shop.facts, shop.raw_customers, as_of), count
    )


def missing_currency_prediction(
    spark: SparkSession, source: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Predict missing order currencies and, for evaluation, the currency of all orders on or after the cutoff."""
    return currency.predict_currencies(Shop(spark, source).raw_orders, cutoff)


def daily_orders_forecast(
    spark: SparkSession, source: str, start: date = date(2024, 9, 1), days: int = 28
) -> DataFrame:
    """Forecast daily completed orders as a baseline for detecting incomplete or duplicate loads."""
    return volume.forecast_daily_orders(Shop(spark, source).raw_orders, start, days)
