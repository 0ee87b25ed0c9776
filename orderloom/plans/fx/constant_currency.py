"""Constant-currency revenue, which excludes the effect of exchange rate fluctuations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import month_label, month_number
from orderloom.functions.money import USD, sum_cents, to_cents, to_dollars
from orderloom.operators.joins import Lookup, lookup_join
from orderloom.plans.load.orders import is_assumed, filter_sales


def monthly_revenue(facts: DataFrame, rates: DataFrame) -> DataFrame:
    """Aggregate sales by month and currency, both as converted and at the same month's prior-year median rate.

    The median is robust to mistyped rates. Sales without a rate are excluded, and the restated figures are null for
    a currency with no rates in the prior-year month.
    """
    prior_year_rates = (
        rates.where(F.col("currency") != USD)
        .groupBy("currency", (month_number("rate_date") + 12).alias("month"))
        .agg(F.median("rate_to_usd").alias("year_old_rate"))
    )
    converted_sales = (
        filter_sales(facts)
        .where(~is_assumed())
        .withColumn("month", month_number("order_day"))
    )
    rate = F.when(F.col("currency") == USD, 1.0).otherwise(F.col("year_old_rate"))
    revenue_cents = sum_cents("usd_amount")
    restated_cents = F.sum(to_cents(F.col("total_amount") * rate))
    return (
        lookup_join(
            converted_sales, Lookup.measured(prior_year_rates), ["currency", "month"]
        )
        .groupBy("month", "currency")
        .agg(
            F.count("*").alias("order_count"),
            to_dollars(revenue_cents).alias("revenue_usd"),
            to_dollars(restated_cents).alias("constant_currency_usd"),
            to_dollars(revenue_cents - restated_cents).alias("fx_effect_usd"),
        )
        .withColumn("month", month_label(F.col("month")))
        .withColumnRenamed("month", "order_month")
    )
