"""Data quality diagnostics for exchange rates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import parse_date, parse_time
from orderloom.functions.money import USD, normalized_currency, sum_dollars
from orderloom.operators.joins import Lookup, lookup_join, with_match_flags
from orderloom.plans.load.orders import filter_dated_orders, is_assumed, valid_orders
from orderloom.plans.load.rates import RATE_KEY

# A rate is a spike if it deviates from both adjacent rates, in the same direction, by more than this factor.
SPIKE_FACTOR = 1.2


def _distinct_rate_days(rates: DataFrame) -> DataFrame:
    return rates.select(
        "currency", F.col("rate_date").cast("date").alias("day")
    ).distinct()


def summarize_assumed_usd_causes(facts: DataFrame, rates: Lookup) -> DataFrame:
    """Aggregate orders, customers and USD totals for assumed-USD facts by currency and first matching cause."""
    # Both lookups are distinct projections of the rates, so `rates.size_bytes` is an upper bound.
    rate_days = Lookup(_distinct_rate_days(rates.rows), rates.size_bytes)
    currencies = Lookup(rates.rows.select("currency").distinct(), rates.size_bytes)

    assumed_facts = facts.where(is_assumed()).withColumn(
        "day", parse_date("order_date")
    )
    flagged = with_match_flags(
        assumed_facts, {"ever_quoted": currencies, "quoted_that_day": rate_days}
    )
    cause = (
        F.when(F.col("currency").isNull(), "no_currency")
        .when(~F.col("ever_quoted"), "never_quoted")
        .when(F.col("day").isNull(), "no_date")
        .when(F.col("quoted_that_day"), "time_mismatch")
        .otherwise("no_rate_that_day")
    )
    return flagged.groupBy("currency", cause.alias("cause")).agg(
        F.count("*").alias("order_count"),
        F.count_distinct("customer_id").alias("customer_count"),
        sum_dollars("usd_amount").alias("usd_total"),
    )


def find_rate_gaps(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Find date ranges with no rate between the first and last order in each non-USD currency.

    Gaps are derived from consecutive quoted days, so no date spine is generated. The windows process at
    most one row per currency and calendar day.
    """
    day = F.col("day")
    is_quoted = F.col("quoted")
    order_count = F.col("order_count")
    daily_orders = (
        filter_dated_orders(valid_orders(orders))
        .groupBy(
            normalized_currency("currency").alias("currency"),
            F.col("order_day").alias("day"),
        )
        .agg(F.count("*").alias("order_count"))
        .where(F.col("currency") != USD)
    )
    days = daily_orders.join(
        _distinct_rate_days(rates).withColumn("quoted", F.lit(True)),
        ["currency", "day"],
        "full",
    )

    currency_window = Window.partitionBy("currency")
    order_day = F.when(order_count.isNotNull(), day)
    quoted_day = F.when(is_quoted, day)
    days_with_bounds = days.withColumns(
        {
            "quoted_before": F.max(quoted_day).over(currency_window.orderBy(day)),
            "next_day": F.lead(day).over(currency_window.orderBy(day)),
            "first_order": F.min(order_day).over(currency_window),
            "last_order": F.max(order_day).over(currency_window),
        }
    ).where(day <= F.col("last_order"))

    # Each group is a quoted day plus the unquoted order days after it; the row after the group is the next quoted day.
    gaps = days_with_bounds.groupBy("currency", "quoted_before").agg(
        F.greatest(F.date_add("quoted_before", 1), F.min("first_order")).alias(
            "gap_start"
        ),
        F.max(F.least(F.date_sub("next_day", 1), "last_order")).alias("gap_end"),
        F.sum(F.when(is_quoted, 0).otherwise(order_count)).alias("order_count"),
    )
    gap_days = (F.datediff("gap_end", "gap_start") + 1).cast("bigint").alias("gap_days")
    return gaps.select("currency", "gap_start", "gap_end", gap_days, order_count).where(
        F.col("gap_days") > 0
    )


def find_rate_spikes(rates: DataFrame, factor: float = SPIKE_FACTOR) -> DataFrame:
    """Find non-USD rates that are above or below both adjacent rates by more than `factor`.

    The first and last rates of a currency are never flagged.
    """
    rate = F.col("rate_to_usd")
    previous_rate = F.col("previous_rate")
    next_rate = F.col("next_rate")
    window = Window.partitionBy("currency").orderBy("rate_date")
    too_high = (rate > factor * previous_rate) & (rate > factor * next_rate)
    too_low = (previous_rate > factor * rate) & (next_rate > factor * rate)
    return (
        rates.where(F.col("currency") != USD)
        .withColumns(
            {
                "previous_rate": F.lag(rate).over(window),
                "next_rate": F.lead(rate).over(window),
            }
        )
        .where(too_high | too_low)
    )


def with_converted_order_totals(rates: DataFrame, facts: DataFrame) -> DataFrame:
    """Add the count and USD total of the facts converted with each of the given non-USD rates."""
    rate_lookup = Lookup.stored(rates)
    keyed_facts = facts.select(
        "currency", parse_time("order_date").alias("rate_date"), "usd_amount"
    )
    totals = (
        lookup_join(keyed_facts, rate_lookup.select(*RATE_KEY), RATE_KEY, "left_semi")
        .groupBy(*RATE_KEY)
        .agg(
            F.count("*").alias("order_count"),
            sum_dollars("usd_amount").alias("usd_total"),
        )
    )
    return rate_lookup.rows.join(totals, RATE_KEY, "left").fillna(
        0, ["order_count", "usd_total"]
    )
