"""As-of currency conversion using the most recent rate at or before each order."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import parse_time
from orderloom.functions.money import sum_cents, to_dollars
from orderloom.operators.joins import Lookup, lookup_join
from orderloom.operators.ranking import with_ranks
from orderloom.plans.load.orders import (
    EXACT,
    NATIVE_USD,
    is_assumed,
    is_completed,
    with_conversion_columns,
)
from orderloom.plans.value.lifetime import value_usd

# The `fx_rate_source` of an order that was converted with an earlier rate.
AS_OF = "as_of"


def apply_asof_rates(facts: DataFrame, rates: Lookup) -> DataFrame:
    """Reconvert facts that lack a rate using the latest prior rate for their currency, with no staleness limit.

    Adds `rate_date`, the timestamp of the rate used. A later rate is never used.

    Facts are not sorted or grouped by currency. Instead, each rate is exploded into one row per week of its validity
    interval, giving an equi-join that compares an order only with the rates for its own week. The latest rate for
    each currency is open-ended, so it is joined separately.
    """
    order_time = F.col("_time")
    valid_from = F.col("_rate.valid_from")
    valid_to = F.col("_valid_to")
    intervals = Lookup.stored(_explode_rate_intervals_by_week(rates.rows))
    bounded = intervals.where(valid_to.isNotNull())
    latest_rates = intervals.where(valid_to.isNull()).select(
        "currency", F.col("_rate").alias("_newest")
    )

    keyed = facts.withColumn(
        "_time", F.when(F.col("fx_rate_source") != NATIVE_USD, parse_time("order_date"))
    )
    keyed = keyed.withColumn("_week", F.when(is_assumed(), _week_index(order_time)))
    joined = lookup_join(
        keyed,
        bounded,
        ["currency", "_week"],
        condition=(valid_from <= order_time) & (order_time < valid_to),
    )
    use_latest_rate = is_assumed() & (F.col("_newest.valid_from") <= order_time)
    joined = lookup_join(joined, latest_rates, ["currency"]).withColumn(
        "_rate", F.coalesce("_rate", F.when(use_latest_rate, F.col("_newest")))
    )

    rate = F.coalesce("_rate.rate_to_usd", "exchange_rate")
    rate_source = F.when(valid_from.isNotNull(), AS_OF).otherwise(
        F.col("fx_rate_source")
    )
    rate_date = F.when(F.col("fx_rate_source") == EXACT, order_time).otherwise(
        valid_from
    )
    converted = with_conversion_columns(joined, rate, rate_source).withColumn(
        "rate_date", rate_date
    )
    return converted.drop("_time", "_week", "_rate", "_valid_to", "_newest")


def _explode_rate_intervals_by_week(rates: DataFrame) -> DataFrame:
    """Explode each rate into one row per week of its validity interval, which ends at the next rate."""
    valid_to = F.lead("rate_date").over(
        Window.partitionBy("currency").orderBy("rate_date")
    )
    return rates.withColumn("_valid_to", valid_to).select(
        "currency",
        F.explode_outer(
            F.sequence(_week_index(F.col("rate_date")), _week_index(F.col("_valid_to")))
        ).alias("_week"),
        F.struct(F.col("rate_date").alias("valid_from"), "rate_to_usd").alias("_rate"),
        "_valid_to",
    )


def _week_index(timestamp: Column) -> Column:
    return F.floor(F.unix_date(timestamp.cast("date")) / 7)


def compute_asof_value_impact(
    dimension: DataFrame, facts: DataFrame, rates: Lookup
) -> DataFrame:
    """Compare each customer's reported lifetime value and rank with those obtained using as-of rates.

    Both values are computed in a single pass over the facts.
    """
    asof_facts = apply_asof_rates(
        facts.withColumn("reported_usd", F.col("usd_amount")), rates
    )
    totals = asof_facts.groupBy("customer_id").agg(
        sum_cents("reported_usd", is_completed()).alias("value_cents"),
        sum_cents("usd_amount", is_completed()).alias("asof_cents"),
    )
    values = (
        dimension.select("customer_id")
        .join(totals, "customer_id", "left")
        .fillna(0, totals.columns[1:])
    )
    return with_ranks(values, clv_rank="value_cents", asof_rank="asof_cents").select(
        "customer_id",
        value_usd(),
        "clv_rank",
        to_dollars("asof_cents").alias("asof_value_usd"),
        "asof_rank",
        to_dollars(F.col("value_cents") - F.col("asof_cents")).alias("overstated_usd"),
    )
