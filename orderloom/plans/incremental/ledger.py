"""Ledger of order changes as signed revenue entries, supporting point-in-time queries of monthly revenue."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import parse_month
from orderloom.functions.money import is_positive, sum_cents, to_cents, to_dollars
from orderloom.operators.frames import materialize, union_all
from orderloom.operators.joins import Lookup, lookup_join
from orderloom.operators.ordered_groups import OrderedGroups
from orderloom.plans.load.orders import convert_orders, is_completed
from orderloom.sources.schemas import FEED_ORDER

_CHANGE_KEY = ["feed_seq", "changed_at", "order_id"]
_LEDGER_KEY = ["customer_id", "month"]
_UNKNOWN_MONTH = ""


def build_revenue_entries(
    facts: DataFrame, feed: DataFrame, rates: Lookup
) -> DataFrame:
    """Build one ledger entry per feed row and (customer, month) pair whose revenue it changes.

    Feed rows with an order id are applied in feed order, each replacing the order's entire previous state. Moving
    a sale to another customer or month therefore yields two entries, and a duplicate delivery yields none.
    `month_revenue_usd` is the month's revenue over all facts after the row is applied. Skewed orders and months
    are split into slices, so they are never sorted in a single task.
    """
    sales = facts.where(is_completed()).withColumn("month", _month())
    entries = materialize(
        _compute_revenue_deltas(
            sales, convert_orders(feed.dropna(subset="order_id"), rates)
        )
    )

    monthly_deltas = entries.groupBy("month", *FEED_ORDER).agg(
        F.sum("cents").alias("cents")
    )
    cumulative = (
        OrderedGroups.of(monthly_deltas, "month", FEED_ORDER)
        .annotate(running_sums={"moved": F.col("cents")})
        .rows
    )
    opening_balances = Lookup.stored(
        sales.groupBy("month").agg(sum_cents("usd_amount").alias("opening"))
    )
    revenue = to_dollars(F.zeroifnull("opening") + F.col("moved")).alias(
        "month_revenue_usd"
    )
    balances = Lookup.stored(
        lookup_join(cumulative, opening_balances, ["month"]).select(
            "month", "feed_seq", revenue
        )
    )
    return lookup_join(entries, balances, ["month", "feed_seq"]).select(
        *_CHANGE_KEY,
        "customer_id",
        F.nullif("month", F.lit(_UNKNOWN_MONTH)).alias("order_month"),
        to_dollars("cents").alias("change_usd"),
        "month_revenue_usd",
    )


def _month() -> Column:
    return F.coalesce(parse_month("order_date"), F.lit(_UNKNOWN_MONTH))


def _compute_revenue_deltas(sales: DataFrame, order_versions: DataFrame) -> DataFrame:
    """Post each order version's amount and reverse the previous version, or the existing facts if there is none."""
    cents = F.when(
        is_positive("total_amount") & is_completed(), to_cents("usd_amount")
    ).otherwise(0)
    postings = order_versions.select(
        *_CHANGE_KEY, "customer_id", _month().alias("month"), cents.alias("cents")
    )
    by_order = OrderedGroups.of(postings, "order_id", FEED_ORDER)
    postings = by_order.rows

    reversal = F.struct(*_LEDGER_KEY, (-F.col("cents")).alias("cents"))
    version_reversals = by_order.annotate(previous={"reversal": reversal}).rows.select(
        *_CHANGE_KEY, "reversal.*"
    )
    first_changes = (
        postings.groupBy("order_id")
        .agg(F.min(F.struct(*FEED_ORDER)).alias("first"))
        .select("order_id", "first.*")
    )
    superseded_facts = lookup_join(
        sales, Lookup.stored(first_changes), ["order_id"], "inner"
    )
    fact_reversals = superseded_facts.select(
        *_CHANGE_KEY, *_LEDGER_KEY, (-to_cents("usd_amount")).alias("cents")
    )

    is_nonzero = F.col("cents") != 0
    deltas = union_all([postings, version_reversals, fact_reversals]).where(is_nonzero)
    return (
        deltas.groupBy(*_CHANGE_KEY, *_LEDGER_KEY)
        .agg(F.sum("cents").alias("cents"))
        .where(is_nonzero)
    )
