"""Customer lifetime value (CLV): the total USD amount of a customer's completed orders."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import parse_month
from orderloom.functions.money import sum_cents, to_dollars
from orderloom.operators.ranking import with_ranks, with_rank_stats
from orderloom.plans.load.orders import is_assumed, is_completed

TOTAL_COLUMNS = ["total_orders_placed", "value_cents", "assumed_cents"]

# A customer gets the first class whose threshold exceeds the percentage of total value held by higher-ranked customers.
PARETO_CLASSES = {"A": 80, "B": 95}
LOWEST_CLASS = "C"


def value_usd() -> Column:
    return to_dollars("value_cents").alias("lifetime_value_usd")


def assumed_usd() -> Column:
    return to_dollars("assumed_cents").alias("assumed_fx_value_usd")


def order_totals(facts: DataFrame) -> DataFrame:
    """Aggregate per customer: order count (any status), completed value in cents, and its assumed-FX portion."""
    return facts.groupBy("customer_id").agg(
        F.count("*").alias("total_orders_placed"),
        sum_cents("usd_amount", is_completed()).alias("value_cents"),
        sum_cents("usd_amount", is_completed() & is_assumed()).alias("assumed_cents"),
    )


def totals_in_dollars(totals: DataFrame) -> DataFrame:
    """Convert `order_totals` from cents to dollars for reporting."""
    return totals.select(
        "customer_id", "total_orders_placed", value_usd(), assumed_usd()
    )


def customer_values(
    dimension: DataFrame, facts: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return each customer's `extra_columns`, signup cohort and `order_totals` (zero if they have no orders).

    Orphan orders are excluded. Facts are pre-aggregated, so both join sides have one row per customer, avoiding skew.
    """
    customers = dimension.select(
        "customer_id",
        *extra_columns,
        parse_month("signup_date").alias("customer_cohort")
    )
    return customers.join(order_totals(facts), "customer_id", "left").fillna(
        0, TOTAL_COLUMNS
    )


def rank_customers_by_value(
    dimension: DataFrame, facts: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the unsorted lifetime value report. Values that are equal to the cent share a rank.

    `extra_columns` from the dimension are appended after the report columns.
    """
    ranked = with_ranks(
        customer_values(dimension, facts, ["full_name", *extra_columns]),
        clv_rank="value_cents",
    )
    report_columns = (
        "total_orders_placed",
        value_usd(),
        "customer_cohort",
        assumed_usd(),
        "clv_rank",
    )
    return ranked.select("customer_id", "full_name", *report_columns, *extra_columns)


def value_report(dimension: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the lifetime value report, sorted by descending value."""
    return rank_customers_by_value(dimension, facts).orderBy("clv_rank", "customer_id")


def pareto_classes(clv_df: DataFrame) -> DataFrame:
    """Compute each customer's Pareto class and cumulative value share (descending, with ties) from `customer_values`."""
    sum_above = F.col("sum_above").cast("decimal(24)")
    sum_total = F.col("sum_total").cast("decimal(24)")
    classes = (
        F.when(sum_above * 100 < sum_total * percent, name)
        for name, percent in PARETO_CLASSES.items()
    )
    pareto_columns = {
        "cumulative_share": F.try_divide(
            F.col("sum_above") + F.col("sum_at"), F.col("sum_total")
        ),
        "value_class": F.coalesce(*classes, F.lit(LOWEST_CLASS)),
    }
    classified = with_rank_stats(
        clv_df.select("customer_id", "value_cents"), {"value_cents": pareto_columns}
    )
    return classified.select("customer_id", value_usd(), *pareto_columns)
