"""Markov chain model of customer value, with months since the last purchase as the state.

Based on Pfeifer and Carraway, "Modeling customer relationships as Markov chains" (2000). A purchase resets a customer
to state 0, and a month without one advances them to the next state.
"""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import month_number
from orderloom.functions.money import sum_cents, to_dollars
from orderloom.operators.frames import create_small_dataframe
from orderloom.plans.load.orders import is_assumed, filter_sales

# Customers inactive for at least this many months share the final state, which bounds the state space.
MAX_RECENCY_STATE = 12

_SCHEMA = (
    "recency_months bigint, observations bigint, buy_probability double, next_revenue_usd double, "
    "expected_value_usd double"
)


def compute_state_values(
    facts: DataFrame, first_day: date, last_day: date, discount: float
) -> DataFrame:
    """Return the `estimate_transitions` statistics and expected discounted revenue per customer for each observed state."""
    states = sorted(estimate_transitions(facts, first_day, last_day).collect())
    values = _solve_bellman_equation(states, discount)
    return create_small_dataframe(
        facts.sparkSession,
        [(*state, values[state.recency_months]) for state in states],
        _SCHEMA,
    )


def estimate_transitions(
    facts: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return each state's customer-month count, next-month purchase probability and mean next-month revenue.

    Customers are observed from their first sale in the period through the period's second-to-last month. Orders
    without an exchange rate are excluded. The gap between purchase months determines all intermediate states, so
    gaps are pre-aggregated by length and only the aggregates are exploded into states.
    """
    month = F.col("month")
    gap_months = F.col("wait")
    has_next_purchase = F.col("buys")
    monthly_sales = (
        filter_sales(facts, since=first_day, before=last_day + timedelta(days=1))
        .where(F.col("customer_id").isNotNull() & ~is_assumed())
        .groupBy("customer_id", month_number("order_day").alias("month"))
        .agg(sum_cents("usd_amount").alias("cents"))
    )
    # Skew is bounded: even the largest account has at most one row per month in this window.
    customer_window = Window.partitionBy("customer_id").orderBy(month)
    next_purchase_month = F.lead(month).over(customer_window)
    gap_counts = (
        monthly_sales.select(
            (
                F.coalesce(next_purchase_month, month_number(F.lit(last_day))) - month
            ).alias("wait"),
            next_purchase_month.isNotNull().alias("buys"),
            F.lead("cents").over(customer_window).alias("cents"),
        )
        .where(gap_months > 0)
        .groupBy(gap_months, has_next_purchase)
        .agg(F.count("*").alias("customers"), F.sum("cents").alias("cents"))
    )

    buys_next_month = has_next_purchase & (F.col("waited") == gap_months - 1)
    observations = F.sum("customers")
    return (
        gap_counts.withColumn("waited", F.explode(F.sequence(F.lit(0), gap_months - 1)))
        .groupBy(F.least("waited", F.lit(MAX_RECENCY_STATE)).alias("recency_months"))
        .agg(
            observations.alias("observations"),
            (
                F.sum(F.when(buys_next_month, F.col("customers")).otherwise(0))
                / observations
            ).alias("buy_probability"),
            (
                to_dollars(F.sum(F.when(buys_next_month, F.col("cents")).otherwise(0)))
                / observations
            ).alias("revenue"),
        )
    )


def _solve_bellman_equation(states: list[Row], discount: float) -> list[float]:
    """Solve V = revenue + discount * P V. Unobserved states have a value of zero."""
    transition_matrix = np.zeros((MAX_RECENCY_STATE + 1, MAX_RECENCY_STATE + 1))
    revenue = np.zeros(MAX_RECENCY_STATE + 1)
    for state in states:
        recency = state.recency_months
        revenue[recency] = state.revenue
        transition_matrix[recency, 0] = state.buy_probability
        transition_matrix[recency, min(recency + 1, MAX_RECENCY_STATE)] = (
            1 - state.buy_probability
        )
    return np.linalg.solve(
        np.eye(MAX_RECENCY_STATE + 1) - discount * transition_matrix, revenue
    ).tolist()
