"""Recency, frequency and monetary value (RFM) metrics and scores for customers with purchases."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.money import sum_cents, to_dollars
from orderloom.operators.ranking import with_rank_stats
from orderloom.plans.load.orders import filter_sales

# Default report date: the first day after the order history ends.
REPORT_DAY = date(2025, 1, 1)
TOP_SCORE = 5


def compute_rfm_metrics(
    facts: DataFrame, customers: DataFrame, as_of: date
) -> DataFrame:
    """Compute recency in days, order count and spend in cents for each known customer with a sale before `as_of`."""
    metrics_df = (
        filter_sales(facts, before=as_of)
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(as_of), F.max("order_day"))
            .cast("bigint")
            .alias("recency_days"),
            F.count("*").alias("frequency"),
            sum_cents("usd_amount").alias("monetary_cents"),
        )
    )
    return metrics_df.join(customers.select("customer_id").distinct(), "customer_id")


def rfm_report_columns() -> list[Column | str]:
    """Return the report columns to select from the output of `compute_rfm_metrics`."""
    return [
        "customer_id",
        "recency_days",
        "frequency",
        to_dollars("monetary_cents").alias("monetary_usd"),
    ]


def compute_rfm_scores(metrics_df: DataFrame) -> DataFrame:
    """Score each RFM metric from 1 to 5 by the fraction of customers ranked strictly worse. Ties get equal scores."""

    def score(worse_count: Column) -> Column:
        return F.floor(TOP_SCORE * worse_count / F.col("rows_total")) + 1

    rows_above = F.col("rows_above")
    rows_below = F.col("rows_total") - F.col("rows_at") - rows_above
    scores_by_metric = {
        "recency_days": {"r_score": score(rows_above)},
        "frequency": {"f_score": score(rows_below)},
        "monetary_cents": {"m_score": score(rows_below)},
    }
    return with_rank_stats(metrics_df, scores_by_metric).select(
        *rfm_report_columns(), "r_score", "f_score", "m_score"
    )
