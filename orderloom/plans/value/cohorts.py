"""Cohort reports, with customers grouped by signup month."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import month_label, month_number, parse_date
from orderloom.functions.money import sum_cents, to_dollars
from orderloom.operators.frames import materialize
from orderloom.operators.joins import Lookup, lookup_join
from orderloom.operators.ranking import exact_medians, value_distribution
from orderloom.plans.load.orders import filter_sales
from orderloom.plans.value.lifetime import assumed_usd, value_usd

COHORT = "customer_cohort"


def summarize_cohort_values(clv_df: DataFrame) -> DataFrame:
    """Aggregate `customer_values` by cohort: size, order count, and total, mean and exact median lifetime value."""
    clv_df = materialize(clv_df.drop("customer_id", "full_name"))
    summary = clv_df.groupBy(COHORT).agg(
        F.count("*").alias("customer_count"),
        F.count_if(F.col("value_cents") > 0).alias("buyer_count"),
        F.sum("total_orders_placed").alias("order_count"),
        to_dollars(F.sum("value_cents")).alias("total_value_usd"),
        to_dollars(F.sum("assumed_cents")).alias("assumed_fx_value_usd"),
        (to_dollars(F.sum("value_cents")) / F.count("*")).alias("mean_value_usd"),
    )
    medians = exact_medians(clv_df, "value_cents", [COHORT]).select(
        F.col(COHORT).alias("of_cohort"), to_dollars("median").alias("median_value_usd")
    )
    return summary.join(medians, F.col(COHORT).eqNullSafe(F.col("of_cohort"))).drop(
        "of_cohort"
    )


def top_customers(clv_df: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` buyers by lifetime value in each cohort of `customer_values`, including ties.

    The top values are computed first and joined back to the customers, to avoid sorting a cohort in a single task.
    """
    buyers = materialize(clv_df.where(F.col("value_cents") > 0))
    top_values = (
        value_distribution(buyers, "value_cents", [COHORT])
        .where(F.col("rows_above") < top_n)
        .select(
            COHORT,
            "value_cents",
            (F.col("rows_above") + 1).alias("cohort_rank"),
            (F.col("value_cents") / F.col("sum_total")).alias("cohort_share"),
        )
    )
    top_buyers = lookup_join(
        buyers,
        Lookup.stored(top_values),
        [COHORT, "value_cents"],
        "inner",
        null_safe=True,
    )
    return top_buyers.select(
        "customer_id",
        "full_name",
        COHORT,
        value_usd(),
        assumed_usd(),
        "cohort_rank",
        "cohort_share",
    )


def compute_retention(dimension: DataFrame, facts: DataFrame) -> DataFrame:
    """Compute retention, revenue and cumulative value per customer for each cohort and month since signup.

    Sales dated before the signup month are excluded: re-saving a customer record often resets its signup date.
    """
    customer_cohorts = dimension.select(
        "customer_id", month_number(parse_date("signup_date")).alias("cohort")
    ).dropna()
    # Pre-aggregate to one row per customer and calendar month to avoid skew in the join.
    monthly_sales = (
        filter_sales(facts)
        .groupBy("customer_id", month_number("order_day").alias("month"))
        .agg(sum_cents("usd_amount").alias("cents"))
    )
    cohort_activity = (
        monthly_sales.join(customer_cohorts, "customer_id")
        .where(F.col("month") >= F.col("cohort"))
        .groupBy(
            "cohort",
            (F.col("month") - F.col("cohort")).cast("bigint").alias("month_offset"),
        )
        .agg(F.count("*").alias("active_customers"), F.sum("cents").alias("cents"))
    )
    cohort_sizes = customer_cohorts.groupBy("cohort").agg(
        F.count("customer_id").alias("cohort_size")
    )
    cumulative_cents = F.sum("cents").over(
        Window.partitionBy("cohort").orderBy("month_offset")
    )
    return cohort_activity.join(cohort_sizes, "cohort").select(
        month_label(F.col("cohort")).alias(COHORT),
        "month_offset",
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
        to_dollars("cents").alias("revenue_usd"),
        (to_dollars(cumulative_cents) / F.col("cohort_size")).alias(
            "cumulative_value_usd"
        ),
    )
