"""Customer purchase history, acquisition, retention and churn."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import month_label, month_number
from orderloom.functions.money import to_cents, to_dollars
from orderloom.operators.ordered_groups import OrderedGroups
from orderloom.plans.load.orders import filter_sales


def running_values(facts: DataFrame) -> DataFrame:
    """Return each sale with its per-customer purchase number, running total and days since the previous purchase.

    Sales are ordered by time, then order id, then amount. Hot customer keys are split across multiple tasks.
    """
    sort_columns = ["order_time", "order_id", "usd_amount"]
    purchases = (
        filter_sales(facts)
        .dropna(subset="customer_id")
        .select("customer_id", *sort_columns)
    )
    histories = OrderedGroups.of(purchases, "customer_id", sort_columns).annotate(
        running_sums={
            "purchase_number": F.lit(1),
            "running_cents": to_cents("usd_amount"),
        },
        previous={"previous_day": F.col("order_time").cast("date")},
    )
    return histories.rows.select(
        "customer_id",
        "purchase_number",
        "order_id",
        "order_time",
        "usd_amount",
        to_dollars("running_cents").alias("running_value_usd"),
        F.datediff(F.col("order_time").cast("date"), "previous_day")
        .cast("bigint")
        .alias("days_since_previous"),
    )


def monthly_buyer_activity(orders: DataFrame) -> DataFrame:
    """Count new, retained (also active in the previous month), returning and lapsed buyers per month."""
    month = F.col("month")
    prev_month = F.col("before")
    next_month = F.col("after")
    active_months = (
        filter_sales(orders)
        .select("customer_id", month_number("order_day").alias("month"))
        .dropna()
        .distinct()
    )
    # Window partitions stay small: each customer has at most one row per calendar month.
    window = Window.partitionBy("customer_id").orderBy(month)
    with_lag_lead = active_months.withColumns(
        {"before": F.lag(month).over(window), "after": F.lead(month).over(window)}
    )

    active_status = (
        F.when(prev_month.isNull(), "new")
        .when(prev_month == month - 1, "retained")
        .otherwise("returning")
    )
    lapsed_status = F.when(~next_month.eqNullSafe(month + 1), "lapsed")
    flows = with_lag_lead.select(
        F.explode(F.create_map(month, active_status, month + 1, lapsed_status)).alias(
            "month", "flow"
        )
    )
    conditions = {
        f"{flow}_customers": F.col("flow") == flow
        for flow in ("new", "retained", "returning", "lapsed")
    }
    conditions = {"active_customers": F.col("flow") != "lapsed", **conditions}
    return (
        flows.groupBy(month)
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
        .where(F.col("active_customers") > 0)
        .select(month_label(month).alias("order_month"), *conditions)
    )
