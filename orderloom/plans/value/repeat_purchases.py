"""Time to repeat purchase: a Kaplan-Meier survival curve for each first-purchase month."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import PLACEHOLDER_DATE, month_label, month_number
from orderloom.operators.frames import materialize_observed
from orderloom.plans.load.orders import filter_sales


def build_survival_curves(orders: DataFrame) -> DataFrame:
    """Count at-risk, repeat and censored customers by first-purchase month and days since first purchase.

    Customers with no second purchase date are `censored` at the latest purchase date in the data. `waiting_share` is
    the survival estimate: the share that has not yet purchased again. Purchases on the placeholder date are excluded.
    Each customer and each curve has at most one value per calendar day, regardless of order volume.
    """
    purchase_dates = F.col("days")
    counts, metrics = materialize_observed(
        filter_sales(orders)
        .where(
            F.col("customer_id").isNotNull() & (F.col("order_day") != PLACEHOLDER_DATE)
        )
        .groupBy("customer_id")
        .agg(F.sort_array(F.collect_set("order_day")).alias("days"))
        .groupBy(
            purchase_dates[0].alias("first"), F.get(purchase_dates, 1).alias("second")
        )
        .agg(
            F.count("*").alias("customers"),
            F.max(F.unix_date(F.array_max(purchase_dates))).alias("last"),
        ),
        last=F.max("last"),
    )
    customer_count = F.col("customers")
    second_date = F.col("second")
    duration = F.coalesce(
        F.unix_date(second_date), F.lit(metrics["last"])
    ) - F.unix_date("first")
    first_month = month_label(month_number("first")).alias("first_month")
    event_counts = counts.groupBy(
        first_month, duration.cast("bigint").alias("wait_days")
    ).agg(
        F.sum(F.when(second_date.isNotNull(), customer_count).otherwise(0)).alias(
            "repeaters"
        ),
        F.sum(F.when(second_date.isNull(), customer_count).otherwise(0)).alias(
            "censored"
        ),
    )

    cohort_window = Window.partitionBy("first_month")
    at_risk = F.sum(F.col("repeaters") + F.col("censored")).over(
        cohort_window.orderBy(F.desc("wait_days"))
    )
    survival_prob = F.product(1 - F.col("repeaters") / F.col("at_risk")).over(
        cohort_window.orderBy("wait_days")
    )
    risk_table = event_counts.select(
        "first_month", "wait_days", at_risk.alias("at_risk"), "repeaters", "censored"
    )
    return risk_table.withColumn("waiting_share", survival_prob)
