"""Revenue over time and by currency and status."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import parse_month
from orderloom.functions.money import sum_cents, to_dollars
from orderloom.operators.spread import measure_skew
from orderloom.plans.load.orders import is_assumed, filter_sales

CUBE_DIMENSIONS = ("order_month", "currency", "status")

SHORT_WINDOW_DAYS = 7
LONG_WINDOW_DAYS = 28


def build_revenue_cube(facts: DataFrame) -> DataFrame:
    """Aggregate orders, distinct customers and USD revenue for every grouping set of month, currency and status.

    `grouping_level` is a bitmask of the rolled-up dimensions (month = 4, currency = 2, status = 1), which
    distinguishes subtotals from actual null values.

    Exact customer counts use bitmaps: each bucket packs 64 consecutive IDs into one long, so far fewer rows are
    expanded into the eight grouping sets than with a distinct count. Facts are repartitioned by bucket into
    bounded-size partitions, where all grouping sets are computed. Skewed buckets are salted, and their partial
    bitmaps are merged afterwards.
    """
    bitmap_df = facts.withColumn("order_month", parse_month("order_date")).select(
        *CUBE_DIMENSIONS,
        F.shiftright("customer_id", 6).alias("word"),
        F.expr("shiftleft(1L, CAST(customer_id & 63 AS INT))").alias("bits"),
        "usd_amount",
        is_assumed().alias("assumed"),
    )
    num_partitions, num_salts = measure_skew(bitmap_df, ["word"], facts.count())
    measures = {
        "order_count": F.count("*"),
        "cents": sum_cents("usd_amount"),
        "assumed_cents": sum_cents("usd_amount", F.col("assumed")),
    }
    sum_aggs = [F.sum(name).alias(name) for name in measures]
    bitmap_agg = F.bit_or("bits").alias("bits")
    group_cols = ["grouping_level", *CUBE_DIMENSIONS]
    is_salted = F.col("piece").isNotNull()
    grouping_levels = F.lit(list(range(2 ** len(CUBE_DIMENSIONS)))).cast(
        "array<bigint>"
    )
    masked_dimensions = {
        name: F.when(F.bit_get("grouping_level", F.lit(bit_index)) == 0, F.col(name))
        for bit_index, name in enumerate(reversed(CUBE_DIMENSIONS))
    }
    customer_count = F.when(
        F.bool_or(is_salted), F.bit_count(F.bit_or("bits"))
    ).otherwise(F.sum(F.bit_count("bits")))
    return (
        bitmap_df.withColumn(
            "piece", F.when(num_salts > 1, F.spark_partition_id() % num_salts)
        )
        .repartition(num_partitions, "word", "piece")
        .groupBy("word", "piece", *CUBE_DIMENSIONS)
        .agg(bitmap_agg, *(measure.alias(name) for name, measure in measures.items()))
        .withColumn("grouping_level", F.explode(grouping_levels))
        .withColumns(masked_dimensions)
        .groupBy("word", "piece", *group_cols)
        .agg(bitmap_agg, *sum_aggs)
        .groupBy(*group_cols, is_salted, F.when(is_salted, F.col("word")))
        .agg(customer_count.alias("customers"), *sum_aggs)
        .groupBy(*group_cols)
        .agg(
            F.coalesce(F.sum("customers"), F.lit(0)).alias("customer_count"), *sum_aggs
        )
        .select(
            "grouping_level",
            *CUBE_DIMENSIONS,
            "order_count",
            "customer_count",
            to_dollars("cents").alias("usd_total"),
            to_dollars("assumed_cents").alias("assumed_usd_total"),
        )
    )


def daily_trend(facts: DataFrame) -> DataFrame:
    """Return orders, revenue, rolling revenue and the exact 28-day distinct customer count for each day with sales.

    The rolling distinct count is computed as a sum: each purchase day counts its customer until their next purchase
    day, capped at 28 days. Only the small aggregate by day and duration is then exploded across the window.
    """
    daily_customer_totals = (
        filter_sales(facts)
        .groupBy("customer_id", "order_day")
        .agg(F.count("*").alias("orders"), sum_cents("usd_amount").alias("cents"))
    )
    # Skew is bounded: even the largest customer has only one row per calendar day in this window.
    next_day = F.lead("order_day").over(
        Window.partitionBy("customer_id").orderBy("order_day")
    )
    totals = (
        daily_customer_totals.withColumn(
            "counts_for",
            F.least(F.datediff(next_day, "order_day"), F.lit(LONG_WINDOW_DAYS)),
        )
        .groupBy("order_day", "counts_for")
        .agg(
            F.sum("orders").alias("orders"),
            F.sum("cents").alias("cents"),
            F.count("customer_id").alias("buyers"),
        )
    )

    def rolling_sum(days: Column | int, measure: str) -> Column:
        return F.sum(F.when(F.col("age") < days, F.col(measure)))

    return (
        totals.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(LONG_WINDOW_DAYS - 1)))
        )
        .groupBy(F.date_add("order_day", F.col("age")).alias("order_day"))
        .agg(
            rolling_sum(1, "orders").alias("order_count"),
            to_dollars(rolling_sum(1, "cents")).alias("revenue_usd"),
            to_dollars(rolling_sum(SHORT_WINDOW_DAYS, "cents")).alias("revenue_7d_usd"),
            to_dollars(rolling_sum(LONG_WINDOW_DAYS, "cents")).alias("revenue_28d_usd"),
            rolling_sum(F.col("counts_for"), "buyers").alias("customers_28d"),
        )
        .where(F.col("order_count").isNotNull())
    )
