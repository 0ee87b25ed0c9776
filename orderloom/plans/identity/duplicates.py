"""Detect duplicate customers and orders that have different ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import parse_date
from orderloom.functions.money import normalized_currency
from orderloom.functions.text import stripped
from orderloom.operators.near_matches import find_near_pairs
from orderloom.operators.spread import measure_skew
from orderloom.plans.load.orders import filter_sales

_DUPLICATE_ORDER_KEY = ["customer_id", "order_day", "currency", "total_amount"]


def find_similar_names(dimension: DataFrame) -> DataFrame:
    """Find customer pairs with the same signup day whose names have an edit distance of at most one.

    Full names are compared after trimming and lowercasing. Blank names are excluded.
    """
    candidates = dimension.select(
        F.col("customer_id").alias("id"),
        parse_date("signup_date").alias("block"),
        F.lower(stripped("full_name")).alias("text"),
    )
    return find_near_pairs(candidates.dropna()).select(
        F.col("id_a").alias("customer_id_a"),
        F.col("id_b").alias("customer_id_b"),
        F.col("block").alias("signup_day"),
        F.col("distance").cast("bigint").alias("edit_distance"),
    )


def find_duplicate_sales(orders: DataFrame) -> DataFrame:
    """Find groups of sales with different ids but the same customer, day, currency and amount.

    The grouping key is nearly unique, so sales are repartitioned into bounded-size partitions before aggregation.
    Only hot keys are aggregated map-side and then distributed across tasks by order id.
    """
    sales = (
        filter_sales(orders)
        .dropna(subset=["order_id", "customer_id"])
        .withColumn("currency", normalized_currency("currency"))
        .select(*_DUPLICATE_ORDER_KEY, "order_id")
    )
    partitions, splits = measure_skew(sales, _DUPLICATE_ORDER_KEY, orders.count())
    regular = sales.where(splits == 1).repartition(partitions, *_DUPLICATE_ORDER_KEY)
    skewed = sales.where(splits > 1)
    return _aggregate_duplicate_groups(regular).unionByName(
        _aggregate_duplicate_groups(skewed)
    )


def _aggregate_duplicate_groups(sales: DataFrame) -> DataFrame:
    return (
        sales.groupBy(*_DUPLICATE_ORDER_KEY)
        .agg(
            F.count_distinct("order_id").alias("order_count"),
            F.min("order_id").alias("first_order_id"),
            F.max("order_id").alias("last_order_id"),
        )
        .where(F.col("order_count") > 1)
    )
