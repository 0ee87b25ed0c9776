"""Approximate distinct counts using HyperLogLog sketches."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from orderloom.functions.dates import parse_month
from orderloom.operators.frames import with_non_null_column
from orderloom.plans.load.orders import valid_orders
from orderloom.plans.quality.tables import aggregate_per_column, value_of

# 2**15 registers: at most 32 KiB per sketch, and a standard error of 0.6%.
_REGISTER_BITS = 15
ALL_TIME = "all"


def column_cardinality(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the exact non-null count and approximate distinct count of every column."""

    def build_aggregates(_: int, field: StructField) -> list[Column]:
        value = value_of(field)
        # Hash each value first, because the sketch does not support doubles and ignores empty strings.
        sketch = F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), _REGISTER_BITS
        )
        return [
            F.count(value).alias("filled_count"),
            F.hll_sketch_estimate(sketch).alias("distinct_estimate"),
        ]

    return aggregate_per_column(tables, build_aggregates)


def monthly_summaries(orders_df: DataFrame) -> DataFrame:
    """Aggregate valid orders that have a customer ID into a monthly order count and customer ID sketch."""
    return (
        with_non_null_column(
            valid_orders(orders_df), "order_month", parse_month("order_date")
        )
        .dropna(subset="customer_id")
        .groupBy("order_month")
        .agg(
            F.count("*").alias("order_count"),
            F.hll_sketch_agg("customer_id", _REGISTER_BITS).alias("customers"),
        )
    )


def customers_per_period(summaries_df: DataFrame) -> DataFrame:
    """Roll up `monthly_summaries` into monthly, yearly and all-time order counts and distinct customer estimates."""
    periods = F.array(
        "order_month", F.substring("order_month", 1, len("YYYY")), F.lit(ALL_TIME)
    )
    return (
        summaries_df.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("order_count").alias("order_count"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "customer_estimate"
            ),
        )
    )
