"""Streaming order counts and value per customer, updated as orders are placed, changed and voided."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from orderloom.functions.money import is_positive, to_cents
from orderloom.operators.joins import Lookup
from orderloom.operators.key_ranges import KeyRangeFilter
from orderloom.operators.keys import latest_per_key
from orderloom.plans.load.orders import convert_orders, is_assumed, is_completed
from orderloom.plans.value.lifetime import TOTAL_COLUMNS, totals_in_dollars
from orderloom.sources.change_log import Ledger
from orderloom.sources.schemas import FEED_ORDER, to_ddl
from orderloom.streaming.job import FeedJob


class LiveCustomerValue(FeedJob):
    """Aggregates the latest version of each order by customer, converted to USD with rates from `build_rate_lookup`.

    Spark's state store tracks the latest version of each order. Each batch stores that version's contribution to the
    totals and retracts the order's previous contribution, even if it belonged to another customer. Only the net delta
    for each affected customer is written to the totals.
    """

    name = "live_customer_value"
    roles = ("orders",)

    def __init__(self, spark: SparkSession, target: str | None, rates: Lookup):
        super().__init__(spark, target)
        self.rates = rates
        schema = to_ddl(dict.fromkeys(["customer_id", *TOTAL_COLUMNS], "bigint"))
        self.shares = self.table(
            "order_shares", f"order_id bigint, {schema}", ["order_id"]
        )
        self.totals = Ledger(
            spark, f"{self.folder}/customer_totals", schema, ["customer_id"]
        )

    def writer(self, orders: DataFrame) -> DataStreamWriter:
        contributions = _compute_contributions(
            convert_orders(orders.dropna(subset="order_id"), self.rates)
        )
        latest_df = latest_per_key(contributions, ["order_id"], FEED_ORDER)
        return latest_df.writeStream.outputMode("update").foreachBatch(self.apply)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.shares.upsert(batch_id, batch_df)
        current_df = self.shares.changed_in(batch_id)
        previous_df = self.shares.read(
            before=batch_id, only=KeyRangeFilter.of(current_df.select("order_id"))
        )
        deltas = current_df.unionByName(
            previous_df.withColumns({name: -F.col(name) for name in TOTAL_COLUMNS})
        )
        self.totals.upsert(
            batch_id,
            deltas.groupBy("customer_id").agg(
                *(F.sum(name).alias(name) for name in TOTAL_COLUMNS)
            ),
        )

    def result(self) -> DataFrame:
        return totals_in_dollars(self.totals.read())


def _compute_contributions(order_versions: DataFrame) -> DataFrame:
    """Compute each converted order version's contribution to its customer's totals.

    Versions without a positive amount or a customer ID contribute zero.
    """
    is_valid = is_positive("total_amount") & F.col("customer_id").isNotNull()

    def cents_if(condition: Column) -> Column:
        return F.when(is_valid & condition, to_cents("usd_amount")).otherwise(0)

    return order_versions.select(
        "order_id",
        *FEED_ORDER,
        "customer_id",
        is_valid.cast("int").alias("total_orders_placed"),
        cents_if(is_completed()).alias("value_cents"),
        cents_if(is_completed() & is_assumed()).alias("assumed_cents"),
    )
