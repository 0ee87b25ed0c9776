"""A deduplicated log of order changes in US dollars."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from orderloom.operators.joins import Lookup, lookup_join
from orderloom.operators.key_ranges import KeyRangeFilter
from orderloom.plans.load.orders import FACT_COLUMNS, convert_orders, valid_orders
from orderloom.sources.change_log import BatchLog
from orderloom.sources.schemas import to_ddl
from orderloom.streaming.job import FeedJob

# Deduplication key for an order change. Currencies are compared by their raw values.
_DEDUP_COLUMNS = [
    "order_id",
    "changed_at",
    "customer_id",
    "order_date",
    "total_amount",
    "raw_currency",
    "status",
]


class OrderLog(FeedJob):
    """Appends each change with a valid amount exactly once, converted using rates from `build_rate_lookup`.

    Rows that differ only in `feed_seq` are duplicate deliveries of one change. A stateful aggregation counts
    deliveries per change with no expiry and, unlike `dropDuplicates`, pre-aggregates them before the shuffle.
    A change with a count of one is new. The few possible duplicates are stored with the `doubtful` flag and
    included in the result only after an anti join confirms that they were not already logged.
    """

    name = "live_order_log"
    roles = ("orders",)

    def __init__(self, spark: SparkSession, target: str | None, rates: Lookup):
        super().__init__(spark, target)
        self.rates = rates
        schema = f"changed_at timestamp_ntz, {to_ddl(FACT_COLUMNS)}, raw_currency string, doubtful boolean"
        self.log = BatchLog(spark, f"{self.folder}/order_log", schema, "order_id")
        self.confirmed = BatchLog(spark, f"{self.folder}/confirmed", schema, "order_id")

    def writer(self, orders: DataFrame) -> DataStreamWriter:
        delivery_counts = (
            valid_orders(orders)
            .withColumnRenamed("currency", "raw_currency")
            .groupBy(_DEDUP_COLUMNS)
            .count()
        )
        return delivery_counts.writeStream.outputMode("update").foreachBatch(self.apply)

    def apply(self, delivery_counts: DataFrame, batch_id: int) -> None:
        extra_columns = {
            "currency": F.col("raw_currency"),
            "doubtful": (F.col("count") > 1) & (batch_id > 0),
        }
        self.log.append(
            batch_id,
            convert_orders(delivery_counts.withColumns(extra_columns), self.rates),
        )
        candidates = self.log.read(batch_id + 1, since=batch_id).where("doubtful")
        if batch_id and (
            key_filter := KeyRangeFilter.of(candidates.select(_DEDUP_COLUMNS))
        ):
            # The matches are a subset of the filter's keys, so the filter's size is an upper bound.
            logged = Lookup(
                key_filter.pick(self._logged(batch_id).select(_DEDUP_COLUMNS)),
                key_filter.lookup.size_bytes,
            )
            self.confirmed.append(
                batch_id,
                lookup_join(
                    candidates, logged, _DEDUP_COLUMNS, "left_anti", null_safe=True
                ),
            )

    def result(self) -> DataFrame:
        return self._logged().drop("raw_currency", "doubtful")

    def _logged(self, before: int | None = None) -> DataFrame:
        return (
            self.log.read(before)
            .where(~F.col("doubtful"))
            .unionByName(self.confirmed.read(before))
        )
