"""Orphan order detection that accounts for late-arriving customer records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from orderloom.operators.joins import Lookup, lookup_join
from orderloom.operators.key_ranges import KeyRangeFilter
from orderloom.sources.tables import Table
from orderloom.streaming.job import FeedJob

GRACE_HOURS = 24

_ARRIVALS_SCHEMA = "customer_id bigint, customer_seen timestamp_ntz"
_VERDICTS_SCHEMA = "order_id bigint, customer_id bigint, order_seen timestamp_ntz, customer_seen timestamp_ntz, verdict string"


class OrphanOrderMonitor(FeedJob):
    """Classifies every order whose customer is not in `known_customers`.

    The verdict is `orphan` until the customer appears in the customer feed. It then depends on the earliest
    `changed_at` of the order and of the customer: `known` if the customer's is no later, otherwise `within_day`
    or `late`. Either feed may lag the other, and the verdict is updated whenever an earlier event arrives.

    Known ids are snapshotted when the job first starts; later customers come from the feed. The known ids, arrivals
    and verdicts are all sorted by customer id, so each batch reads only the key ranges of its own customers.
    """

    name = "orphan_watch"
    roles = ("orders", "customers")

    def __init__(
        self, spark: SparkSession, target: str | None, known_customers: DataFrame
    ):
        super().__init__(spark, target)
        self.known_customers = known_customers
        self.known_ids = Table(spark, f"{self.folder}/known_ids")
        self.arrivals = self.table(
            "customer_arrivals", _ARRIVALS_SCHEMA, ["customer_id"]
        )
        self.verdicts = self.table(
            "orphan_verdicts", _VERDICTS_SCHEMA, ["customer_id", "order_id"]
        )

    def writer(self, orders: DataFrame, customers: DataFrame) -> DataStreamWriter:
        self.known_ids.or_create(
            lambda: self.known_customers.select("customer_id")
            .distinct()
            .orderBy("customer_id")
        )
        order_events = orders.select(
            "order_id", "customer_id", F.col("changed_at").alias("order_seen")
        ).dropna()
        customer_events = customers.select(
            "customer_id", F.col("changed_at").alias("customer_seen")
        ).dropna()
        return order_events.unionByName(
            customer_events, allowMissingColumns=True
        ).writeStream.foreachBatch(self.apply)

    def apply(self, events: DataFrame, batch_id: int) -> None:
        customer_ids = events.select("customer_id").distinct()
        known_ids = KeyRangeFilter.of(customer_ids).pick(self.known_ids.read())
        unknown_ids = KeyRangeFilter.of(
            self.held(
                "strangers", customer_ids.join(known_ids, "customer_id", "left_anti")
            )
        )
        unmatched_events = unknown_ids.pick(events)
        arrivals = self._record_arrivals(unmatched_events, unknown_ids, batch_id)
        self._revise_verdicts(unmatched_events, unknown_ids, arrivals, batch_id)

    def result(self) -> DataFrame:
        return self.verdicts.read()

    def _record_arrivals(
        self, events: DataFrame, unknown_ids: KeyRangeFilter, batch_id: int
    ) -> Lookup:
        """Upsert and return the earliest `customer_seen` timestamps for the batch's unknown customers."""
        first_seen = (
            self.arrivals.read(before=batch_id, only=unknown_ids)
            .unionByName(
                events.dropna(subset="customer_seen"), allowMissingColumns=True
            )
            .groupBy("customer_id")
            .agg(F.min("customer_seen").alias("customer_seen"))
        )
        self.arrivals.upsert(batch_id, first_seen)
        return Lookup.measured(self.arrivals.changed_in(batch_id))

    def _revise_verdicts(
        self,
        events: DataFrame,
        unknown_ids: KeyRangeFilter,
        arrivals: Lookup,
        batch_id: int,
    ) -> None:
        """Upsert verdicts that are new or whose timestamps have changed."""
        timestamps = F.struct("order_seen", "customer_seen")
        orders = (
            self.verdicts.read(before=batch_id, only=unknown_ids)
            .withColumn("stored_times", timestamps)
            .unionByName(events.dropna(subset="order_id"), allowMissingColumns=True)
            .groupBy("order_id", "customer_id")
            .agg(
                F.min("order_seen").alias("order_seen"),
                F.max("stored_times").alias("stored_times"),
            )
        )
        updates = lookup_join(orders, arrivals, ["customer_id"]).where(
            ~timestamps.eqNullSafe(F.col("stored_times"))
        )
        self.verdicts.upsert(
            batch_id, updates.withColumn("verdict", _classify_orphan_status())
        )


def _classify_orphan_status() -> Column:
    order_seen = F.col("order_seen")
    customer_seen = F.col("customer_seen")
    return (
        F.when(customer_seen.isNull(), "orphan")
        .when(customer_seen <= order_seen, "known")
        .when(
            customer_seen <= order_seen + F.make_dt_interval(hours=F.lit(GRACE_HOURS)),
            "within_day",
        )
        .otherwise("late")
    )
