"""Timeout alerts for pending orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from orderloom.functions.dates import epoch_micros
from orderloom.operators.joins import lookup_join
from orderloom.operators.key_ranges import KeyRangeFilter
from orderloom.sources import files
from orderloom.sources.change_log import BatchLog
from orderloom.streaming.job import FeedJob

PENDING = "PENDING"
SETTLED_STATUSES = ("COMPLETED", "CANCELLED", "SYSTEM_ERROR")
TIMEOUT_HOURS = 72

_MICROS_PER_HOUR = 3_600_000_000
_MIN_EPOCH_MICROS = -(2**63)
_SETTLEMENTS_SCHEMA = "order_id bigint, settled_at timestamp_ntz"
_PENDING_ORDERS_SCHEMA = "order_id bigint, pending_since timestamp_ntz, settled_at timestamp_ntz, alert boolean"


class PendingTimeoutMonitor(FeedJob):
    """Raises an alert for each order that is not settled within `hours` of first being pending.

    Timeouts use event time (the feed's latest `changed_at`), never processing time. Open orders are tracked in
    `cases` and flagged once event time passes their deadline. A late row can change `pending_since` or settle
    the order, which may retract an alert.

    The state store tracks when each order was first pending, first settled and last settled. These timestamps
    determine the settlement time unless the order was settled both before and after it became pending. Only those
    orders require a lookup in the settlement log, pruned by id range. Open orders are also indexed by deadline,
    so each batch reads only those that expire between the previous and current event time.
    """

    name = "pending_timeouts"
    roles = ("orders",)

    def __init__(
        self, spark: SparkSession, target: str | None, hours: int = TIMEOUT_HOURS
    ):
        super().__init__(spark, target)
        self.hours = hours
        self.settlements = BatchLog(
            spark, f"{self.folder}/settlements", _SETTLEMENTS_SCHEMA, "order_id"
        )
        self.deadlines = BatchLog(
            spark, f"{self.folder}/deadlines", "due bigint, order_id bigint", "due"
        )
        self.cases = self.table("pending_cases", _PENDING_ORDERS_SCHEMA, ["order_id"])

    def writer(self, orders: DataFrame) -> DataStreamWriter:
        return (
            _running_aggregates(orders)
            .writeStream.outputMode("update")
            .foreachBatch(self.apply)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        summaries = self.held("summaries", batch_df)
        previous_time, current_time = self._advance_time(summaries, batch_id)
        self.settlements.append(batch_id, summaries.dropna(subset="settled_at"))

        deadline = epoch_micros("pending_since") + self.hours * _MICROS_PER_HOUR
        is_open = F.isnull("settled_at")
        is_overdue = (
            F.coalesce(epoch_micros("settled_at"), F.lit(current_time)) > deadline
        )
        changed_orders = summaries.dropna(subset=["order_id", "pending_since"])
        updates = self._settled(changed_orders, batch_id)
        expired = self.deadlines.read(before=batch_id).where(
            (F.col("due") >= previous_time) & (F.col("due") < current_time)
        )
        if expired_ids := KeyRangeFilter.of(expired.select("order_id")):
            timed_out = (
                self.cases.read(batch_id, only=expired_ids)
                .where(is_overdue & ~F.col("alert"))
                .drop("alert")
            )
            updates = updates.unionByName(
                timed_out.join(changed_orders, "order_id", "left_anti")
            )

        self.cases.upsert(
            batch_id,
            updates.withColumn("alert", is_overdue),
            delete_where=~is_open & ~is_overdue,
        )
        self.deadlines.append(
            batch_id,
            self.cases.changed_in(batch_id)
            .where(~is_overdue)
            .withColumn("due", deadline),
        )

    def result(self) -> DataFrame:
        return self.cases.read().where(F.col("alert")).drop("alert")

    def _advance_time(self, summaries: DataFrame, batch_id: int) -> tuple[int, int]:
        """Persist the latest event time and return its values before and after this batch, in epoch microseconds."""
        times_path = f"{self.folder}/times"
        previous_time = (
            int(files.read_text(self.spark, f"{times_path}/{batch_id - 1}"))
            if batch_id
            else _MIN_EPOCH_MICROS
        )
        [current_time] = summaries.agg(
            F.greatest(F.max(epoch_micros("last_change")), F.lit(previous_time))
        ).first()
        files.write_text(self.spark, f"{times_path}/{batch_id}", str(current_time))
        return previous_time, current_time

    def _settled(self, orders: DataFrame, batch_id: int) -> DataFrame:
        """Return each pending order with its first settlement at or after `pending_since`, if any."""
        pending_since = F.col("pending_since")
        first_settled = F.col("first_settled")
        last_settled = F.col("last_settled")
        needs_lookup = (
            first_settled.isNotNull()
            & (first_settled < pending_since)
            & (pending_since <= last_settled)
        )
        settled_at = F.when(first_settled >= pending_since, first_settled).alias(
            "settled_at"
        )
        resolved = orders.where(~needs_lookup).select(
            "order_id", pending_since, settled_at
        )
        unresolved = orders.where(needs_lookup).select("order_id", pending_since)
        if not (key_filter := KeyRangeFilter.of(unresolved)):
            return resolved
        settlements = self.settlements.read(before=batch_id + 1).where(key_filter.cover)
        matched = lookup_join(
            settlements,
            key_filter.lookup,
            ["order_id"],
            "inner",
            condition=F.col("settled_at") >= pending_since,
        )
        return resolved.unionByName(
            matched.groupBy("order_id", pending_since).agg(
                F.min("settled_at").alias("settled_at")
            )
        )


def _running_aggregates(orders: DataFrame) -> DataFrame:
    """Compute running aggregates at three levels: global (null `order_id`), per order, and per order and `settled_at`.

    A query without a watermark supports only one aggregation, so each row is exploded into all of its grouping levels.
    """
    event_time = F.col("changed_at")
    has_id = F.col("order_id").isNotNull()
    settled_time = F.when(has_id & F.col("status").isin(*SETTLED_STATUSES), event_time)
    level = F.explode(
        F.sequence(F.lit(0), has_id.cast("int") + settled_time.isNotNull().cast("int"))
    )
    return (
        orders.withColumns({"settled_time": settled_time, "level": level})
        .groupBy(
            F.when(F.col("level") >= 1, F.col("order_id")).alias("order_id"),
            F.when(F.col("level") == 2, F.col("settled_time")).alias("settled_at"),
        )
        .agg(
            F.max(event_time).alias("last_change"),
            F.min(F.when(F.col("status") == PENDING, event_time)).alias(
                "pending_since"
            ),
            F.min("settled_time").alias("first_settled"),
            F.max("settled_time").alias("last_settled"),
        )
    )
