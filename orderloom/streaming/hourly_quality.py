"""Hourly data quality metrics for the order stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from orderloom.plans.quality.defects import (
    VALUE_DEFECTS,
    defect_counts,
    flag_value_defects,
    build_rate_key_lookup,
)
from orderloom.session import PARTITIONS_SETTING
from orderloom.streaming.job import FeedJob

_HOURLY_SCHEMA = (
    "hour_start timestamp_ntz, row_count bigint, "
    "bad_amount bigint, bad_date bigint, missing_currency bigint, missing_rate bigint"
)


class HourlyQuality(FeedJob):
    """Counts rows and defects per hour of `changed_at`. Late rows update the counts for their event-time hour."""

    name = "hourly_quality"
    roles = ("orders",)

    def __init__(
        self, spark: SparkSession, target: str | None, usable_rates: DataFrame
    ):
        super().__init__(spark, target)
        self.quoted = build_rate_key_lookup(usable_rates)
        self.hours = self.table("hourly_defects", _HOURLY_SCHEMA, ["hour_start"])

    def settings(self) -> dict[str, str]:
        # A few partitions suffice: rows are pre-aggregated before the shuffle, and state is only one row per hour.
        return super().settings() | {PARTITIONS_SETTING: "4"}

    def writer(self, orders: DataFrame) -> DataStreamWriter:
        # Avoid `date_trunc`: it uses the session time zone and would shift the hour at DST transitions.
        midnight = F.col("changed_at").cast("date").cast("timestamp_ntz")
        hour_start = midnight + F.make_dt_interval(hours=F.hour("changed_at"))
        counts = (
            flag_value_defects(orders, self.quoted)
            .groupBy(hour_start.alias("hour_start"))
            .agg(F.count("*").alias("row_count"), *defect_counts(VALUE_DEFECTS))
        )
        return counts.writeStream.outputMode("update").foreachBatch(self.apply)

    def apply(self, counts: DataFrame, batch_id: int) -> None:
        self.hours.upsert(batch_id, counts)

    def result(self) -> DataFrame:
        return self.hours.read()
