"""A streaming customer dimension maintained from the customer change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from orderloom.functions.dates import parse_time
from orderloom.operators.keys import latest_per_key
from orderloom.plans.load.customers import clean_contacts
from orderloom.sources.schemas import FEED_ORDER, ROLE_COLUMNS, to_ddl
from orderloom.streaming.job import FeedJob


class LiveDimension(FeedJob):
    """Deduplicates customers, keeping the record with the latest signup date and breaking ties by the latest change.

    Spark's state store holds the current record for each customer, so a batch never reads the stored dimension.
    """

    name = "live_dimension"
    roles = ("customers",)

    def __init__(self, spark: SparkSession, target: str | None):
        super().__init__(spark, target)
        schema = f"{to_ddl(ROLE_COLUMNS['customers'])}, changed_at timestamp_ntz"
        self.customers = self.table("dim_customers", schema, ["customer_id"])

    def writer(self, customer_feed: DataFrame) -> DataStreamWriter:
        latest_df = latest_per_key(
            customer_feed, ["customer_id"], [parse_time("signup_date"), *FEED_ORDER]
        )
        return (
            clean_contacts(latest_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.apply)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.customers.upsert(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.customers.read()
