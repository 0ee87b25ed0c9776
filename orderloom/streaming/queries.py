"""Streaming queries.

Each job processes new files in `inbox` and returns its output table. Without an inbox, the source's feed tables
are replayed in several micro-batches. Rerunning with the same `target` resumes from the checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from orderloom.plans.shop import Shop
from orderloom.sources.readers import Source
from orderloom.streaming.customer_value import LiveCustomerValue
from orderloom.streaming.dimension import LiveDimension
from orderloom.streaming.feeds import process_available_files, replay
from orderloom.streaming.hourly_quality import HourlyQuality
from orderloom.streaming.job import FeedJob
from orderloom.streaming.order_log import OrderLog
from orderloom.streaming.orphans import OrphanOrderMonitor
from orderloom.streaming.pending import PendingTimeoutMonitor


def stream_fct_orders(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Clean incoming order changes, convert them to USD and append each to the order log exactly once."""
    return _run(OrderLog(spark, target, Shop(spark, source).rates), source, inbox)


def stream_dim_customers(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Maintain the customer dimension from a stream of customer records."""
    return _run(LiveDimension(spark, target), source, inbox)


def stream_customer_value(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Update each customer's order metrics and value as orders are placed, changed and voided."""
    return _run(
        LiveCustomerValue(spark, target, Shop(spark, source).rates), source, inbox
    )


def stream_dq_hourly(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Count invalid amounts and dates and missing currencies and rates in incoming orders, per hour."""
    return _run(
        HourlyQuality(spark, target, Shop(spark, source).usable_rates), source, inbox
    )


def stream_orphan_orders(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Detect orphan orders by matching incoming orders from unknown customers against the customer stream."""
    return _run(
        OrphanOrderMonitor(spark, target, Shop(spark, source).raw_customers),
        source,
        inbox,
    )


def stream_pending_timeouts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Flag orders that stay pending for more than three days, delaying revenue."""
    return _run(PendingTimeoutMonitor(spark, target), source, inbox)


def _run(job: FeedJob, source: str, inbox: str | None) -> DataFrame:
    if inbox:
        process_available_files(job, inbox)
    else:
        replay(job, Source(job.spark, source))
    return job.result()
