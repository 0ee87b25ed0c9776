"""Change feed checks: late-arriving data and status transitions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import epoch_micros
from orderloom.operators.frames import union_all
from orderloom.operators.ordered_groups import OrderedGroups
from orderloom.sources.schemas import FEED_ORDER


def _hours_between(start: str, end: str) -> Column:
    return (epoch_micros(end) - epoch_micros(start)) / 3.6e9


def measure_lateness(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count late rows per non-empty feed and measure their delay in hours behind the latest event time seen so far.

    This shows what a consumer with a watermark would drop, and how long recent metrics remain subject to change.
    """
    events = union_all(
        df.select(F.lit(name).alias("feed_name"), *FEED_ORDER)
        for name, df in feeds.items()
    )
    ordered = OrderedGroups.of(events, "feed_name", ["feed_seq"])
    annotated = ordered.annotate(running_maxima={"latest": F.col("changed_at")})
    delay = F.nullif(_hours_between("changed_at", "latest"), F.lit(0.0))
    return annotated.rows.groupBy("feed_name").agg(
        F.count("*").alias("row_count"),
        F.count(delay).alias("late_rows"),
        F.count_if(delay > 24).alias("late_over_a_day"),
        F.avg(delay).alias("mean_delay_hours"),
        F.max(delay).alias("max_delay_hours"),
    )


def status_transitions(order_feed: DataFrame) -> DataFrame:
    """Count raw status transitions between consecutive order versions, with the mean and maximum elapsed hours.

    Invalid transitions, such as cancelled to completed, are reported alongside valid ones.
    """
    versions = order_feed.dropna(subset="order_id").select(
        "order_id", *FEED_ORDER, "status"
    )
    state = F.struct("status", "changed_at")
    with_previous = (
        OrderedGroups.of(versions, "order_id", FEED_ORDER)
        .annotate(previous={"before": state})
        .rows
    )
    hours = _hours_between("before.changed_at", "changed_at")
    return (
        with_previous.where(
            F.col("before").isNotNull()
            & ~F.col("status").eqNullSafe(F.col("before.status"))
        )
        .groupBy(
            F.col("before.status").alias("from_status"),
            F.col("status").alias("to_status"),
        )
        .agg(
            F.count("*").alias("transitions"),
            F.avg(hours).alias("mean_hours"),
            F.max(hours).alias("max_hours"),
        )
    )
