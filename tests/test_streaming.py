"""Test that streaming results are unaffected by micro-batch boundaries or worst-case interruptions."""

import re
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pytest

from orderloom.errors import RepeatedKeyError
from orderloom.operators.frames import create_small_dataframe
from orderloom.operators.key_ranges import KeyRangeFilter
from orderloom.plans.shop import Shop
from orderloom.session import PARTITIONS_SETTING
from orderloom.sources.schemas import FEED_TABLES, to_ddl, feed_columns
from orderloom.streaming import queries
from orderloom.streaming.customer_value import LiveCustomerValue
from orderloom.streaming.dimension import LiveDimension
from orderloom.streaming.feeds import process_available_files, read_feed
from orderloom.streaming.orphans import OrphanOrderMonitor
from orderloom.streaming.pending import PendingTimeoutMonitor
from orderloom.workspace import CHECKPOINT_SETTING
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    customer,
    capture_executed_plans,
    add_row_numbers,
    order,
)

STREAMS = [
    queries.stream_fct_orders,
    queries.stream_dim_customers,
    queries.stream_customer_value,
    queries.stream_dq_hourly,
    queries.stream_orphan_orders,
    queries.stream_pending_timeouts,
]


def timestamp_at_hour(hour):
    return datetime(2025, 1, 1) + timedelta(hours=hour)


@pytest.fixture
def inbox(tmp_path):
    return str(tmp_path / "inbox")


@pytest.fixture
def deliver(spark, inbox):
    """Provide a helper that appends (hour, record) changes to each role's feed, runs the job and returns its result."""
    offsets = count()

    def append_and_process(job, **changes_by_role):
        for role in job.roles:
            rows = [
                (next(offsets), timestamp_at_hour(hour), *record)
                for hour, record in changes_by_role.get(role, [])
            ]
            feed_df = create_small_dataframe(spark, rows, to_ddl(feed_columns(role)))
            feed_df.write.parquet(f"{inbox}/{FEED_TABLES[role]}", mode="append")
        process_available_files(job, inbox)
        return job.result()

    return append_and_process


def test_replay_uses_multiple_batches_and_is_idempotent(spark, messy, target):
    queries.stream_dq_hourly(spark, messy, target)
    assert_matches_sql(
        queries.stream_dq_hourly(spark, messy, target), "stream_dq_hourly", messy
    )
    assert len(list(Path(target).glob("*/checkpoint/commits/[0-9]*"))) == 3


def test_replay_of_partitioned_feed_preserves_partition_column(spark, messy, tmp_path):
    feed_df = spark.read.parquet(f"{messy}/customer_feed.parquet")
    feed_df.write.parquet(
        f"{tmp_path}/customer_feed.parquet", partitionBy="customer_id"
    )
    assert_matches_sql(
        queries.stream_dim_customers(spark, str(tmp_path)),
        "stream_dim_customers",
        messy,
    )


def test_two_jobs_can_share_a_target(spark, target, deliver):
    assert (
        deliver(LiveDimension(spark, target), customers=[(0, customer(1))]).count() == 1
    )
    changes = [(0, order(1, status="PENDING")), (99, order(2))]
    assert deliver(PendingTimeoutMonitor(spark, target), orders=changes).count() == 1


def test_running_job_processes_backlog_in_bounded_batches(spark, messy, target, inbox):
    spark.read.parquet(f"{messy}/customer_feed.parquet").repartition(3).write.parquet(
        f"{inbox}/customer_feed"
    )
    job = LiveDimension(spark, target)
    query = job.start(
        read_feed(spark, inbox, "customers", batch_bytes=1), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert query.lastProgress.batchId >= 2
    finally:
        query.stop()
    assert_matches_sql(job.result(), "stream_dim_customers", messy)


def test_starting_job_preserves_session_config(spark, empty):
    session = spark.newSession()
    session.conf.set(PARTITIONS_SETTING, "3")
    original_conf = session.conf.getAll
    queries.stream_dq_hourly(session, empty)
    assert session.conf.getAll == original_conf


def test_duplicate_rates_fail_order_stream_before_any_write(spark, make_source, target):
    with pytest.raises(RepeatedKeyError):
        queries.stream_fct_orders(
            spark, make_source(raw_rates=[("EUR", 1.1, "2024-05-01")] * 2), target
        )
    assert not Path(target).exists()


def test_customer_totals_exclude_superseded_order_versions(
    spark, empty, target, deliver
):
    job = LiveCustomerValue(spark, target, Shop(spark, empty).rates)
    initial_orders = [(1, order(1, 1)), (1, order(2, 2, currency=None))]
    assert_same_rows(
        deliver(job, orders=initial_orders), [(1, 1, 10, 0), (2, 1, 10, 10)]
    )
    reassigned_and_stale_orders = [
        (2, order(1, 2, amount=5.0)),
        (0, order(2, 1, amount=99.0)),
    ]
    assert_same_rows(deliver(job, orders=reassigned_and_stale_orders), [(2, 2, 15, 10)])
    assert_same_rows(
        deliver(job, orders=[(3, order(2, 2, amount=0.0))]), [(2, 1, 5, 0)]
    )


def test_orphan_orders_are_reclassified_as_customers_arrive(
    spark, make_source, target, deliver
):
    job = OrphanOrderMonitor(
        spark,
        target,
        Shop(
            spark, make_source(raw_customers=add_row_numbers([customer(1)]))
        ).raw_customers,
    )
    assert_same_rows(
        deliver(job, orders=[(0, order(1, 1)), (0, order(2, 2))]),
        [(2, 2, timestamp_at_hour(0), None, "orphan")],
    )
    for hour, status in ((25, "late"), (24, "within_day"), (0, "known")):
        assert_same_rows(
            deliver(job, customers=[(hour, customer(2))]),
            [(2, 2, timestamp_at_hour(0), timestamp_at_hour(hour), status)],
        )


def test_timeout_alerts_fire_on_event_time_and_are_retracted_by_late_data(
    spark, target, deliver
):
    job = PendingTimeoutMonitor(spark, target)
    assert_same_rows(
        deliver(
            job,
            orders=[(10, order(1, status="PENDING")), (5, order(1)), (82, order(2))],
        ),
        [],
    )
    assert_same_rows(
        deliver(job, orders=[(83, order(None, status=None))]),
        [(1, timestamp_at_hour(10), None)],
    )
    assert_same_rows(
        deliver(job, orders=[(90, order(1))]),
        [(1, timestamp_at_hour(10), timestamp_at_hour(90))],
    )
    # The late PENDING event moves the start to hour 0, so the event at hour 5 now settles the order in time.
    assert_same_rows(deliver(job, orders=[(0, order(1, status="PENDING"))]), [])


@pytest.mark.parametrize("stream", STREAMS)
def test_stream_uses_no_python_udfs_and_leaves_no_scratch_folder(
    spark, messy, target, tmp_path, stream
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_SETTING, f"{tmp_path}/shared")
    plans = "".join(
        capture_executed_plans(session, lambda: stream(session, messy, target))
    )
    assert all(f"batch={batch_id}" in plans for batch_id in range(3)) and not re.search(
        "Python|Pandas|Arrow", plans
    )
    assert not Path(tmp_path, "shared").exists()


def test_key_range_filter_covers_keys_with_few_false_positives(spark):
    keys = [
        None,
        -(2**63),
        -5,
        *range(10**6, 10**6 + 500),
        *(7**power for power in range(22)),
        2**63 - 1,
    ]
    key_filter = KeyRangeFilter.of(
        create_small_dataframe(spark, zip(keys), "id bigint")
    )
    df = create_small_dataframe(
        spark, zip({*keys, *range(0, 10**18, 10**14)}), "id bigint"
    )
    assert_same_rows(key_filter.pick(df), zip(keys))
    assert df.where(key_filter.cover).count() < len(keys) + 10
    assert not KeyRangeFilter.of(df.limit(0))
