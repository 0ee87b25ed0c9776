"""Tests for upserts into existing tables: idempotency, failure recovery and incremental writes."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest

from orderloom.errors import RepeatedKeyError
from orderloom.operators.joins import BROADCAST_LIMIT_SETTING
from orderloom.plans.incremental import queries
from orderloom.plans.load.queries import etl_run
from orderloom.plans.load.warehouse import FACTS, Warehouse
from orderloom.registry import build_sql
from orderloom.sources.tables import Table
from tests.support import (
    assert_same_rows,
    customer,
    add_row_numbers,
    order,
    collect_rows,
    sql_rows,
)

EARLY = datetime(2025, 1, 1)
LATE = datetime(2025, 1, 2)


@pytest.fixture
def source(make_source):
    return make_source(
        raw_customers=add_row_numbers([customer(1), customer(2)]),
        raw_orders=[
            order(1, 1, "2024-01-10"),
            order(2, 1, "2024-02-10"),
            order(3, 2, "2024-03-10"),
            order(4, 3, "2024-04-10", 100.0, "EUR"),
        ],
        raw_rates=[("EUR", 1.1, "2024-04-09")],
        customer_feed=add_row_numbers(
            [
                (LATE, *customer(1, "renamed")),
                (LATE, *customer(2, "stale", signup="2020-01-01")),
                (LATE, *customer(3)),
            ]
        ),
        order_feed=add_row_numbers(
            [
                (LATE, *order(2, 1, "2024-02-10", amount=0.0)),
                (EARLY, *order(2, 1, "2024-02-10", amount=99.0)),
                (LATE, *order(3, 1, "2024-05-10", amount=20.0)),
                (LATE, *order(None)),
            ]
        ),
        rate_feed=add_row_numbers(
            [(LATE, "eur", 1.5, "2024-04-10"), (LATE, "EUR", 0.0, "2024-04-09")]
        ),
    )


@pytest.mark.parametrize(
    ("merge", "lasting_columns"),
    [
        (queries.dim_customers_upsert, 5),
        (queries.fct_orders_upsert, 10),
        (queries.rates_upsert, 3),
        (queries.clv_refresh, 7),
    ],
)
def test_merge_is_idempotent(spark, source, target, merge, lasting_columns):
    first_run = [
        row[:lasting_columns] for row in collect_rows(merge(spark, source, target))
    ]
    second_run = merge(spark, source, target).collect()
    assert_same_rows([row[:lasting_columns] for row in second_run], first_run)
    assert {row.asDict().get("change", "unchanged") for row in second_run} == {
        "unchanged"
    }


def test_repeated_upsert_after_full_load_skips_unaffected_partitions(
    spark, source, target
):
    etl_run(spark, source, target)
    queries.fct_orders_upsert(spark, source, target)
    january_files = set(Path(target, FACTS).glob("*=2024-01/*"))
    merged_df = queries.fct_orders_upsert(spark, source, target)
    assert_same_rows(
        merged_df.select("order_id", "customer_id", "usd_amount", "origin"),
        [(1, 1, 10.0, "snapshot"), (3, 1, 20.0, "feed"), (4, 3, 100.0, "snapshot")],
    )
    assert (
        january_files and set(Path(target, FACTS).glob("*=2024-01/*")) == january_files
    )
    assert spark.read.parquet(f"{target}/{queries.FEED_QUARANTINE}").count() == 1


def test_clv_refresh_recovers_from_interrupted_publish_of_any_table(
    spark, source, target, monkeypatch
):
    original_publish = Table._publish
    failed_paths = set()

    def fail_once_per_table(table):
        if table._pending() is not None and table.path not in failed_paths:
            failed_paths.add(table.path)
            raise InterruptedError
        original_publish(table)

    monkeypatch.setattr(Table, "_publish", fail_once_per_table)
    for _failure_point in ("in both merges", "in the quarantine", "in the report"):
        with pytest.raises(InterruptedError):
            queries.clv_refresh(spark, source, target)
    assert len(failed_paths) == 4
    refreshed = queries.clv_refresh(spark, source, target).collect()
    assert_same_rows(
        [row[:7] for row in refreshed],
        [row[:7] for row in sql_rows(source, build_sql("clv_refresh"))],
    )


def test_fx_restatement_updates_facts_once_and_keeps_history(spark, source, target):
    change = (4, "2024-04-10", "EUR", "assumed_usd", 100.0, 1.5, 150.0)
    assert_same_rows(queries.fx_restatement(spark, source, target), [change])
    assert queries.fx_restatement(spark, source, target).isEmpty()
    facts_df = (
        Warehouse(spark, target).read(FACTS).select("usd_amount", "fx_rate_source")
    )
    assert_same_rows(facts_df, [(10.0, "native_usd")] * 3 + [(150.0, "exact")])
    assert_same_rows(
        spark.read.parquet(f"{target}/{queries.RESTATEMENTS}"), [(*change, 1)]
    )


def test_rates_upsert_raises_on_duplicate_existing_rates(spark, make_source):
    with pytest.raises(RepeatedKeyError):
        queries.rates_upsert(
            spark, make_source(raw_rates=[("EUR", 1.1, "2024-04-09")] * 2)
        )


def test_stale_updates_do_not_overwrite_rows_or_undo_deletes(
    spark, source, make_source, target
):
    merged_rows = collect_rows(queries.fct_orders_upsert(spark, source, target))
    january_files = set(Path(target, FACTS).glob("*=2024-01/*"))
    late_rows = [
        (90, EARLY, *order(2, amount=77.0)),
        (91, EARLY, *order(3, amount=77.0)),
        (92, EARLY, *order(5)),
    ]
    result_df = queries.fct_orders_upsert(
        spark, make_source(order_feed=late_rows), target
    )
    assert_same_rows(
        result_df, [*merged_rows, (*order(5), 1.0, 10.0, "native_usd", "feed")]
    )
    assert set(Path(target, FACTS).glob("*=2024-01/*")) == january_files


def test_full_load_resets_applied_versions(spark, source, target):
    merged_rows = collect_rows(queries.fct_orders_upsert(spark, source, target))
    etl_run(spark, source, target)
    assert_same_rows(queries.fct_orders_upsert(spark, source, target), merged_rows)


def test_repeated_upsert_preserves_restated_facts(spark, make_source, target):
    source = make_source(
        order_feed=add_row_numbers([(EARLY, *order(amount=100.0, currency="EUR"))]),
        rate_feed=add_row_numbers([(LATE, "EUR", 1.5, "2024-05-01")]),
    )
    for job in (
        queries.fct_orders_upsert,
        queries.fx_restatement,
        queries.fct_orders_upsert,
        queries.clv_refresh,
    ):
        job(spark, source, target)
    assert_same_rows(
        Warehouse(spark, target).read(FACTS).select("usd_amount", "fx_rate_source"),
        [(150.0, "exact")],
    )


def test_files_per_partition_stay_bounded_without_broadcast_joins(
    spark, sample, target
):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "-1")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    files = queries.fct_orders_upsert(session, sample, target).inputFiles()
    assert max(Counter(Path(file).parent for file in files).values()) <= 4


def test_out_of_order_and_replayed_batches_leave_warehouse_unchanged(
    spark, source, make_source, target
):
    older_batch = make_source(
        customer_feed=[(50, EARLY, *customer(1, "outdated", phone="555"))],
        order_feed=[(50, EARLY, *order(3, 2, amount=77.0)), (51, EARLY, *order(None))],
        rate_feed=[(50, EARLY, "EUR", 9.0, "2024-04-10")],
    )
    assert collect_rows(queries.open_warehouse(spark, source, target)) == [
        (2, 1, 4, 2, 130.0, 30.0, 0.0, 3)
    ]
    for batch in (source, older_batch, source):
        assert collect_rows(queries.apply_delivery(spark, batch, target)) == [
            (3, 2, 3, 3, 180.0, 180.0, 0.0, 6)
        ]
    assert spark.read.parquet(f"{target}/{queries.FEED_QUARANTINE}").count() == 2


def test_revenue_ledger_posts_net_changes_once(spark, make_source, target):
    changes = [
        (1, LATE, *order(1, 2, amount=30.0)),
        (2, EARLY, *order(1, 1, amount=25.0)),
        (3, LATE, *order(1, 2, amount=30.0)),
        (4, LATE, *order(1, 2, "soon", 30.0)),
        (5, LATE, *order(2, status="CANCELLED")),
        (6, LATE, *order(None)),
    ]
    source = make_source(
        raw_orders=[order(1), order(1), order(2), order(None)], order_feed=changes
    )
    expected = [
        (2, EARLY, 1, 1, "2024-05", 5.0, 45.0),
        (1, LATE, 1, 1, "2024-05", -25.0, 50.0),
        (1, LATE, 1, 2, "2024-05", 30.0, 50.0),
        (4, LATE, 1, 2, "2024-05", -30.0, 20.0),
        (4, LATE, 1, 2, None, 30.0, 30.0),
        (5, LATE, 2, 1, "2024-05", -10.0, 10.0),
    ]
    for _run in range(2):
        assert_same_rows(queries.revenue_ledger(spark, source, target), expected)
