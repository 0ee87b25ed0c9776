"""Test physical plan properties that only matter at scale and are not visible in query results."""

import re
from datetime import date

import pytest

from orderloom.functions.text import WHITE_SPACE
from orderloom.operators.joins import BROADCAST_LIMIT_SETTING
from orderloom.plans.load.orders import filter_sales
from orderloom.plans.shop import Shop
from orderloom.registry import all_queries
from tests.support import capture_executed_plans


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        # WHITE_SPACE contains line breaks, which would split a plan node across lines.
        return capsys.readouterr().out.replace(WHITE_SPACE, " ")

    return explain


@pytest.fixture
def large(spark):
    """Return a session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


def find_table_scans(plan, table):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"{table}.parquet" in line
    ]


def parse_scan_columns(scan):
    return set(re.findall(r"(\w+):", scan.partition("ReadSchema: struct")[2]))


def test_fx_conversion_broadcasts_rates_without_shuffling_orders(
    large, sample, plan_of
):
    plan = plan_of(Shop(large, sample).facts)
    [orders_scan] = find_table_scans(plan, "raw_orders")
    assert (
        "BroadcastHashJoin" in plan and "Exchange" not in plan.partition(orders_scan)[0]
    )
    assert "GreaterThan(total_amount,0.0)" in orders_scan


def test_rates_above_size_limit_are_not_broadcast(large, sample, plan_of):
    large.conf.set(BROADCAST_LIMIT_SETTING, "1000")
    plan = plan_of(Shop(large, sample).facts)
    assert "Broadcast" not in plan and "_salt" in plan


def test_fact_key_check_skips_fx_conversion(large, sample, plan_of):
    plan = plan_of(Shop(large, sample).facts.select("order_id"))
    assert [
        parse_scan_columns(scan) for scan in find_table_scans(plan, "raw_orders")
    ] == [{"order_id", "total_amount"}]
    assert not find_table_scans(plan, "raw_rates")


def test_customer_values_scan_each_source_once_with_column_pruning(
    large, sample, plan_of
):
    plan = plan_of(Shop(large, sample).customer_values())
    [customers_scan], [orders_scan] = find_table_scans(
        plan, "raw_customers"
    ), find_table_scans(plan, "raw_orders")
    assert not {"full_name", "email", "phone", "order_id"} & (
        parse_scan_columns(customers_scan) | parse_scan_columns(orders_scan)
    )
    assert len(re.findall(r"Exchange hashpartitioning\(customer_id", plan)) == 2


def test_running_values_avoid_shuffle_by_customer(large, sample, plan_of):
    plan = plan_of(all_queries()["customer_running_value"](large, sample))
    assert "Window" in plan and "hashpartitioning" not in plan


def test_sales_status_and_date_filters_are_pushed_down(large, sample, plan_of):
    [orders_scan] = find_table_scans(
        plan_of(filter_sales(Shop(large, sample).facts, before=date(2024, 7, 1))),
        "raw_orders",
    )
    assert (
        "LessThan(order_date,2024-07-01)" in orders_scan
        and "EqualTo(status,COMPLETED)" in orders_scan
    )


@pytest.mark.parametrize(
    "name",
    [
        "load_reconciliation",
        "dq_monthly_scorecard",
        "cohort_retention",
        "revenue_cube",
        "daily_revenue_trend",
        "monthly_customer_flows",
        "fct_orders_asof",
        "assumed_fx_causes",
        "rate_gap_ranges",
        "rate_spike_impact",
        "audit_sample_orders",
    ],
)
def test_reports_scan_orders_once_without_python_udfs_or_single_partition(
    large, sample, plan_of, name
):
    plan = plan_of(all_queries()[name](large, sample))
    assert len(find_table_scans(plan, "raw_orders")) == 1
    assert not re.search("SinglePartition|Python|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize("name", ["orders_quarantine", "dq_monthly_scorecard"])
def test_full_order_rows_are_scanned_and_joined_once_with_broadcast_disabled(
    large, sample, name
):
    large.conf.set(BROADCAST_LIMIT_SETTING, "-1")
    large.conf.set("spark.sql.adaptive.enabled", "false")
    plans = capture_executed_plans(
        large, lambda: all_queries()[name](large, sample).collect()
    )
    [full_orders_plan] = [
        plan
        for plan in plans
        if "raw_orders.parquet" in plan and "total_amount" in plan
    ]
    assert len(re.findall(r"\(\d+\) SortMergeJoin", full_orders_plan)) == 1
    hot_key_plans = [plan for plan in plans if "approx_top_k" in plan]
    assert hot_key_plans and not any("Join" in plan for plan in hot_key_plans)
