"""Test data quality behavior not covered by the SQL comparison: sort order, previews and persisted results."""

import json
import math

import pytest

from orderloom import registry
from orderloom.plans.quality import queries
from orderloom.plans.quality.defects import PASSED_TABLE
from orderloom.sources.schemas import SNAPSHOT_TABLES
from tests.support import (
    TABLE_COLUMNS,
    assert_matches_sql,
    assert_same_rows,
    customer,
    add_row_numbers,
    order,
    sql_rows,
)


def test_column_profile_counts_null_and_nan_but_not_empty_strings(spark, messy):
    expected = []
    for view, table in SNAPSHOT_TABLES.items():
        for position, (column, dtype) in enumerate(TABLE_COLUMNS[table].items()):
            is_missing = (
                f"coalesce(isnan({column}), true)"
                if dtype == "double"
                else f"{column} IS NULL"
            )
            [(count,)] = sql_rows(
                messy, f"SELECT count(*) FROM {table} WHERE {is_missing}"
            )
            expected.append((view, column, position, dtype, count))
    assert_same_rows(queries.dq_column_profile(spark, messy), expected)


def test_preview_returns_at_most_ten_raw_rows_per_source(spark, make_source):
    source = make_source(
        raw_orders=[order(i) for i in range(25)], raw_rates=[(' "eur"', math.nan, None)]
    )
    previews = queries.dq_sample_rows(spark, source).collect()
    order_ids = {
        json.loads(row_json)["order_id"]
        for view, row_json in previews
        if view == "orders"
    }
    rates = [
        json.loads(row_json) for view, row_json in previews if view == "exchange_rates"
    ]
    assert (len(previews), len(order_ids)) == (11, 10)
    assert rates == [{"currency": ' "eur"', "rate_to_usd": None, "date": None}]


@pytest.mark.parametrize(
    ("query", "position"),
    [
        (
            queries.dq_phone_patterns,
            lambda row: (
                row.phone_pattern,
                row.customer_id is not None,
                row.customer_id,
            ),
        ),
        (
            queries.dq_bad_amounts,
            lambda row: (row.total_amount is not None, row.total_amount),
        ),
        (queries.dq_status_breakdown, lambda row: -row.order_count),
        (queries.dq_currency_values, lambda row: -row.order_count),
    ],
)
def test_results_follow_documented_sort_order(strained, messy, query, position):
    sort_keys = [position(row) for row in query(strained, messy).collect()]
    assert sort_keys == sorted(sort_keys)


def test_email_counts_are_null_when_no_values_to_check(spark, make_source, empty):
    assert tuple(queries.dq_email_quality(spark, empty).first()) == (
        0,
        None,
        None,
        None,
    )
    null_email_source = make_source(
        raw_customers=add_row_numbers([customer(email=None)])
    )
    assert tuple(queries.dq_email_quality(spark, null_email_source).first()) == (
        1,
        1,
        None,
        0,
    )


def test_profile_run_writes_all_results_and_overwrites_on_rerun(
    spark, messy, empty, target
):
    for source in (messy, empty):
        row_counts = dict(queries.dq_profile_run(spark, source, target).collect())
        assert len(row_counts) == 17
        assert (row_counts["dq_column_profile"], row_counts["dq_sample_rows"]) == (
            15,
            30 if source == messy else 0,
        )
        for name in filter(registry.has_sql, row_counts):
            assert (
                assert_matches_sql(spark.read.parquet(f"{target}/{name}"), name, source)
                == row_counts[name]
            )


def test_quarantine_splits_input_into_valid_and_invalid_rows(
    spark, make_source, target
):
    valid_orders = [order(1), order(2, currency=" eur")]
    invalid_orders = {
        order(3, amount=0.0): "repeated_id,bad_amount",
        order(3, day="2024-06-01", currency="EUR"): "repeated_id,missing_rate",
        (None,) * 6: "missing_id,unknown_customer,bad_date,bad_amount,missing_currency",
    }
    # Duplicate customers and rates must not fail the job or cause join fan-out.
    source = make_source(
        raw_orders=[*valid_orders, *invalid_orders],
        raw_customers=add_row_numbers([customer(1), customer(1), customer(None)]),
        raw_rates=[("EUR", 1.1, "2024-05-01")] * 2,
    )
    quarantined_df = queries.orders_quarantine(spark, source, target)
    assert_same_rows(
        quarantined_df, [(*row, reasons) for row, reasons in invalid_orders.items()]
    )
    assert_same_rows(spark.read.parquet(f"{target}/{PASSED_TABLE}"), valid_orders)


def test_both_duplicate_checks_include_all_records_for_hot_key(strained, make_source):
    dates = [None if i % 10 == 0 else f"day {i}" for i in range(3000)]
    hot_key_rows = [(i * 100, *customer(7, signup=day)) for i, day in enumerate(dates)]
    other_rows = [
        (1, *customer(1)),
        (2, *customer(None, signup=None)),
        (3, *customer(None, signup=None)),
    ]
    source = make_source(raw_customers=[*hot_key_rows[::-1], *other_rows])
    expected_summary = [(7, 3000, " | ".join(filter(None, dates))), (None, 2, None)]
    assert_same_rows(queries.dq_duplicate_customers(strained, source), expected_summary)
    expected_records = [(7, 3000, i, day) for i, day in enumerate(dates, 1)] + [
        (None, 2, 1, None),
        (None, 2, 2, None),
    ]
    assert_same_rows(
        queries.dq_duplicate_customer_records(strained, source), expected_records
    )
