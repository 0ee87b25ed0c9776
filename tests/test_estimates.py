"""Tests that approximate aggregations stay within their documented error bounds."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from orderloom.plans.estimates import queries
from orderloom.plans.estimates.quantiles import ORDER_QUANTILES
from orderloom.registry import discover_queries, build_sql
from orderloom.sources.schemas import SNAPSHOT_TABLES
from tests.support import assert_same_rows, order, sql_rows


@pytest.fixture(
    params=[("spark", "larger_sample"), ("strained", "messy")],
    ids=lambda names: names[1],
)
def case(request):
    """Return a (SparkSession, source path) pair."""
    return tuple(map(request.getfixturevalue, request.param))


def group_rows(rows):
    groups = defaultdict(list)
    for *key, value in rows:
        groups[tuple(key)].append(value)
    return groups


def test_approx_column_cardinality(case):
    rows = queries.approx_column_cardinality(*case).collect()
    assert len(rows) == 15
    for view, column, non_null_count, estimate in rows:
        values = [
            value
            for (value,) in sql_rows(
                case[1], f"SELECT {column} FROM {SNAPSHOT_TABLES[view]}"
            )
        ]
        values = [value for value in values if value is not None and value == value]
        assert non_null_count == len(values)
        assert estimate == pytest.approx(len(set(values)), rel=0.03, abs=1)


def test_approx_active_customers(case):
    ids_by_period = defaultdict(list)
    for order_time, customer_id in sql_rows(
        case[1], f"SELECT order_time, customer_id FROM ({build_sql('facts')})"
    ):
        if order_time is not None and customer_id is not None:
            for period in (f"{order_time:%Y-%m}", f"{order_time:%Y}", "all"):
                ids_by_period[period].append(customer_id)
    rows = queries.approx_active_customers(*case).collect()
    assert {period: count for period, count, _ in rows} == {
        period: len(ids) for period, ids in ids_by_period.items()
    }
    for period, _, estimate in rows:
        assert estimate == pytest.approx(
            len(set(ids_by_period[period])), rel=0.03, abs=1
        )


def test_approx_order_value_quantiles(case):
    groups = group_rows(
        sql_rows(
            case[1],
            f"SELECT currency, fx_rate_source, usd_amount FROM ({build_sql('facts')})",
        )
    )
    rows = queries.approx_order_value_quantiles(*case).collect()
    assert {row[:2]: row.order_count for row in rows} == {
        key: len(amounts) for key, amounts in groups.items()
    }
    for row in rows:
        amounts = np.array(groups[row[:2]])
        for name, quantile in ORDER_QUANTILES.items():
            assert row[name] in amounts
            assert (amounts < row[name]).sum() <= (quantile + 0.002) * len(amounts) + 1
            assert (amounts <= row[name]).sum() >= (quantile - 0.002) * len(amounts) - 1


def test_approx_clv_percentile(case):
    exact_clv = dict(
        sql_rows(
            case[1],
            f"SELECT customer_id, lifetime_value_usd FROM ({build_sql('clv_report')})",
        )
    )
    rows = sorted(
        queries.approx_clv_percentile(*case).collect(),
        key=lambda row: row.lifetime_value_usd,
    )
    assert len(rows) == len(exact_clv) and {row[0]: row[1] for row in rows} == exact_clv
    values, percentiles = np.array([row[1:] for row in rows]).T
    assert (
        np.abs(percentiles - np.searchsorted(values, values) / len(values)).max()
        <= 0.002
    )
    assert (np.diff(percentiles) >= 0).all() and not np.diff(percentiles)[
        np.diff(values) == 0
    ].any()


def test_approx_heavy_customers(case):
    exact = dict(
        sql_rows(
            case[1],
            "SELECT customer_id, count(*) FROM raw_orders WHERE customer_id NOTNULL GROUP BY 1",
        )
    )
    total = sum(exact.values())
    estimates = dict(queries.approx_heavy_customers(*case).collect())
    assert {
        key for key, order_count in exact.items() if order_count >= 0.002 * total
    } <= set(estimates)
    for key, estimate in estimates.items():
        assert (
            exact[key] >= 0.001 * total and abs(estimate - exact[key]) <= 0.0005 * total
        )


def test_audit_sample_matches_sampling_fractions(case):
    facts = Counter(sql_rows(case[1], build_sql("fct_orders")))
    sampled = Counter(map(tuple, queries.audit_sample_orders(*case).collect()))
    assert sampled <= facts
    # Stratify by rate source alone, then combined with status, currency or year.
    for stratum in (
        lambda row: None,
        lambda row: row[5],
        lambda row: row[4],
        lambda row: str(row[2])[:4],
    ):
        sizes, sample_sizes = (
            Counter((row[8], stratum(row)) for row in rows.elements())
            for rows in (facts, sampled)
        )
        for key, size in sizes.items():
            expected = size * queries.AUDIT_SAMPLE_FRACTIONS[key[0]]
            assert abs(sample_sizes[key] - expected) <= 5 * math.sqrt(expected) + 5


def test_outlier_bounds_match_per_currency_sigma_clipping(case):
    groups = group_rows(
        sql_rows(case[1], f"SELECT currency, total_amount FROM ({build_sql('facts')})")
    )
    rows = queries.amount_outlier_bounds(*case).collect()
    assert len(rows) == len(groups)
    for currency, *stats in rows:
        inliers = log_amounts = np.log(groups[(currency,)])
        while not (
            in_bounds := np.abs(inliers - inliers.mean()) <= 3 * inliers.std() + 1e-9
        ).all():
            inliers = inliers[in_bounds]
        bounds = np.exp(inliers.mean() + np.array([0, -3, 3]) * inliers.std())
        assert stats == pytest.approx(
            [len(log_amounts), len(log_amounts) - len(inliers), *bounds], rel=1e-10
        )


def test_equal_amounts_give_equal_bounds(spark, make_source):
    amounts = [49.99] * 30 + [4999.0, math.inf]
    orders = [order(amount=amount) for amount in amounts] + [
        order(amount=7.0, currency=None)
    ]
    rows = {
        row.currency: row
        for row in queries.amount_outlier_bounds(
            spark, make_source(raw_orders=orders)
        ).collect()
    }
    assert (rows["USD"].order_count, rows["USD"].outlier_count) == (31, 1)
    for currency, amount in (("USD", 49.99), (None, 7.0)):
        row = rows[currency]
        assert (
            row.lower_bound
            == row.typical_amount
            == row.upper_bound
            == pytest.approx(amount)
        )


def test_outlier_orders_include_likely_amount(spark, make_source):
    amounts = [40.0, 50.0, 60.0] * 40 + [5500.0, 0.5, 900.0]
    orders = [order(amount=amount, currency=" usd") for amount in amounts] + [
        order(amount=5500.0, currency=None)
    ]
    outliers_df = queries.amount_outlier_orders(spark, make_source(raw_orders=orders))
    assert_same_rows(
        outliers_df.select("total_amount", "likely_amount"),
        [(5500.0, 55.0), (0.5, 50.0), (900.0, None)],
    )


@pytest.mark.parametrize("query", discover_queries(queries).values())
def test_queries_handle_empty_sources(spark, empty, query):
    rows = query(spark, empty).collect()
    assert {row[2:] for row in rows} == (
        {(0, 0)} if query is queries.approx_column_cardinality else set()
    )
