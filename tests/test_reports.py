"""Test report boundary conditions on small inputs against hand-calculated results.

All contact details are synthetic.
"""

import math
from datetime import date, datetime

from orderloom.plans.fx import queries as fx
from orderloom.plans.identity import queries as identity
from orderloom.plans.load import queries as load
from orderloom.plans.quality import queries as quality
from orderloom.plans.value import queries as value
from tests.support import assert_same_rows, customer, add_row_numbers, order

PLACEHOLDER_EMAIL = "unknown@domain.com"


def may_date(day):
    return f"2024-05-{day:02}"


def make_buyers_source(make_source, amounts, extra_customers=()):
    """Build a source in which customer `i` has a single sale of `amounts[i]`."""
    customers = [customer(i) for i in range(len(amounts))]
    orders = [order(i, i, amount=amount) for i, amount in enumerate(amounts)]
    return make_source(
        raw_customers=add_row_numbers([*customers, *extra_customers]), raw_orders=orders
    )


def test_asof_join_forward_fills_rates_but_never_backfills(spark, make_source):
    days = {
        1: may_date(1),
        2: may_date(2),
        3: f"{may_date(2)} 10:30",
        4: "2030-01-01",
        5: None,
    }
    orders = [
        order(order_id, day=day, currency="EUR") for order_id, day in days.items()
    ] + [order(6, day=may_date(3))]
    rates = [
        ("EUR", 2.0, may_date(2)),
        ("EUR", 3.0, may_date(3)),
        ("USD", 9.0, may_date(1)),
    ]
    source = make_source(raw_orders=orders, raw_rates=rates)
    assert_same_rows(
        fx.fct_orders_asof(spark, source).select(
            "order_id", "usd_amount", "fx_rate_source", "rate_date"
        ),
        [
            (1, 10.0, "assumed_usd", None),
            (2, 20.0, "exact", datetime(2024, 5, 2)),
            (3, 20.0, "as_of", datetime(2024, 5, 2)),
            (4, 30.0, "as_of", datetime(2024, 5, 3)),
            (5, 10.0, "assumed_usd", None),
            (6, 10.0, "native_usd", None),
        ],
    )


def test_asof_rates_raise_or_lower_clv_and_rerank_other_customers(spark, make_source):
    source = make_source(
        raw_customers=add_row_numbers(map(customer, (1, 2, 3, None))),
        raw_orders=[
            order(1, 1, may_date(2), 1000.0, "JPY"),
            order(2, 2, amount=15.0),
            order(3, 3, may_date(2), 10.0, "EUR"),
        ],
        raw_rates=[("JPY", 0.007, may_date(1)), ("EUR", 1.5, may_date(1))],
    )
    assert_same_rows(
        fx.clv_asof_impact(spark, source),
        [
            (1, 1000.0, 1, 7.0, 3, 993.0),
            (2, 15.0, 2, 15.0, 1, 0.0),
            (3, 10.0, 3, 15.0, 1, -5.0),
            (None, 0, 4, 0, 4, 0),
        ],
    )


def test_assumed_usd_orders_get_first_matching_cause(spark, make_source):
    cases = [
        (1, None, " "),
        (1, None, "KRW"),
        (1, "soon", "eur"),
        (None, f"{may_date(1)} 10:30", "EUR"),
    ]
    cases += [(1, may_date(2), "EUR"), (1, may_date(3), "EUR"), (1, may_date(1), "EUR")]
    orders = [
        order(1, customer_id, day, currency=currency)
        for customer_id, day, currency in cases
    ]
    source = make_source(
        raw_orders=orders,
        raw_rates=[("EUR", 1.1, may_date(1)), ("KRW", 0.0, may_date(1))],
    )
    assert_same_rows(
        fx.assumed_fx_causes(spark, source),
        [
            (None, "no_currency", 1, 1, 10.0),
            ("KRW", "never_quoted", 1, 1, 10.0),
            ("EUR", "no_date", 1, 1, 10.0),
            ("EUR", "time_mismatch", 1, 0, 10.0),
            ("EUR", "no_rate_that_day", 2, 1, 20.0),
        ],
    )


def test_rate_gaps_are_bounded_by_order_dates_and_ignore_time_of_day(
    spark, make_source
):
    orders = [order(day=may_date(day), currency="EUR") for day in (1, 1, 9)]
    orders += [
        order(day=may_date(20), amount=0.0, currency="EUR"),
        order(day=may_date(5), currency="KRW"),
        order(),
    ]
    rates = [
        ("EUR", 1.1, day)
        for day in (
            f"{may_date(3)} 12:00",
            may_date(6),
            may_date(6),
            may_date(7),
            may_date(30),
        )
    ]
    gaps = [("EUR", 1, 2, 2), ("EUR", 4, 5, 0), ("EUR", 8, 9, 1), ("KRW", 5, 5, 1)]
    assert_same_rows(
        fx.rate_gap_ranges(spark, make_source(raw_orders=orders, raw_rates=rates)),
        [
            (
                currency,
                date(2024, 5, start),
                date(2024, 5, end),
                end - start + 1,
                order_count,
            )
            for currency, start, end, order_count in gaps
        ],
    )


def test_rate_increase_of_exactly_20_percent_is_not_a_spike(spark, make_source):
    rates = [
        ("EUR", rate, may_date(day))
        for day, rate in enumerate(
            [9.0, 1.0, 1.2, 1.0, 1.0, 1.21, 1.0, 0.5, 1.0, 9.0], 1
        )
    ]
    orders = [
        order(day=day, currency="EUR", status="PENDING")
        for day in (may_date(6), may_date(6), f"{may_date(6)} 10:30")
    ]
    assert_same_rows(
        fx.rate_spike_impact(spark, make_source(raw_orders=orders, raw_rates=rates)),
        [
            ("EUR", datetime(2024, 5, 6), 1.21, 1.0, 1.0, 2, 24.2),
            ("EUR", datetime(2024, 5, 8), 0.5, 1.0, 1.0, 0, 0.0),
        ],
    )


def test_constant_currency_revenue_uses_prior_year_median_rate(spark, make_source):
    rates = [
        ("EUR", rate, f"2023-05-0{day}") for day, rate in enumerate([1.0, 1.1, 11.0], 1)
    ]
    source = make_source(
        raw_orders=[
            order(currency=currency) for currency in ("EUR", "JPY", "USD", "KRW")
        ],
        raw_rates=[
            *rates,
            ("EUR", 1.5, may_date(1)),
            ("JPY", 0.5, may_date(1)),
            ("JPY", 0.4, "2023-06-01"),
        ],
    )
    assert_same_rows(
        fx.constant_currency_revenue(spark, source).drop("order_month"),
        [
            ("EUR", 1, 15.0, 11.0, 4.0),
            ("JPY", 1, 5.0, None, None),
            ("USD", 1, 10.0, 10.0, 0.0),
        ],
    )


def test_null_rate_is_reported_even_when_valid_rate_exists(spark, make_source):
    rates = [("EUR", rate, may_date(1)) for rate in (1.1, None, math.nan)] + [
        ("JPY", -1.0, may_date(1))
    ]
    orders = [
        order(i, amount=math.nan, currency=currency)
        for i, currency in enumerate(["EUR", "JPY", "usd", "USD", None])
    ]
    result_df = quality.dq_missing_rates(
        spark, make_source(raw_orders=orders, raw_rates=rates)
    )
    assert_same_rows(
        result_df,
        [
            (0, may_date(1), "EUR", None),
            (0, may_date(1), "EUR", None),
            (2, may_date(1), "usd", None),
        ],
    )


def test_reconciliation_assigns_each_order_to_first_matching_bucket(spark, make_source):
    orders = [
        order(1, 9, amount=-1.0),
        order(2, 9, status="PENDING"),
        order(3, None),
        order(4, status=None),
    ]
    source = make_source(
        raw_customers=add_row_numbers(map(customer, (1, None))),
        raw_orders=[*orders, order(5), order(5)],
    )
    assert_same_rows(
        load.load_reconciliation(spark, source),
        [
            ("invalid_amount", 1, None),
            ("unknown_customer", 2, 20.0),
            ("not_completed", 1, 10.0),
            ("counted_assumed", 0, 0.0),
            ("counted", 2, 20.0),
        ],
    )


def test_pareto_class_changes_when_preceding_share_reaches_80_and_95_percent(
    spark, make_source
):
    assert_same_rows(
        value.clv_pareto_classes(
            spark, make_buyers_source(make_source, [40.0, 40.0, 15.0, 5.0, 0.0])
        ),
        [
            (0, 40.0, 0.8, "A"),
            (1, 40.0, 0.8, "A"),
            (2, 15.0, 0.95, "B"),
            (3, 5.0, 1.0, "C"),
            (4, 0.0, 1.0, "C"),
        ],
    )
    below_threshold_df = value.clv_pareto_classes(
        spark, make_buyers_source(make_source, [79.99, 15.0, 5.01])
    )
    assert_same_rows(
        below_threshold_df.select("customer_id", "value_class"),
        [(0, "A"), (1, "A"), (2, "B")],
    )


def test_rfm_scores_count_only_strictly_lower_ranked_customers(spark, make_source):
    days = ["2024-12-31 23:59", "2024-12-30", "2024-12-30", "2024-12-28", "2024-12-27"]
    orders = [order(i, i, day, 10.0 * (i + 1)) for i, day in enumerate(days)]
    orders += [order(5, 0, "2024-01-01"), order(6, 4, "2025-01-01"), order(7, 9)]
    assert_same_rows(
        value.rfm_scores(
            spark,
            make_source(
                raw_customers=add_row_numbers(map(customer, range(6))),
                raw_orders=orders,
            ),
        ),
        [
            (0, 1, 2, 20.0, 5, 5, 1),
            (1, 2, 1, 20.0, 3, 1, 1),
            (2, 2, 1, 30.0, 3, 1, 3),
            (3, 4, 1, 40.0, 2, 1, 4),
            (4, 5, 1, 50.0, 1, 1, 5),
        ],
    )


def test_cohort_means_and_medians_include_zero_value_customers(spark, make_source):
    source = make_buyers_source(
        make_source, [0.0, 0.01, 0.02, 100.0], [customer(None, signup="soon")]
    )
    assert_same_rows(
        value.cohort_value_summary(spark, source),
        [
            ("2024-01", 4, 3, 3, 100.03, 0.0, 25.0075, 0.015),
            (None, 1, 0, 0, 0.0, 0.0, 0.0, 0.0),
        ],
    )


def test_retention_uses_calendar_months_since_cohort_start(spark, make_source):
    sales = [
        (1, day) for day in ("2023-12-31", "2024-01-01", "2024-02-01", "2024-02-29")
    ]
    sales += [(2, "2024-02-01"), (2, "2025-01-01")]
    source = make_source(
        raw_customers=add_row_numbers(
            customer(customer_id, signup="2024-01-31")
            for customer_id in (1, 2, 3, 4, None)
        ),
        raw_orders=[order(1, customer_id, day) for customer_id, day in sales],
    )
    assert_same_rows(
        value.cohort_retention(spark, source).drop("customer_cohort"),
        [
            (0, 4, 1, 0.25, 10.0, 2.5),
            (1, 4, 2, 0.5, 30.0, 10.0),
            (12, 4, 1, 0.25, 10.0, 12.5),
        ],
    )


def test_top_customers_include_ties_at_rank_ten(spark, make_source):
    result_df = value.top_customers_per_cohort(
        spark, make_buyers_source(make_source, [10.0] * 9 + [4.0, 4.0, 2.0, 0.0])
    )
    expected = [(customer_id, 1, 0.1) for customer_id in range(9)] + [
        (9, 10, 0.04),
        (10, 10, 0.04),
    ]
    assert_same_rows(
        result_df.select("customer_id", "cohort_rank", "cohort_share"), expected
    )


def test_revenue_cube_distinguishes_null_values_from_subtotals(spark, make_source):
    source = make_source(
        raw_orders=[order(), order(day="soon", amount=5.0, currency=None)]
    )
    usd_totals = (1, 1, 10.0, 0.0)
    null_totals = (1, 1, 5.0, 5.0)
    grand_totals = (2, 1, 15.0, 5.0)
    cells = [
        (0, "2024-05", "USD", usd_totals),
        (2, "2024-05", None, usd_totals),
        (4, None, "USD", usd_totals),
    ]
    cells += [
        (0, None, None, null_totals),
        (2, None, None, null_totals),
        (4, None, None, null_totals),
        (6, None, None, grand_totals),
    ]
    expected = [
        (grouping_id, month, currency, "COMPLETED", *totals)
        for grouping_id, month, currency, totals in cells
    ]
    expected += [
        (grouping_id + 1, month, currency, None, *totals)
        for grouping_id, month, currency, totals in cells
    ]
    assert_same_rows(value.revenue_cube(spark, source), expected)


def test_trailing_windows_exclude_sale_on_days_8_and_29(spark, make_source):
    sales = [(1, 1, 1.0), (7, 2, 2.0), (8, 2, 4.0), (28, None, 8.0), (29, 2, 16.0)]
    source = make_source(
        raw_orders=[
            order(day, customer_id, f"{may_date(day)} 23:59", amount)
            for day, customer_id, amount in sales
        ]
    )
    totals = [
        (1, 1, 1, 1, 1),
        (7, 2, 3, 3, 2),
        (8, 4, 6, 7, 2),
        (28, 8, 8, 15, 2),
        (29, 16, 24, 30, 1),
    ]
    expected = [(date(2024, 5, day), 1, *metrics) for day, *metrics in totals]
    assert_same_rows(value.daily_revenue_trend(spark, source), expected)


def test_classifies_new_retained_and_returning_customers_across_year_boundary(
    spark, make_source
):
    sales = [
        (1, "2023-12"),
        (2, "2023-12"),
        (1, "2024-01"),
        (3, "2024-01"),
        (2, "2024-02"),
        (2, "2024-04"),
    ]
    sales.append((None, "2024-06"))
    source = make_source(
        raw_orders=[
            order(1, customer_id, f"{month}-15") for customer_id, month in sales
        ]
    )
    assert_same_rows(
        value.monthly_customer_flows(spark, source),
        [
            ("2023-12", 2, 2, 0, 0, 0),
            ("2024-01", 2, 1, 1, 0, 1),
            ("2024-02", 1, 0, 0, 1, 2),
            ("2024-04", 1, 0, 0, 1, 0),
        ],
    )


def test_running_values_break_ties_and_count_calendar_days(spark, make_source):
    orders = [
        order(2, day=f"{may_date(1)} 23:59"),
        order(None, day=f"{may_date(1)} 23:59", amount=5.0),
        order(1, day=may_date(2)),
    ]
    result_df = value.customer_running_value(
        spark, make_source(raw_orders=orders)
    ).drop("customer_id", "order_time")
    assert_same_rows(
        result_df,
        [(1, None, 5.0, 5.0, None), (2, 2, 10.0, 15.0, 0), (3, 1, 10.0, 25.0, 1)],
    )


def test_repeat_purchase_curve_counts_customers_at_risk_until_censored(
    spark, make_source
):
    sales = [
        (1, may_date(1)),
        (1, may_date(1)),
        (1, may_date(3)),
        (1, may_date(9)),
        (2, may_date(7)),
        (3, may_date(1)),
        (3, may_date(6)),
        (4, may_date(1)),
    ]
    sales += [(4, "1970-01-01"), (5, may_date(9)), (None, may_date(30))]
    source = make_source(raw_orders=[order(1, *sale) for sale in sales])
    assert_same_rows(
        value.repeat_purchase_curve(spark, source).drop("first_month"),
        [
            (0, 5, 0, 1, 1.0),
            (2, 4, 1, 1, 0.75),
            (5, 2, 1, 0, 0.375),
            (8, 1, 0, 1, 0.375),
        ],
    )


def test_scd2_version_starts_on_change_and_matches_orders_from_inclusive_start(
    spark, make_source
):
    customers = [
        customer(1, "overruled", signup=may_date(2)),
        customer(1, phone="5-5", signup=may_date(2)),
    ]
    customers += [
        customer(1, phone="55", signup=may_date(3)),
        customer(1, "ann", signup=may_date(4)),
        customer(2, signup=None),
    ]
    sales = [
        (1, f"{may_date(1)} 23:59"),
        (1, f"{may_date(3)} 23:59"),
        (1, may_date(4)),
        (1, None),
        (2, None),
        (None, may_date(4)),
    ]
    source = make_source(
        raw_customers=add_row_numbers(customers),
        raw_orders=[order(i, *sale) for i, sale in enumerate(sales)],
    )
    v1_start = datetime(2024, 5, 2)
    v2_start = datetime(2024, 5, 4)
    assert_same_rows(
        identity.customer_history(spark, source),
        [
            (1, 1, "Ann", PLACEHOLDER_EMAIL, "55", v1_start, v2_start),
            (1, 2, "ann", PLACEHOLDER_EMAIL, None, v2_start, None),
        ],
    )
    unmatched = {0: "before_first", 3: "no_date", 4: "no_history", 5: "no_history"}
    assert_same_rows(
        identity.order_customer_versions(spark, source).select(
            "order_id", "link", "version", "phone"
        ),
        [
            (1, "matched", 1, "55"),
            (2, "matched", 2, None),
            *((order_id, reason, None, None) for order_id, reason in unmatched.items()),
        ],
    )


def test_conflicts_report_data_lost_by_deduplicating_to_latest_record(
    spark, make_source
):
    customers = [
        customer(1, " Ann", "a@mail.example", "5-5", "2024-01-31"),
        customer(1, "Ann", " ", "55", "2024-02-01"),
    ]
    customers += [
        customer(2, "Bo", phone="1", signup="soon"),
        customer(2, "bo", phone="none", signup=None),
    ]
    source = make_source(
        raw_customers=add_row_numbers(
            [*customers, customer(3), customer(None), customer(None)]
        )
    )
    assert_same_rows(
        identity.duplicate_customer_conflicts(spark, source),
        [(1, 2, 1, 1, 1, True, False, True), (2, 2, 2, 0, 1, False, True, False)],
    )


def test_identity_clv_aggregates_and_ranks_linked_accounts_together(spark, make_source):
    linked_customers = [
        customer(customer_id, email="jo@mail.example", signup=day)
        for customer_id, day in ((2, "2023-03-01"), (1, None))
    ]
    source = make_source(
        raw_customers=add_row_numbers(
            [*linked_customers, customer(3), customer(4, signup=None), customer(None)]
        ),
        raw_orders=[
            order(1, 1),
            order(2, 2, currency=None),
            order(3, 3, amount=20.0),
            order(4, 4, status="PENDING"),
        ],
    )
    assert_same_rows(
        identity.identity_clv(spark, source),
        [
            (1, 2, 2, 20.0, 10.0, "2023-03", 1),
            (3, 1, 1, 20.0, 0.0, "2024-01", 1),
            (4, 1, 1, 0.0, 0.0, None, 3),
        ],
    )


def test_drift_compares_latest_order_versions_with_history(spark, make_source):
    baseline_orders = [order(amount=amount) for amount in (1.0, 2.0, 3.0)] + [
        order(currency=None, status=None)
    ]
    feed_orders = [
        order(1, amount=1.0, currency="JPY"),
        order(1, amount=3.0),
        order(2, amount=0.0, currency="eur"),
    ]
    feed_orders.append(order(None))
    source = make_source(
        raw_orders=baseline_orders,
        order_feed=add_row_numbers((datetime(2025, 1, 1), *row) for row in feed_orders),
    )
    assert_same_rows(
        quality.dq_order_drift(spark, source),
        [
            ("currency_mix", None, 4, 2, 0.5),
            ("status_mix", None, 4, 2, 0.25),
            ("amount", "USD", 3, 1, 2 / 3),
            ("amount", None, 1, 0, None),
        ],
    )
