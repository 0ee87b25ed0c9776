"""Test the checks and audits against hand-computed results for a small shop dataset. Contact details are synthetic."""

import math
from datetime import date, datetime

import pytest

from orderloom.registry import all_queries
from tests.support import assert_same_rows, add_row_numbers, order, write_source

DAY = "2024-05-01"
MIDNIGHT = datetime(2024, 5, 1)
NO_EMAIL = "unknown@domain.com"
CUSTOMERS = [
    (1, " Ann", " a@mail.example\n", "12 ab", "2024-01-01"),
    (1, "\tAnn", None, "12\t", "2024-01-01 10:30"),
    (2, "anne", "b@mail.example", "012", "2024-01-01"),
    (None, None, " ", " ", "2024-02-30"),
]
ORDERS = [
    order(1, 1, DAY, 10.0, " eur"),
    order(2, 1, f"{DAY} 10:30", 10.0, "EUR"),
    order(2, None, "soon", math.nan, None, None),
    order(None, 9, DAY, -5.0, "NULL", "PENDING"),
    order(None, 2, DAY, 30.0, "USD", "PENDING"),
]
RATES = [
    ("EUR", 2.0, DAY),
    ("EUR", 0.0, DAY),
    ("EUR", 3.0, "soon"),
    ("eur", math.nan, DAY),
    (None, 1.0, None),
]
ORDER_FEED = [
    (datetime(2025, 1, 3), *order(7, status="COMPLETED")),
    (datetime(2025, 1, 1), *order(7, status="PENDING")),
    (datetime(2025, 1, 2), *order(None)),
]

EXPECTED = {
    "phone_digits": [
        (1, "12 ab", "12"),
        (1, "12\t", "12"),
        (2, "012", "012"),
        (None, " ", None),
    ],
    "email_fill": [
        (1, " a@mail.example\n", "a@mail.example"),
        (1, None, NO_EMAIL),
        (2, "b@mail.example", "b@mail.example"),
        (None, " ", NO_EMAIL),
    ],
    "currency_normalize": [
        (1, " eur", "EUR"),
        (2, "EUR", "EUR"),
        (2, None, None),
        (None, "NULL", "NULL"),
        (None, "USD", "USD"),
    ],
    "valid_amounts": [ORDERS[0], ORDERS[1], ORDERS[4]],
    "source_scan": ORDERS,
    "sink_overwrite": ORDERS,
    "rates_prepare": [("EUR", MIDNIGHT, 2.0)],
    "fx_lookup_guard": [("EUR", MIDNIGHT, 2, 2.0, 2.5)],
    "convert_to_usd": [
        (*order(1, 1, DAY, 10.0, "EUR"), 2.0, 20.0, "exact"),
        (*ORDERS[1], 1.0, 10.0, "assumed_usd"),
        (2, None, "soon", None, None, None, 1.0, None, "assumed_usd"),
        (*ORDERS[3], 1.0, -5.0, "assumed_usd"),
        (*ORDERS[4], 1.0, 30.0, "native_usd"),
    ],
    "assumed_fx_orders": [(2, f"{DAY} 10:30", "EUR", 10.0)],
    "fx_source_counts": [("exact", 1), ("assumed_usd", 1), ("native_usd", 1)],
    "customer_clean_metrics": [(4, 3, 1, 2, 1)],
    "order_clean_metrics": [(5, 3, 2)],
    "sink_unique_key": [
        ("dim_customers", 3, 1, 0, True),
        ("fct_orders", 3, 1, 0, True),
        ("order_feed", 3, 1, 1, False),
    ],
    "sink_csv_fallback": [
        (1, "\tAnn", NO_EMAIL, "12", "2024-01-01 10:30"),
        CUSTOMERS[2],
        (None, None, NO_EMAIL, None, "2024-02-30"),
    ],
    "etl_rerun_after_stop": [("dim_customers", 3, 2, None), ("fct_orders", 3, 2, 60.0)],
    "customer_order_totals": [(1, 2, 30.0, 10.0), (2, 1, 0.0, 0.0)],
    "clv_rank": [(1, 30.0, 1), (2, 0.0, 2), (None, 0.0, 2)],
    "suspected_double_orders": [(1, date(2024, 5, 1), "EUR", 10.0, 2, 1, 2)],
    "similar_customer_names": [(1, 2, date(2024, 1, 1), 1)],
    "customer_best_records": [
        (1, "Ann", "a@mail.example", "12", datetime(2024, 1, 1), 2),
        (2, "anne", "b@mail.example", "012", datetime(2024, 1, 1), 1),
    ],
    "dq_row_counts": [("customers", 4), ("orders", 5), ("exchange_rates", 5)],
    "dq_phone_patterns": [
        (1, "12 ab", "contains letters"),
        (1, "12\t", "has formatting characters"),
        (2, "012", "digits only"),
        (None, " ", "missing"),
    ],
    "dq_bad_signup_dates": [(1, "2024-01-01 10:30"), (None, "2024-02-30")],
    "dq_bad_names": [(1, "[ Ann]"), (None, None)],
    "dq_bad_amounts": [(2, None, None, None, None), (None, 9, -5.0, "NULL", "PENDING")],
    "dq_status_breakdown": [("COMPLETED", 2, 0), ("PENDING", 2, 1), (None, 1, None)],
    "dq_currency_values": [
        ("[ eur]", 1),
        ("[EUR]", 1),
        ("[NULL]", 1),
        ("[NULL]", 1),
        ("[USD]", 1),
    ],
    "dq_orphan_orders": [(2, None, None, None), (None, 9, -5.0, "NULL")],
    "dq_duplicate_orders": [(2, 2), (None, 2)],
    "dq_bad_order_dates": [(2, f"{DAY} 10:30"), (2, "soon")],
    "dq_rate_coverage": [
        ("EUR", DAY, "soon", 3),
        ("eur", DAY, DAY, 1),
        (None, None, None, 1),
    ],
    "dq_duplicate_rates": [("EUR", DAY, 2)],
    "dq_monthly_scorecard": [
        ("2024-05", 4, 2, 1, 1, 0, 1, 0, 2, 0.25),
        (None, 1, 0, 1, 1, 1, 1, 1, 0, 0.0),
    ],
    "dq_feed_delivery": [
        ("order_feed", 3, 2, 1, 36.0, 48.0),
        ("rate_feed", 1, 0, 0, None, None),
    ],
    "order_status_transitions": [("PENDING", "COMPLETED", 1, 48.0, 48.0)],
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_source(
        tmp_path_factory.mktemp("small-shop"),
        raw_customers=add_row_numbers(CUSTOMERS),
        raw_orders=ORDERS,
        raw_rates=RATES,
        order_feed=add_row_numbers(ORDER_FEED),
        rate_feed=[(0, datetime(2025, 1, 1), " EUR", 2.5, f"{DAY}T00:00")],
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, shop, name):
    assert_same_rows(all_queries()[name](spark, shop), EXPECTED[name])
