"""Test model accuracy on holdout orders, absence of data leakage, and handling of sparse data."""

import subprocess
import sys
from collections import Counter, defaultdict
from datetime import date
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark import cloudpickle

from orderloom.errors import NotConvergedError
from orderloom.operators.concurrency import run_concurrently
from orderloom.plans.models import propensity, queries, segments
from orderloom.plans.models.buy_till_gone import (
    BetaGeoBetaBinomModel,
    PurchasePatterns,
    fit,
)
from orderloom.registry import discover_queries, build_sql
from tests.support import assert_same_rows, customer, add_row_numbers, order, sql_rows


def table(df) -> pd.DataFrame:
    return pd.DataFrame(df.collect(), columns=df.columns)


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def query_holdout_sales(source, aggregates, condition="true"):
    """Compute `aggregates` for each customer with a sale before July 2024.

    The aggregates can filter on `past` (before the cutoff) and `ahead` (the six-month holdout period).
    """
    sql = f"""
        SELECT customer_id, {aggregates}
        FROM (SELECT *, order_day < '2024-07-01' AS past, NOT past AND order_day < '2025-01-01' AS ahead
              FROM ({build_sql("sales")}))
        WHERE customer_id IS NOT NULL AND {condition} GROUP BY customer_id HAVING bool_or(past)"""
    return sql_rows(source, sql)


def test_churn_prediction_meets_accuracy_thresholds(spark, larger_sample):
    result = table(queries.churn_prediction(spark, larger_sample))
    expected = query_holdout_sales(
        larger_sample, "count(*) FILTER (past), NOT bool_or(ahead)"
    )
    assert_same_rows(result.iloc[:, :3].itertuples(index=False), expected)
    assert area_under_roc(result.churn_probability, result.churned) >= 0.9
    assert (
        (result.churn_probability - result.churned) ** 2
    ).mean() <= 0.5 * result.churned.var(ddof=0)


@pytest.mark.parametrize(
    "earlier_day", ["2023-03-01", "2023-12-01"], ids=["separable", "indistinguishable"]
)
def test_churn_model_trains_on_two_customers(spark, make_source, earlier_day):
    orders = [
        order(1, 1, earlier_day),
        order(2, 2, "2023-12-01"),
        order(3, 2, "2024-06-01"),
    ]
    rows = queries.churn_prediction(spark, make_source(raw_orders=orders)).collect()
    probabilities = {row.customer_id: row.churn_probability for row in rows}
    assert 0 <= probabilities[2] <= probabilities[1] <= 1


def test_future_value_prediction_meets_accuracy_thresholds(spark, larger_sample):
    result = table(queries.future_value_prediction(spark, larger_sample))
    usd_aggregates = "sum(if(past, usd, 0))::DOUBLE, sum(if(ahead, usd, 0))::DOUBLE"
    expected = query_holdout_sales(
        larger_sample, usd_aggregates, "fx_rate_source <> 'assumed_usd'"
    )
    assert_same_rows(result.iloc[:, :3].itertuples(index=False), expected)
    assert result.predicted_value_usd.rank().corr(result.actual_value_usd.rank()) >= 0.7
    assert (
        0.75 <= result.predicted_value_usd.sum() / result.actual_value_usd.sum() <= 1.3
    )


def test_clv_projection_is_accurate_on_six_month_holdout(spark, larger_sample):
    result = table(
        queries.lifetime_value_projection(
            spark, larger_sample, date(2024, 7, 1), months=6, discount=1.0
        )
    )
    spend = dict(
        query_holdout_sales(
            larger_sample,
            "sum(if(ahead, usd, 0))::DOUBLE",
            "fx_rate_source <> 'assumed_usd'",
        )
    )
    buyers = result[result.purchase_months > 0]
    actual = buyers.customer_id.map(spend).fillna(0)
    assert len(result) == len(sql_rows(larger_sample, build_sql("dim_customers")))
    assert area_under_roc(buyers.active_probability, actual > 0) >= 0.9
    assert buyers.remaining_value_usd.rank().corr(actual.rank()) >= 0.7
    assert 0.75 <= buyers.remaining_value_usd.sum() / actual.sum() <= 1.3


def test_bgbb_model_recovers_known_parameters_and_future_purchases():
    rng = np.random.default_rng(0)
    size = 200_000
    train_months = 24
    holdout_months = 12
    months = np.arange(1, train_months + holdout_months + 1)
    is_active = months < rng.geometric(rng.beta(0.8, 9.0, size))[:, None]
    purchases = is_active & (
        rng.random(is_active.shape) < rng.beta(1.5, 2.0, size)[:, None]
    )
    observed = np.column_stack(
        [
            purchases[:, :train_months].sum(axis=1),
            (purchases * months)[:, :train_months].max(axis=1),
            np.full(size, train_months),
        ]
    )
    unique_patterns, customer_counts = np.unique(observed, axis=0, return_counts=True)
    patterns = PurchasePatterns(*unique_patterns.T)

    model = fit(lambda candidate: candidate.evidence(patterns, customer_counts))
    assert (model.alpha, model.beta, model.gamma, model.delta) == pytest.approx(
        (1.5, 2.0, 0.8, 9.0), rel=0.06
    )
    assert customer_counts @ model.chance_active(patterns) == pytest.approx(
        is_active[:, train_months].sum(), rel=0.02
    )
    discounted = (purchases[:, train_months:] * 0.9 ** months[:holdout_months]).sum()
    assert customer_counts @ model.expected_purchase_months(
        patterns, holdout_months, 0.9
    ) == pytest.approx(discounted, rel=0.02)


@pytest.mark.parametrize("name", ["sample", "messy"])
def test_recency_states_match_brute_force(spark, request, name):
    source = request.getfixturevalue(name)
    sql = f"""
        SELECT customer_id, date_diff('month', DATE '2022-01-01', order_day) AS month, usd_amount
        FROM ({build_sql("sales")})
        WHERE customer_id IS NOT NULL AND fx_rate_source <> 'assumed_usd' AND month BETWEEN 0 AND 35"""
    spend = defaultdict(Counter)
    outcomes = defaultdict(list)
    for customer_id, month, usd_amount in sql_rows(source, sql):
        spend[customer_id][month] += usd_amount
    for monthly_spend in spend.values():
        for month in range(min(monthly_spend), 35):
            state = min(
                12,
                month
                - max(
                    purchase_month
                    for purchase_month in monthly_spend
                    if purchase_month <= month
                ),
            )
            outcomes[state].append(
                (month + 1 in monthly_spend, monthly_spend[month + 1])
            )

    rows = queries.recency_state_value(spark, source).collect()
    state_values = {row.recency_months: row.expected_value_usd for row in rows}
    assert set(state_values) == set(outcomes)
    for state, observations, purchase_prob, revenue, value in rows:
        assert [observations, purchase_prob, revenue] == pytest.approx(
            [len(outcomes[state]), *np.mean(outcomes[state], axis=0)]
        )
        no_purchase_value = state_values.get(min(state + 1, 12), 0)
        assert value == pytest.approx(
            revenue
            + 0.99
            * (
                purchase_prob * state_values[0]
                + (1 - purchase_prob) * no_purchase_value
            )
        )


def test_segments_converge_with_low_inertia(spark, larger_sample):
    result = table(queries.customer_segments(spark, larger_sample))
    expected = [row[:4] for row in sql_rows(larger_sample, build_sql("rfm_scores"))]
    assert_same_rows(result.iloc[:, :4].itertuples(index=False), expected)
    features = np.log1p(result[["recency_days", "frequency", "monetary_usd"]])
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(result.segment).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.monetary_usd.is_monotonic_increasing
    )
    assert (
        distances[np.arange(len(features)), result.segment].sum()
        <= 0.28 * features.size
    )
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.98


@pytest.mark.parametrize("different", [1, 5, 6])
def test_segment_count_equals_distinct_points_up_to_five(spark, make_source, different):
    amounts = [1.0] * 50 + [1.0, 1.01, 1.02, 1.03, 1e6, 2e6][:different]
    source = make_source(
        raw_customers=add_row_numbers(customer(i) for i in range(len(amounts))),
        raw_orders=[order(i, i, amount=amount) for i, amount in enumerate(amounts)],
    )
    assert {
        row.segment for row in queries.customer_segments(spark, source).collect()
    } == set(range(min(different, 5)))


def test_currency_prediction_meets_accuracy_threshold(spark, larger_sample):
    result = table(queries.missing_currency_prediction(spark, larger_sample))
    sql = f"""
        SELECT count(*) FROM ({build_sql("facts")})
        WHERE (regexp_full_match(currency, '[A-Z]{{3}}') AND order_time < '2024-07-01') IS NOT TRUE"""
    assert [(len(result),)] == sql_rows(larger_sample, sql)
    assert result.predicted_currency.notna().all()
    labeled = result.dropna(subset="known_currency")
    assert (labeled.predicted_currency == labeled.known_currency).mean() >= 0.78


def test_currency_prediction_uses_amount_for_unknown_customers_and_outliers(
    spark, make_source
):
    history = [order(customer_id=1, currency="EUR")] * 3 + [
        order(customer_id=2, currency="USD")
    ] * 9
    history += [order(customer_id=3, amount=5000.0, currency="JPY")] * 2
    cases = {
        (1, 10.0): "EUR",
        (1, 5000.0): "JPY",
        (9, 10.0): "USD",
        (None, 5000.0): "JPY",
        (9, 1e9): "USD",
    }
    unlabeled = [
        order(customer_id=customer_id, amount=amount, currency="€")
        for customer_id, amount in cases
    ]
    rows = queries.missing_currency_prediction(
        spark, make_source(raw_orders=history + unlabeled)
    ).collect()
    assert {
        (row.customer_id, row.total_amount): row.predicted_currency for row in rows
    } == cases


@pytest.mark.parametrize(
    "start", [date(2024, 9, 1), date(2024, 11, 15)], ids=["autumn", "peak season"]
)
def test_daily_orders_forecast_is_within_noise_tolerance(spark, larger_sample, start):
    result = table(queries.daily_orders_forecast(spark, larger_sample, start))
    counts = dict(
        sql_rows(
            larger_sample,
            f"SELECT order_day, count(*) FROM ({build_sql('sales')}) GROUP BY 1",
        )
    )
    assert list(result.order_day) == list(pd.date_range(start, periods=28).date)
    assert list(result.actual_orders) == [counts[day] for day in result.order_day]
    tolerance = 0.05 * result.actual_orders + 1.5 * np.sqrt(result.actual_orders)
    assert (
        result.forecast_orders - result.actual_orders
    ).abs().sum() <= tolerance.sum()


@pytest.mark.parametrize(
    ("query", "cutoff", "change", "predictions"),
    [
        (
            queries.churn_prediction,
            "2024-07",
            "'CANCELLED' AS status",
            ["customer_id", "churn_probability"],
        ),
        (
            queries.future_value_prediction,
            "2024-07",
            "1.0 AS total_amount",
            ["customer_id", "predicted_value_usd"],
        ),
        (
            queries.missing_currency_prediction,
            "2024-07",
            "'XXX' AS currency",
            ["order_id", "predicted_currency"],
        ),
        (
            queries.daily_orders_forecast,
            "2024-09",
            "'CANCELLED' AS status",
            ["order_day", "forecast_orders"],
        ),
    ],
)
def test_holdout_orders_do_not_leak_into_predictions(
    spark, sample, make_source, query, cutoff, change, predictions
):
    is_holdout = f"coalesce(order_date BETWEEN '{cutoff}' AND '2025', false)"
    orders_sql = f"FROM raw_orders WHERE NOT {is_holdout} UNION ALL SELECT * REPLACE ({change}) FROM raw_orders WHERE {is_holdout}"
    modified_source = make_source(
        raw_orders=sql_rows(sample, orders_sql),
        raw_rates=sql_rows(sample, "FROM raw_rates"),
    )

    def predict(source):
        return table(query(spark, source).select(predictions)).sort_values(
            predictions, ignore_index=True
        )

    before, after = run_concurrently(
        spark, partial(predict, sample), partial(predict, modified_source)
    )
    pd.testing.assert_frame_equal(before, after, rtol=1e-9)


@pytest.mark.parametrize("query", discover_queries(queries).values())
def test_models_return_finite_values_on_sparse_or_dirty_data(
    spark, strained, empty, messy, make_source, query
):
    single_order_source = make_source(
        raw_customers=add_row_numbers([customer()]), raw_orders=[order()]
    )

    def check_output(session, source):
        result_df = query(session, source)
        values = table(result_df)[
            [name for name, dtype in result_df.dtypes if dtype == "double"]
        ].to_numpy(float)
        assert np.isfinite(values).all() and (values >= 0).all()

    run_concurrently(
        spark,
        partial(check_output, spark, empty),
        partial(check_output, spark, single_order_source),
        partial(check_output, strained, messy),
    )


@pytest.fixture
def six_years(make_source):
    """Return three sources of 2019-2024 orders: complete, without 2019, and with an extra placeholder-date order."""
    months = [
        f"{year}-{month:02}-15" for year in range(2019, 2025) for month in range(1, 13)
    ]
    order_days = {
        1: months[:12],
        2: [*months[:12], "2023-12-01", "2024-06-01"],
        3: ["2023-12-01", "2024-06-01"],
        4: months,
    }
    order_days |= {
        customer_id: months[customer_id : 40 + customer_id : 1 + customer_id % 5]
        for customer_id in range(5, 32)
    }
    orders = [
        order(None, customer_id, day)
        for customer_id, days in order_days.items()
        for day in days
    ]
    variants = (
        orders,
        [row for row in orders if row[2] >= "2020"],
        [*orders, order(None, 2, "1970-01-01")],
    )
    return [
        make_source(
            raw_customers=add_row_numbers(map(customer, order_days)), raw_orders=rows
        )
        for rows in variants
    ]


def get_customer_2_results(spark, query, sources, column):
    results = run_concurrently(
        spark, *(partial(query, spark, source) for source in sources)
    )
    return [df.where("customer_id = 2").first()[column] for df in results], results[0]


def test_clv_projection_includes_oldest_months(spark, six_years):
    values, result_df = get_customer_2_results(
        spark, queries.lifetime_value_projection, six_years, "remaining_value_usd"
    )
    full, recent, with_placeholder = values
    assert full != pytest.approx(recent, rel=0.05) and full == pytest.approx(
        with_placeholder
    )
    history_df = result_df.where("customer_id <= 4").select(
        "customer_id", "purchase_months", "past_value_usd"
    )
    assert_same_rows(
        history_df, [(1, 12, 120.0), (2, 14, 140.0), (3, 2, 20.0), (4, 72, 720.0)]
    )


def test_churn_purchase_rate_uses_full_history_and_ignores_placeholder_date(
    spark, six_years
):
    probabilities, _ = get_customer_2_results(
        spark, queries.churn_prediction, six_years, "churn_probability"
    )
    full, recent, with_placeholder = probabilities
    assert full != pytest.approx(recent, rel=0.01) and full == pytest.approx(
        with_placeholder
    )


def test_daily_orders_forecast_includes_oldest_days(spark, six_years):
    forecasts = (
        table(queries.daily_orders_forecast(spark, source)) for source in six_years
    )
    full, recent, with_placeholder = (
        forecast.forecast_orders for forecast in forecasts
    )
    assert not np.allclose(full, recent, rtol=1e-3) and np.allclose(
        full, with_placeholder
    )


def test_fit_raises_when_not_converged(spark, sample, monkeypatch):
    patterns = PurchasePatterns(*np.array([[0, 3], [0, 5], [6, 6]]))
    with pytest.raises(NotConvergedError):
        fit(
            lambda candidate: candidate.evidence(patterns, np.array([90, 10])),
            max_passes=2,
        )
    for module, query in (
        (propensity, queries.churn_prediction),
        (segments, queries.customer_segments),
    ):
        monkeypatch.setattr(module, "_MAX_PASSES", 1)
        with pytest.raises(NotConvergedError):
            query(spark, sample)


def test_bgbb_model_unpickles_on_worker_without_package():
    worker_script = "import pickle, sys; sys.modules['orderloom'] = None; print(pickle.load(sys.stdin.buffer).delta)"
    pickled_model = cloudpickle.dumps(BetaGeoBetaBinomModel(1, 2, 3, 4))
    assert subprocess.check_output(
        [sys.executable, "-c", worker_script], input=pickled_model
    ).split() == [b"4"]
