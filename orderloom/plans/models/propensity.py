"""Predict each customer's repurchase probability and spend over a forecast horizon.

The models train on the latest outcomes available at the cutoff: features are computed as of one horizon earlier,
and labels come from purchases between then and the cutoff. Features use the customer's full history. Purchases on
the placeholder date are excluded from purchase rate and recency unless the customer has no others.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.errors import NotConvergedError
from orderloom.functions.dates import PLACEHOLDER_DATE
from orderloom.functions.money import sum_cents, to_dollars
from orderloom.operators.frames import materialize_observed
from orderloom.plans.load.orders import is_assumed, filter_sales

# Smoothing term added to the denominator of the purchase rate, so that a single purchase
# implies a rate of one per quarter.
_PRIOR_DAYS = 90
_RIDGE_PENALTY = 1e-4
_MAX_PASSES = 100


@dataclass(frozen=True)
class _PurchaseHistories:
    """Per-buyer purchase aggregates before a cutoff and over the following horizon."""

    training: DataFrame
    current: DataFrame
    # Number of buyers in the training set, and how many of them repurchased.
    examples: int
    bought_again: int


def predict_churn(orders: DataFrame, cutoff: date, months: int) -> DataFrame:
    """Return predicted and actual churn (no purchase in the next `months`) for each buyer seen before `cutoff`."""
    histories = _build_purchase_histories(
        filter_sales(orders).withColumn("usd_amount", F.lit(0.0)), cutoff, months
    )
    return histories.current.select(
        "customer_id",
        "past_purchases",
        (F.col("next_purchases") == 0).alias("churned"),
        (1 - _fit_purchase_probability(histories)).alias("churn_probability"),
    )


def predict_future_value(facts: DataFrame, cutoff: date, months: int) -> DataFrame:
    """Return predicted and actual USD spend over the next `months` for each buyer seen before `cutoff`.

    The prediction multiplies repurchase probability, the purchase count implied by the customer's purchase rate,
    and average order value. Orders without an exchange rate are excluded because their USD amounts are incorrect.
    """
    histories = _build_purchase_histories(
        filter_sales(facts).where(~is_assumed()), cutoff, months
    )
    # Given a repurchase, the expected count is the mean of a zero-truncated Poisson distribution.
    poisson_mean = _purchase_rate() * F.col("horizon_days")
    expected_purchases = (
        _fit_purchase_probability(histories) * poisson_mean / -F.expm1(-poisson_mean)
    )

    avg_order_cents = F.col("past_cents") / F.col("past_purchases")
    # Downweight the few very large accounts so they do not dominate the calibration.
    weight = 1 / F.sqrt(1 + poisson_mean)
    calibration_ratio = F.try_divide(
        F.sum(weight * F.col("next_purchases")), F.sum(weight * expected_purchases)
    )
    scale = histories.training.agg(F.coalesce(calibration_ratio, F.lit(1.0))).first()[0]
    # Smooth each customer's average order value with one pseudo-observation at the mean across customers.
    prior_cents = histories.current.agg(F.avg(avg_order_cents)).first()[0] or 0.0
    cents_per_purchase = (F.col("past_cents") + prior_cents) / (
        F.col("past_purchases") + 1
    )

    return histories.current.select(
        "customer_id",
        to_dollars("past_cents").alias("past_value_usd"),
        to_dollars("next_cents").alias("actual_value_usd"),
        to_dollars(scale * expected_purchases * cents_per_purchase).alias(
            "predicted_value_usd"
        ),
    )


def _build_purchase_histories(
    purchases: DataFrame, cutoff: date, months: int
) -> _PurchaseHistories:
    """Aggregate purchases for the scoring cutoff and the training cutoff one horizon earlier, in a single pass."""
    order_day = F.col("order_day")
    start = F.col("start")
    end = F.col("end")
    periods = F.create_map(
        F.add_months(F.lit(cutoff), -months),
        F.lit(cutoff),
        F.lit(cutoff),
        F.add_months(F.lit(cutoff), months),
    )
    is_past = order_day < start
    is_dated_past = is_past & (order_day != PLACEHOLDER_DATE)
    first_day, last_day = (
        F.coalesce(agg_func(F.when(is_dated_past, order_day)), F.lit(PLACEHOLDER_DATE))
        for agg_func in (F.min, F.max)
    )
    summaries, counts = materialize_observed(
        purchases.dropna(subset="customer_id")
        .select(
            "customer_id",
            order_day,
            "usd_amount",
            F.explode(periods).alias("start", "end"),
        )
        .where(order_day < end)
        .groupBy("customer_id", start, F.datediff(end, start).alias("horizon_days"))
        .agg(
            F.count_if(is_past).alias("past_purchases"),
            F.count_if(~is_past).alias("next_purchases"),
            sum_cents("usd_amount", is_past).alias("past_cents"),
            sum_cents("usd_amount", ~is_past).alias("next_cents"),
            F.greatest(F.count_if(is_dated_past), F.lit(1)).alias("timed_purchases"),
            F.datediff(start, first_day).alias("days_since_first"),
            F.datediff(start, last_day).alias("days_since_last"),
        )
        .where(F.col("past_purchases") > 0),
        examples=F.count_if(start < cutoff),
        bought_again=F.count_if((start < cutoff) & (F.col("next_purchases") > 0)),
    )
    return _PurchaseHistories(
        training=summaries.where(start < cutoff),
        current=summaries.where(start == cutoff),
        **counts,
    )


def _purchase_rate() -> Column:
    """Return the smoothed daily purchase rate between a customer's first and last purchase."""
    return F.col("timed_purchases") / (
        F.col("days_since_first") - F.col("days_since_last") + _PRIOR_DAYS
    )


def _fit_purchase_probability(histories: _PurchaseHistories) -> Column:
    """Fit a logistic regression on purchase rate and recency, and return its prediction as a column expression."""
    missed_purchases = _purchase_rate() * F.col("days_since_last")
    features = {
        "pace": F.ln(_purchase_rate()),
        "root_missed": F.sqrt(missed_purchases),
        "log_missed": F.log1p(missed_purchases),
    }
    num_examples = histories.examples
    num_positives = histories.bought_again
    if num_positives in (0, num_examples):
        # A classifier needs both classes; fall back to Laplace's rule of succession.
        return F.lit((num_positives + 1) / (num_examples + 2))

    # Label smoothing (half an example per class in total) keeps coefficients finite under perfect separation.
    label = ((F.col("next_purchases") > 0).cast("double") * num_examples + 0.5) / (
        num_examples + 1
    )
    training_df = histories.training.withColumns({**features, "label": label})
    # Iteratively reweighted least squares converges in a few passes, whereas gradient methods take dozens.
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=_RIDGE_PENALTY, tol=1e-4, maxIter=_MAX_PASSES
    )
    model = regression.fit(
        VectorAssembler(inputCols=list(features), outputCol="features").transform(
            training_df
        )
    )
    if model.summary.numIterations >= _MAX_PASSES:
        raise NotConvergedError(
            f"The regression had not settled after {_MAX_PASSES} passes"
        )
    terms = (
        float(weight) * feature
        for weight, feature in zip(model.coefficients, features.values(), strict=True)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
