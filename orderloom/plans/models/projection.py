"""Project each customer's remaining lifetime value as expected purchase months times monthly spend."""

import logging
import math
from collections.abc import Callable, Iterator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import PLACEHOLDER_DATE, month_number, parse_month
from orderloom.functions.money import sum_cents, to_dollars
from orderloom.operators.frames import materialize
from orderloom.operators.joins import Lookup, lookup_join
from orderloom.plans.load.orders import is_assumed, filter_sales
from orderloom.plans.models import buy_till_gone
from orderloom.plans.models.buy_till_gone import (
    EVIDENCE_SIZE,
    BetaGeoBetaBinomModel,
    PurchasePatterns,
)
from orderloom.sources.schemas import to_ddl

log = logging.getLogger(__name__)

# Pickle the model module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(buy_till_gone)

# Value beyond this horizon is negligible.
LIFETIME_HORIZON_MONTHS = 1200

_PATTERN_COLUMNS = ["repeats", "latest", "observed"]
# Maximum number of (pattern, month) combinations that a task processes at once.
_MAX_CELLS_PER_BATCH = 1 << 20


def project_values(
    customers: DataFrame, facts: DataFrame, as_of: date, months: int, discount: float
) -> DataFrame:
    """Return each customer's past value, probability of being active, and expected value over the next `months`.

    Uses the full sales history before the month of `as_of`; `discount` is the monthly discount factor. Sales without
    an exchange rate count as activity, but their amounts are excluded as unreliable. Sales on the placeholder date
    add to past value but not to any purchase month. Customers with no purchase months are treated as inactive.
    """
    buyers = materialize(_summarize_buyers(facts, as_of))
    predictions = lookup_join(
        buyers, _fit_and_score_patterns(buyers, months, discount), _PATTERN_COLUMNS
    ).select(
        "customer_id",
        (F.col("repeats") + 1).alias("purchase_months"),
        to_dollars("past_cents").alias("past_value_usd"),
        "active_probability",
        "expected_purchase_months",
        to_dollars(_fit_monthly_cents(buyers)).alias("monthly_spend_usd"),
    )
    remaining_value = F.col("expected_purchase_months") * F.col("monthly_spend_usd")
    return (
        customers.select(
            "customer_id", parse_month("signup_date").alias("customer_cohort")
        )
        .join(predictions, "customer_id", "left")
        .fillna(0, predictions.columns[1:])
        .withColumns(
            {
                "remaining_value_usd": remaining_value,
                "projected_value_usd": F.col("past_value_usd") + remaining_value,
            }
        )
    )


def _summarize_buyers(facts: DataFrame, as_of: date) -> DataFrame:
    """Aggregate each buyer's total spend in cents, purchase pattern and monthly spend statistics."""
    months_ago = F.col("months_ago")
    order_day = F.nullif("order_day", F.lit(PLACEHOLDER_DATE))
    monthly_sales = (
        filter_sales(facts, before=as_of.replace(day=1))
        .dropna(subset="customer_id")
        .groupBy(
            "customer_id",
            (month_number(F.lit(as_of)) - month_number(order_day)).alias("months_ago"),
        )
        .agg(sum_cents("usd_amount", ~is_assumed()).alias("cents"))
    )
    spend = F.when(months_ago.isNotNull() & (F.col("cents") > 0), F.col("cents"))
    return monthly_sales.groupBy("customer_id").agg(
        F.sum("cents").alias("past_cents"),
        (F.count(months_ago) - 1).alias("repeats"),
        (F.max(months_ago) - F.min(months_ago)).cast("bigint").alias("latest"),
        (F.max(months_ago) - 1).cast("bigint").alias("observed"),
        F.count(spend).alias("spend_months"),
        F.coalesce(F.sum(spend), F.lit(0)).alias("spend_cents"),
        F.avg(F.ln(spend)).alias("log_mean"),
        F.var_samp(F.ln(spend)).alias("log_variance"),
    )


def _fit_and_score_patterns(buyers: DataFrame, months: int, discount: float) -> Lookup:
    """Fit the model on pattern counts without collecting them to the driver, then score each distinct pattern."""
    pattern_counts = materialize(
        buyers.dropna(subset="observed")
        .groupBy(*_PATTERN_COLUMNS)
        .count()
        .sortWithinPartitions("observed")
    )

    def evaluate_likelihood(candidate: BetaGeoBetaBinomModel) -> np.ndarray:
        partial_sums = _map_patterns(
            pattern_counts,
            lambda *args: {"terms": [candidate.evidence(*args)]},
            "terms array<double>",
        )
        totals = partial_sums.agg(
            *(F.expr(f"coalesce(sum(terms[{i}]), 0)") for i in range(EVIDENCE_SIZE))
        )
        return np.array(totals.first())

    model = buy_till_gone.fit(evaluate_likelihood)
    log.info("Fitted %s", model)

    def score_patterns(
        patterns: PurchasePatterns, _customer_counts: np.ndarray
    ) -> dict[str, np.ndarray]:
        return vars(patterns) | {
            "active_probability": model.chance_active(patterns),
            "expected_purchase_months": model.expected_purchase_months(
                patterns, months, discount
            ),
        }

    schema = f"{to_ddl(dict.fromkeys(_PATTERN_COLUMNS, 'bigint'))}, active_probability double, expected_purchase_months double"
    return Lookup.stored(_map_patterns(pattern_counts, score_patterns, schema))


def _map_patterns(
    pattern_counts: DataFrame,
    func: Callable[[PurchasePatterns, np.ndarray], dict],
    schema: str,
) -> DataFrame:
    """Apply `func` to batches of patterns and their counts. It must return columns matching `schema`."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_size = _MAX_CELLS_PER_BATCH // (
                batch["observed"].to_numpy().max() + 1
            )
            for offset in range(0, len(batch), chunk_size):
                *columns, customer_counts = (
                    column.to_numpy()
                    for column in batch.slice(offset, chunk_size).columns
                )
                yield pa.record_batch(func(PurchasePatterns(*columns), customer_counts))

    return pattern_counts.mapInArrow(process_batches, schema)


def _fit_monthly_cents(buyers: DataFrame) -> Column:
    """Estimate mean spend per purchase month, shrunk toward the population mean for buyers with little history.

    The prior weight is Buhlmann's credibility constant: within-customer variance over between-customer variance.
    Both are computed on a log scale so that resellers and mistyped amounts do not dominate.
    """
    moments = buyers.where(F.col("spend_months") > 0).agg(
        F.avg("log_mean"),
        F.var_pop("log_mean"),
        F.avg("log_variance"),
        F.avg(1 / F.col("spend_months")),
    )
    log_mean, var_of_means, within_var, mean_inverse_months = (
        moment or 0.0 for moment in moments.first()
    )
    between_var = max(var_of_means - within_var * mean_inverse_months, 0.0)
    prior_months = (within_var + 1e-6) / (between_var + 1e-6)
    prior_mean = math.exp(log_mean + (within_var + between_var) / 2)
    return (F.col("spend_cents") + prior_months * prior_mean) / (
        F.col("spend_months") + prior_months
    )
