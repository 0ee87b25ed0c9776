"""Predict an order's currency from the customer's currency history and the magnitude of the amount."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import parse_date
from orderloom.functions.money import normalized_currency
from orderloom.operators.frames import materialize
from orderloom.operators.joins import Lookup, lookup_join
from orderloom.plans.load.orders import valid_orders

# Train only on three-letter codes. A double spans about 2,100 log2 buckets, so this bounds the size lookup.
_CURRENCY_CODE_PATTERN = r"\A[A-Z]{3}\z"
# Pseudocount added to each customer's number of orders outside their usual currency.
_PRIOR_SWITCH_COUNT = 0.5


def predict_currencies(orders: DataFrame, cutoff: date) -> DataFrame:
    """Train on valid orders with a currency before `cutoff`, and predict the currency of all other valid orders.

    A customer either uses their usual currency or switches to one drawn from the overall distribution. Bayes' rule
    weights the two cases by the customer's history and the likelihood of the amount's size bucket. Predictions
    for new customers use only the amount. `known_currency` is returned for evaluation only.
    """
    currency = F.col("currency")
    labelled = (
        valid_orders(orders)
        .withColumn("currency", normalized_currency(currency))
        .withColumns(
            {
                "currency": F.when(currency.rlike(_CURRENCY_CODE_PATTERN), currency),
                "size": F.rint(F.log2("total_amount")),
            }
        )
    )
    is_training = F.coalesce(
        (parse_date("order_date") < cutoff) & currency.isNotNull(), F.lit(False)
    )
    counts = materialize(
        labelled.where(is_training)
        .groupingSets(
            [["currency", "customer_id"], ["currency", "size"]],
            "currency",
            "customer_id",
            "size",
        )
        .agg(F.count("*").alias("orders"))
    )
    size_lookup = Lookup.stored(
        _currency_shares_by_order_size(counts.dropna(subset="size"))
    )
    most_common_currency, total_orders = size_lookup.rows.agg(
        F.max_by(currency, F.struct("of_currency", currency)), F.sum("orders")
    ).first()

    likelihood_ratios = size_lookup.select(
        "size",
        currency.alias("usual"),
        (F.col("share") * total_orders / F.col("of_currency")).alias("fit"),
    )
    top_currencies = size_lookup.where(F.col("place") == 1).select(
        "size", currency.alias("favourite"), "share"
    )
    to_predict = labelled.where(~is_training)
    scored = lookup_join(
        to_predict, _build_currency_preferences(counts), ["customer_id"]
    )
    if not size_lookup.fits_broadcast:
        # Materialize so that hot-key detection in the following joins does not recompute this join.
        scored = materialize(scored)
    scored = lookup_join(
        lookup_join(scored, likelihood_ratios, ["size", "usual"]),
        top_currencies,
        ["size"],
        keys_from=scored,
    )
    uses_usual_currency = F.col("usual_orders") * F.col("fit") >= (
        F.col("strays") + _PRIOR_SWITCH_COUNT
    ) * F.col("share")
    return scored.select(
        "order_id",
        "customer_id",
        "order_date",
        "total_amount",
        currency.alias("known_currency"),
        F.coalesce(
            F.when(uses_usual_currency, F.col("usual")),
            "favourite",
            "usual",
            F.lit(most_common_currency),
        ).alias("predicted_currency"),
    )


def _build_currency_preferences(counts: DataFrame) -> Lookup:
    """Build a lookup of each customer's most frequent currency (`usual`) and order counts in and outside it."""
    preferences = (
        counts.dropna(subset="customer_id")
        .groupBy("customer_id")
        .agg(
            F.max_by("currency", F.struct("orders", "currency")).alias("usual"),
            F.max("orders").alias("usual_orders"),
            (F.sum("orders") - F.max("orders")).alias("strays"),
        )
    )
    return Lookup.stored(preferences)


def _currency_shares_by_order_size(counts: DataFrame) -> DataFrame:
    """Add each currency's `share` and rank (`place`) within a size bucket, and its order count across all buckets."""
    size_window = Window.partitionBy("size")
    return counts.withColumns(
        {
            "share": F.col("orders") / F.sum("orders").over(size_window),
            "place": F.row_number().over(
                size_window.orderBy(F.desc("orders"), "currency")
            ),
            "of_currency": F.sum("orders").over(Window.partitionBy("currency")),
        }
    )
