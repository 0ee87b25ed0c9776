"""Approximate quantiles of order and customer values using mergeable sketches."""

import math
from bisect import bisect_right

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.frames import materialize
from orderloom.plans.value.lifetime import value_usd

ORDER_QUANTILES = {"p50_usd": 0.5, "p90_usd": 0.9, "p99_usd": 0.99}

# The relative rank error of an approximate quantile is at most 1 / _ACCURACY.
_ACCURACY = 2000
# Number of evenly spaced quantiles used to compute percentile ranks.
_QUANTILE_STEPS = 1000


def order_value_quantiles(facts_df: DataFrame) -> DataFrame:
    """Estimate USD amount quantiles per currency and FX rate source. Each is an amount present in the data."""
    agg_df = facts_df.groupBy("currency", "fx_rate_source").agg(
        F.count("*").alias("order_count"),
        F.percentile_approx(
            "usd_amount", list(ORDER_QUANTILES.values()), _ACCURACY
        ).alias("quantiles"),
    )
    return agg_df.withColumns(
        {name: F.col("quantiles")[i] for i, name in enumerate(ORDER_QUANTILES)}
    ).drop("quantiles")


def value_percentiles(values_df: DataFrame) -> DataFrame:
    """For each row of `customer_values`, estimate the share of customers with a strictly lower value, to within 0.002.

    The estimate is the fraction of evenly spaced quantiles below the value. Tied values simply span several
    quantiles, so the error bound also holds near ties. No sort or join of the customers is needed.
    """
    values_df = materialize(values_df.select("customer_id", "value_cents"))
    probabilities = _double_array_literal(
        [step / _QUANTILE_STEPS for step in range(1, _QUANTILE_STEPS + 1)]
    )
    quantiles = values_df.agg(
        F.percentile_approx("value_cents", probabilities, _ACCURACY)
    ).first()[0] or [0]
    boundaries = sorted(set(quantiles))
    bucket_percentiles = [
        0.0,
        *(
            bisect_right(quantiles, boundary) / _QUANTILE_STEPS
            for boundary in boundaries
        ),
    ]
    splits = [
        -math.inf,
        *(math.nextafter(boundary, math.inf) for boundary in boundaries),
        math.inf,
    ]
    bucketed_df = Bucketizer(
        splits=splits, inputCol="value_cents", outputCol="cuts_below"
    ).transform(values_df)
    percentile = _double_array_literal(bucket_percentiles)[
        F.col("cuts_below").cast("int")
    ]
    return bucketed_df.select(
        "customer_id", value_usd(), percentile.alias("value_percentile")
    )


def _double_array_literal(values: list[float]) -> Column:
    """Build a large array literal in a single JVM call, whereas `lit` makes several calls per element."""
    return F.expr(f"array({', '.join(f'{value!r}D' for value in values)})")
