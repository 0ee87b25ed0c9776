"""Exchange-rate lookup, with a duplicate-key check that prevents join fan-out on orders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.errors import RepeatedKeyError
from orderloom.functions.dates import parse_time
from orderloom.functions.money import is_positive, normalized_currency
from orderloom.operators.frames import with_non_null_column
from orderloom.operators.joins import Lookup, total_bytes
from orderloom.operators.keys import repeated_keys

RATE_KEY = ["currency", "rate_date"]

_MAX_KEYS_IN_ERROR = 5


def prepare_rates(raw_rates: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return rows with a currency, a parseable date and a positive rate, without deduplicating.

    `rate_date` retains its time of day. Other source columns are dropped unless listed in `keep`.
    """
    rates = with_non_null_column(
        raw_rates.where(is_positive("rate_to_usd")),
        "currency",
        normalized_currency("currency"),
    )
    return with_non_null_column(rates, "rate_date", parse_time("date")).select(
        *RATE_KEY, "rate_to_usd", *keep
    )


def find_duplicate_rate_keys(rates: DataFrame) -> DataFrame:
    """Return duplicate keys in the prepared rates, including exact duplicates, with their min and max rate."""
    range_aggs = F.min("rate_to_usd").alias("min_rate"), F.max("rate_to_usd").alias(
        "max_rate"
    )
    return repeated_keys(rates, RATE_KEY, "rate_count", *range_aggs)


def build_rate_lookup(rates: DataFrame) -> Lookup:
    """Build the currency conversion lookup from prepared rates. Raises `RepeatedKeyError` on duplicate keys.

    The check runs eagerly because the optimizer may prune it from a lazy plan. The same pass computes the
    lookup's size, which determines whether it is broadcast.
    """
    rates_by_key = rates.groupBy(*RATE_KEY).agg(
        F.max("rate_to_usd").alias("rate_to_usd"), F.count("*").alias("count")
    )
    duplicate_count, size_bytes = rates_by_key.agg(
        F.count_if(F.col("count") > 1), total_bytes(rates_by_key)
    ).first()
    if duplicate_count:
        sample_rows = (
            find_duplicate_rate_keys(rates).orderBy(*RATE_KEY).take(_MAX_KEYS_IN_ERROR)
        )
        sample_keys = ", ".join(
            f"{row.currency} at {row.rate_date}" for row in sample_rows
        )
        raise RepeatedKeyError(
            f"{duplicate_count} exchange-rate keys repeat and would multiply orders: {sample_keys}"
        )
    # The optimizer knows grouped keys are unique, so it can eliminate the join when no rate is referenced.
    return Lookup(rates_by_key.drop("count"), size_bytes)
