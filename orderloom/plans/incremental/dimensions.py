"""Upserts into the tables that hold one current row per key: the customer dimension and the rates.

Rows merged from a feed retain their `changed_at` and `feed_seq` in the table, so stale versions are ignored no
matter how many batches later they arrive.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions import named
from orderloom.functions.dates import parse_time
from orderloom.operators.joins import Lookup
from orderloom.operators.key_filter import KeyFilter
from orderloom.plans.load.customers import clean_contacts
from orderloom.plans.load.rates import RATE_KEY, build_rate_lookup, prepare_rates
from orderloom.sources.schemas import FEED_ORDER
from orderloom.sources.tables import Table


def merge_customers(dimension: Table, feed: DataFrame) -> DataFrame:
    """Upsert customer records into the stored dimension, producing the same result as a full rebuild.

    The latest signup date takes precedence, so a late-arriving record with an earlier date is ignored. Returns
    the full table, with each customer's merge outcome in `change`. Only customers that may appear in the
    feed are shuffled.
    """
    stored = dimension.read_for_update().drop("change")
    id_filter = KeyFilter.of(feed.select("customer_id"))
    merged = _upsert_records(
        id_filter.candidates(stored),
        clean_contacts(feed),
        ["customer_id"],
        [parse_time("signup_date")],
    )
    unchanged = id_filter.others(stored).withColumn("change", F.lit("unchanged"))
    dimension.rewrite(
        merged.drop("_previous").unionByName(unchanged, allowMissingColumns=True)
    )
    return dimension.read().drop(*FEED_ORDER)


def merge_rates(rates: Table, feed: DataFrame) -> Lookup:
    """Upsert new, backfilled and restated rates into the stored table. Invalid feed rows are ignored.

    The table records the merge outcome in `previous_rate` and `change`. Returns a rate lookup with validated keys.
    """
    stored = rates.read_for_update().drop("previous_rate", "change")
    build_rate_lookup(stored)
    merged = _upsert_records(stored, prepare_rates(feed, keep=FEED_ORDER), RATE_KEY)
    previous_rate = F.col("_previous.rate_to_usd").alias("previous_rate")
    rates.rewrite(
        merged.select(*RATE_KEY, "rate_to_usd", previous_rate, "change", *FEED_ORDER)
    )
    return build_rate_lookup(rates.read())


def _upsert_records(
    stored: DataFrame,
    feed: DataFrame,
    keys: Sequence[str],
    precedence: Sequence[Column] = (),
) -> DataFrame:
    """Return the latest record per key by `precedence`, then feed order, with its `_previous` value and `change` type.

    Rows from a full load have a null feed order, so feed rows take precedence on ties. A single aggregation replaces
    both deduplication and an outer join. It keeps keys unique and partially aggregates hot keys before the shuffle.
    """
    columns = stored.drop(*FEED_ORDER).columns
    record = F.struct(*(named(name) for name in columns if name not in keys)).alias(
        "record"
    )
    current = F.col("_current.record")
    previous = F.col("_previous")
    versions = (
        stored.withColumn("_stored", F.lit(True))
        .unionByName(feed, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.max_by(
                F.struct(record, *FEED_ORDER), F.struct(*precedence, *FEED_ORDER)
            ).alias("_current"),
            F.any_value(F.when(F.col("_stored"), record), ignoreNulls=True).alias(
                "_previous"
            ),
        )
    )
    change_type = (
        F.when(previous.isNull(), "inserted")
        .when(previous == current, "unchanged")
        .otherwise("updated")
    )
    values = (name if name in keys else current[name].alias(name) for name in columns)
    return versions.select(
        *values,
        previous,
        change_type.alias("change"),
        *(f"_current.{name}" for name in FEED_ORDER),
    )
