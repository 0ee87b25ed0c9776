"""Incremental updates.

Each job merges a feed into the table at `target`. If the table does not exist, it is first built from the raw
sources. Feeds and rate keys are validated before anything is written.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators.concurrency import run_concurrently
from orderloom.operators.joins import Lookup
from orderloom.plans.incremental import ledger
from orderloom.plans.incremental.dimensions import merge_customers, merge_rates
from orderloom.plans.incremental.facts import (
    mark_as_snapshot,
    merge_orders,
    restate_facts,
    quarantine_null_key_rows,
)
from orderloom.plans.incremental.report import control_totals, refresh_report
from orderloom.plans.load.warehouse import DIMENSION, FACTS, Warehouse
from orderloom.plans.shop import Shop
from orderloom.plans.value.lifetime import rank_customers_by_value
from orderloom.sources import files
from orderloom.sources.readers import Source
from orderloom.sources.schemas import FEED_ORDER, FEED_TABLES
from orderloom.sources.tables import Table

RATES = "exchange_rates"
REPORT = "clv_report"
FEED_QUARANTINE = "order_feed_quarantine"
LEDGER = "revenue_ledger"
RESTATEMENTS = "fx_restatements"


def dim_customers_upsert(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert the customer feed into the stored dimension, producing the same result as a full rebuild."""
    shop = Shop(spark, source)
    return _merge_customer_feed(
        shop, Warehouse(spark, target), shop.source.feed("customers")
    )


def fct_orders_upsert(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge new, changed and voided orders into the fact table, converting them with the raw rates."""
    shop = Shop(spark, source)
    return _merge_order_feed(
        shop, Warehouse(spark, target), shop.source.feed("orders"), shop.rates
    )


def rates_upsert(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert new, backfilled and restated exchange rates into the rate table, keeping one rate per key."""
    shop = Shop(spark, source)
    warehouse = Warehouse(spark, target)
    _merge_rate_feed(warehouse, shop.source.feed("exchange_rates"), shop.rates)
    return warehouse.table(RATES).read().drop(*FEED_ORDER)


def fx_restatement(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge the rate feed, reconvert the stored orders, and return every order that changed.

    Each run writes its restated orders to a separate numbered directory.
    """
    shop = Shop(spark, source)
    warehouse = Warehouse(spark, target)
    feed = shop.source.feed("exchange_rates")
    old_rates = shop.rates
    fact_table, new_rates = run_concurrently(
        spark,
        lambda: _get_or_create_fact_table(shop, warehouse),
        lambda: _merge_rate_feed(warehouse, feed, old_rates),
    )
    run_number = (
        len(
            files.glob_paths(
                spark,
                f"{warehouse.location}/{RESTATEMENTS}/run=*/{files.SUCCESS_MARKER}",
            )
        )
        + 1
    )
    return restate_facts(
        fact_table, new_rates, warehouse.table(f"{RESTATEMENTS}/run={run_number}")
    )


def clv_refresh(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply the customer and order feeds and refresh the lifetime value report, including previous values and ranks."""
    shop = Shop(spark, source)
    warehouse = Warehouse(spark, target)
    customer_feed = shop.source.feed("customers")
    order_feed = shop.source.feed("orders")
    rates = shop.rates
    report_table, dimension, facts = run_concurrently(
        spark,
        lambda: warehouse.table(REPORT).or_create(
            lambda: rank_customers_by_value(shop.accounts("full_name"), shop.facts)
        ),
        lambda: _merge_customer_feed(shop, warehouse, customer_feed),
        lambda: _merge_order_feed(shop, warehouse, order_feed, rates),
    )
    return refresh_report(report_table, dimension, facts)


def revenue_ledger(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Post every order change as signed revenue entries, with the month's running revenue after each change."""
    shop = Shop(spark, source)
    entries = ledger.build_revenue_entries(
        shop.facts, shop.source.feed("orders"), shop.rates
    )
    return Warehouse(spark, target).store(LEDGER, entries)


def open_warehouse(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Initialize the dimension, rates, facts and lifetime value report for `apply_delivery`; return control totals."""
    shop = Shop(spark, source)
    warehouse = Warehouse(spark, target)
    table_dfs = {
        DIMENSION: shop.dimension,
        RATES: shop.rates.rows,
        FACTS: mark_as_snapshot(shop.facts),
    }
    run_concurrently(
        spark,
        *(partial(warehouse.table(name).replace, df) for name, df in table_dfs.items()),
    )
    return _write_report_and_get_totals(warehouse)


def apply_delivery(spark: SparkSession, delivery: str, target: str) -> DataFrame:
    """Apply one delivery of all three feeds, rebuild the lifetime value report, and return control totals.

    Requires only the feed tables at `delivery` and an initialized warehouse. Deliveries may be late, duplicated or
    out of order, and an interrupted run is recovered by rerunning it. All facts end up converted with the merged
    rates. Orders with a null id are quarantined exactly once.
    """
    feeds = {role: Source(spark, delivery).feed(role) for role in FEED_TABLES}
    warehouse = Warehouse(spark, target)

    def merge_rates_and_orders() -> None:
        rates = merge_rates(warehouse.table(RATES), feeds["exchange_rates"])
        merge_orders(warehouse.table(FACTS), feeds["orders"], rates, reconvert=True)

    run_concurrently(
        spark,
        merge_rates_and_orders,
        lambda: merge_customers(warehouse.table(DIMENSION), feeds["customers"]),
        lambda: quarantine_null_key_rows(
            warehouse.table(FEED_QUARANTINE), feeds["orders"]
        ),
    )
    return _write_report_and_get_totals(warehouse)


def _write_report_and_get_totals(warehouse: Warehouse) -> DataFrame:
    dimension, rates, facts = (
        warehouse.table(name).read() for name in (DIMENSION, RATES, FACTS)
    )
    return control_totals(
        dimension,
        rates,
        facts,
        warehouse.store(REPORT, rank_customers_by_value(dimension, facts)),
    )


def _get_or_create_fact_table(shop: Shop, warehouse: Warehouse) -> Table:
    return warehouse.table(FACTS).or_create(lambda: mark_as_snapshot(shop.facts))


def _merge_customer_feed(
    shop: Shop, warehouse: Warehouse, feed: DataFrame
) -> DataFrame:
    return merge_customers(
        warehouse.table(DIMENSION).or_create(lambda: shop.dimension), feed
    )


def _merge_order_feed(
    shop: Shop, warehouse: Warehouse, feed: DataFrame, rates: Lookup
) -> DataFrame:
    _, facts = run_concurrently(
        warehouse.spark,
        lambda: quarantine_null_key_rows(warehouse.table(FEED_QUARANTINE), feed),
        lambda: merge_orders(_get_or_create_fact_table(shop, warehouse), feed, rates),
    )
    return facts


def _merge_rate_feed(
    warehouse: Warehouse, feed: DataFrame, raw_rates: Lookup
) -> Lookup:
    return merge_rates(warehouse.table(RATES).or_create(lambda: raw_rates.rows), feed)
