"""Cleaning and loading."""

import logging
from dataclasses import astuple
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions import contacts
from orderloom.functions.money import nan_to_null, normalized_currency
from orderloom.operators.concurrency import run_concurrently
from orderloom.operators.frames import create_small_dataframe, materialize_observed
from orderloom.plans.load import audits, drills
from orderloom.plans.load.csv_ingest import ingest_order_files
from orderloom.plans.load.customers import get_latest_records
from orderloom.plans.load.job import run_load
from orderloom.plans.load.orders import convert_orders, valid_orders
from orderloom.plans.load.rates import prepare_rates, find_duplicate_rate_keys
from orderloom.plans.load.run_log import recorded_run
from orderloom.plans.load.warehouse import DIMENSION, FACTS, Warehouse
from orderloom.plans.shop import Shop
from orderloom.sources.readers import Source
from orderloom.workspace import scratch_path

log = logging.getLogger(__name__)


def etl_run(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    fallback: str | None = None,
    run_log: str | None = None,
    run_name: str | None = None,
) -> DataFrame:
    """Run the full load: validate and clean the three sources, then overwrite the dimension and fact tables.

    Returns each table's row count and whether it was written to the table or to CSV in `fallback`. If `run_log`
    specifies a directory, each step's outcome is appended to the table there, even if the run fails.
    """
    with recorded_run(spark, run_log, run_name) as run:
        results = run_load(Shop(spark, source), Warehouse(spark, target, fallback), run)
    summary = [
        (name, result.keys.row_count, result.written_to)
        for name, result in results.items()
    ]
    return create_small_dataframe(
        spark, summary, "table_name string, row_count bigint, written_to string"
    )


def dim_customers(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    fallback: str | None = None,
) -> DataFrame:
    """Load the customer dimension: the latest record per customer, with phone and email standardized."""
    return _load(
        Warehouse(spark, target, fallback), DIMENSION, Shop(spark, source).dimension
    )


def fct_orders(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    fallback: str | None = None,
) -> DataFrame:
    """Load the order facts: valid orders converted to USD, each tagged with its exchange rate source."""
    return _load(Warehouse(spark, target, fallback), FACTS, Shop(spark, source).facts)


def _load(warehouse: Warehouse, name: str, df: DataFrame) -> DataFrame:
    # CSV cannot distinguish empty strings from nulls, so return the input DataFrame after a CSV fallback.
    return warehouse.table(name).read() if warehouse.load(name, df).loaded else df


def orders_csv_ingest(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    export: str | None = None,
) -> DataFrame:
    """Ingest a CSV order export into a typed table and quarantine malformed lines.

    `export` is the path to the CSV files. If omitted, they are recreated from the source's table of export lines.
    """
    warehouse = Warehouse(spark, target)
    if export:
        return ingest_order_files(export, warehouse)
    staging_path = scratch_path(spark)
    lines = Source(spark, source).read("order_csv_lines", {"line_text": "string"})
    lines.select("line_text").write.text(staging_path, lineSep="\n")
    return ingest_order_files(staging_path, warehouse, line_end="\n")


def source_scan(spark: SparkSession, source: str, role: str = "orders") -> DataFrame:
    """Read the full raw table for a role after validating its required columns."""
    return Source(spark, source).snapshot(role)


def source_contract(spark: SparkSession, source: str) -> DataFrame:
    """Report which tables satisfy the customer, order or rate schema, and which columns are missing."""
    return drills.check_source_schemas(Source(spark, source))


def sink_overwrite(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Copy the raw orders to the warehouse, overwriting the previous run's copy."""
    return Warehouse(spark, target).store(
        "landed_orders", Shop(spark, source).raw_orders
    )


def sink_unique_key(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the dimension, the facts and the order feed, each only if its key is unique."""
    shop = Shop(spark, source)
    warehouse = Warehouse(spark, target)
    load_steps = {
        DIMENSION: partial(warehouse.load, DIMENSION, shop.dimension),
        FACTS: partial(warehouse.load, FACTS, shop.facts),
        "order_feed": partial(
            warehouse.load, "order_feed", shop.source.feed("orders"), key="order_id"
        ),
    }
    results = zip(
        load_steps, run_concurrently(spark, *load_steps.values()), strict=True
    )
    summary = [(name, *astuple(result.keys), result.loaded) for name, result in results]
    schema = "load_name string, row_count bigint, null_key_rows bigint, repeated_keys bigint, loaded boolean"
    return create_small_dataframe(spark, summary, schema)


def sink_csv_fallback(spark: SparkSession, source: str) -> DataFrame:
    """Failure drill: load the dimension into an unwritable target and read back the CSV fallback."""
    return drills.load_into_blocked_target(spark, Shop(spark, source).dimension)


def etl_rerun_after_stop(spark: SparkSession, source: str) -> DataFrame:
    """Failure drill: interrupt the load, rerun it, and report the stored row counts, key counts and USD total."""
    return drills.simulate_load_restart(spark, source)


def latest_customer(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest raw record for each customer, as selected for the dimension, ordered by id."""
    return get_latest_records(Shop(spark, source).raw_customers).orderBy(
        F.asc_nulls_last("customer_id")
    )


def phone_digits(spark: SparkSession, source: str) -> DataFrame:
    """Return each raw phone number alongside its digits-only form."""
    customers = Shop(spark, source).raw_customers
    return customers.select(
        "customer_id", "phone", contacts.phone_digits("phone").alias("clean_phone")
    )


def email_fill(
    spark: SparkSession, source: str, placeholder: str = contacts.PLACEHOLDER_EMAIL
) -> DataFrame:
    """Return each raw email alongside its trimmed form, or the placeholder if it is blank."""
    customers = Shop(spark, source).raw_customers
    return customers.select(
        "customer_id",
        "email",
        contacts.filled_email("email", placeholder).alias("clean_email"),
    )


def currency_normalize(spark: SparkSession, source: str) -> DataFrame:
    """Return each order's raw currency alongside the normalized code used for the rate lookup."""
    orders = Shop(spark, source).raw_orders
    return orders.select(
        "order_id", "currency", normalized_currency("currency").alias("clean_currency")
    )


def valid_amounts(spark: SparkSession, source: str) -> DataFrame:
    """List the raw orders that pass validation: those with a positive amount."""
    return valid_orders(Shop(spark, source).raw_orders)


def rates_prepare(spark: SparkSession, source: str) -> DataFrame:
    """Build the currency conversion lookup from the raw exchange rates, dropping invalid rows."""
    return Shop(spark, source).usable_rates


def convert_to_usd(spark: SparkSession, source: str) -> DataFrame:
    """Convert every raw order to USD, including those with zero, negative or missing amounts."""
    shop = Shop(spark, source)
    return convert_orders(
        shop.raw_orders.withColumn("total_amount", nan_to_null("total_amount")),
        shop.rates,
    )


def fx_lookup_guard(spark: SparkSession, source: str) -> DataFrame:
    """Find rate keys that appending the rate feed would duplicate, causing currency conversion to fail."""
    shop = Shop(spark, source)
    return find_duplicate_rate_keys(
        shop.usable_rates.unionByName(prepare_rates(shop.source.feed("exchange_rates")))
    )


def assumed_fx_orders(spark: SparkSession, source: str) -> DataFrame:
    """List the foreign-currency orders that were treated as USD because no rate was found."""
    return audits.facts_without_rate(Shop(spark, source).facts)


def orphan_orders(spark: SparkSession, source: str) -> DataFrame:
    """List the valid orders whose customer is not in the dimension, and log their count."""
    shop = Shop(spark, source)
    orphans = audits.orphaned_orders(shop.raw_orders, shop.raw_customers)
    orphans, metrics = materialize_observed(orphans, count=F.count("*"))
    log.log(
        logging.WARNING if metrics["count"] else logging.INFO,
        "Orphan orders: %d",
        metrics["count"],
    )
    return orphans


def customer_clean_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Report customer cleaning metrics: duplicates removed, placeholder emails and missing phones."""
    shop = Shop(spark, source)
    return audits.customer_metrics(shop.raw_customers, shop.dimension)


def order_clean_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Count the raw, valid and removed orders."""
    return audits.order_metrics(Shop(spark, source).raw_orders)


def fx_source_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count orders by exchange rate source."""
    return audits.rate_source_counts(Shop(spark, source).facts)


def load_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile the raw orders with the lifetime value report by row count and USD total."""
    shop = Shop(spark, source)
    return audits.reconcile_orders(shop.raw_orders, shop.raw_customers, shop.rates)
