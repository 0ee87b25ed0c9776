"""Full load of the dimension and fact tables from the three raw tables."""

import logging
from collections import Counter
from collections.abc import Callable
from concurrent.futures import Future
from functools import partial

from pyspark.sql import Column, DataFrame

from orderloom.operators.concurrency import run_as_futures, run_concurrently
from orderloom.operators.keys import KeyCheckResult, check_key_uniqueness
from orderloom.plans.load import audits
from orderloom.plans.load.orders import ASSUMED_USD, EXACT, NATIVE_USD
from orderloom.plans.load.run_log import RunLog
from orderloom.plans.load.warehouse import DIMENSION, FACTS, KEYS, Warehouse
from orderloom.plans.shop import Shop
from orderloom.sources.loading import LoadResult

log = logging.getLogger(__name__)


def prepare_load_steps(
    shop: Shop, warehouse: Warehouse
) -> dict[str, Callable[[], LoadResult]]:
    """Return callables that load the dimension and fact tables without auditing, keyed by table name.

    Preparing them opens all sources and validates their columns and the rate keys, so invalid input fails before
    anything is written. Each step is idempotent: it fully overwrites its table from the sources alone, so a run
    interrupted at any point is recovered by rerunning it.
    """
    table_dfs = {DIMENSION: shop.dimension, FACTS: shop.facts}
    return {name: partial(warehouse.load, name, df) for name, df in table_dfs.items()}


def run_load(
    shop: Shop, warehouse: Warehouse, run_log: RunLog | None = None
) -> dict[str, LoadResult]:
    """Load both tables step by step, logging cleaning metrics and data quality warnings.

    Nothing is written until every source and key is validated. Those checks read only the ids, and all other
    audit metrics are collected during the writes. Independent steps run concurrently but are recorded in
    order, so every step after the first failure is marked as skipped.
    """
    run_log, spark = run_log or RunLog(), warehouse.spark

    def record_extract(step: str, count_future: Future) -> int:
        with run_log.step(step) as record:
            record.row_count = count_future.result()
        return record.row_count

    def record_transform(step: str, key_check_future: Future) -> KeyCheckResult:
        with run_log.step(step) as record:
            key_check = key_check_future.result()
            record.row_count = key_check.row_count
        return key_check

    def load(
        step: str,
        name: str,
        df: DataFrame,
        key_check: KeyCheckResult,
        metrics: dict[str, Column],
    ) -> LoadResult:
        with run_log.step(step) as record:
            result = warehouse.load(name, df, key_check, **metrics)
            record.outcome = "ok" if result.loaded else result.written_to
            record.row_count, record.message = key_check.row_count, result.reason
        return result

    *count_futures, facts_future = run_as_futures(
        spark,
        lambda: shop.raw_customers.count(),
        lambda: shop.raw_orders.count(),
        lambda: shop.raw_rates.count(),
        lambda: shop.facts,
    )

    def count_orphans() -> tuple[int, int | None]:
        # Duplicate rate keys fail the run before this step, so wait for that check to avoid a wasted shuffle.
        facts_future.result()
        return audits.count_orphans(shop.raw_orders, shop.raw_customers)

    raw_customer_count, raw_order_count, _ = map(
        record_extract,
        ("extract_customers", "extract_orders", "extract_rates"),
        count_futures,
    )
    *key_check_futures, orphans_future = run_as_futures(
        spark,
        lambda: check_key_uniqueness(shop.dimension, KEYS[DIMENSION]),
        lambda: check_key_uniqueness(facts_future.result(), KEYS[FACTS]),
        count_orphans,
    )
    customer_check, order_check = map(
        record_transform, ("transform_customers", "transform_orders"), key_check_futures
    )
    with run_log.step("check_orphan_orders") as record:
        record.row_count = _log_orphans(*orphans_future.result())
    dim_result, fact_result = run_concurrently(
        spark,
        lambda: load(
            "load_customers",
            DIMENSION,
            shop.dimension,
            customer_check,
            audits.contact_audit_aggregates(),
        ),
        lambda: load(
            "load_orders",
            FACTS,
            shop.facts,
            order_check,
            audits.conversion_audit_aggregates(),
        ),
    )

    log.info(
        "Customer cleaning: %s",
        {
            "duplicates_removed": raw_customer_count - customer_check.row_count,
            **dim_result.observed,
        },
    )
    log.info(
        "Order cleaning: %s",
        {"removed_orders": raw_order_count - order_check.row_count},
    )
    _log_conversion_audit(Counter(fact_result.observed))
    return {DIMENSION: dim_result, FACTS: fact_result}


def _log_orphans(orphan_count: int, example_id: int | None) -> int:
    if orphan_count:
        log.warning(
            "Orphan orders, which stay in the facts but miss the value report: %d, such as order %s; see orphan_orders",
            orphan_count,
            example_id,
        )
    return orphan_count


def _log_conversion_audit(metrics: Counter) -> None:
    log.info(
        "Rates: %d native, %d exact, %d assumed",
        metrics[NATIVE_USD],
        metrics[EXACT],
        metrics[ASSUMED_USD],
    )
    if metrics["without_rate"]:
        log.warning(
            "Foreign orders counted as dollars for lack of a rate: %d, such as order %s; see assumed_fx_orders",
            metrics["without_rate"],
            metrics["without_rate_example"],
        )
