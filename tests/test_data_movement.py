"""Test shuffle volume and rows per task when tables are too large to broadcast or process in a single task."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet
import pytest
from pyspark.sql import functions as F

from orderloom.errors import RepeatedKeyError
from orderloom.operators.frames import create_small_dataframe
from orderloom.operators.joins import BROADCAST_LIMIT_SETTING
from orderloom.operators.key_filter import KeyFilter
from orderloom.operators.keys import KeyCheckResult, check_key_uniqueness, count_keys
from orderloom.operators.ranking import with_ranks
from orderloom.plans.incremental.report import refresh_report
from orderloom.plans.load.warehouse import DIMENSION, FACTS, Warehouse
from orderloom.plans.shop import Shop
from orderloom.registry import all_queries
from orderloom.sources.tables import Table
from tests import support
from tests.support import (
    assert_same_rows,
    customer,
    add_row_numbers,
    order,
    collect_rows,
    measure_shuffle_rows,
)

JOBS = all_queries()
ORDERS, CUSTOMERS = 6000, 1000
CHANGED_AT = datetime(2025, 1, 1)


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    """Write a source whose feed voids 100 January orders, moves 100 to March and inserts 100. February is unchanged."""
    orders = [order(n, n % 50, f"2024-0{1 + n % 2}-10") for n in range(ORDERS)]
    changes = [order(n, amount=0.0) for n in range(0, 200, 2)]
    changes += [
        order(n, 7, "2024-03-10", 20.0)
        for n in (*range(200, 400, 2), *range(ORDERS, ORDERS + 100))
    ]
    return support.write_source(
        tmp_path_factory.mktemp("shop"),
        raw_customers=add_row_numbers(map(customer, [None, *range(CUSTOMERS)])),
        raw_orders=[*orders, order(None, 1, "2024-01-10", currency="EUR")],
        raw_rates=[("EUR", 1.5, "2024-01-10")],
        customer_feed=add_row_numbers(
            (CHANGED_AT, *customer(key, "renamed")) for key in (None, 1, CUSTOMERS)
        ),
        order_feed=add_row_numbers((CHANGED_AT, *row) for row in changes),
        rate_feed=add_row_numbers([(CHANGED_AT, "EUR", 2.0, "2024-01-10")]),
    )


@pytest.fixture
def tight(spark):
    """Create a session whose broadcast limit is too low for the IDs in the `shop` order feed."""
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "2000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.mark.parametrize(
    ("limit", "most_candidates"), [(100_000, 600), (200, 4000), (-1, 5001)]
)
def test_key_filter_preserves_rows_and_has_no_false_negatives_at_any_size(
    tight, limit, most_candidates
):
    tight.conf.set(BROADCAST_LIMIT_SETTING, str(limit))
    df = tight.range(-2500, 2501).select(F.nullif("id", F.lit(0)).alias("key"))
    keys_df = df.where("key % 10 = 0 OR key IS NULL")
    key_filter = KeyFilter.of(keys_df)
    candidates = collect_rows(key_filter.candidates(df))
    assert (
        set(collect_rows(keys_df)) <= set(candidates)
        and len(candidates) <= most_candidates
    )
    assert_same_rows(candidates + collect_rows(key_filter.others(df)), df)


def test_large_delivery_avoids_shuffling_stored_facts_and_full_customer_rows(
    tight, shop, target
):
    JOBS["open_warehouse"](tight, shop, target)
    totals = []
    shuffle_sizes = measure_shuffle_rows(
        tight,
        lambda: totals.extend(
            collect_rows(JOBS["apply_delivery"](tight, shop, target))
        ),
    )
    assert totals[0][:6] == (
        CUSTOMERS + 2,
        1,
        ORDERS + 1,
        CUSTOMERS + 2,
        62_020.0,
        62_020.0,
    )
    # The only large shuffle adds customer names to the report.
    assert [size for size in shuffle_sizes if size >= CUSTOMERS] == [CUSTOMERS]


def test_packed_ranks_are_broadcast_when_unpacked_rows_exceed_limit(tight):
    tight.conf.set(BROADCAST_LIMIT_SETTING, "40000")
    ranked_df = with_ranks(tight.range(-1000, 1000), rank="id")
    assert not measure_shuffle_rows(
        tight,
        lambda: assert_same_rows(
            ranked_df, [(n, 1000 - n) for n in range(-1000, 1000)]
        ),
    )


def test_write_compacts_small_partitions_into_few_zstd_files(spark, target):
    Table(spark, target, (F.col("id") % 2).cast("string")).replace(
        spark.range(0, 1000, numPartitions=20)
    )
    files = list(Path(target).glob("*/*.parquet"))
    assert 2 <= len(files) <= 8
    assert {
        pyarrow.parquet.read_metadata(file).row_group(0).column(0).compression
        for file in files
    } == {"ZSTD"}


def test_refresh_with_large_feed_does_not_shuffle_facts(tight, shop):
    job_name = "clv_refresh"
    shuffle_sizes = measure_shuffle_rows(
        tight,
        lambda: support.assert_matches_sql(JOBS[job_name](tight, shop), job_name, shop),
    )
    assert max(shuffle_sizes) == CUSTOMERS


@pytest.mark.parametrize(("limit", "share"), [(2000, 0.1), (200, 0.4)])
def test_large_order_upsert_shuffles_only_candidates_and_is_exact_despite_false_positives(
    tight, shop, limit, share
):
    tight.conf.set(BROADCAST_LIMIT_SETTING, str(limit))
    job_name = "fct_orders_upsert"
    shuffle_sizes = measure_shuffle_rows(
        tight,
        lambda: support.assert_matches_sql(JOBS[job_name](tight, shop), job_name, shop),
    )
    assert max(shuffle_sizes) < share * ORDERS


@pytest.fixture(scope="module")
def lopsided(tmp_path_factory):
    """Write skewed orders: many customers, some duplicate orders, and one sale duplicated across 700 order IDs."""
    orders = [
        order(n, n % 5900 - 100, amount=5.0, status=("COMPLETED", None)[n % 7 == 0])
        for n in range(ORDERS)
    ]
    for n in range(3000):
        orders.insert(
            3 * n, order(n % 700, 3) if n % 5 else order(n, None, "soon", currency=None)
        )
    return support.write_source(tmp_path_factory.mktemp("lopsided"), raw_orders=orders)


def assert_task_count_scales_with_rows(spark, source, job_name):
    for rows_per_task, expected_tasks in ((180, 50), (90, 100)):
        spark.conf.set("spark.orderloom.rowsPerTask", str(rows_per_task))
        plans = support.capture_executed_plans(
            spark,
            lambda: support.assert_matches_sql(
                JOBS[job_name](spark, source), job_name, source
            ),
        )
        assert (
            f", {max(expected_tasks, spark.sparkContext.defaultParallelism)}), REPARTITION_BY_NUM"
            in plans[-1]
        )


def test_duplicate_order_detection_bounds_rows_per_task(tight, lopsided):
    assert_task_count_scales_with_rows(tight, lopsided, "suspected_double_orders")


def test_cube_aggregation_bounds_rows_per_task(tight, lopsided):
    assert_task_count_scales_with_rows(tight, lopsided, "revenue_cube")


def test_load_failing_on_duplicate_rates_does_not_shuffle_orders_for_skipped_steps(
    tight, make_source
):
    source = make_source(
        raw_orders=[order(n, n) for n in range(500)],
        raw_rates=[("EUR", 1.1, "2024-04-09")] * 2,
    )

    def run_failing_load():
        with pytest.raises(RepeatedKeyError):
            JOBS["etl_run"](tight, source)

    assert max(measure_shuffle_rows(tight, run_failing_load)) < 10


def test_load_and_reload_write_facts_without_shuffle_or_sort(tight, shop):
    job_name = "etl_rerun_after_stop"
    plans = support.capture_executed_plans(
        tight,
        lambda: support.assert_matches_sql(JOBS[job_name](tight, shop), job_name, shop),
    )
    write_plans = [
        plan for plan in plans if "WriteFiles" in plan and "partition_label" in plan
    ]
    assert len(write_plans) == 3 and not any(
        "REBALANCE" in plan or ") Sort" in plan for plan in write_plans
    )


def test_dimension_shuffles_full_rows_only_for_duplicate_customer_ids(
    tight, make_source
):
    updates = [customer(key, "newer") for key in (None, *range(10))]
    records = add_row_numbers([*map(customer, [None, *range(CUSTOMERS)]), *updates])
    dimension_df = Shop(tight, make_source(raw_customers=records)).dimension.select(
        "customer_id", "full_name"
    )
    expected = [row[:2] for row in (*updates, *map(customer, range(10, CUSTOMERS)))]
    assert (
        max(
            measure_shuffle_rows(
                tight, lambda: assert_same_rows(dimension_df, expected)
            )
        )
        < 0.1 * CUSTOMERS
    )


def test_refresh_adds_previous_metrics_without_reshuffling_report(tight, shop, target):
    JOBS["open_warehouse"](tight, shop, target)
    warehouse = Warehouse(tight, target)
    report = warehouse.table("clv_report")
    expected = [
        (*row, row.lifetime_value_usd, row.clv_rank) for row in report.read().collect()
    ]
    shuffle_sizes = measure_shuffle_rows(
        tight,
        lambda: refresh_report(
            report, warehouse.read(DIMENSION), warehouse.read(FACTS)
        ),
    )
    assert_same_rows(report.read(), expected)
    # Expect one shuffle for the customers' names and one for their previous metrics.
    assert [size for size in shuffle_sizes if size >= CUSTOMERS] == [CUSTOMERS] * 2


def test_large_order_upsert_uses_single_shuffle_join_on_ids_only(tight, shop):
    job_name = "fct_orders_upsert"
    plans = support.capture_executed_plans(
        tight,
        lambda: support.assert_matches_sql(JOBS[job_name](tight, shop), job_name, shop),
    )
    [join_plan] = [plan for plan in plans if "SortMergeJoin" in plan]
    assert "order_date" not in join_plan and "total_amount" not in join_plan


def test_large_order_upsert_preserves_null_and_duplicate_ids_that_pass_key_filter(
    tight, make_source
):
    tight.conf.set(BROADCAST_LIMIT_SETTING, "200")
    source = make_source(
        raw_orders=map(order, [None, None, -1, -1, 5, 5]),
        order_feed=add_row_numbers(
            (CHANGED_AT, *order(n, amount=20.0)) for n in range(3000)
        ),
    )
    assert (
        support.assert_matches_sql(
            JOBS["fct_orders_upsert"](tight, source), "fct_orders_upsert", source
        )
        == 3004
    )


def test_load_and_reload_count_keys_without_shuffling_one_row_per_order(tight, shop):
    job_name = "etl_rerun_after_stop"
    shuffle_sizes = measure_shuffle_rows(
        tight,
        lambda: support.assert_matches_sql(JOBS[job_name](tight, shop), job_name, shop),
    )
    assert max(shuffle_sizes) == CUSTOMERS


@pytest.mark.parametrize("kind", ["bigint", "string"])
@pytest.mark.parametrize(
    ("repeats", "repeated"), [([], 0), ([63, 63, -1, -(2**63)], 3)]
)
def test_packed_key_counts_are_exact_for_any_distribution(
    spark, kind, repeats, repeated
):
    distinct_keys = [*range(-130, 130), -(2**63), 2**63 - 1, 2**32, 2**32 + 32, 10**15]
    keys = [*distinct_keys, None, None, *repeats]
    df = create_small_dataframe(spark, [(key,) for key in keys], "key bigint").select(
        F.col("key").cast(kind)
    )
    assert count_keys(df, "key") == (len(keys), len(keys) - 2, len(distinct_keys))
    assert check_key_uniqueness(df, "key") == KeyCheckResult(len(keys), 2, repeated)
