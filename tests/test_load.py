"""Tests for row-level cleaning rules and the load pipeline. Contact details are synthetic."""

import csv
import logging
import math
import re
from pathlib import Path

import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from orderloom.errors import (
    IncompleteTableError,
    RepeatedKeyError,
    SourceNotFoundError,
    UnorderedSourceError,
)
from orderloom.operators.frames import create_small_dataframe
from orderloom.plans.load import queries
from orderloom.plans.load.csv_ingest import ACCEPTED_TABLE, HEADER, REJECTED_TABLE
from orderloom.plans.load.customers import build_dimension
from orderloom.plans.load.orders import build_facts
from orderloom.plans.load.warehouse import FACTS, Warehouse
from orderloom.plans.quality.queries import dq_duplicate_customers
from orderloom.plans.shop import Shop
from orderloom.plans.value.queries import clv_report, stored_clv_report
from orderloom.sources.schemas import ROLE_COLUMNS, to_ddl
from tests.support import (
    assert_same_rows,
    customer,
    add_row_numbers,
    order,
    collect_rows,
    sql_rows,
)

EURO_RATE = ("EUR", 1.1, "2024-05-01")


def test_deduplication_keeps_entire_latest_record(spark, make_source):
    records = [
        customer(1, "newer", signup="2024-06-01"),
        customer(1, "older", "lost@mail.example", signup="2024-01-01"),
        customer(2, "first of a tie"),
        customer(
            2, "last of a tie", " jo@mail.example ", "555-0100", "2024-01-01 00:00"
        ),
        customer(3, "dated", signup="1970-01-01"),
        customer(3, "undated", signup="2024-02-30"),
    ]
    assert_same_rows(
        queries.dim_customers(
            spark, make_source(raw_customers=add_row_numbers(records))
        ),
        [
            (1, "newer", "unknown@domain.com", None, "2024-06-01"),
            (2, "last of a tie", "jo@mail.example", "5550100", "2024-01-01 00:00"),
            (3, "dated", "unknown@domain.com", None, "1970-01-01"),
        ],
    )


def test_tiebreak_uses_last_row_read_without_source_position(spark):
    df = create_small_dataframe(
        spark,
        [customer(name=str(n)) for n in range(20)],
        to_ddl(ROLE_COLUMNS["customers"]),
    )
    assert [row.full_name for row in build_dimension(df).collect()] == ["19"]


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
@pytest.mark.parametrize("sizes", [(3, 3000), (3000, 3)])
def test_tiebreak_uses_last_file_of_any_size_without_source_position(
    spark, tmp_path, file_format, sizes
):
    table_dir = tmp_path / f"raw_customers.{file_format}"
    table_dir.mkdir()
    for part, size in enumerate(sizes):
        records = [
            customer(name=f"{part}-{row}", signup=f"day {part}-{row}")
            for row in range(size)
        ]
        pandas_df = pd.DataFrame(
            records, columns=list(ROLE_COLUMNS["customers"])
        ).fillna("x")
        getattr(pandas_df, f"to_{file_format}")(
            table_dir / f"part-{part}.{file_format}", index=False
        )
    assert (
        queries.latest_customer(spark, str(tmp_path)).first().full_name
        == f"1-{sizes[1] - 1}"
    )
    expected_dates = " | ".join(
        f"day {part}-{row}" for part, size in enumerate(sizes) for row in range(size)
    )
    assert (
        dq_duplicate_customers(spark, str(tmp_path)).first().signup_dates
        == expected_dates
    )


def test_unordered_source_is_rejected(spark):
    df = create_small_dataframe(
        spark, [customer()], to_ddl(ROLE_COLUMNS["customers"])
    ).distinct()
    with pytest.raises(UnorderedSourceError):
        build_dimension(df)


def test_each_order_records_its_fx_rate_source(spark, make_source):
    cases = [
        (order(amount=200.0, currency=" eur"), ("EUR", 1.1, 220.0, "exact")),
        (order(day="2024-05-01T00:00:00", currency="EUR"), ("EUR", 1.1, 11.0, "exact")),
        (order(currency="USD"), ("USD", 1.0, 10.0, "native_usd")),
        (order(currency=" "), (None, 1.0, 10.0, "assumed_usd")),
        (order(day="2024-05-02", currency="EUR"), ("EUR", 1.0, 10.0, "assumed_usd")),
        (
            order(day="2024-05-01 10:30", amount=20.0, currency="EUR"),
            ("EUR", 1.0, 20.0, "assumed_usd"),
        ),
        (
            order(day=None, amount=30.0, currency="EUR"),
            ("EUR", 1.0, 30.0, "assumed_usd"),
        ),
    ]
    invalid_orders = [order(amount=amount) for amount in (0.0, -1.0, None, math.nan)]
    rates = [
        EURO_RATE,
        ("EUR", 0.0, "2024-05-01"),
        ("EUR", 99.0, None),
        ("USD", 2.0, "2024-05-01"),
    ]
    shop = Shop(
        spark,
        make_source(
            raw_orders=[row for row, _ in cases] + invalid_orders, raw_rates=rates
        ),
    )
    converted_df = shop.facts.select(
        "currency", "exchange_rate", "usd_amount", "fx_rate_source"
    )
    assert_same_rows(converted_df, [expected for _, expected in cases])


def test_extra_source_columns_are_preserved(spark, make_source):
    records = add_row_numbers([customer()])
    source = make_source(
        raw_customers=records, raw_orders=[order(currency="EUR")], raw_rates=[EURO_RATE]
    )
    shop = Shop(spark, source)
    extra_columns = {"rate_to_usd": F.lit("own"), "web.channel": F.lit("app")}
    assert collect_rows(build_dimension(shop.raw_customers.withColumns(extra_columns)))[
        0
    ][5:] == ("own", "app")
    facts_df = build_facts(shop.raw_orders.withColumns(extra_columns), shop.rates)
    assert collect_rows(Warehouse(spark).store(FACTS, facts_df))[0][6:] == (
        "own",
        "app",
        1.1,
        11.0,
        "exact",
    )


@pytest.mark.parametrize("repeat", [EURO_RATE, (" eur", 1.2, "2024-05-01 00:00")])
def test_duplicate_rate_fails_before_any_write_even_if_unused(
    spark, make_source, target, repeat
):
    source = make_source(
        raw_customers=add_row_numbers([customer()]),
        raw_orders=[order()],
        raw_rates=[EURO_RATE, repeat],
    )
    with pytest.raises(RepeatedKeyError, match="EUR at 2024-05-01"):
        queries.etl_run(spark, source, target)
    assert not Path(target).exists()


def test_missing_source_fails_before_any_write(spark, empty, tmp_path, target):
    partial_source = tmp_path / "partial"
    partial_source.mkdir()
    (partial_source / "raw_customers.parquet").symlink_to(
        f"{empty}/raw_customers.parquet"
    )
    with pytest.raises(SourceNotFoundError, match="raw_orders"):
        queries.etl_run(spark, str(partial_source), target)
    assert not Path(target).exists()


def test_duplicate_order_ids_fall_back_to_csv_and_stored_report_uses_existing_table(
    spark, make_source, target
):
    records = add_row_numbers([customer()])
    queries.etl_run(
        spark, make_source(raw_customers=records, raw_orders=[order()]), target
    )
    duplicate_source = make_source(
        raw_customers=records, raw_orders=[order(2, amount=70.0)] * 2
    )
    summary_df = queries.etl_run(
        spark, duplicate_source, target, fallback=f"{target}-csv"
    )
    assert_same_rows(
        summary_df, [("dim_customers", 1, "table"), ("fct_orders", 2, "csv")]
    )
    assert spark.read.csv(f"{target}-csv/clean_orders.csv", header=True).count() == 2
    assert (
        stored_clv_report(spark, target, f"{target}-csv").first().lifetime_value_usd
        == 10.0
    )


def test_clv_report_uses_current_load_even_after_csv_fallback(
    spark, make_source, target, tmp_path
):
    records = add_row_numbers([customer()])
    clv_report(spark, make_source(raw_customers=records, raw_orders=[order()]), target)
    duplicate_source = make_source(
        raw_customers=records, raw_orders=[order(2, amount=70.0)] * 2
    )
    assert collect_rows(
        clv_report(spark, duplicate_source, target, f"{tmp_path}/csv")
    ) == [(1, "Ann", 2, 140.0, "2024-01", 0.0, 1)]
    assert Path(tmp_path, "csv", "clean_orders.csv").is_dir()


def test_run_log_records_every_step_and_identifies_failures(
    spark, make_source, target, tmp_path, caplog
):
    tables = {
        "raw_customers": add_row_numbers([customer()] * 2),
        "raw_orders": [order(1), order(1, 9), order(2, amount=0.0)],
    }
    log_dir = f"{tmp_path}/log"
    queries.etl_run(
        spark,
        make_source(**tables, raw_rates=[EURO_RATE]),
        target,
        run_log=log_dir,
        run_name="first",
    )
    with pytest.raises(RepeatedKeyError):
        queries.etl_run(
            spark,
            make_source(**tables, raw_rates=[EURO_RATE] * 2),
            target,
            f"{tmp_path}/csv",
            log_dir,
        )

    steps = spark.read.parquet(log_dir).orderBy("started_at", "position").collect()
    assert [step.outcome for step in steps] == ["ok"] * 7 + ["csv"] + ["ok"] * 4 + [
        "failed"
    ] + ["skipped"] * 3
    assert [step.row_count for step in steps] == [2, 3, 1, 1, 2, 1, 1, 2] + [
        2,
        3,
        2,
        1,
    ] + [None] * 4
    assert (
        "more than once" in steps[7].message
        and "EUR at 2024-05-01" in steps[12].message
    )
    assert (
        "transform_orders failed" in caplog.text and not Path(tmp_path, "csv").exists()
    )


def test_total_raises_on_int64_overflow_without_ansi_mode(strained, make_source):
    source = make_source(
        raw_customers=add_row_numbers([customer()]),
        raw_orders=[order(n, amount=9e16) for n in (1, 2)],
    )
    with pytest.raises(PySparkException, match="too large"):
        clv_report(strained, source).collect()


def test_unwritable_target_falls_back_to_csv_for_both_tables(
    spark, make_source, target
):
    Path(target).write_text("a file where the folder should be")
    summary_df = queries.etl_run(
        spark,
        make_source(raw_customers=add_row_numbers([customer()]), raw_orders=[order()]),
        target,
    )
    assert_same_rows(
        summary_df, [("dim_customers", 1, "csv"), ("fct_orders", 1, "csv")]
    )
    assert Path(target).is_file()
    assert collect_rows(stored_clv_report(spark, target)) == [
        (1, "Ann", 1, 10.0, "2024-01", 0.0, 1)
    ]


def test_incomplete_table_is_rejected_until_reloaded(spark, make_source, target):
    # This rejected load leaves a fallback CSV that goes stale and must not be read in place of the incomplete table.
    queries.fct_orders(spark, make_source(raw_orders=[order(8)] * 2), target)
    queries.etl_run(spark, make_source(raw_orders=[order(9, day="2020-01-01")]), target)
    Path(target, FACTS, "_SUCCESS").unlink()
    with pytest.raises(IncompleteTableError):
        stored_clv_report(spark, target)
    queries.etl_run(spark, make_source(raw_orders=[order(1)]), target)
    assert_same_rows(spark.read.parquet(f"{target}/{FACTS}").select("order_id"), [(1,)])


def test_etl_run_logs_data_quality_metrics(spark, make_source, caplog):
    orders = [
        order(1),
        order(2, currency="JPY"),
        order(3, customer_id=99),
        order(4, amount=0.0),
    ]
    with caplog.at_level(logging.INFO, "orderloom"):
        queries.etl_run(
            spark,
            make_source(
                raw_customers=add_row_numbers([customer()] * 2), raw_orders=orders
            ),
        )
    for message in (
        "'duplicates_removed': 1",
        "'removed_orders': 1",
        "2 native, 0 exact, 1 assumed",
        "lack of a rate: 1, such as order 2",
        "miss the value report: 1, such as order 3",
    ):
        assert message in caplog.text


def test_orphan_orders_match_customer_id_with_null_safe_equality(spark, make_source):
    orders = [order(1, None), order(2, 99)]
    for customer_id, expected in ((1, [(1, None), (2, 99)]), (None, [(2, 99)])):
        source = make_source(
            raw_customers=add_row_numbers([customer(customer_id)]), raw_orders=orders
        )
        assert_same_rows(queries.orphan_orders(spark, source), expected)


def test_clv_report_sums_completed_orders_and_sorts_by_rank(spark, make_source):
    records = add_row_numbers(
        [
            customer(3),
            customer(2),
            customer(1),
            customer(4, signup="soon"),
            customer(None),
        ]
    )
    orders = [
        order(1, 1, amount=0.1),
        order(2, 1, amount=0.2, currency=None),
        order(3, 1, amount=500.0, status="completed"),
        order(4, 2, amount=0.3),
        order(5, 3, currency="EUR"),
        order(6, 99),
        order(7, None),
    ]
    assert collect_rows(
        clv_report(
            spark,
            make_source(
                raw_customers=records, raw_orders=orders, raw_rates=[EURO_RATE]
            ),
        )
    ) == [
        (3, "Ann", 1, 11.0, "2024-01", 0.0, 1),
        (1, "Ann", 3, 0.3, "2024-01", 0.2, 2),
        (2, "Ann", 1, 0.3, "2024-01", 0.0, 2),
        (None, "Ann", 0, 0.0, "2024-01", 0.0, 4),
        (4, "Ann", 0, 0.0, None, 0.0, 4),
    ]


def test_source_contract_validates_every_table_against_every_role(spark, make_source):
    contract_df = queries.source_contract(
        spark, make_source(raw_orders=[order(), (None,) * 6])
    )
    results = {row[:2]: row[2:] for row in contract_df.collect()}
    assert (len(results), sum(accepted for accepted, _, _ in results.values())) == (
        18,
        6,
    )
    assert results["raw_orders", "orders"] == (True, "", 2)
    assert results["rate_feed", "exchange_rates"] == (True, "", 0)
    assert results["raw_orders", "exchange_rates"] == (False, "date,rate_to_usd", None)


def test_csv_lines_are_parsed_rejected_or_skipped(spark, make_source):
    # These lines are intentionally malformed.
    accepted = {
        '"1",-2,soon,.5, eur,"a, ""b"""': (1, -2, "soon", 0.5, " eur", 'a, "b"'),
        ',"",,,"",': (None,) * 6,
        "9223372036854775807,+007,a\\,1e3,  ,a\rb": (
            2**63 - 1,
            7,
            "a\\",
            1000.0,
            "  ",
            "a\rb",
        ),
        f"1,2,,3.,,{'x' * 50_000}": (1, 2, None, 3.0, None, "x" * 50_000),
    }
    rejected = [
        "1,2,d,3,USD",
        "1,2,d,3,USD,OK,",
        "#1,2,d,3,USD,OK",
        "9223372036854775808,2,d,3,USD,OK",
        HEADER.upper(),
    ]
    rejected += [
        "1.0,2,d,3,USD,OK",
        *(f"1,2,d,{amount},USD,OK" for amount in ("$3", '"3,5"', "NaN", "3d", "0x1p3")),
    ]
    lines = [*accepted, *rejected, *rejected, None, "", "  ", HEADER]
    result_df = queries.orders_csv_ingest(
        spark, make_source(order_csv_lines=list(enumerate(lines)))
    )
    expected = [(*fields, None) for fields in accepted.values()] + [
        (*[None] * 6, line) for line in rejected * 2
    ]
    assert_same_rows(result_df, expected)


def test_csv_ingest_matches_stdlib_parser(spark, larger_sample):
    field_types = (int, int, str, float, str, str)

    def parse_line(line):
        fields = [field or None for field in next(csv.reader([line]))]
        try:
            values = [
                field and field_type(field)
                for field_type, field in zip(field_types, fields, strict=True)
            ]
        except ValueError:
            return *[None] * 6, line
        return *values, None

    lines = [
        line
        for (line,) in sql_rows(larger_sample, "SELECT line_text FROM order_csv_lines")
    ]
    expected = [
        parse_line(line)
        for line in lines
        if line and re.search(r"\S", line) and line != HEADER
    ]
    assert_same_rows(queries.orders_csv_ingest(spark, larger_sample), expected)


def test_csv_ingest_overwrites_accepted_and_rejected_tables(spark, tmp_path, target):
    csv_path = tmp_path / "orders.csv"
    for content in (
        b"broken\n1,1,,,,\n2,2,,,,\n",
        f"{HEADER}\r\n3,4,,5,USD,OK\r\n".encode(),
    ):
        csv_path.write_bytes(content)
        queries.orders_csv_ingest(spark, str(tmp_path), target, export=str(csv_path))
    assert_same_rows(
        spark.read.parquet(f"{target}/{ACCEPTED_TABLE}"),
        [(3, 4, None, 5.0, "USD", "OK")],
    )
    assert spark.read.parquet(f"{target}/{REJECTED_TABLE}").isEmpty()
