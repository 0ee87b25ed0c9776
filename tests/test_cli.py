"""End-to-end tests for the command-line interface."""

from datetime import date

import pytest

from orderloom.cli import build_parser, main
from tests.support import customer, add_row_numbers, order

pytestmark = pytest.mark.usefixtures("spark")


def test_runs_etl_report_and_sql_commands(spark, make_source, target, tmp_path, capsys):
    source = make_source(
        raw_customers=add_row_numbers([customer()]),
        raw_orders=[order(1), order(2, amount=2.5)],
    )
    assert main(["etl_run", "--source", source, "--target", target]) == 0
    assert "fct_orders" in capsys.readouterr().out

    assert (
        main(
            [
                "stored_clv_report",
                "--target",
                target,
                "--output",
                f"{tmp_path}/report.csv",
            ]
        )
        == 0
    )
    assert (
        spark.read.csv(f"{tmp_path}/report.csv", header=True).first().lifetime_value_usd
        == "12.5"
    )

    statement = (
        "SELECT sum(usd_amount) FROM fct_orders JOIN raw_customers USING (customer_id)"
    )
    assert (
        main(["sql", "--source", source, "--target", target, "--statement", statement])
        == 0
    )
    assert "12.5" in capsys.readouterr().out


def test_missing_source_returns_error_exit_code(tmp_path, caplog):
    assert main(["etl_run", "--source", str(tmp_path)]) == 1
    assert "There is no table raw_customers" in caplog.text


def test_option_types_and_defaults_match_function_signature():
    options = build_parser().parse_args(
        ["churn_prediction", "--source", "in", "--cutoff", "2024-01-01"]
    )
    assert (options.cutoff, options.months) == (date(2024, 1, 1), 6)
