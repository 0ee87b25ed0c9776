"""Tests for column-level cleaning functions. Phone numbers and email addresses are synthetic."""

import math
import random
import re
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from orderloom.functions import contacts, dates, money, text
from orderloom.operators.frames import create_small_dataframe


@pytest.fixture
def apply(spark):
    def evaluate(func, values, data_type="string"):
        df = create_small_dataframe(
            spark, [(value,) for value in values], f"value {data_type}"
        )
        return [result for (result,) in df.select(func(F.col("value"))).collect()]

    return evaluate


@pytest.fixture
def check(apply):
    def assert_cases(func, cases, data_type="string"):
        assert dict(zip(cases, apply(func, cases, data_type))) == cases

    return assert_cases


def test_phone_digits_keeps_only_unicode_decimal_digits(check):
    cases = {
        "+1 (555) 010-0199": "15550100199",
        "007.12": "00712",
        "1-555-010-SHOP": "1555010",
        "desk 42": "42",
        "٥٥٥-１２": "٥٥٥１２",
        "2² ½ Ⅷ": "2",
    }
    check(contacts.phone_digits, cases | dict.fromkeys([None, "", "   ", "none"]))


def test_emails_are_trimmed_or_filled_with_default(check):
    blanks = dict.fromkeys([None, "", "  ", "\t\u00a0\n"], "unknown@domain.com")
    check(
        contacts.filled_email,
        blanks | {"\u00a0Jo@Mail.example\n": "Jo@Mail.example", "no at": "no at"},
    )
    check(lambda email: contacts.filled_email(email, "-"), {None: "-"})


def test_currencies_are_trimmed_and_uppercased(check):
    cases = {
        "USD": "USD",
        " usd": "USD",
        "Eur\t": "EUR",
        "\u00a0€": "€",
        "null": "NULL",
        "~a~": "~A~",
    }
    check(money.normalized_currency, cases | dict.fromkeys([None, "", " \t"]))


def test_stripped_removes_only_leading_and_trailing_whitespace(check):
    padded = {f"{space}a{space}b{space}": f"a{space}b" for space in text.WHITE_SPACE}
    check(text.stripped, padded | {"a\u3000": "a", "\u200ba\x00": "\u200ba\x00"})


def test_parse_time_accepts_only_valid_dates_in_supported_formats(check):
    cases = {
        "2024-02-29": datetime(2024, 2, 29),
        "0001-01-01": datetime(1, 1, 1),
        "2024-03-10 02:30": datetime(2024, 3, 10, 2, 30),
        "2024-03-10T23:59:59.5": datetime(2024, 3, 10, 23, 59, 59, 500_000),
    }
    invalid = [
        None,
        "",
        "2023-02-29",
        "2024-3-1",
        "2024-03",
        "20240301",
        "2024-03-01 ",
        "2024-03-01 10:00Z",
    ]
    check(dates.parse_time, cases | dict.fromkeys(invalid))


def test_parse_time_matches_strict_parser_on_fuzzed_input(apply):
    def parse_strict(candidate):
        if not re.fullmatch(
            r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d(:\d\d(\.\d{1,6})?)?)?",
            candidate,
            re.ASCII,
        ):
            return None
        try:
            return datetime.fromisoformat(candidate)
        except ValueError:
            return None

    # Fuzz valid dates by replacing or deleting up to three random characters.
    rng, candidates = random.Random(0), []
    for _ in range(20_000):
        chars = list(
            "2024-02-29T13:45:50.123456"[: rng.choice([10, 10, 10, 16, 19, 26])]
        )
        for _ in range(rng.randrange(4)):
            chars[rng.randrange(len(chars))] = rng.choice([*"00112369-- T:.+Z\t٣", ""])
        candidates.append("".join(chars))
    assert apply(dates.parse_time, candidates) == [
        parse_strict(candidate) for candidate in candidates
    ]


def test_is_plain_day_requires_valid_date_without_time(check):
    check(
        dates.is_plain_day,
        {
            "2024-01-31": True,
            "2024-01-31 00:00": False,
            "2024-01-32": False,
            None: False,
        },
    )


def test_month_parsing_and_formatting(check):
    check(dates.parse_month, {"2024-12-31T23:59": "2024-12", "2024-12-32": None})
    labels = {date(2024, 1, 31): "2024-01", date(987, 12, 1): "0987-12"}
    check(
        lambda date_col: dates.month_label(dates.month_number(date_col)), labels, "date"
    )


def test_epoch_micros_ignores_session_time_zone(strained):
    timestamps = [datetime.min, datetime(2025, 3, 9, 2, 30, 0, 1), datetime.max]
    df = create_small_dataframe(
        strained, [(str(timestamp),) for timestamp in timestamps], "text string"
    )
    rows = df.select(dates.epoch_micros(dates.parse_time("text"))).collect()
    assert [
        datetime(1970, 1, 1) + timedelta(microseconds=micros) for (micros,) in rows
    ] == timestamps


def test_is_positive_rejects_nan_null_and_non_positive_amounts(apply):
    amounts = [0.01, math.inf, 0.0, -0.0, -1.0, math.nan, None]
    assert apply(money.is_positive, amounts, "double") == [
        True,
        True,
        False,
        False,
        False,
        False,
        False,
    ]


def test_amounts_round_half_even_in_double_precision(apply, check):
    check(
        money.rounded_to_cent,
        {0.125: 0.12, 0.375: 0.38, 1.015: 1.01, 2.665: 2.66, 0.001: 0.0},
        "double",
    )
    amounts = np.arange(5, 30_000, 10) / 1000
    assert apply(money.rounded_to_cent, amounts, "double") == amounts.round(2).tolist()


def test_sums_are_exact_in_cents(spark):
    df = spark.range(100_000).select(F.lit(0.1).alias("usd"))
    assert tuple(
        df.agg(money.sum_dollars("usd"), money.sum_dollars("usd", F.lit(False))).first()
    ) == (10_000, 0)


@pytest.mark.parametrize("amount", [math.inf, 1e17])
def test_sum_cents_raises_on_overflow_without_ansi_mode(strained, amount):
    with pytest.raises(SparkRuntimeException, match="too large"):
        create_small_dataframe(strained, [(amount,)], "usd double").agg(
            money.sum_cents("usd")
        ).collect()
