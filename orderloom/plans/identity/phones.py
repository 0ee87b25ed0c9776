"""Normalize phone numbers to the ITU-T E.164 international format.

Validation is structural only. It does not check whether a country or area code is in service.
"""

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import stripped

# Lists the one- and two-digit E.164 country codes. All others have three digits, and no code is a prefix of another.
_COUNTRY_CODE = (
    r"\A(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9]\d\d)"
)
# Minimum and maximum digit count of a full number, including the country code.
_MIN_DIGITS, _MAX_DIGITS = 8, 15
# Country codes with fixed-length national numbers.
_NATIONAL_LENGTHS = {"1": 10, "7": 10}
# Larger countries in which no trunk zero is dialled before a national number.
_WITHOUT_TRUNK_ZERO = (
    "1",
    "7",
    "30",
    "34",
    "39",
    "45",
    "47",
    "48",
    "52",
    "65",
    "351",
    "420",
    "852",
)
# International dialling prefix that precedes a country code.
_EXIT_PREFIX = r"\A(?:00|011)(?=[1-9])"

_EXTENSION = r"(?i)(?<![a-z])(?:x|ext\.?|extension|#)\s*+(\d++)\z"
# A trunk zero that is written after the country code but not dialled, as in +44 (0)20.
_BRACKETED_TRUNK = r"(?<=\d)\s?\(0\)"


@cache
def _build_digit_translation() -> tuple[str, str]:
    """Return all non-ASCII decimal digits and their ASCII equivalents."""
    digits = [
        character
        for character in map(chr, range(128, sys.maxunicode + 1))
        if character.isdecimal()
    ]
    return "".join(digits), "".join(str(unicodedata.decimal(digit)) for digit in digits)


def _normalize_digits(phone: Column) -> Column:
    unicode_digits, ascii_digits = _build_digit_translation()
    return F.translate(
        phone, unicode_digits + "\N{FULLWIDTH PLUS SIGN}", ascii_digits + "+"
    )


def normalize_international_phones(
    customers: DataFrame, home_code: str, home_length: int
) -> DataFrame:
    """Normalize each raw `phone` to `international_phone`, or record the validation failure in `problem`.

    Accepts any Unicode decimal digits and extracts the extension. `home_code` and `home_length` are the default
    country's calling code and national number length. A number is treated as including a country code if it starts
    with `+`, `00` or `011`, or is longer than a domestic number. Any other number defaults to `home_code` and is
    flagged with `country_assumed`. It may start with a trunk zero only if the default country uses one.
    """
    text = F.col("_text")
    number = F.col("_number")
    digits = F.col("_digits")
    full_number = F.col("_whole")
    code = F.col("_code")
    national_number = F.col("_national")

    trunk_pattern = "" if home_code in _WITHOUT_TRUNK_ZERO else "0?"
    has_country_code = number.rlike(r"\A\D*\+") | digits.rlike(_EXIT_PREFIX)
    is_domestic = ~has_country_code & digits.rlike(
        rf"\A{trunk_pattern}\d{{0,{home_length}}}\z"
    )
    with_default_code = F.concat(
        F.lit(home_code), F.regexp_replace(digits, rf"\A{trunk_pattern}", "")
    )
    with_explicit_code = F.regexp_replace(digits, _EXIT_PREFIX, "")
    parsed = (
        customers.withColumn("_text", _normalize_digits(stripped("phone")))
        .withColumn(
            "_number",
            F.regexp_replace(
                F.regexp_replace(text, _EXTENSION, ""), _BRACKETED_TRUNK, ""
            ),
        )
        .withColumn("_digits", F.regexp_replace(number, r"\D+", ""))
        .withColumn("_home", is_domestic)
        .withColumn(
            "_whole",
            F.when(F.col("_home"), with_default_code).otherwise(with_explicit_code),
        )
        .withColumn("_code", F.regexp_extract(full_number, _COUNTRY_CODE, 0))
        .withColumn("_national", F.substr(full_number, F.length(code) + 1))
    )

    lengths = _NATIONAL_LENGTHS | {home_code: home_length}
    expected_length = F.coalesce(
        *(
            F.when(code == prefix, len(prefix) + length)
            for prefix, length in lengths.items()
        )
    )
    failure_reason = (
        F.when(text.isNull(), "missing")
        .when(digits == "", "no_number")
        # Allow a leading label such as "tel". Reject letters after the first digit, as they may represent digits.
        .when(number.rlike(r"\A\D*+\d\P{L}*+\p{L}"), "has_letters")
        .when(code == "", "bad_country_code")
        .when(
            F.length(full_number) < F.coalesce(expected_length, F.lit(_MIN_DIGITS)),
            "too_short",
        )
        .when(
            F.length(full_number) > F.coalesce(expected_length, F.lit(_MAX_DIGITS)),
            "too_long",
        )
        .when(national_number.rlike(r"\A(\d)\1*+\z"), "filler")
        # No area code under country code 1 starts with 0 or 1.
        .when((code == "1") & national_number.rlike(r"\A[01]"), "bad_area_code")
    )
    is_dialable = F.col("problem").isNull()
    return parsed.withColumn("problem", failure_reason).select(
        *customers.columns,
        F.when(is_dialable, F.concat(F.lit("+"), full_number)).alias(
            "international_phone"
        ),
        F.when(is_dialable, code).alias("country_code"),
        F.when(is_dialable, F.col("_home")).alias("country_assumed"),
        F.nullif(F.regexp_extract(text, _EXTENSION, 1), F.lit("")).alias("extension"),
        is_dialable.alias("dialable"),
        "problem",
    )
