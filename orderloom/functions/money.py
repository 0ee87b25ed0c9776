"""Column expressions for monetary amounts, currency codes and exact sums.

Amounts are stored as doubles, and floating-point sums depend on row order. Totals are therefore aggregated
in integer cents and converted back to dollars only for output.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions import as_column
from orderloom.functions.text import stripped

USD = "USD"

_CENTS_LIMIT = float(2**63)


def normalized_currency(code: Column | str) -> Column:
    """Trim and uppercase a currency code, returning null if blank. Codes are not validated against a list."""
    return F.upper(stripped(code))


def is_positive(number: Column | str) -> Column:
    """Check whether an amount or rate is positive. Returns false for null and for NaN, which Spark sorts highest."""
    number = as_column(number)
    return number.isNotNull() & (number > 0) & ~F.isnan(number)


def nan_to_null(number: Column | str) -> Column:
    """Replace NaN with null."""
    return F.nanvl(number, F.lit(None).cast("double"))


def rounded_to_cent(amount: Column) -> Column:
    """Round to the nearest cent by multiplying by 100, rounding half to even and dividing by 100.

    Spark's rounding functions use the decimal representation of a double, so they differ on values such as 1.015.
    """
    return F.rint(amount * 100) / 100


def to_cents(dollars: Column | str) -> Column:
    """Convert dollars to integer cents. Raises on 64-bit overflow to avoid corrupting totals."""
    dollars = as_column(dollars)
    cents = F.rint(dollars * 100)
    overflow_error = F.raise_error(
        F.concat(F.lit("Amount too large to sum in cents: "), dollars.cast("string"))
    )
    return F.when(F.abs(cents) >= _CENTS_LIMIT, overflow_error).otherwise(
        cents.cast("bigint")
    )


def to_dollars(cents: Column | str) -> Column:
    """Convert integer cents to dollars."""
    return as_column(cents) / 100


def sum_cents(dollars: Column | str, condition: Column | None = None) -> Column:
    """Sum dollar amounts exactly in cents, optionally filtered by `condition`. Returns 0 if no rows match.

    Always raises on 64-bit overflow, whereas a plain sum wraps around when ANSI mode is disabled.
    """
    cents = (
        to_cents(dollars) if condition is None else F.when(condition, to_cents(dollars))
    )
    overflow_error = F.raise_error("Total too large to sum in cents")
    return F.coalesce(
        F.try_sum(F.coalesce(cents, F.lit(0))),
        F.when(F.count("*") > 0, overflow_error).otherwise(0),
    )


def sum_dollars(dollars: Column | str, condition: Column | None = None) -> Column:
    """Aggregate with `sum_cents` and convert the total to dollars."""
    return to_dollars(sum_cents(dollars, condition))
