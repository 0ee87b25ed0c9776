"""Cleaning rules for phone numbers and email addresses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.text import stripped

# Default for a missing email address in the customer dimension.
PLACEHOLDER_EMAIL = "unknown@domain.com"


def phone_digits(phone: Column | str) -> Column:
    """Extract the Unicode decimal digits from a phone number, or return null if there are none."""
    return F.nullif(F.regexp_replace(phone, r"\P{Nd}+", ""), F.lit(""))


def filled_email(email: Column | str, placeholder: str = PLACEHOLDER_EMAIL) -> Column:
    """Return the trimmed email, or `placeholder` if null or blank. Does not normalize case or validate the format."""
    return F.coalesce(stripped(email), F.lit(placeholder))
