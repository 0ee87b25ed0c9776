"""Data quality checks for raw customer records. Only U+0020 counts as a space here; cleaning strips all whitespace."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import is_plain_day
from orderloom.functions.text import wrap_in_brackets
from orderloom.operators.frames import sort_with_salt
from orderloom.operators.joins import Lookup, lookup_join
from orderloom.operators.keys import repeated_keys
from orderloom.operators.ordered_groups import OrderedGroups
from orderloom.plans.load.customers import source_chunk_id, with_source_order

# Permissive LIKE pattern for email addresses: requires only `<text>@<text>.<text>`.
EMAIL_PATTERN = "%_@_%._%"
DATE_SEPARATOR = " | "


def duplicate_customers(records: DataFrame) -> DataFrame:
    """Return duplicate customer ids with their signup dates concatenated in source order. Null ids form one group.

    Dates are concatenated per chunk first, so a hot key is spread across tasks and only the partial results are
    merged. Use `duplicate_customer_records` if a customer has too many dates to fit in a single value.
    """
    duplicates = _filter_duplicate_ids(records)
    chunks = duplicates.groupBy(
        "customer_id", "record_count", source_chunk_id(duplicates).alias("stretch")
    ).agg(_ordered_listagg("signup_date", order="source_seq").alias("dates"))
    return chunks.groupBy("customer_id", "record_count").agg(
        _ordered_listagg("dates", order="stretch").alias("signup_dates")
    )


def duplicate_customer_records(records: DataFrame) -> DataFrame:
    """Return each record of a duplicate id with its `record_count`, row number in source order and signup date."""
    duplicates = _filter_duplicate_ids(records).withColumn(
        "account", F.concat_ws("", "customer_id")
    )
    numbered = OrderedGroups.of(duplicates, "account", ["source_seq"]).annotate(
        running_sums={"record_number": F.lit(1)}
    )
    return numbered.rows.select(
        "customer_id", "record_count", "record_number", "signup_date"
    )


def _filter_duplicate_ids(records: DataFrame) -> DataFrame:
    counts = Lookup.stored(repeated_keys(records, ["customer_id"], "record_count"))
    signup_dates = with_source_order(records).select(
        "customer_id", "signup_date", "source_seq"
    )
    return lookup_join(signup_dates, counts, ["customer_id"], "inner", null_safe=True)


def _ordered_listagg(column: str, order: str) -> Column:
    return F.expr(
        f"listagg({column}, '{DATE_SEPARATOR}') WITHIN GROUP (ORDER BY {order})"
    )


def email_quality(records: DataFrame) -> DataFrame:
    """Count null, blank and malformed emails in one summary row. A count is null if there are no values to check."""
    email = F.col("email")
    is_blank = F.trim(email) == ""
    defects = {
        "null_email": email.isNull(),
        "blank_email": is_blank,
        "malformed_email": email.isNotNull() & ~is_blank & ~email.like(EMAIL_PATTERN),
    }
    counts = (
        F.sum(condition.cast("bigint")).alias(name)
        for name, condition in defects.items()
    )
    return records.agg(F.count("*").alias("total_rows"), *counts)


def phone_patterns(records: DataFrame) -> DataFrame:
    """Classify each record's phone number by format, sorted by format and customer id."""
    phone = F.col("phone")
    pattern = (
        F.when(F.coalesce(F.trim(phone), F.lit("")) == "", "missing")
        .when(phone.rlike("[A-Za-z]"), "contains letters")
        .when(phone.rlike("[^0-9]"), "has formatting characters")
        .otherwise("digits only")
    )
    classified = records.select("customer_id", "phone", pattern.alias("phone_pattern"))
    return sort_with_salt(classified, "phone_pattern", "customer_id")


def bad_signup_dates(records: DataFrame) -> DataFrame:
    """Return records whose signup date is missing or not a plain `YYYY-MM-DD` date."""
    return records.where(~is_plain_day("signup_date")).select(
        "customer_id", "signup_date"
    )


def bad_names(records: DataFrame) -> DataFrame:
    """Return records whose name is null or has leading or trailing spaces."""
    name = F.col("full_name")
    flagged = records.where(name.isNull() | name.startswith(" ") | name.endswith(" "))
    return flagged.select("customer_id", wrap_in_brackets(name).alias("full_name_raw"))
