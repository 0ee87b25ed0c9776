"""Recover the history, attributes and conflicts lost when the dimension keeps only each customer's latest record."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.contacts import PLACEHOLDER_EMAIL, phone_digits
from orderloom.functions.dates import month_number, parse_date, parse_time
from orderloom.functions.text import stripped
from orderloom.operators.joins import Lookup, lookup_join
from orderloom.operators.keys import latest_per_key, repeated_keys
from orderloom.operators.ordered_groups import OrderedGroups
from orderloom.plans.load.customers import (
    clean_contacts,
    record_sort_keys,
    with_source_order,
)

CUSTOMER_ATTRIBUTES = ["full_name", "email", "phone"]


def build_customer_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one version per change to a customer's name, cleaned email or cleaned phone.

    `valid_from` is the signup time, and ties resolve to the last record in source order. Records without an id or a
    parseable date are excluded. `valid_to` is exclusive, and null for the current version.
    """
    dated = (
        with_source_order(records)
        .select(
            "customer_id",
            parse_time("signup_date").alias("valid_from"),
            *CUSTOMER_ATTRIBUTES,
            "source_seq",
        )
        .dropna(subset=["customer_id", "valid_from"])
    )
    deduped = clean_contacts(
        latest_per_key(dated, ["customer_id", "valid_from"], ["source_seq"]).drop(
            "source_seq"
        )
    )
    attributes = F.struct(*CUSTOMER_ATTRIBUTES)
    versions = (
        OrderedGroups.of(deduped, "customer_id", ["valid_from"])
        .annotate(previous={"details_before": attributes})
        .where(~attributes.eqNullSafe(F.col("details_before")))
        .annotate(
            running_sums={"version": F.lit(1)},
            following={"valid_to": F.col("valid_from")},
        )
    )
    return versions.rows.select(
        "customer_id", "version", *CUSTOMER_ATTRIBUTES, "valid_from", "valid_to"
    )


def build_golden_records(records: DataFrame) -> DataFrame:
    """Build one golden record per customer, choosing values per attribute rather than per row as the dimension does.

    Name, email and phone each take the latest non-null cleaned value, excluding placeholders.
    `first_signup` is the earliest parseable signup time, so re-saving a record does not change it.
    """
    email = stripped("email")
    attributes = {
        "full_name": stripped("full_name"),
        "email": F.when(email != PLACEHOLDER_EMAIL, email),
        "phone": phone_digits("phone"),
    }
    cleaned = (
        with_source_order(records).dropna(subset="customer_id").withColumns(attributes)
    )
    latest = (
        F.max_by(name, F.when(F.col(name).isNotNull(), F.col("age_order"))).alias(name)
        for name in attributes
    )
    return (
        cleaned.withColumn("age_order", F.struct(*record_sort_keys()))
        .groupBy("customer_id")
        .agg(
            *latest,
            F.min(parse_time("signup_date")).alias("first_signup"),
            F.count("*").alias("record_count"),
        )
    )


def find_record_conflicts(records: DataFrame) -> DataFrame:
    """Summarize attribute conflicts and the data lost in deduplication for each id with multiple records.

    A contact is lost if the latest record lacks it and another has it. The cohort has moved if the latest
    record is dated in a later month than the earliest. Blank values are treated as null.
    """
    # Three distinct counts expand each row into four, so filter out single-record customers first.
    duplicate_ids = Lookup.stored(
        repeated_keys(records, ["customer_id"], "records").drop("records")
    )
    duplicate_records = lookup_join(
        with_source_order(records), duplicate_ids, ["customer_id"], "left_semi"
    ).select(
        "customer_id",
        stripped("full_name").alias("name"),
        stripped("email").alias("email"),
        phone_digits("phone").alias("phone"),
        month_number(parse_date("signup_date")).alias("month"),
        F.struct(*record_sort_keys()).alias("age_order"),
    )

    def is_contact_lost(contact_col: str) -> Column:
        is_missing = F.col(contact_col).isNull()
        return (F.max_by(is_missing, "age_order") & F.bool_or(~is_missing)).alias(
            f"{contact_col}_lost"
        )

    return duplicate_records.groupBy("customer_id").agg(
        F.count("*").alias("record_count"),
        *(
            F.count_distinct(column).alias(f"distinct_{column}s")
            for column in ("name", "email", "phone")
        ),
        is_contact_lost("email"),
        is_contact_lost("phone"),
        F.coalesce(F.max("month") > F.min("month"), F.lit(False)).alias("cohort_moved"),
    )


def join_customer_versions(facts: DataFrame, versions: DataFrame) -> DataFrame:
    """Point-in-time join each fact to its customer's `version`, email and phone from `build_customer_history`.

    `link` is `matched`, or the reason for no match: `no_history`, `no_date` or `before_first`. Facts and versions
    are unioned into one timeline per customer and the latest version is forward-filled, so each fact matches at most
    one version. Hot customer keys are split into slices to handle skew.
    """

    def event_cols(
        timestamp: Column, tiebreaker: int, version: Column, *contacts: Column
    ) -> list[Column]:
        email, phone = contacts or [F.lit(None).cast("string")] * 2
        state = F.struct(
            version.cast("bigint").alias("version"),
            email.alias("email"),
            phone.alias("phone"),
        )
        return [
            F.col("customer_id"),
            timestamp.alias("order_time"),
            F.lit(tiebreaker).alias("turn"),
            state.alias("state"),
        ]

    # A version 0 sentinel starts the timeline of every customer with a history. On ties, versions sort before facts.
    sentinels = versions.where(F.col("version") == 1).select(
        *event_cols(F.lit(None).cast("timestamp_ntz"), 0, F.lit(0))
    )
    changes = versions.select(
        *event_cols(F.col("valid_from"), 0, *map(F.col, ("version", "email", "phone")))
    )
    orders = facts.select(
        *event_cols(parse_time("order_date"), 1, F.lit(-1)), "order_id", "usd_amount"
    )
    events = orders.unionByName(
        sentinels.unionByName(changes), allowMissingColumns=True
    )
    events = events.withColumn("account", F.concat_ws("", "customer_id"))
    timeline = OrderedGroups.of(events, "account", ["order_time", "turn"])
    timeline = timeline.annotate(running_maxima={"valid": F.col("state")})

    version = F.col("valid.version")
    status = (
        F.when(version < 0, "no_history")
        .when(F.isnull("order_time"), "no_date")
        .when(version == 0, "before_first")
        .otherwise("matched")
    )
    attributes = (
        F.when(version > 0, F.col("valid")[name]).alias(name)
        for name in ("version", "email", "phone")
    )
    enriched = timeline.rows.where(F.col("turn") == 1)
    return enriched.select(
        "order_id",
        "customer_id",
        "order_time",
        "usd_amount",
        status.alias("link"),
        *attributes,
    )
