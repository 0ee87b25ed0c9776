"""Cluster accounts that belong to the same person by their shared contact details."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.contacts import PLACEHOLDER_EMAIL, phone_digits
from orderloom.functions.text import stripped
from orderloom.operators.components import connected_components
from orderloom.operators.joins import Lookup, lookup_join
from orderloom.operators.ranking import with_ranks
from orderloom.plans.value.lifetime import TOTAL_COLUMNS, assumed_usd, value_usd

# Shorter numbers are extensions or fragments that would match unrelated customers.
MIN_PHONE_MATCH_DIGITS = 10


def extract_contact_keys(records: DataFrame) -> DataFrame:
    """Extract each customer's `contact` match keys: emails and full phone numbers, excluding placeholders.

    Emails contain `@` and phone numbers contain only digits, so they can share a column without collisions.
    """
    email, phone = F.col("email"), F.col("phone")
    cleaned = records.dropna(subset="customer_id").select(
        "customer_id",
        F.lower(stripped("email")).alias("email"),
        phone_digits("phone").alias("phone"),
    )
    valid_email = F.when(email.contains("@") & (email != PLACEHOLDER_EMAIL), email)
    has_varied_digits = F.replace(phone, F.left(phone, F.lit(1))) != ""
    valid_phone = F.when(
        (F.length(phone) >= MIN_PHONE_MATCH_DIGITS) & has_varied_digits, phone
    )
    return cleaned.select(
        "customer_id", F.explode(F.array(valid_email, valid_phone)).alias("contact")
    ).dropna()


def build_identity_clusters(records: DataFrame) -> DataFrame:
    """Cluster customer ids connected by shared contacts, returning each with its cluster's minimum id and size.

    Historical records are included. Ids that share a contact are linked to the minimum id rather than pairwise,
    so a widely shared contact, such as a switchboard number, adds only one edge per account.
    """
    contacts = extract_contact_keys(records)
    shared_contacts = (
        contacts.groupBy("contact")
        .agg(
            F.min("customer_id").alias("first_id"),
            F.max("customer_id").alias("last_id"),
        )
        .where(F.col("first_id") < F.col("last_id"))
        .drop("last_id")
    )
    edges = lookup_join(contacts, Lookup.stored(shared_contacts), ["contact"], "inner")
    components = connected_components(
        edges.select(F.col("first_id").alias("a"), F.col("customer_id").alias("b"))
    )
    customer_ids = records.select("customer_id").dropna().distinct()
    return customer_ids.join(
        components, F.col("customer_id") == F.col("node"), "left"
    ).select(
        "customer_id",
        F.coalesce("component", "customer_id").alias("cluster_id"),
        F.coalesce("size", F.lit(1)).alias("cluster_size"),
    )


def value_per_person(customer_values: DataFrame, clusters: DataFrame) -> DataFrame:
    """Aggregate account-level `customer_values` into a lifetime value report per `build_identity_clusters` cluster."""
    cluster_totals = (
        customer_values.join(clusters, "customer_id")
        .groupBy("cluster_id")
        .agg(
            F.count("*").alias("account_count"),
            *(F.sum(name).alias(name) for name in TOTAL_COLUMNS),
            F.min("customer_cohort").alias("first_cohort"),
        )
    )
    return with_ranks(cluster_totals, clv_rank="value_cents").select(
        "cluster_id",
        "account_count",
        "total_orders_placed",
        value_usd(),
        assumed_usd(),
        "first_cohort",
        "clv_rank",
    )
