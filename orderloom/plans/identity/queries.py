"""Customer identity resolution queries."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators.frames import materialize
from orderloom.plans.identity import clusters, duplicates, phones, records
from orderloom.plans.load.warehouse import Warehouse
from orderloom.plans.shop import Shop


def customer_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Store the SCD Type 2 history that the dimension discards: one version per name or contact change."""
    return Warehouse(spark, target).store(
        "customer_history",
        records.build_customer_history(Shop(spark, source).raw_customers),
    )


def order_customer_versions(spark: SparkSession, source: str) -> DataFrame:
    """Join each order to the customer version that was valid when it was placed."""
    shop = Shop(spark, source)
    return records.join_customer_versions(
        shop.facts, materialize(records.build_customer_history(shop.raw_customers))
    )


def duplicate_customer_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Report conflicts between a customer's records and the data lost by keeping only the latest."""
    return records.find_record_conflicts(Shop(spark, source).raw_customers)


def customer_best_records(spark: SparkSession, source: str) -> DataFrame:
    """Build golden records that recover the names, contacts and first signups lost in deduplication."""
    return records.build_golden_records(Shop(spark, source).raw_customers)


def phone_country_normalize(
    spark: SparkSession, source: str, home_code: str = "1", home_length: int = 10
) -> DataFrame:
    """Normalize customer phone numbers to E.164 and flag those that cannot be dialled."""
    customers = Shop(spark, source).accounts("phone").select("customer_id", "phone")
    return phones.normalize_international_phones(customers, home_code, home_length)


def similar_customer_names(spark: SparkSession, source: str) -> DataFrame:
    """Find likely duplicate customers: different ids with the same signup day and identical or near-identical names."""
    return duplicates.find_similar_names(Shop(spark, source).accounts("full_name"))


def suspected_double_orders(spark: SparkSession, source: str) -> DataFrame:
    """Find likely duplicate orders submitted under different ids, which inflate lifetime value."""
    return duplicates.find_duplicate_sales(Shop(spark, source).raw_orders)


def customer_identity_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster customer ids that share an email or phone number, directly or transitively."""
    return clusters.build_identity_clusters(Shop(spark, source).raw_customers)


def identity_clv(spark: SparkSession, source: str) -> DataFrame:
    """Report lifetime value per person instead of per id, merging accounts that share contact details."""
    shop = Shop(spark, source)
    return clusters.value_per_person(
        shop.customer_values(), clusters.build_identity_clusters(shop.raw_customers)
    )
