"""A shop's raw tables and the cleaned DataFrames derived from them."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators.joins import Lookup
from orderloom.plans.load.customers import build_dimension, get_latest_records
from orderloom.plans.load.orders import build_facts
from orderloom.plans.load.rates import build_rate_lookup, prepare_rates
from orderloom.plans.value.lifetime import customer_values
from orderloom.sources.readers import Source


class Shop:
    """Lazily loads and validates each table, so a query reads only the sources it needs."""

    def __init__(self, spark: SparkSession, location: str):
        self.source = Source(spark, location)

    @cached_property
    def raw_customers(self) -> DataFrame:
        return self.source.snapshot("customers")

    @cached_property
    def raw_orders(self) -> DataFrame:
        return self.source.snapshot("orders")

    @cached_property
    def raw_rates(self) -> DataFrame:
        return self.source.snapshot("exchange_rates")

    @cached_property
    def usable_rates(self) -> DataFrame:
        """The prepared rates, which may still contain duplicate keys."""
        return prepare_rates(self.raw_rates)

    @cached_property
    def rates(self) -> Lookup:
        """The rate lookup for currency conversion. Raises on duplicate keys."""
        return build_rate_lookup(self.usable_rates)

    @cached_property
    def dimension(self) -> DataFrame:
        return build_dimension(self.raw_customers)

    @cached_property
    def facts(self) -> DataFrame:
        return build_facts(self.raw_orders, self.rates)

    def accounts(self, *extra_columns: str) -> DataFrame:
        """Read only the id, signup date and raw `extra_columns` of each customer's latest record."""
        return get_latest_records(self.raw_customers, keep=extra_columns)

    def customer_values(self, *extra_columns: str) -> DataFrame:
        """Return each customer's `extra_columns`, cohort, order count and lifetime value in cents."""
        return customer_values(self.accounts(*extra_columns), self.facts, extra_columns)
