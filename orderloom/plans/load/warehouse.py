"""Warehouse layout: target tables, their unique keys and their CSV fallbacks."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.dates import parse_month
from orderloom.operators.keys import KeyCheckResult
from orderloom.plans.load.orders import FACT_COLUMNS
from orderloom.sources import files
from orderloom.sources.csv_files import read_csv
from orderloom.sources.loading import LoadResult, load_table
from orderloom.sources.schemas import ROLE_COLUMNS
from orderloom.sources.tables import Table
from orderloom.workspace import new_folder

log = logging.getLogger(__name__)

DIMENSION = "dim_customers"
FACTS = "fct_orders"

# Each main table's unique key, and the name of the fallback CSV written when its load fails.
KEYS = {DIMENSION: "customer_id", FACTS: "order_id"}
CSV_NAMES = {DIMENSION: "clean_customers.csv", FACTS: "clean_orders.csv"}


class Warehouse:
    """A directory of output tables. `location` defaults to a new directory in the shared workspace.

    CSV fallbacks are written to `fallback`. It defaults to a sibling of the warehouse directory, because
    fallbacks are needed most when the warehouse is not writable.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        fallback: str | None = None,
    ):
        self.spark = spark
        self.location = (location or new_folder(spark, "warehouse")).rstrip("/")
        self.fallback = fallback or f"{self.location}.fallback"

    def table(self, name: str) -> Table:
        """Return the named table. The fact table is partitioned by order month; all others are unpartitioned."""
        partition_expr = (
            F.coalesce(parse_month("order_date"), F.lit("undated"))
            if name == FACTS
            else None
        )
        return Table(self.spark, f"{self.location}/{name}", partition_expr)

    def csv_path(self, name: str) -> str:
        return f"{self.fallback}/{CSV_NAMES.get(name, f'{name}.csv')}"

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table without key validation and read it back."""
        table = self.table(name)
        table.replace(df)
        return table.read()

    def load(
        self,
        name: str,
        df: DataFrame,
        key: str | KeyCheckResult | None = None,
        **aggregates: Column,
    ) -> LoadResult:
        """Overwrite a table, falling back to CSV if the key is not unique or the write fails."""
        return load_table(
            df, self.table(name), key or KEYS[name], self.csv_path(name), **aggregates
        )

    def read_fallback(self, name: str) -> DataFrame:
        """Read the CSV fallback for the dimension or fact table."""
        return read_csv(
            self.spark, self.csv_path(name), ROLE_COLUMNS["customers"] | FACT_COLUMNS
        )

    def read_written(self, name: str, result: LoadResult) -> DataFrame:
        """Read back a load's output from the table or its CSV fallback, whichever was written."""
        return self.table(name).read() if result.loaded else self.read_fallback(name)

    def read(self, name: str) -> DataFrame:
        """Read a table for reporting, using its CSV fallback only if the table has never been written.

        A partially written table is rejected even if a CSV exists, because the CSV may be stale.
        """
        table = self.table(name)
        csv_path = self.csv_path(name)
        if table.is_absent() and files.exists(
            self.spark, f"{csv_path}/{files.SUCCESS_MARKER}"
        ):
            log.warning(
                "There is no table %s; reading %s instead", table.path, csv_path
            )
            return self.read_fallback(name)
        return table.read()
