"""Readers that locate the raw tables and validate their schemas before a job runs."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.errors import MissingColumnsError, SourceNotFoundError
from orderloom.sources import files
from orderloom.sources.csv_files import read_csv
from orderloom.sources.schemas import (
    FEED_TABLES,
    SNAPSHOT_TABLES,
    feed_columns,
    missing_columns,
    role_columns,
)

CATALOG_PREFIX = "catalog:"
FILE_FORMATS = ("parquet", "orc", "json", "csv")
CSV_LINE_BREAKS_SETTING = "spark.orderloom.csvLineBreaks"


@dataclass(frozen=True)
class Source:
    """A read-only source of raw tables.

    `location` is either a directory with one `<table>.<format>` file or subdirectory per table, or
    `catalog:<database>` for the tables and views of a database in any of the session's catalogs.
    """

    spark: SparkSession
    location: str

    def open(self, table: str) -> DataFrame:
        """Read a table as stored, without schema validation."""
        if self.location.startswith(CATALOG_PREFIX):
            qualified_name = f"{self.location.removeprefix(CATALOG_PREFIX)}.{table}"
            if self.spark.catalog.tableExists(qualified_name):
                return self.spark.table(qualified_name)
        else:
            for file_format in FILE_FORMATS:
                path = f"{self.location}/{table}.{file_format}"
                if not files.exists(self.spark, path):
                    continue
                if file_format == "csv":
                    multiline = (
                        self.spark.conf.get(CSV_LINE_BREAKS_SETTING, "true").lower()
                        != "false"
                    )
                    return read_csv(
                        self.spark, path, {"source_seq": "bigint"}, multiline
                    )
                return self.spark.read.load(path, file_format)
        raise SourceNotFoundError(f"There is no table {table} at {self.location}")

    def is_parquet_of(self, table: str, schema: StructType) -> bool:
        """Return whether the files in `<table>.parquet` match `schema` exactly, without casts or partition discovery."""
        path = f"{self.location}/{table}.parquet"
        if self.location.startswith(CATALOG_PREFIX) or not files.exists(
            self.spark, path
        ):
            return False
        return self.spark.read.parquet(path, recursiveFileLookup=True).schema == schema

    def read(self, table: str, required_cols: Mapping[str, str]) -> DataFrame:
        """Read a table, check for required columns and cast them to their declared types. Other columns pass through."""
        df = self.open(table)
        if missing := missing_columns(df.columns, required_cols):
            raise MissingColumnsError(
                f"Table {table} lacks the columns {', '.join(missing)}"
            )
        stored_types = dict(df.dtypes)
        casts = {
            name: F.col(name).cast(dtype)
            for name, dtype in required_cols.items()
            if stored_types[name] != dtype
        }
        return df.withColumns(casts) if casts else df

    def snapshot(self, role: str, table: str | None = None) -> DataFrame:
        """Read the `customers`, `orders` or `exchange_rates` snapshot from its default table, or from `table`."""
        required_cols = role_columns(role)
        return self.read(table or SNAPSHOT_TABLES[role], required_cols)

    def snapshots(self) -> dict[str, DataFrame]:
        """Read all three snapshot tables, keyed by role."""
        return {role: self.snapshot(role) for role in SNAPSHOT_TABLES}

    def feed(self, role: str) -> DataFrame:
        """Read the change feed for a role."""
        required_cols = feed_columns(role)
        return self.read(FEED_TABLES[role], required_cols)
