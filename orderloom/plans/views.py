"""Temporary views for querying the raw and warehouse tables with Spark SQL."""

from contextlib import suppress

from pyspark.sql import SparkSession

from orderloom.errors import SourceNotFoundError
from orderloom.plans.load.warehouse import DIMENSION, FACTS, Warehouse
from orderloom.sources.readers import Source
from orderloom.sources.schemas import FEED_TABLES, SNAPSHOT_TABLES


def register_views(
    spark: SparkSession, source: str | None = None, target: str | None = None
) -> None:
    """Register temporary views for the raw tables at `source` and the dimension and fact tables at `target`."""
    if source:
        raw_source = Source(spark, source)
        for role, name in SNAPSHOT_TABLES.items():
            raw_source.snapshot(role).createOrReplaceTempView(name)
            # Change feeds are optional.
            with suppress(SourceNotFoundError):
                raw_source.feed(role).createOrReplaceTempView(FEED_TABLES[role])
    if target:
        for name in (DIMENSION, FACTS):
            Warehouse(spark, target).read(name).createOrReplaceTempView(name)
