"""Preflight checks to run before using a new source or cluster for a production load.

Failure-injection drills run in their own new directories and never touch a production warehouse.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.money import sum_dollars
from orderloom.operators.frames import create_small_dataframe, union_all
from orderloom.operators.keys import count_keys
from orderloom.plans.load.job import prepare_load_steps, run_load
from orderloom.plans.load.warehouse import DIMENSION, FACTS, KEYS, Warehouse
from orderloom.plans.shop import Shop
from orderloom.sources import files
from orderloom.sources.readers import Source
from orderloom.sources.schemas import (
    FEED_TABLES,
    ROLE_COLUMNS,
    SNAPSHOT_TABLES,
    missing_columns,
)
from orderloom.workspace import new_folder


def check_source_schemas(source: Source) -> DataFrame:
    """Check each source table against each role's schema, reporting missing columns or, if accepted, the row count."""
    tables = {
        name: source.open(name)
        for name in (*SNAPSHOT_TABLES.values(), *FEED_TABLES.values())
    }
    results = []
    for name, df in tables.items():
        for role, required in ROLE_COLUMNS.items():
            missing = missing_columns(df.columns, required)
            results.append((name, role, not missing, ",".join(missing)))
    results_df = create_small_dataframe(
        source.spark,
        results,
        "table_name string, role string, accepted boolean, missing_columns string",
    )
    row_counts = union_all(
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )
    return results_df.join(row_counts, "table_name").withColumn(
        "row_count", F.when(F.col("accepted"), F.col("row_count"))
    )


def load_into_blocked_target(spark: SparkSession, dimension: DataFrame) -> DataFrame:
    """Load the dimension into a warehouse path blocked by a file, and read back the CSV fallback."""
    warehouse = Warehouse(spark, f"{new_folder(spark, 'drill')}/warehouse")
    files.write_text(
        spark,
        warehouse.location,
        "This file keeps the warehouse folder from being made.\n",
    )
    return warehouse.read_written(DIMENSION, warehouse.load(DIMENSION, dimension))


def simulate_load_restart(spark: SparkSession, source: str) -> DataFrame:
    """Run the load, interrupt a second run after the dimension step, rerun, and return stored table metrics."""
    warehouse = Warehouse(spark, new_folder(spark, "drill"))
    run_load(Shop(spark, source), warehouse)
    # Simulate an interrupted run by executing only its first step.
    prepare_load_steps(Shop(spark, source), warehouse)[DIMENSION]()
    results = run_load(Shop(spark, source), warehouse)
    stored_tables = {
        name: warehouse.read_written(name, result) for name, result in results.items()
    }
    return union_all(
        df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.lit(count_keys(df, KEYS[name])[-1]).cast("bigint").alias("distinct_keys"),
            (
                sum_dollars("usd_amount")
                if name == FACTS
                else F.lit(None).cast("double")
            ).alias("usd_total"),
        )
        for name, df in stored_tables.items()
    )
