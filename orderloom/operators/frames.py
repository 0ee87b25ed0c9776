"""Helpers for materializing intermediate results and for building and combining DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom.workspace import scratch_path


def materialize(df: DataFrame, **write_options: str) -> DataFrame:
    """Write the DataFrame to Parquet in the shared scratch directory and read it back.

    This truncates the lineage in a way that survives executor loss. Downstream steps benefit from column
    pruning, and the optimizer gets accurate size statistics. The files are deleted when the application ends.
    """
    spark = df.sparkSession
    path = scratch_path(spark)
    df.write.options(**write_options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_observed(
    df: DataFrame, write_options: Mapping[str, str] | None = None, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize`, but also return aggregate metrics collected in the same pass."""
    observation = Observation()
    observed_df = df.observe(
        observation, *(expr.alias(name) for name, expr in aggregates.items())
    )
    materialized_df = materialize(observed_df, **(write_options or {}))
    return materialized_df, observation.get


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def with_non_null_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add or replace a column and drop rows where it is null, evaluating the expression once per row.

    With a plain `withColumn`, the optimizer would inline the expression into every filter on the column.
    """
    return df.withColumn(name, F.explode(F.array(expr))).where(F.col(name).isNotNull())


def sort_with_salt(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort with the input partition ID as a salt, so rows with equal sort keys do not all land in one task."""
    return (
        df.withColumn("_origin", F.spark_partition_id())
        .orderBy(*order_by, "_origin")
        .drop("_origin")
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a job summary, from Python values. Arrow avoids starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pyarrow.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
