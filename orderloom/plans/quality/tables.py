"""Generic table profiling. Each check takes a mapping of names to tables and labels its output with `view_name`."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

from orderloom.functions import named
from orderloom.functions.money import nan_to_null
from orderloom.operators.frames import union_all

PREVIEW_ROWS = 10


def value_of(field: StructField) -> Column:
    """Return the column for `field`, with NaN replaced by null."""
    column = named(field.name)
    return (
        nan_to_null(column)
        if isinstance(field.dataType, DoubleType | FloatType)
        else column
    )


def aggregate_per_column(
    tables: Mapping[str, DataFrame],
    build_aggs: Callable[[int, StructField], list[Column]],
) -> DataFrame:
    """Return one row per column with the aggregates from `build_aggs(position, field)`, scanning each table once."""

    def aggregate_table(name: str, df: DataFrame) -> DataFrame:
        entries = (
            F.struct(
                F.lit(field.name).alias("column_name"), *build_aggs(position, field)
            )
            for position, field in enumerate(df.schema)
        )
        return df.agg(F.array(*entries).alias("entries")).select(
            F.lit(name).alias("view_name"), F.inline("entries")
        )

    return union_all(aggregate_table(name, df) for name, df in tables.items())


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's position, data type and missing value count. Empty strings do not count as missing."""
    return aggregate_per_column(
        tables,
        lambda position, field: [
            F.lit(position).cast("bigint").alias("position"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.count_if(value_of(field).isNull()).alias("null_count"),
        ],
    )


def sample_rows(
    tables: Mapping[str, DataFrame], num_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return up to `num_rows` arbitrary rows per table, serialized as JSON so different schemas can be unioned."""

    def sample_table(name: str, df: DataFrame) -> DataFrame:
        record = F.struct(*(value_of(field).alias(field.name) for field in df.schema))
        row_json = F.to_json(record, {"ignoreNullFields": "false"})
        return df.limit(num_rows).select(
            F.lit(name).alias("view_name"), row_json.alias("row_json")
        )

    return union_all(sample_table(name, df) for name, df in tables.items())


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each table."""
    return union_all(
        df.agg(F.lit(name).alias("view_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )
