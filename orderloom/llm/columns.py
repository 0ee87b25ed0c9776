"""Helpers for adding columns to large DataFrames with arbitrary column names."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions import named
from orderloom.operators.joins import Lookup, lookup_join
from orderloom.operators.ordered_groups import OrderedGroups


def join_lookup_columns(
    df: DataFrame, lookup: Lookup, keys: Mapping[str, Column]
) -> DataFrame:
    """Add the lookup table's non-key columns using a null-safe join on the `keys` expressions.

    Input columns are packed into a struct to avoid name collisions during the join.
    """
    lookup_cols = [name for name in lookup.rows.columns if name not in keys]
    row_struct = F.struct(
        *(named(name) for name in df.columns if name.lower() not in lookup_cols)
    )
    keyed_df = df.select(
        row_struct.alias("_row"), *(value.alias(name) for name, value in keys.items())
    )
    return lookup_join(keyed_df, lookup, list(keys), null_safe=True).select(
        "_row.*", *lookup_cols
    )


def with_running_total(
    df: DataFrame, output_col: str, value: Column, order_by: Sequence[Column]
) -> DataFrame:
    """Add a running total of `value` in `order_by` order, excluding the current row. Avoids a single-task sort."""
    keyed_df = df.withColumns({"_all": F.lit(0), "_order": F.struct(*order_by)})
    cumulative_df = (
        OrderedGroups.of(keyed_df, "_all", ["_order"])
        .annotate(running_sums={output_col: value})
        .rows
    )
    return cumulative_df.withColumn(output_col, F.col(output_col) - value).drop(
        "_all", "_order"
    )
