"""Shuffle partition sizing for high-cardinality aggregations, which have nearly as many groups as rows.

By default, such an aggregation holds a whole input split in a hash table, and then a fixed share of all groups.
Repartitioning first, with a partition count that scales with the row count, keeps memory per task constant.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import salt_count

ROWS_PER_TASK_SETTING = "spark.orderloom.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000


def measure_skew(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> tuple[int, Column]:
    """Return the partition count needed for up to `row_count` rows, and the salt count for each row's key.

    The salt count is an expression that is 1 except for hot keys. Detecting those takes a pass over the key columns.
    """
    spark = df.sparkSession
    min_partitions = math.ceil(
        row_count
        / int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))
    )
    num_partitions = max(min_partitions, spark.sparkContext.defaultParallelism)
    return num_partitions, (
        salt_count(df, keys, num_partitions) if min_partitions > 1 else F.lit(1)
    )
