"""Single-pass heavy hitter detection without shuffling by key."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keys tracked per sketch. This bounds the count error at 0.022% of all rows.
_MAX_TRACKED_KEYS = 10_000
# Sketches are merged in two stages so that no task receives one from every input partition.
_MERGE_GROUPS = 256
# Smaller shares are indistinguishable from sketch error.
MIN_SHARE = 0.0005


def find_heavy_keys(df: DataFrame, key: Column, min_share: float) -> DataFrame:
    """Find the keys estimated to account for at least `min_share` of the rows, ignoring rows with a null key.

    Returns at most `1 / min_share` rows with the `key`, its row count `estimate`, and the exact `total`.
    """
    if min_share < MIN_SHARE:
        raise ValueError(f"min_share must be at least {MIN_SHARE}, not {min_share}")
    sketches_df = (
        df.select(key.alias("key"))
        .dropna()
        .withColumn("group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("group")
        .agg(
            F.expr(f"approx_top_k_accumulate(key, {_MAX_TRACKED_KEYS})").alias(
                "sketch"
            ),
            F.count("*").alias("rows"),
        )
    )
    # Group by a constant so empty input yields no rows; a global aggregate would yield an unusable sketch.
    merged_df = sketches_df.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_KEYS})").alias("sketch"),
        F.sum("rows").alias("total"),
    )
    top_k = F.expr(f"approx_top_k_estimate(sketch, {math.ceil(1 / min_share)})")
    counts_df = merged_df.select(F.inline(top_k).alias("key", "estimate"), "total")
    return counts_df.where(F.col("estimate") >= min_share * F.col("total"))
