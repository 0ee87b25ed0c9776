"""Deterministic sampling that depends only on row contents and a seed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions import named
from orderloom.operators.joins import Lookup, with_match_flag

# Rows with more copies than this are rare enough to track in a lookup.
_DUPLICATE_THRESHOLD = 4
# Copies of a row are emitted in batches of this size, so no single task has to write them all.
_RUN_LENGTH = 10_000


def repeatable_sample(df: DataFrame, probability: Column, seed: int) -> DataFrame:
    """Sample each row with the given `probability`, without replacement, regardless of input order or partitioning.

    A row hash replaces the random number. On its own, that would select either all or none of a row's duplicates,
    so they are counted and `row_count * probability` of them are sampled, rounded up or down.
    """
    columns = [named(name) for name in df.columns]
    hashed_df = df.withColumn("_hash", F.xxhash64(F.lit(seed), *columns))
    uniform = F.shiftrightunsigned("_hash", 11) / 2**53

    def get_sample_size(row_count: Column | int) -> Column:
        return F.floor(row_count * probability + uniform)

    # Only hashes are shuffled for the whole input. Full rows are shuffled only if they could be sampled.
    frequent_hashes = Lookup.stored(
        hashed_df.groupBy("_hash")
        .count()
        .where(F.col("count") > _DUPLICATE_THRESHOLD)
        .drop("count")
    )
    candidates_df = with_match_flag(hashed_df, frequent_hashes, "_frequent").where(
        F.col("_frequent") | (get_sample_size(_DUPLICATE_THRESHOLD) > 0)
    )
    counts_df = candidates_df.groupBy("_hash", *columns).agg(
        F.count("*").alias("_copies")
    )

    sample_size = F.col("_drawn")
    batch_start = F.col("_first")
    sampled_df = counts_df.withColumn(
        "_drawn", get_sample_size(F.col("_copies"))
    ).where(sample_size > 0)
    batches_df = sampled_df.withColumn(
        "_first", F.explode(F.sequence(F.lit(1), sample_size, F.lit(_RUN_LENGTH)))
    )
    copy_index = F.explode(
        F.sequence(batch_start, F.least(batch_start + _RUN_LENGTH - 1, sample_size))
    )
    return (
        batches_df.repartition("_hash", batch_start)
        .withColumn("_copy", copy_index)
        .select(*columns)
    )
