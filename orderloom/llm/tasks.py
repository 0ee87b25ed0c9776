"""Run vectorized code in Spark tasks, on slices sized by bytes rather than row count."""

import math
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.arrays import lengths_to_offsets, find_runs
from orderloom.session import shuffle_partitions

# Vectorized code uses about 20 times the size of its input text, so this keeps working memory near 50 MB.
SLICE_BYTES = 2 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_LIBRARY_DIR = str(Path(__file__).resolve().parents[2])
_SAMPLING_HASH_RANGE = 1 << 53


def prepare_workers(spark: SparkSession) -> None:
    """Add this library's directory on the driver to the workers' `PYTHONPATH` and limit the Arrow batch size.

    Executors without access to that directory need the library installed or shipped with `--py-files`. The batch size
    is set only if not already configured. It is not restored, because Spark reads it at execution time.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(2 * SLICE_BYTES))
    environment = spark.sparkContext.environment
    python_paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if _LIBRARY_DIR not in python_paths:
        environment["PYTHONPATH"] = os.pathsep.join([*python_paths, _LIBRARY_DIR])


def sanitize_text(text: Column | str = "text") -> Column:
    """Sanitize operator input: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit("")).alias("text")


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices whose total weight, excluding the last element, is at most `limit`."""
    starts, lengths = find_runs(lengths_to_offsets(weights)[:-1] // limit)
    return (
        slice(start, start + length)
        for start, length in zip(starts.tolist(), lengths.tolist())
    )


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches so each holds at most roughly `SLICE_BYTES` of `text`. Individual texts are never split."""
    for batch in batches:
        for row_slice in slice_by_weight(
            pc.binary_length(batch["text"]).to_numpy(), SLICE_BYTES
        ):
            yield batch[row_slice]


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable:
    """Create an Arrow UDF that applies `func` to slices of a text column, treating null as an empty string."""
    prepare_workers(spark)

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        batch = pa.record_batch({"text": texts.fill_null("")})
        return pa.concat_arrays(
            [func(chunk["text"]) for chunk in split_text_batches([batch])]
        )

    return F.arrow_udf(apply_in_slices, return_type)


def make_size_bounded_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable:
    """Like `make_text_udf`, but for values of any type. The UDF takes their size in bytes as a second argument."""
    prepare_workers(spark)

    def apply_in_slices(values: pa.Array, sizes: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(values[row_slice])
                for row_slice in slice_by_weight(sizes.to_numpy(), SLICE_BYTES)
            ]
        )

    return F.arrow_udf(apply_in_slices, return_type)


def map_batches(df: DataFrame, transform: Callable, schema: str) -> DataFrame:
    """Call `mapInArrow` after preparing workers to import this library."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(lambda batches: transform(batches), schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], transform: Callable, schema: str
) -> DataFrame:
    """Call `applyInArrow` after preparing workers to import this library. The caller must bound the group sizes."""
    prepare_workers(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(lambda group: transform(group), schema)


def bucket_count(spark: SparkSession, min_buckets: float) -> int:
    """Round `min_buckets` up to a positive multiple of the shuffle partition count."""
    num_partitions = shuffle_partitions(spark)
    return num_partitions * max(1, math.ceil(min_buckets / num_partitions))


def repartition_by_bucket(df: DataFrame, bucket_col: str) -> DataFrame:
    """Assign bucket ids to partitions round-robin. Hash partitioning would give some three times the average load."""
    return df.repartitionById(shuffle_partitions(df.sparkSession), bucket_col)


def bounded_sample(
    df: DataFrame, key: Column | str, sample_size: int, row_count: int
) -> DataFrame:
    """Deterministically sample at most `sample_size` of the `row_count` rows, taking the lowest `key` hashes."""
    normalized_hash = (
        F.pmod(F.xxhash64(key), F.lit(_SAMPLING_HASH_RANGE)) / _SAMPLING_HASH_RANGE
    )
    return (
        df.where(normalized_hash < sample_size / max(row_count, 1))
        .orderBy(normalized_hash)
        .limit(sample_size)
    )
