"""Streaming sources for change feeds, read from an inbox directory or replayed from a stored feed table."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.sources import files
from orderloom.sources.readers import Source
from orderloom.sources.schemas import FEED_TABLES, to_ddl, feed_columns
from orderloom.sources.tables import Table
from orderloom.streaming.job import FeedJob

# Approximate micro-batch size limits when processing a backlog.
BATCH_BYTES = 64 * 1024**3
BATCH_FILES = 512
REPLAY_BATCHES = 3


def read_feed(
    spark: SparkSession, inbox: str, role: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream Parquet files recursively from `<inbox>/<feed table>`, using the declared schema."""
    return _read_parquet_stream(
        spark, f"{inbox}/{FEED_TABLES[role]}", role, maxBytesPerTrigger=batch_bytes
    )


def process_available_files(job: FeedJob, inbox: str) -> None:
    """Resume the job from its checkpoint, process all new files in the inbox, and stop."""
    _run_once(job, *(read_feed(job.spark, inbox, role) for role in job.roles))


def replay(job: FeedJob, source: Source, num_batches: int = REPLAY_BATCHES) -> None:
    """Backfill a job from stored feed tables in about `num_batches` batches, or more if they would be too large.

    A Parquet table with enough files and the declared types is streamed in place. Any other table is first copied to
    the job's directory, partitioned by `feed_seq` range. An interrupted replay resumes with the unprocessed files.
    """
    spark, streams = job.spark, []
    for role in job.roles:
        table = FEED_TABLES[role]
        feed_df = source.feed(role)
        path = f"{source.location}/{table}.parquet"
        if len(feed_df.inputFiles()) < num_batches or not source.is_parquet_of(
            table, feed_df.schema
        ):
            path = f"{job.folder}/inbox/{table}"
            if not Table(spark, path).is_complete():
                _write_feed_partitions(feed_df, path, num_batches)
        file_count = len(spark.read.schema(feed_df.schema).parquet(path).inputFiles())
        files_per_batch = min(max(1, math.ceil(file_count / num_batches)), BATCH_FILES)
        streams.append(
            _read_parquet_stream(spark, path, role, maxFilesPerTrigger=files_per_batch)
        )
    _run_once(job, *streams)


def _read_parquet_stream(
    spark: SparkSession, path: str, role: str, **rate_limits: int
) -> DataFrame:
    return (
        spark.readStream.schema(to_ddl(feed_columns(role)))
        .options(recursiveFileLookup=True, **rate_limits)
        .parquet(path)
    )


def _run_once(job: FeedJob, *streams: DataFrame) -> None:
    query = job.start(*streams)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _write_feed_partitions(feed_df: DataFrame, path: str, num_partitions: int) -> None:
    """Write a feed in one pass, partitioned into `num_partitions` equal-width ranges of `feed_seq`."""
    min_seq, max_seq = (
        seq or 0 for seq in feed_df.agg(F.min("feed_seq"), F.max("feed_seq")).first()
    )
    bucketed_df = feed_df.withColumn(
        "part",
        F.width_bucket("feed_seq", F.lit(min_seq), F.lit(max_seq + 1), num_partitions),
    )
    bucketed_df.write.options(**files.MARK_SUCCESS).parquet(
        path, mode="overwrite", partitionBy="part"
    )
