"""Output tables, stored as plain Parquet directories that any tool can read."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.errors import IncompleteTableError
from orderloom.functions import named
from orderloom.sources import files

PARTITION_COLUMN = "partition_label"
_PIECES = 4
_MIN_ROWS_PER_FILE = 10_000
_WRITE_OPTIONS = files.MARK_SUCCESS | files.COMPACT_PARQUET
# One open writer per partition lets a task avoid sorting and spilling. Beyond this limit it sorts the remaining rows.
_OPEN_FILES = 64
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


@dataclass(frozen=True, eq=False)
class Table:
    """A Parquet table that supports one writer at a time.

    `partition_by` must be a low-cardinality expression that gives each row a short, non-null partition value, such
    as its month. Each partition is stored in its own subdirectory, and a merge rewrites only the affected partitions.
    """

    spark: SparkSession
    path: str
    partition_by: Column | None = None

    def is_complete(self) -> bool:
        """Return whether the table exists and has no unfinished write."""
        return (
            files.exists(self.spark, f"{self.path}/{files.SUCCESS_MARKER}")
            and self._pending() is None
        )

    def is_absent(self) -> bool:
        """Return whether neither the table directory nor a pending write exists."""
        return not files.exists(self.spark, self.path) and self._pending() is None

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the table, or only `partitions`. Raise `IncompleteTableError` if its initial write has not completed.

        Staged rows that have not been published yet are read from the staging directory.
        """
        manifest = self._pending()
        if manifest is not None:
            df = self._with_staged(manifest["partitions"])
        elif self.is_complete():
            df = self.spark.read.parquet(self.path)
        else:
            raise IncompleteTableError(
                f"{self.path} is absent or half-written; run the job that writes it"
            )
        if partitions is not None:
            df = df.where(F.col(PARTITION_COLUMN).isin(list(partitions)))
        return df.drop(PARTITION_COLUMN)

    def recover(self) -> bool:
        """Finish any interrupted `rewrite` and return whether a complete table exists."""
        self._publish()
        return self.is_complete()

    def read_for_update(self) -> DataFrame:
        """Run `recover`, then read the table. Recovery may write, so this is for jobs about to modify the table."""
        self.recover()
        return self.read()

    def or_create(self, build: Callable[[], DataFrame]) -> Self:
        """Return this table, populating it from `build()` if it does not exist yet."""
        if not self.recover():
            self.replace(build())
        return self

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the sorted, distinct partition values in `df`."""
        return sorted(
            value for (value,) in df.select(self.partition_by).distinct().collect()
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table. Existing data is untouched until the new data is fully written."""
        exists = self.recover()
        needs_rebalance = self._is_scattered(df)
        if exists:
            self.rewrite(df, shuffled=needs_rebalance)
        else:
            self._save(
                self._grouped(df) if needs_rebalance else self._labelled(df), self.path
            )

    def append(self, df: DataFrame) -> None:
        """Append rows to an unpartitioned table. Not atomic: an interruption may leave a partial write."""
        df.write.options(**_WRITE_OPTIONS).parquet(self.path, mode="append")

    def rewrite(
        self,
        df: DataFrame,
        partitions: Sequence[str] | None = None,
        added: DataFrame | None = None,
        *,
        shuffled: bool = False,
    ) -> None:
        """Overwrite the table, or only `partitions`, with a `df` derived from it plus any `added` rows.

        To avoid data loss on interruption, rows are first staged next to the table, then marked as pending in a
        manifest. The table is untouched until the manifest is written; after that, publishing is safe to retry.

        Rows read from the table are already clustered by partition. If they have since been `shuffled`, they are
        rebalanced so that each task does not write a file to every partition.
        """
        staged_df = self._labelled(df)
        if added is not None:
            added = added if shuffled else self._grouped(added)
            staged_df = staged_df.unionByName(added, allowMissingColumns=True).select(
                *map(named, staged_df.columns)
            )
        self._save(self._grouped(staged_df) if shuffled else staged_df, self._staged)
        files.write_text(self.spark, self._note, json.dumps({"partitions": partitions}))
        self._publish()
        # Clear the data staged by this call to free up storage now that it is published.
        self.spark.range(0).write.parquet(self._staged, mode="overwrite")

    @property
    def _staged(self) -> str:
        return f"{self.path}.staging/rows"

    @property
    def _note(self) -> str:
        return f"{self.path}.staging/pending.json"

    def _pending(self) -> dict | None:
        """Return the manifest of the pending write, or None if it is missing, empty or truncated."""
        if not files.exists(self.spark, self._note):
            return None
        try:
            return json.loads(files.read_text(self.spark, self._note))
        except json.JSONDecodeError:
            return None

    def _with_staged(self, partitions: Sequence[str] | None) -> DataFrame:
        """Read the table as it will be once the staged rows overwrite all of it, or only `partitions`."""
        staged_df = self.spark.read.parquet(self._staged)
        partition_dirs = {} if partitions is None else self._folders(self.path)
        unchanged_dirs = [
            directory
            for value, directory in partition_dirs.items()
            if value not in partitions
        ]
        if not unchanged_dirs:
            return staged_df
        return staged_df.unionByName(
            self.spark.read.option("basePath", self.path).parquet(*unchanged_dirs)
        )

    def _folders(self, path: str) -> dict[str, str]:
        """Return the partition directories under `path`, keyed by partition value."""
        partition_dirs = files.glob_paths(self.spark, f"{path}/{PARTITION_COLUMN}=*")
        return {directory.rpartition("=")[2]: directory for directory in partition_dirs}

    def _publish(self) -> None:
        manifest = self._pending()
        if manifest is None:
            return
        staged_df = self.spark.read.parquet(self._staged)
        if manifest["partitions"] is None:
            self._save(staged_df, self.path)
        else:
            self._save(staged_df, self.path, overwrite_mode="dynamic")
            for partition_value in (
                manifest["partitions"] - self._folders(self._staged).keys()
            ):
                self._save_empty(staged_df, self.path, partition_value)
        files.write_text(self.spark, self._note, "")

    def _labelled(self, df: DataFrame) -> DataFrame:
        return (
            df
            if self.partition_by is None
            else df.withColumn(PARTITION_COLUMN, self.partition_by)
        )

    def _is_scattered(self, df: DataFrame) -> bool:
        """Return whether writing `df` without a shuffle would create many small files. Scans only partition values."""
        if self.partition_by is None:
            return False
        task_partitions = df.select(
            F.spark_partition_id().alias("task"), self.partition_by.alias("label")
        )
        stats_df = task_partitions.groupBy("label").agg(
            F.count("*").alias("rows"), F.count_distinct("task").alias("files")
        )
        row_count, file_count, partition_count = stats_df.agg(
            F.sum("rows"), F.sum("files"), F.count("*")
        ).first()
        return partition_count > 0 and file_count > max(
            _PIECES * partition_count, row_count / _MIN_ROWS_PER_FILE
        )

    def _grouped(self, df: DataFrame) -> DataFrame:
        """Add the partition column and rebalance the rows to produce a few well-sized files.

        Each partition is salted into a few buckets, which Spark splits further if they are too large.
        """
        if self.partition_by is None:
            return df
        salted_df = self._labelled(df).withColumn(
            "_piece", F.spark_partition_id() % _PIECES
        )
        return salted_df.hint("rebalance", PARTITION_COLUMN, "_piece").drop("_piece")

    def _save(self, df: DataFrame, path: str, overwrite_mode: str = "static") -> None:
        writer = df.write.mode("overwrite").options(**_WRITE_OPTIONS)
        if self.partition_by is None:
            writer.parquet(path)
            return
        # Leave this set: unsetting it would break a write that another thread has just planned without a sort.
        if df.sparkSession.conf.get(_OPEN_FILES_SETTING, None) is None:
            df.sparkSession.conf.set(_OPEN_FILES_SETTING, str(_OPEN_FILES))
        writer.option("partitionOverwriteMode", overwrite_mode).partitionBy(
            PARTITION_COLUMN
        ).parquet(path)
        if not self._folders(path):
            # An empty partitioned write produces no data files, so add an empty partition to preserve the schema.
            self._save_empty(df, path, "empty")

    @staticmethod
    def _save_empty(template_df: DataFrame, path: str, partition_value: str) -> None:
        template_df.drop(PARTITION_COLUMN).limit(0).write.parquet(
            f"{path}/{PARTITION_COLUMN}={partition_value}", "overwrite"
        )
