"""Streaming output tables, stored as one Parquet directory per batch.

A batch writes only its own rows, never the whole table. Retries are idempotent because each batch overwrites its own
directory and reads the table state from `before` that batch. Files are sorted by key, so reads with a
`KeyRangeFilter` can skip most of the data.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.operators.frames import create_small_dataframe
from orderloom.operators.key_ranges import KeyRangeFilter
from orderloom.operators.keys import latest_per_key
from orderloom.sources import files


class BatchLog:
    """An append-only table partitioned by batch ID."""

    def __init__(self, spark: SparkSession, path: str, schema: str, sorted_by: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.sorted_by = sorted_by

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch, overwriting the output of any earlier attempt."""
        typed_df = df.select(
            *(
                F.col(field.name).cast(field.dataType)
                for field in StructType.fromDDL(self.schema)
            )
        )
        writer = typed_df.sortWithinPartitions(self.sorted_by).write.options(
            **files.MARK_SUCCESS
        )
        writer.parquet(self._folder(batch_id), mode="overwrite")

    def batches(self, before: int | None = None) -> list[int]:
        """Return the IDs of fully written batches in ascending order."""
        markers = files.glob_paths(
            self.spark, f"{self._folder('*')}/{files.SUCCESS_MARKER}"
        )
        batch_ids = sorted(
            int(marker.split("/")[-2].partition("=")[2]) for marker in markers
        )
        return [
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        ]

    def read(self, before: int | None = None, since: int = 0) -> DataFrame:
        """Read the batches from `since` (inclusive) to `before` (exclusive)."""
        batch_dirs = [
            self._folder(batch_id)
            for batch_id in self.batches(before)
            if batch_id >= since
        ]
        if not batch_dirs:
            return create_small_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*batch_dirs)

    def _folder(self, batch_id: int | str) -> str:
        return f"{self.path}/batch={batch_id}"


class ChangeLog:
    """A keyed merge-on-read table where each key's current row comes from the latest batch that changed it.

    A full snapshot is also written every `snapshot_every` batches. Changes and snapshots older than the latest
    snapshot of a committed batch are not read again and can be expired.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        snapshot_every: int = 50,
    ):
        self.keys = keys
        self.snapshot_every = snapshot_every
        self._changes = BatchLog(
            spark,
            f"{path}/changes",
            f"{schema}, _batch bigint, _deleted boolean",
            keys[0],
        )
        self._snapshots = BatchLog(
            spark, f"{path}/snapshots", self._changes.schema, keys[0]
        )

    def read(
        self, before: int | None = None, only: KeyRangeFilter | None = None
    ) -> DataFrame:
        """Read the current state, or the state `before` a batch, optionally filtered to the keys in `only`."""
        entries = self._entries(before)
        return self._current(entries if only is None else only.pick(entries)).drop(
            "_batch", "_deleted"
        )

    def upsert(
        self, batch_id: int, df: DataFrame, delete_where: Column | None = None
    ) -> None:
        """Upsert a batch, which must have at most one row per key. Rows matching `delete_where` delete their keys."""
        is_deleted = F.lit(False) if delete_where is None else delete_where
        self._changes.append(
            batch_id,
            df.withColumns({"_batch": F.lit(batch_id), "_deleted": is_deleted}),
        )
        if (batch_id + 1) % self.snapshot_every == 0:
            entries = self._entries(before=batch_id).unionByName(
                self._changes.read(batch_id + 1, since=batch_id)
            )
            self._snapshots.append(batch_id, self._current(entries))

    def changed_in(self, batch_id: int) -> DataFrame:
        """Return the rows upserted by a batch, excluding deletes."""
        return (
            self._changes.read(batch_id + 1, since=batch_id)
            .where(~F.col("_deleted"))
            .drop("_batch", "_deleted")
        )

    def _entries(self, before: int | None) -> DataFrame:
        """Read the latest snapshot and the changes written after it."""
        snapshot_ids = self._snapshots.batches(before)
        if not snapshot_ids:
            return self._changes.read(before)
        latest_id = snapshot_ids[-1]
        return self._snapshots.read(before, since=latest_id).unionByName(
            self._changes.read(before, since=latest_id + 1)
        )

    def _current(self, entries: DataFrame) -> DataFrame:
        return latest_per_key(entries, self.keys, ["_batch"]).where(~F.col("_deleted"))


class Ledger(ChangeLog):
    """A table of running totals, summed from per-batch deltas. Keys whose totals are all zero are dropped."""

    def _current(self, entries: DataFrame) -> DataFrame:
        total_cols = entries.drop(*self.keys, "_batch", "_deleted").columns
        totals_df = entries.groupBy(*self.keys).agg(
            *(F.sum(name).alias(name) for name in total_cols),
            F.max("_batch").alias("_batch"),
        )
        all_zero = F.least(F.lit(True), *(F.col(name) == 0 for name in total_cols))
        return totals_df.withColumn("_deleted", all_zero).where(~F.col("_deleted"))
