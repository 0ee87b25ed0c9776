"""Base class for streaming jobs, covering the output folder, checkpointing and query startup."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from orderloom.session import PARTITIONS_SETTING, shuffle_partitions
from orderloom.sources.change_log import ChangeLog
from orderloom.workspace import new_folder

# State is unbounded without a watermark, so keep it on disk in RocksDB and checkpoint only each batch's changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = threading.Lock()


class FeedJob(ABC):
    """A streaming job that updates tables incrementally. Its tables and checkpoint are isolated in `<target>/<name>`."""

    name: ClassVar[str]
    # Roles of the input feeds, in the order `start` expects them.
    roles: ClassVar[tuple[str, ...]]

    def __init__(self, spark: SparkSession, target: str | None):
        self.spark = spark
        self.folder = f"{target or new_folder(spark, 'stream')}/{self.name}"

    def start(self, *feeds: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process the available data and stop, or keep running if `every` sets a trigger interval such as `1 minute`."""
        writer = self.writer(*feeds).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        with _QUERY_START_LOCK, _override_session_settings(self.spark, self.settings()):
            return writer.start()

    def settings(self) -> dict[str, str]:
        """Return query-specific Spark settings. By default, values already set on the session take precedence."""
        defaults = _STATE_SETTINGS | {
            PARTITIONS_SETTING: str(shuffle_partitions(self.spark))
        }
        return {
            name: value
            for name, value in defaults.items()
            if self.spark.conf.get(name, None) is None
        }

    @abstractmethod
    def writer(self, *feeds: DataFrame) -> DataStreamWriter:
        """Build the streaming plan and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output table as of the latest processed batch."""

    def table(self, name: str, schema: str, keys: Sequence[str]) -> ChangeLog:
        return ChangeLog(self.spark, f"{self.folder}/{name}", schema, keys)

    def held(self, name: str, df: DataFrame) -> DataFrame:
        """Materialize `df` for reuse within a batch. Each batch overwrites the same path, so files do not accumulate."""
        path = f"{self.folder}/current_batch/{name}"
        df.write.parquet(path, mode="overwrite")
        return self.spark.read.schema(df.schema).parquet(path)


@contextmanager
def _override_session_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily override session settings so that a query can copy them at startup."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
