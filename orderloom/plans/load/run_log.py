"""Step-level audit log for troubleshooting load runs."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import astuple, dataclass
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from orderloom.operators.frames import create_small_dataframe

log = logging.getLogger(__name__)

STEPS = (
    "extract_customers",
    "extract_orders",
    "extract_rates",
    "transform_customers",
    "transform_orders",
    "check_orphan_orders",
    "load_customers",
    "load_orders",
)

_RUN_LOG_SCHEMA = "run_name string, started_at timestamp, position bigint, step string"
_RUN_LOG_SCHEMA += ", outcome string, row_count bigint, message string"


@dataclass
class StepRecord:
    """Result of a step: `ok`, `failed`, `skipped` or `csv` (written to the fallback), with the reason in `message`."""

    outcome: str = "skipped"
    row_count: int | None = None
    message: str | None = None


class RunLog:
    """Tracks the results of all `STEPS` in a run. The run name defaults to its start timestamp."""

    def __init__(self, name: str | None = None):
        self.started_at = datetime.now(UTC)
        self.name = name or self.started_at.isoformat()
        self.records = {step: StepRecord() for step in STEPS}

    @contextmanager
    def step(self, step_name: str) -> Iterator[StepRecord]:
        """Yield the step's record for the caller to populate. Exceptions are recorded as failures and re-raised."""
        record = self.records[step_name]
        record.outcome = "ok"
        try:
            yield record
        except Exception as error:
            message = f"{type(error).__name__}: {error}".splitlines()[0]
            self.records[step_name] = StepRecord("failed", None, message)
            log.error("%s failed: %s", step_name, message)
            raise
        log.info("%s: %s rows", step_name, record.row_count)

    def append_to(self, spark: SparkSession, folder: str) -> None:
        """Append one row per step to the Parquet table in `folder`."""
        steps = enumerate(self.records.items(), 1)
        rows = [
            (self.name, self.started_at, position, step, *astuple(record))
            for position, (step, record) in steps
        ]
        create_small_dataframe(spark, rows, _RUN_LOG_SCHEMA).coalesce(1).write.parquet(
            folder, mode="append"
        )


@contextmanager
def recorded_run(
    spark: SparkSession, folder: str | None, name: str | None = None
) -> Iterator[RunLog]:
    """Yield a `RunLog` and, if `folder` is set, append it to that table on exit, even if the run fails."""
    run_log = RunLog(name)
    try:
        yield run_log
    finally:
        if folder:
            run_log.append_to(spark, folder)
