"""Table loads with a unique key check and a CSV fallback for rejected or failed writes."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation

from orderloom.operators.keys import KeyCheckResult, check_key_uniqueness
from orderloom.sources import files
from orderloom.sources.csv_files import write_csv
from orderloom.sources.tables import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """The outcome of a load: its key check, output location, `reason` for any CSV fallback and `observed` metrics."""

    keys: KeyCheckResult
    location: str
    reason: str | None = None
    observed: Mapping[str, Any] = field(default_factory=dict)

    @property
    def loaded(self) -> bool:
        return self.reason is None

    @property
    def written_to(self) -> str:
        return "table" if self.loaded else "csv"


def load_table(
    df: DataFrame,
    table: Table,
    key: str | KeyCheckResult,
    csv_path: str,
    **aggregates: Column,
) -> LoadResult:
    """Overwrite `table` with `df`, unless `df` has duplicate non-null keys.

    `key` is a column name or a precomputed `KeyCheckResult`. Uniqueness is checked first, so a rejected load leaves
    the table unchanged. If the load is rejected or the table cannot be written, the rows overwrite the CSV at
    `csv_path` so the work is not lost. Errors in computing the rows are raised, and nothing is overwritten.
    `aggregates` are collected as observed metrics during the write.
    """
    key_check = check_key_uniqueness(df, key) if isinstance(key, str) else key

    def write_with_metrics(write: Callable[[DataFrame], None]) -> dict[str, Any]:
        # Spark can optimize away an observation on an empty DataFrame.
        if not (aggregates and key_check.row_count):
            write(df)
            return {}
        observation = Observation()
        write(
            df.observe(
                observation, *(expr.alias(name) for name, expr in aggregates.items())
            )
        )
        return observation.get

    if key_check.repeated_keys:
        reason = f"{key_check.repeated_keys} keys occur more than once"
    else:
        try:
            metrics = write_with_metrics(table.replace)
        except Py4JJavaError as error:
            if not files.is_write_failure(error):
                raise
            reason = f"the table could not be written: {error.java_exception.toString().splitlines()[0]}"
        else:
            log.info("%s now holds %d rows", table.path, key_check.row_count)
            return LoadResult(key_check, table.path, observed=metrics)

    metrics = write_with_metrics(partial(write_csv, path=csv_path, mode="overwrite"))
    log.warning(
        "%d rows for %s went to %s, because %s",
        key_check.row_count,
        table.path,
        csv_path,
        reason,
    )
    return LoadResult(key_check, csv_path, reason, metrics)
