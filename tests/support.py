"""Helpers for building small source folders and comparing results."""

import math
import re
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession

from orderloom.registry import build_sql
from orderloom.sources.schemas import FEED_TABLES, ROLE_COLUMNS, feed_columns

TABLE_COLUMNS = {
    "raw_customers": {"source_seq": "bigint"} | ROLE_COLUMNS["customers"],
    "raw_orders": ROLE_COLUMNS["orders"],
    "raw_rates": ROLE_COLUMNS["exchange_rates"],
    **{table: feed_columns(role) for role, table in FEED_TABLES.items()},
    "order_csv_lines": {"line_id": "bigint", "line_text": "string"},
}

_ARROW_TYPES = {
    "bigint": pyarrow.int64(),
    "double": pyarrow.float64(),
    "string": pyarrow.string(),
    "timestamp_ntz": pyarrow.timestamp("us"),
}
_SPARK_TYPES = {"VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def write_source(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write the source tables to `folder` as Parquet. Omitted tables are written empty."""
    for name, columns in TABLE_COLUMNS.items():
        schema = pyarrow.schema(
            {column: _ARROW_TYPES[dtype] for column, dtype in columns.items()}
        )
        records = [dict(zip(columns, row, strict=True)) for row in tables.pop(name, [])]
        table = pyarrow.Table.from_pylist(records, schema)
        # Split into up to three files so that even a small table is read as multiple partitions.
        (folder / f"{name}.parquet").mkdir(parents=True)
        rows_per_file = max(1, math.ceil(len(table) / 3))
        for start in range(0, max(1, len(table)), rows_per_file):
            pyarrow.parquet.write_table(
                table.slice(start, rows_per_file),
                folder / f"{name}.parquet" / f"{start:06}.parquet",
            )
    assert not tables, f"unknown tables {list(tables)}"
    return str(folder)


def run_sql(source: str, statement: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB statement against a source folder and return its schema (using Spark type names) and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_COLUMNS:
            path = Path(source, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        result = connection.sql(statement)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def sql_rows(source: str, statement: str) -> list[tuple]:
    return run_sql(source, statement)[1]


def order(
    order_id=1,
    customer_id=1,
    day="2024-05-01",
    amount=10.0,
    currency="USD",
    status="COMPLETED",
) -> tuple:
    """Build a raw order with defaults, so tests specify only the relevant fields."""
    return order_id, customer_id, day, amount, currency, status


def customer(
    customer_id=1, name="Ann", email=None, phone=None, signup="2024-01-01"
) -> tuple:
    """Build a customer record without `source_seq`."""
    return customer_id, name, email, phone, signup


def add_row_numbers(rows: Iterable[Sequence]) -> list[tuple]:
    """Prepend a zero-based index to each row, for use as `source_seq`, `feed_seq` or `line_id`."""
    return [(position, *row) for position, row in enumerate(rows)]


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def _is_nan(value) -> bool:
    return isinstance(value, float) and math.isnan(value)


def _sort_key(row: Sequence) -> list[tuple]:
    return [
        (0,) if value is None else (1,) if _is_nan(value) else (2, value)
        for value in row
    ]


def _values_equal(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12) or (_is_nan(a) and _is_nan(b))
    return a == b


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match, including duplicates, in any order. Floats use a small relative tolerance."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result_df: DataFrame, name: str, source: str) -> int:
    """Assert that column names, types and rows match the named SQL query, and return the row count."""
    columns, expected = run_sql(source, build_sql(name))
    assert result_df.dtypes == columns, f"got {result_df.dtypes}, expected {columns}"
    assert_same_rows(result_df, expected)
    return len(expected)


def capture_executed_plans(
    spark: SparkSession, action: Callable[[], object]
) -> list[str]:
    """Return the physical plans that Spark's listeners record during `action`, including eagerly run queries."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark._jsc.sc().listenerBus()

    def get_latest_execution_id() -> int:
        listener_bus.waitUntilEmpty()
        return (
            status_store.executionsList().last().executionId()
            if status_store.executionsCount()
            else -1
        )

    previous_id = get_latest_execution_id()
    action()
    executions = map(
        status_store.execution, range(previous_id + 1, get_latest_execution_id() + 1)
    )
    return [
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    ]


def measure_shuffle_rows(
    spark: SparkSession, action: Callable[[], object]
) -> list[float]:
    """Return the row count of each shuffle triggered by `action`, to three significant digits."""
    plans = "\n".join(capture_executed_plans(spark, action))
    return [
        float(row_count)
        for row_count in re.findall(
            r"ShuffleQueryStage \(\d+\), Statistics\(.*rowCount=([\d.E+]+)", plans
        )
    ]
