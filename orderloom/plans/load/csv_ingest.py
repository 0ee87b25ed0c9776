"""Ingest CSV order exports into the raw order schema."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import stripped
from orderloom.operators.frames import materialize
from orderloom.plans.load.warehouse import Warehouse
from orderloom.sources.csv_files import QUOTING
from orderloom.sources.schemas import ROLE_COLUMNS, to_ddl

ORDER_COLUMNS = ROLE_COLUMNS["orders"]
HEADER = ",".join(ORDER_COLUMNS)

ACCEPTED_TABLE = "csv_orders"
REJECTED_TABLE = "csv_orders_rejected"

# Spark's cast alone would also accept `NaN`, `Infinity`, `1d` and hexadecimal amounts.
_NUMERIC_PATTERNS = {
    "bigint": r"\A[+-]?\d++\z",
    "double": r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z",
}


def parse_order_lines(lines: DataFrame) -> DataFrame:
    """Parse CSV lines in the `value` column into typed orders or rejected rows, skipping blank and header lines.

    A line is accepted if it has exactly the six order fields and its ids and amount are empty or numeric.
    Empty fields become null, and strings are neither trimmed nor validated. Any other line yields six nulls,
    with the raw text in `rejected_line`.
    """
    line, fields = F.col("value"), F.col("fields")
    # The parser populates the corrupt record column when a line has too few or too many fields.
    string_schema = to_ddl(dict.fromkeys([*ORDER_COLUMNS, "misshapen"], "string"))
    parsed = lines.where(stripped(line).isNotNull() & (line != HEADER)).withColumn(
        "fields",
        F.from_csv(
            line, string_schema, {**QUOTING, "columnNameOfCorruptRecord": "misshapen"}
        ),
    )
    numeric_checks = (
        _is_null_or_castable(fields[name], dtype)
        for name, dtype in ORDER_COLUMNS.items()
        if dtype in _NUMERIC_PATTERNS
    )
    validated = parsed.withColumn(
        "accepted", reduce(operator.and_, numeric_checks, fields["misshapen"].isNull())
    )
    is_accepted = F.col("accepted")
    return validated.select(
        *(
            F.when(is_accepted, fields[name].try_cast(dtype)).alias(name)
            for name, dtype in ORDER_COLUMNS.items()
        ),
        F.when(~is_accepted, line).alias("rejected_line"),
    )


def _is_null_or_castable(field: Column, dtype: str) -> Column:
    return field.isNull() | (
        field.rlike(_NUMERIC_PATTERNS[dtype]) & field.try_cast(dtype).isNotNull()
    )


def ingest_order_files(
    export_path: str, warehouse: Warehouse, line_end: str | None = None
) -> DataFrame:
    """Overwrite the typed order and quarantine tables from the CSV files at `export_path` and return their union.

    Each record is one line, so even a single large file is split across tasks. `line_end` sets the line
    separator; by default any standard line ending is accepted. Lines are parsed once for both outputs.
    """
    parsed = materialize(
        parse_order_lines(warehouse.spark.read.text(export_path, lineSep=line_end))
    )
    is_rejected = F.col("rejected_line").isNotNull()
    orders = warehouse.store(
        ACCEPTED_TABLE, parsed.where(~is_rejected).drop("rejected_line")
    )
    rejected_lines = warehouse.store(
        REJECTED_TABLE, parsed.where(is_rejected).select("rejected_line")
    )
    return orders.unionByName(rejected_lines, allowMissingColumns=True)
