"""CSV I/O in the common dialect: a header row, UTF-8, and quotes escaped by doubling."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions import named
from orderloom.sources.files import MARK_SUCCESS

# By default Spark escapes quotes with a backslash, which other tools cannot parse.
QUOTING = {"quote": '"', "escape": '"'}


def write_csv(rows: DataFrame, path: str, mode: str) -> None:
    """Write a directory of CSV files with the given save mode. Nulls and empty strings both become empty fields."""
    rows.write.options(**QUOTING, **MARK_SUCCESS).csv(
        path,
        mode=mode,
        header=True,
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_csv(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str],
    multiline: bool = True,
) -> DataFrame:
    """Read CSV files with a header row. Columns not in `column_types` are strings; empty fields are null.

    `multiline` allows line breaks in fields, but each file is then read by a single task. Otherwise files are splittable.
    """
    raw_df = spark.read.options(**QUOTING).csv(path, header=True, multiLine=multiline)
    return raw_df.select(
        *(
            named(name).cast(column_types.get(name, "string")).alias(name)
            for name in raw_df.columns
        )
    )
