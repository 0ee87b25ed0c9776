"""Column expressions for the cleaning rules. All use built-in Spark functions rather than Python UDFs."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(column: Column | str) -> Column:
    """Convert a column name or expression to a Column, as Spark's built-in functions do."""
    return F.col(column) if isinstance(column, str) else column


def named(name: str) -> Column:
    """Reference a column by its quoted name, since extra source columns may have dots or backticks in their names."""
    return F.col("`" + name.replace("`", "``") + "`")
