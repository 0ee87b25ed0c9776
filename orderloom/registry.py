"""Registry of runnable jobs and reports, with their reference SQL where available."""

import inspect
import re
from collections.abc import Callable
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

from orderloom.plans.estimates import queries as estimates
from orderloom.plans.fx import queries as fx
from orderloom.plans.identity import queries as identity
from orderloom.plans.incremental import queries as incremental
from orderloom.plans.load import queries as load
from orderloom.plans.models import queries as models
from orderloom.plans.quality import queries as quality
from orderloom.plans.value import queries as value
from orderloom.streaming import queries as streaming

Query = Callable[..., DataFrame]

QUERY_PACKAGES = (
    load,
    quality,
    value,
    fx,
    identity,
    incremental,
    streaming,
    estimates,
    models,
)

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def discover_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in a `queries` module, in definition order."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def all_queries() -> dict[str, Query]:
    return {
        name: query
        for module in QUERY_PACKAGES
        for name, query in discover_queries(module).items()
    }


def has_sql(name: str) -> bool:
    return name in _SQL_FILES


def build_sql(name: str) -> str:
    """Build a single DuckDB statement that computes a query's result from the source tables.

    Each SQL file declares its dependencies in a `-- uses:` line; they are included as common table expressions.
    """
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _SQL_FILES[cte_name].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
