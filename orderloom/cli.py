"""Command-line interface with one subcommand per job or report. Options are derived from function signatures."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderloom import registry
from orderloom.errors import OrderloomError
from orderloom.plans.views import register_views
from orderloom.session import build_session
from orderloom.sources.csv_files import write_csv

log = logging.getLogger(__name__)

_PARSERS = {date: date.fromisoformat, int: int, float: float}


def sql(
    spark: SparkSession,
    statement: str,
    source: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Run a Spark SQL statement against the raw source tables and the loaded target tables."""
    register_views(spark, source, target)
    return spark.sql(statement)


def build_parser(
    queries: Mapping[str, registry.Query] | None = None,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per query. Defaults to all shop jobs and reports, plus `sql`."""
    parser = argparse.ArgumentParser(
        "orderloom", description="Run a job or report on Spark."
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for name, query in (queries or registry.all_queries() | {"sql": sql}).items():
        summary = inspect.getdoc(query).partition("\n")[0]
        subparser = subparsers.add_parser(
            name, help=summary, description=inspect.getdoc(query)
        )
        subparser.set_defaults(query=query)
        for parameter in list(inspect.signature(query).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--output",
            help="new folder for the whole result: CSV if it ends in .csv, else Parquet",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            help="rows to print without --output (default: 20)",
        )
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    required = parameter.default is inspect.Parameter.empty
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=_PARSERS.get(parameter.annotation, str),
        required=required,
        default=None if required else parameter.default,
        help=None if required or parameter.default is None else "default: %(default)s",
    )


def main(
    argv: Sequence[str] | None = None,
    queries: Mapping[str, registry.Query] | None = None,
) -> int:
    options = vars(build_parser(queries).parse_args(argv))
    query = options.pop("query")
    output_path = options.pop("output")
    num_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("orderloom").setLevel(logging.INFO)

    try:
        result_df = query(build_session(f"orderloom {query.__name__}"), **options)
    except OrderloomError as error:
        log.error("%s", error)
        return 1

    if output_path is None:
        result_df.show(num_rows, truncate=False)
    elif output_path.endswith(".csv"):
        write_csv(result_df, output_path, mode="error")
    else:
        result_df.write.parquet(output_path)
    return 0
