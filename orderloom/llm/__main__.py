import sys

from orderloom import cli, registry
from orderloom.llm import queries

sys.exit(cli.main(queries=registry.discover_queries(queries)))
