"""Synthetic corpus builders and reference implementations for the operator tests."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.frames import create_small_dataframe
from orderloom.registry import build_sql
from tests.support import assert_same_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = """kept rate copies target weight size digest node group content left right row document rule verdict host
    path host_tail chunk parts pii_spans n_tokens n_words failed_rule stays origin part shard _row _salt a.b"""


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int) -> str:
    """Generate a text of `num_words` random words, nearly all distinct."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghilmnoprstuü", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


def make_documents(
    spark: SparkSession, texts: Iterable[str | None] | dict
) -> DataFrame:
    """Create a documents DataFrame, with ids starting at 0 unless `texts` is a dict keyed by id."""
    indexed_texts = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return table(spark, [(doc_id, text, "en", "web") for doc_id, text in indexed_texts])


def table(
    spark: SparkSession, rows: Sequence[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    return create_small_dataframe(spark, rows, schema).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in CLASHING_COLUMNS.split())
    )


def find_connected_components(
    nodes: Sequence[int], edges: Iterable[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Map each node to its degree and the smallest id in its connected component. Each edge must be listed once."""
    neighbours = {node: [] for node in nodes}
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    component_ids = {}
    for start in sorted(nodes):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return {node: (len(neighbours[node]), component_ids[node]) for node in nodes}


def assert_matches_sql(result: DataFrame, query_name: str, source: str) -> None:
    with duckdb.connect() as connection:
        for path in Path(source).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        expected = connection.sql(build_sql(query_name))
        assert result.columns == expected.columns
        expected_rows = expected.fetchall()
    assert expected_rows
    assert_same_rows(result, expected_rows)
