"""Token totals by source, language and tokenizer version, updated incrementally from signed deltas.

A *delta* is a row with `source`, `lang`, `tokenizer`, the `change` type, and signed `docs` and `tokens` counts.
Deltas are aggregated map-side, so a hot source shuffles one row per partition, and the cost of a commit scales
with the size of the batch and the totals, not the corpus.

A null or empty text counts as a document with zero tokens, and texts are never truncated. A null source or
language forms its own group. Duplicate rows are all counted. The totals ignore other columns. An empty batch
is committed like any other.
"""

from dataclasses import dataclass
from functools import partial
from urllib.parse import quote, unquote
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderloom.errors import OrderloomError
from orderloom.functions import as_column
from orderloom.llm.tasks import make_text_udf, sanitize_text
from orderloom.llm.tokenizer import Vocabulary
from orderloom.operators.frames import create_small_dataframe
from orderloom.sources import files

KEYS = ("source", "lang", "tokenizer")
# Document count delta for each change type.
CHANGES = {"inserted": 1, "deleted": -1, "revised": 0}
TOTALS = (
    "n_docs",
    "n_tokens",
    *(f"{change}_{unit}" for change in CHANGES for unit in ("docs", "tokens")),
)

_COMMIT_MARKER = "_COMMITTED"


class NegativeTotalError(OrderloomError, ValueError):
    """Raised when a batch would make a document or token total negative."""


def token_count(spark: SparkSession, vocabulary: Vocabulary, text: Column) -> Column:
    """Count the tokens in `text` without adding special tokens. Returns 0 for null."""
    return make_text_udf(spark, partial(_count_tokens, vocabulary), "long")(text)


def with_token_counts(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace `n_tokens`, the token count of `text`, and `tokenizer`, the tokenizer version used."""
    count = token_count(docs_df.sparkSession, vocabulary, sanitize_text())
    return docs_df.withColumns(
        {"tokenizer": F.lit(vocabulary.version), "n_tokens": count}
    )


def insert_deltas(counts_df: DataFrame) -> DataFrame:
    """Build insert deltas from documents with token counts."""
    return _build_deltas(counts_df, "inserted", F.col("n_tokens"))


def delete_deltas(counts_df: DataFrame) -> DataFrame:
    """Build delete deltas. Combine with `insert_deltas` to move a document to another source or language."""
    return _build_deltas(counts_df, "deleted", -F.col("n_tokens"))


def revision_deltas(counts_df: DataFrame, new_count: Column | str) -> DataFrame:
    """Build deltas that update each document's token count from `n_tokens` to `new_count`."""
    return _build_deltas(
        counts_df,
        "revised",
        F.zeroifnull(as_column(new_count)) - F.zeroifnull("n_tokens"),
    )


@dataclass(frozen=True)
class TokenTotals:
    """Versioned token totals stored in a directory. Supports only one writer at a time.

    Each commit writes a new subdirectory named after its batch, followed by a commit marker. Nothing is overwritten,
    so commits are atomic: readers ignore partial writes and only see complete batches.
    """

    spark: SparkSession
    path: str

    def batches(self) -> list[str]:
        """Return the committed batch ids, oldest first."""
        return list(self._versions())

    def read(self, batch_id: str | None = None) -> DataFrame:
        """Read the totals as of `batch_id`, defaulting to the latest batch.

        `n_docs` and `n_tokens` are the net totals. The other columns hold the cumulative number of changes and
        the signed token sum for each change type.
        """
        versions = self._versions()
        if batch_id is None and not versions:
            columns = [f"{name} string" for name in KEYS] + [
                f"{name} long" for name in TOTALS
            ]
            return create_small_dataframe(self.spark, [], ", ".join(columns))
        return self.spark.read.parquet(
            versions[list(versions)[-1] if batch_id is None else batch_id]
        )

    def commit(self, batch_id: str | int, deltas_df: DataFrame) -> bool:
        """Apply the deltas idempotently. Returns True if applied, or False if `batch_id` was already committed.

        The id passed by `foreachBatch` can be used as `batch_id`. Raises `NegativeTotalError` without committing
        if a net total would become negative.
        """
        versions = self._versions()
        if str(batch_id) in versions:
            return False
        measures = [F.col("docs"), F.col("tokens")]
        for change_type in CHANGES:
            measures += [
                F.when(F.col("change") == change_type, measure)
                for measure in (F.lit(1), F.col("tokens"))
            ]
        changes_df = deltas_df.select(
            *KEYS,
            *(
                measure.alias(name)
                for name, measure in zip(TOTALS, measures, strict=True)
            ),
        )
        sum_exprs = (F.zeroifnull(F.sum(name)).alias(name) for name in TOTALS)
        totals_df = changes_df.unionByName(self.read()).groupBy(*KEYS).agg(*sum_exprs)

        version_dir = f"{self.path}/{len(versions):010}-{uuid4().hex}-{quote(str(batch_id), safe='')}"
        negative_totals = Observation()
        totals_df.observe(
            negative_totals,
            F.count_if(F.least("n_docs", "n_tokens") < 0).alias("groups"),
        ).write.parquet(version_dir)
        if negative_totals.get["groups"]:
            raise NegativeTotalError(
                f"Batch {batch_id} would leave {negative_totals.get['groups']} totals below zero"
            )
        files.write_text(self.spark, f"{version_dir}/{_COMMIT_MARKER}", "")
        return True

    def _versions(self) -> dict[str, str]:
        """Map each committed batch id to its directory, oldest first."""
        version_dirs = (
            marker.rpartition("/")[0]
            for marker in files.glob_paths(
                self.spark, f"{self.path}/*/{_COMMIT_MARKER}"
            )
        )
        return {
            unquote(version_dir.rpartition("/")[2].split("-", 2)[2]): version_dir
            for version_dir in version_dirs
        }


def _count_tokens(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    return pa.array(vocabulary.encode(texts).lengths)


def _build_deltas(
    counts_df: DataFrame, change_type: str, token_delta: Column
) -> DataFrame:
    keys = (F.col(key).cast("string") for key in KEYS)
    doc_delta = F.lit(CHANGES[change_type]).cast("bigint")
    return counts_df.select(
        *keys,
        F.lit(change_type).alias("change"),
        doc_delta.alias("docs"),
        token_delta.alias("tokens"),
    )
