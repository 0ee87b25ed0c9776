"""Pipeline from raw documents to packed training sequences: filter, deduplicate, redact, mix and pack.

Each stage takes a SparkSession, the output of the previous stage and the source directory. Every stage except the
last preserves the document columns. See the operators in `orderloom.llm` for how nulls, empty and very long texts,
duplicate rows and extra columns are handled. All stages accept an empty DataFrame.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom import cli
from orderloom.llm import jaccard, mixing, pii, quality, recipe
from orderloom.llm.words import word_count
from orderloom.operators.frames import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return quality.RuleCascade.planned(docs).keep(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the smallest ID in each group."""
    return jaccard.drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with tags and recompute `n_chars`. Null text stays null, and no rows are dropped."""
    return pii.redact_documents(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of words. Upsampled rows keep their `doc_id`."""
    return mixing.mix_corpus(docs, recipe.plan_mix(docs, word_count("text")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows, returning each segment with its document, sequence position and token IDs."""
    return recipe.pack_with_checksums(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("jaccard_join", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output to shared storage."""
    docs = recipe.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    sys.exit(cli.main(queries={"run": run}))
