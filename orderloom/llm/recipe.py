"""Corpus table schemas and the operator settings shared by the reports and the pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm import mixing, packing
from orderloom.llm.tokenizer import Vocabulary
from orderloom.operators.joins import Lookup
from orderloom.sources.readers import Source

# Required columns per table. Embeddings also require a numeric array column `embedding` and a `label` of any type.
TABLES = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
    },
    "embeddings": {"vec_id": "bigint"},
    "conversations": {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    },
    "pages": {"page_id": "bigint", "url": "string"},
}

TRAINING_TOKENIZER = "byte_bpe_50k.json"
STORE_TOKENIZER = "word_bpe_49k.json"

SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MIX_MAX_RATE = 2.0

# Each rule is (action, host, path).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def read_table(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    """Read one of the `TABLES` from a source in full, validating its required columns."""
    return Source(spark, source).read(table_name, TABLES[table_name])


def plan_mix(docs: DataFrame, size_col: Column | str) -> Lookup:
    return mixing.plan_mix(
        docs, size_col, mixing.cyclic_weights(SOURCE_WEIGHTS), MIX_BUDGET, MIX_MAX_RATE
    )


def pack_with_checksums(
    docs: DataFrame, tokenizer: str = TRAINING_TOKENIZER
) -> DataFrame:
    """Pack documents into sequences and return one row per piece, with the CRC-32 of its `token_ids`."""
    sequences = packing.pack_documents(
        docs, Vocabulary.load(docs.sparkSession, tokenizer)
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return packing.explode_pieces(sequences).select(
        "doc_id",
        "piece",
        "start",
        "length",
        checksum,
        "sequence_id",
        "offset",
        "token_ids",
    )
