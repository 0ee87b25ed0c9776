"""Queries that run the corpus operators on full source tables with production settings."""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm import chat, mixing, pii, quality, recipe, token_counts, urls
from orderloom.llm.columns import join_lookup_columns
from orderloom.llm.embeddings import measure_recall, find_near_duplicate_vectors
from orderloom.llm.jaccard import jaccard_join
from orderloom.llm.token_store import TokenStore
from orderloom.llm.tokenizer import Vocabulary
from orderloom.llm.words import word_count
from orderloom.operators.frames import materialize
from orderloom.workspace import new_folder


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Compute quality metrics for each document and flag whether it passes the rule cascade."""
    docs = recipe.read_table(spark, source, "documents")
    evaluated_df = quality.RuleCascade.planned(docs).judge(
        quality.with_quality_metrics(docs)
    )
    return evaluated_df.select(
        "doc_id", *quality.QUALITY_METRICS, "base_failed", "kept"
    )


def embedding_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label by cosine similarity, keeping the first of each cluster."""
    return find_near_duplicate_vectors(recipe.read_table(spark, source, "embeddings"))


def embedding_recall(spark: SparkSession, source: str) -> DataFrame:
    """Measure the recall of `embedding_duplicates` against the true duplicate pairs, sampling every hundredth ID."""
    vectors = recipe.read_table(spark, source, "embeddings")
    return measure_recall(vectors, find_near_duplicate_vectors(vectors))


def formatted_chats(
    spark: SparkSession, source: str, tokenizer: str = recipe.TRAINING_TOKENIZER
) -> DataFrame:
    """Format the conversations for training, with their loss masks, attachments and token counts."""
    turns = recipe.read_table(spark, source, "conversations")
    return chat.format_conversations(turns, Vocabulary.load(spark, tokenizer))


def text_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Cluster documents with Jaccard similarity >= 0.75 on five-word shingles, and count each document's matches."""
    return jaccard_join(recipe.read_table(spark, source, "documents"))


def personal_data(spark: SparkSession, source: str) -> DataFrame:
    """List each document's PII spans as `kind:start:end`, with counts and a SHA-256 digest for the base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(span_strings, ",")

    return pii.with_pii_spans(recipe.read_table(spark, source, "documents")).select(
        "doc_id",
        *(
            F.array_size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pii.BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*pii.BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("pii_spans")).alias("spans"),
    )


def packed_pieces(
    spark: SparkSession, source: str, tokenizer: str = recipe.TRAINING_TOKENIZER
) -> DataFrame:
    """Pack the documents into 1,024-token sequences and return the position and checksum of each piece."""
    return recipe.pack_with_checksums(
        recipe.read_table(spark, source, "documents"), tokenizer
    ).drop("token_ids")


def token_totals(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    tokenizer: str = recipe.TRAINING_TOKENIZER,
) -> DataFrame:
    """Aggregate token counts for all documents, then apply the deltas from quality filtering and PII redaction.

    Commits three batches per source location and tokenizer version. Reruns against the same target are idempotent.
    A new source location adds to the totals, while each tokenizer's totals are tracked separately.
    """
    docs = recipe.read_table(spark, source, "documents")
    vocabulary = Vocabulary.load(spark, tokenizer)
    evaluated_df = quality.RuleCascade.planned(docs).judge(
        token_counts.with_token_counts(docs, vocabulary)
    )
    redacted_df = evaluated_df.select(
        *token_counts.KEYS,
        "n_tokens",
        "kept",
        pii.redact_column(spark).alias("redaction"),
    )
    counts_df = materialize(redacted_df)
    changed_df = counts_df.where(F.col("kept") & F.col("redaction").isNotNull())
    batches = {
        "ingest": token_counts.insert_deltas(counts_df),
        "quality": token_counts.delete_deltas(counts_df.where(~F.col("kept"))),
        "redaction": token_counts.revision_deltas(
            changed_df, token_counts.token_count(spark, vocabulary, F.col("redaction"))
        ),
    }
    totals = token_counts.TokenTotals(
        spark, target or new_folder(spark, "token-totals")
    )
    source_hash = hashlib.sha256(source.encode()).hexdigest()[:16]
    for step, deltas in batches.items():
        totals.commit(f"{step} {source_hash} {vocabulary.version}", deltas)
    return totals.read()


def source_mix(spark: SparkSession, source: str, seed: int = 0) -> DataFrame:
    """Resample the sources to their target weights and report the number of words sampled from each document."""
    docs = recipe.read_table(spark, source, "documents")
    sizes_df = docs.select("doc_id", "source", word_count("text").alias("size"))
    indexed_df = materialize(
        sizes_df.withColumn("row", F.monotonically_increasing_id())
    )
    plan = recipe.plan_mix(indexed_df, "size")
    mixed_df = mixing.mix_corpus(indexed_df, plan, seed)
    targets_df = join_lookup_columns(indexed_df, plan, {"source": F.col("source")})
    sampled_totals_df = mixed_df.groupBy("row").agg(
        F.sum("size").alias("taken"), F.count("*").alias("copies")
    )
    report_df = targets_df.join(sampled_totals_df, "row", "left").fillna(
        0, ["taken", "copies"]
    )
    return report_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Allow or block each page according to the longest matching URL rule."""
    pages = recipe.read_table(spark, source, "pages").select("page_id", "url")
    return urls.apply_url_rules(
        pages, urls.create_rule_table(spark, recipe.URL_RULES)
    ).drop("url")


def stored_tokens(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    tokenizer: str = recipe.STORE_TOKENIZER,
) -> DataFrame:
    """Write each document's token IDs to a new store, then read them back through the index and checksum them."""
    docs = recipe.read_table(spark, source, "documents")
    vocabulary = Vocabulary.load(spark, tokenizer)
    store = TokenStore.write(
        docs, vocabulary, target or new_folder(spark, "token-store")
    )
    return store.fetch(store.keys(spark)).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )
