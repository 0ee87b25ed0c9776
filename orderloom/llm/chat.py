"""Format multimodal conversations (text, image, audio, document) for training. See `chat_template` for the format."""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from orderloom.functions import as_column
from orderloom.llm.chat_template import (
    AttachmentTokenConfig,
    TemplateRenderer,
    parse_turns,
    part_of,
    unescape,
)
from orderloom.llm.tasks import map_batches, make_size_bounded_udf
from orderloom.llm.tokenizer import Vocabulary
from orderloom.operators.joins import Lookup, lookup_join
from orderloom.operators.ordered_groups import OrderedGroups

CHUNK_BYTES = 1 << 20
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}

# Estimated overhead per turn or part, in addition to its text.
_MARKER_BYTES = 32
_ROWS_PER_BATCH = 256
_FORMATTED_SCHEMA = """n_turns long, formatted string, n_tokens long, loss_spans array<struct<start long, end long>>,
    attachments array<struct<kind string, uri string, start long, end long, n_tokens long, token_start long>>"""
_DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string"
_TOTAL_COLUMNS = ("formatted_chars", "n_tokens", "n_attachments")


def make_content_part(part_type: str, **values: Column | str) -> Column:
    """Build a text, image, audio or document part struct. Keyword arguments must be keys of `PART_FIELDS`."""
    if unknown_fields := values.keys() - PART_FIELDS:
        raise ValueError(f"A part has no fields {', '.join(sorted(unknown_fields))}")
    columns = {name: as_column(value) for name, value in values.items()} | {
        "type": F.lit(part_type)
    }
    return F.struct(
        *(
            columns.get(name, F.lit(None)).cast(dtype).alias(name)
            for name, dtype in PART_FIELDS.items()
        )
    )


def format_conversations(
    turns_df: DataFrame,
    vocabulary: Vocabulary,
    parts: Column | str | None = None,
    expansion: AttachmentTokenConfig = AttachmentTokenConfig(),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply the chat template to rows with `conv_id`, `turn`, `role` and a `parts` array (by default, just `text`).

    Returns one row per conversation with `n_turns`, the `formatted` text, `loss_spans` covering the assistant's
    text, `attachments`, and `n_tokens` including expanded placeholders. Text offsets are in code points.
    Conversations larger than `chunk_bytes` are split at turn boundaries into multiple rows, ordered by `chunk` and
    formatted in separate tasks, with `is_whole` set to false. Turns are never split or dropped.

    Null roles, texts, parts and part arrays are treated as empty. Null turn numbers sort last, and ties are broken
    by role, then content. Duplicate rows are preserved. Rows with a null `conv_id` form a single conversation.
    Extra columns are ignored. Empty input produces an empty result.
    """
    parts = (
        F.array(make_content_part("text", text=F.make_valid_utf8("text")))
        if parts is None
        else as_column(parts)
    )
    role = F.coalesce(F.make_valid_utf8("role"), F.lit(""))
    parts = F.coalesce(F.array_compact(parts), F.array())
    size_bytes = F.aggregate(
        parts,
        F.octet_length(role).cast("bigint") + _MARKER_BYTES,
        lambda acc, part: acc
        + F.octet_length(F.concat_ws("", part["text"], part["uri"]))
        + _MARKER_BYTES,
    )
    turn = F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        role.alias("role"),
        parts.alias("parts"),
    )
    sized_df = turns_df.select(
        F.col("conv_id").cast("bigint"), turn.alias("turn"), size_bytes.alias("size")
    )

    group_keys = ["conv_id", "chunk", "is_whole"]
    chunk_agg = F.struct(
        F.sort_array(F.collect_list("turn")).alias("turns"), F.sum("size").alias("size")
    )
    # The `inline` generator prevents the optimizer from merging the Python UDF into the aggregate.
    chunks_df = (
        _with_chunk_ids(sized_df, chunk_bytes)
        .groupBy(*group_keys)
        .agg(F.inline(F.array(chunk_agg)))
    )
    format_fn = partial(
        _format_chunks,
        vocabulary,
        expansion,
        to_arrow_type(StructType.fromDDL(_FORMATTED_SCHEMA)),
    )
    formatted_col = make_size_bounded_udf(
        turns_df.sparkSession, format_fn, _FORMATTED_SCHEMA
    )("turns", "size")
    return chunks_df.select(*group_keys, formatted_col.alias("flattened")).select(
        *group_keys, "flattened.*"
    )


def digest_conversations(df: DataFrame) -> DataFrame:
    """Parse `format_conversations` output and checksum each conversation to verify nothing was lost or injected.

    `turns_sha256` hashes the role and content of each turn, each followed by a newline. `loss_chars` and
    `loss_sha256` cover the unescaped text in the loss spans. Hashing is sequential, so the chunks of a long
    conversation are streamed in order through a single task.
    """
    size_cols = {
        "formatted_chars": F.length("formatted"),
        "n_attachments": F.size("attachments"),
    }
    chunks_df = df.withColumns(size_cols).select(
        "conv_id", "chunk", "is_whole", "formatted", "loss_spans", *_TOTAL_COLUMNS
    )
    sorted_df = (
        chunks_df.where(~F.col("is_whole"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "chunk")
    )
    schema = ", ".join([_DIGEST_SCHEMA, *(f"{name} long" for name in _TOTAL_COLUMNS)])
    digest_fn = partial(_digest_batches, to_arrow_type(StructType.fromDDL(schema)))
    return map_batches(
        chunks_df.where("is_whole").unionByName(sorted_df), digest_fn, schema
    )


def _with_chunk_ids(turns_df: DataFrame, chunk_bytes: int) -> DataFrame:
    """Assign a chunk ID to each turn. Only oversized conversations are sorted, in evenly sized slices."""
    sizes_df = turns_df.groupBy("conv_id").agg(F.sum("size").alias("size"))
    oversized_ids = Lookup.stored(
        sizes_df.where(F.col("size") > chunk_bytes).select("conv_id")
    )
    single_chunk_cols = {"chunk": F.lit(0).cast("bigint"), "is_whole": F.lit(True)}
    if not oversized_ids.size_bytes:
        return turns_df.withColumns(single_chunk_cols)

    single_chunk_df = lookup_join(
        turns_df, oversized_ids, ["conv_id"], "left_anti", null_safe=True
    )
    oversized_df = lookup_join(
        turns_df, oversized_ids, ["conv_id"], "left_semi", null_safe=True
    )
    ordered_groups = OrderedGroups.of(
        oversized_df.withColumn("key", F.concat_ws("", "conv_id")), "key", ["turn"]
    )
    cumulative_df = ordered_groups.annotate(running_sums={"end": F.col("size")}).rows
    chunk_id = F.floor((F.col("end") - F.col("size")) / chunk_bytes)
    chunked_df = cumulative_df.select(
        *turns_df.columns, chunk_id.alias("chunk"), F.lit(False).alias("is_whole")
    )
    return single_chunk_df.withColumns(single_chunk_cols).unionByName(chunked_df)


def _format_chunks(
    vocabulary: Vocabulary,
    expansion: AttachmentTokenConfig,
    result_type: pa.DataType,
    chunks: pa.Array,
) -> pa.Array:
    rendered_chunks, text_segments = [], []
    for turns in chunks.to_pylist():
        renderer = TemplateRenderer(expansion)
        for turn in turns:
            renderer.add_turn(turn["role"], map(part_of, turn["parts"]))
        text, attachments = renderer.formatted, renderer.attachments
        starts, ends = [0, *(a.end for a in attachments)], [
            *(a.start for a in attachments),
            None,
        ]
        text_segments += [text[start:end] for start, end in zip(starts, ends)]
        rendered_chunks.append((len(turns), text, renderer))

    # Tokenize the text between placeholders for all conversations in a single batch.
    token_counts = iter(
        vocabulary.encode(pa.array(text_segments, pa.large_string())).lengths.tolist()
    )
    rows = []
    for n_turns, text, renderer in rendered_chunks:
        n_tokens, attachment_rows = next(token_counts), []
        for attachment in renderer.attachments:
            attachment_rows.append((*attachment, n_tokens))
            n_tokens += attachment.n_tokens + next(token_counts)
        rows.append((n_turns, text, n_tokens, renderer.loss_spans, attachment_rows))
    return pa.array(rows, result_type)


def _digest_batches(
    result_type: pa.DataType, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (row.as_py() for batch in batches for row in batch.to_struct_array())
    digests = (
        (conv_id, *_digest_conversation(group))
        for conv_id, group in groupby(chunks, itemgetter("conv_id"))
    )
    while batch_rows := list(islice(digests, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_struct_array(pa.array(batch_rows, result_type))


def _digest_conversation(chunks: Iterator[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = 0
    loss_chars = 0
    totals = np.zeros(len(_TOTAL_COLUMNS), np.int64)
    for chunk in chunks:
        for role, content in parse_turns(chunk["formatted"]):
            turns_hash.update(f"{role}\n{content}\n".encode())
            n_turns += 1
        for span in chunk["loss_spans"]:
            loss_text = unescape(chunk["formatted"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
        totals += [chunk[name] for name in _TOTAL_COLUMNS]
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        *totals.tolist(),
    )
