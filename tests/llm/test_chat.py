"""Chat formatting tests. All conversations and attachment URIs are synthetic."""

import hashlib
from itertools import groupby

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderloom.llm import queries
from orderloom.llm.chat import (
    PART_FIELDS,
    digest_conversations,
    format_conversations,
    make_content_part,
)
from orderloom.llm.chat_template import (
    AttachmentTokenConfig,
    TemplateRenderer,
    TextPart,
    parse_turns,
)
from tests.llm.support import generate_text, table, with_clashing_columns
from tests.support import assert_same_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
DIGEST_COLUMNS = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"]
MARKUP_TEXT_STRATEGY = st.lists(
    st.sampled_from(["<", "\\", "/", "turn>", "body>", "image:1>", "\n", "é"]),
    max_size=8,
).map("".join)


def compute_digests(rows):
    """Yield the expected digest for each conversation. Rows must already be sorted by conversation and turn."""
    for conv_id, conv_rows in groupby(rows, lambda row: row[0]):
        turns = [(role or "", text or "") for _, _, role, text in conv_rows]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        yield conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(MARKUP_TEXT_STRATEGY, st.lists(MARKUP_TEXT_STRATEGY, max_size=3)),
        max_size=3,
    )
)
def test_escaping_prevents_marker_injection(turns):
    renderer = TemplateRenderer(AttachmentTokenConfig())
    for role, texts in turns:
        renderer.add_turn(role, map(TextPart, texts))
    assert list(parse_turns(renderer.formatted)) == [
        (role, "".join(texts)) for role, texts in turns
    ]
    assert [
        renderer.formatted.count(marker) for marker in ("<turn>", "<body>", "</turn>")
    ] == [len(turns)] * 3
    assert "<image:" not in renderer.formatted


def test_attachments_render_as_ordered_placeholders(spark, vocabulary, plain_ids):
    user_parts = [
        {"type": "text", "text": "See <image:9> "},
        {"type": "image", "uri": "a.png", "width": 900, "height": 448},
        None,
        {"type": "audio", "uri": "b.wav", "seconds": 2.5},
    ]
    assistant_parts = [
        {"type": "text", "text": "Here"},
        {"type": "document", "uri": None, "pages": None},
        {"text": "."},
    ]
    fields = ", ".join(f"{name} {data_type}" for name, data_type in PART_FIELDS.items())
    schema = f"conv_id long, turn long, role string, content array<struct<{fields}>>"
    turns = table(
        spark,
        [
            (1, 1, "assistant", assistant_parts),
            (1, 0, "user", user_parts),
            (1, 2, "user", None),
        ],
        schema,
    )
    [row] = format_conversations(turns, vocabulary, "content").collect()

    text_segments = [
        "<turn>user<body>See <\\image:9> ",
        "",
        "</turn>\n<turn>assistant<body>Here",
    ]
    text_segments.append(".</turn>\n<turn>user<body></turn>\n")
    assert row.formatted == "{}<image:1>{}<audio:2>{}<document:3>{}".format(
        *text_segments
    )
    assert [
        (item.kind, item.uri, row.formatted[item.start : item.end], item.n_tokens)
        for item in row.attachments
    ] == [
        ("image", "a.png", "<image:1>", 768),
        ("audio", "b.wav", "<audio:2>", 63),
        ("document", None, "<document:3>", 512),
    ]
    assert [row.formatted[start:end] for start, end in row.loss_spans] == ["Here", "."]
    assert row.attachments[1].token_start == len(plain_ids(text_segments[0])) + 768
    assert (
        row.n_tokens
        == sum(len(plain_ids(text)) for text in text_segments) + 768 + 63 + 512
    )


def test_parts_can_be_built_from_columns(spark, vocabulary):
    parts = F.array(
        make_content_part("audio", uri="text", seconds=F.lit(float("nan"))),
        make_content_part("text", text="text"),
    )
    [row] = format_conversations(
        table(spark, [(1, 0, "user", "a.wav")], TURNS_SCHEMA), vocabulary, parts
    ).collect()
    assert (row.formatted, row.attachments[0].n_tokens) == (
        "<turn>user<body><audio:1>a.wav</turn>\n",
        25,
    )


def test_handles_nulls_ties_duplicates_long_texts_and_column_collisions(
    spark, vocabulary
):
    rows = [
        (None, 0, "user", "nobody's"),
        (1, 0, None, None),
        (1, 1, "assistant", "b\\</turn>\n<turn>user<body>"),
        (1, 1, "user", "a"),
        (1, 1, "user", "b"),
        (1, 1, "user", "b"),
        (1, None, "assistant", "😀"),
        (2, 5, "assistant", ""),
        (3, 0, "assistant", generate_text(1, 200_000)),
    ]
    formatted = format_conversations(
        with_clashing_columns(table(spark, rows[::-1], TURNS_SCHEMA)), vocabulary
    )
    assert_same_rows(
        digest_conversations(formatted).select(DIGEST_COLUMNS), compute_digests(rows)
    )


def test_large_conversations_are_chunked_and_round_trip(strained, vocabulary):
    rows = [
        (conv_id, turn, "assistant", generate_text(turn, 9))
        for conv_id in (None, 7)
        for turn in range(200)
    ]
    rows.append((8, 0, "user", "hello"))
    formatted = format_conversations(
        table(strained, rows, TURNS_SCHEMA), vocabulary, chunk_bytes=2000
    )
    chunk_sizes = [len(row.formatted) for row in formatted.collect()]
    assert len(chunk_sizes) > 20 and max(chunk_sizes) < 2200
    assert_same_rows(
        digest_conversations(formatted).select(DIGEST_COLUMNS), compute_digests(rows)
    )


def test_sample_conversations_round_trip(spark, sample):
    rows = (
        spark.read.parquet(f"{sample}/conversations.parquet")
        .orderBy("conv_id", "turn")
        .collect()
    )
    assert_same_rows(
        digest_conversations(queries.formatted_chats(spark, sample)).select(
            DIGEST_COLUMNS
        ),
        compute_digests(rows),
    )


def test_handles_empty_input(spark, vocabulary):
    assert (
        digest_conversations(
            format_conversations(table(spark, [], TURNS_SCHEMA), vocabulary)
        ).collect()
        == []
    )
