"""PII detection and redaction using anchor expansion.

A single Aho-Corasick pass over a text finds the anchors: at-signs, digits, URL schemes and keywords such as `ssn`.
Each anchor has a parser that inspects only the surrounding text, expands the anchor to a full match and validates it.
Text without anchors needs no further processing, and no parser scans the same range twice.

The four base kinds are the leftmost matches of these patterns, non-overlapping within each kind. A match that
fails validation is discarded entirely.

    email  [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\\.[A-Za-z0-9-]+)+
    ip     [0-9]+(\\.[0-9]+){3}            with no octet above 255
    card   [0-9]([ -]?[0-9])+             with 16 to 19 digits that pass the Luhn check
    phone  \\+[0-9][ ().0-9-]+[0-9]        with 8 to 15 digits

Three extended kinds are also detected: `account` (IBANs, numbers after a keyword, cards that are shorter or adjacent
to other numbers), `address` (street and IPv6 addresses, email addresses with accents or an obfuscated at-sign, and
phone numbers after a keyword or adjacent to other numbers) and `secret` (values assigned to keys and passwords,
well-known API key formats, credentials in URLs).

Rows are processed independently, so duplicate rows get the same result and no shuffle is needed. Null or empty text
has no spans and is left unchanged. Texts are never truncated. Other columns pass through, unless an output column
of the same name overwrites them. Empty input produces an empty result.
"""

from collections import defaultdict
from functools import cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.pii_parsers import PARSERS
from orderloom.llm.tasks import make_text_udf, sanitize_text

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "account", "address", "secret")

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class Span(NamedTuple):
    """A PII match covering the code points from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


@cache
def _get_automaton() -> ahocorasick.Automaton:
    parser_ids_by_anchor = defaultdict(list)
    for parser_id, parser in enumerate(PARSERS):
        for anchor in parser.anchors:
            parser_ids_by_anchor[anchor].append(parser_id)
    automaton = ahocorasick.Automaton()
    for anchor, parser_ids in parser_ids_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), parser_ids))
    automaton.make_automaton()
    return automaton


def find_spans(text: str) -> list[Span]:
    """Return all PII spans in a text, sorted by kind (in `KINDS` order) and then by position."""
    spans = set()
    resume_offsets = [0] * len(PARSERS)
    # Lowercasing the bytes only affects A to Z, so character offsets are preserved.
    for last_index, (length, parser_ids) in _get_automaton().iter(
        text.encode().lower().decode()
    ):
        start = last_index + 1 - length
        for parser_id in parser_ids:
            if start >= resume_offsets[parser_id]:
                parser = PARSERS[parser_id]
                matches, resume_offsets[parser_id] = parser.expand(
                    text, start, last_index + 1, resume_offsets[parser_id]
                )
                spans.update(Span(parser.kind, *bounds) for bounds in matches)
    return sorted(
        spans, key=lambda span: (KINDS.index(span.kind), span.start, span.end)
    )


def redact_text(text: str, spans: list[Span]) -> str:
    """Replace each span with a tag such as `[EMAIL]`. Overlapping spans are merged under the first span's tag."""
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def with_pii_spans(docs: DataFrame) -> DataFrame:
    """Add a `pii_spans` column with the `kind`, `start` and `end` of every PII match in `text`."""
    spans_udf = make_text_udf(
        docs.sparkSession,
        _find_spans_batch,
        "array<struct<kind string, start long, end long>>",
    )
    return docs.withColumn("pii_spans", spans_udf(sanitize_text()))


def redact_column(spark: SparkSession, text: Column | str = "text") -> Column:
    """Return a column with the PII in the text replaced by tags, or null if the text contains no PII."""
    return make_text_udf(spark, _redact_batch, "string")(sanitize_text(text))


def redact_documents(docs: DataFrame) -> DataFrame:
    """Replace the PII in `text` with tags, preserving all rows and columns."""
    return docs.withColumn("text", F.coalesce(redact_column(docs.sparkSession), "text"))


def _find_spans_batch(texts: pa.Array) -> pa.Array:
    return pa.array([find_spans(text) for text in texts.to_pylist()], _SPANS_TYPE)


def _redact_batch(texts: pa.Array) -> pa.Array:
    texts_with_spans = ((text, find_spans(text)) for text in texts.to_pylist())
    return pa.array(
        [
            redact_text(text, spans) if spans else None
            for text, spans in texts_with_spans
        ],
        pa.string(),
    )
