"""Typed content parts and a visitor that renders them with the chat template.

    <turn>user<body>What is this? <image:1></turn>
    <turn>assistant<body>A heron.</turn>

Attachments are numbered in order of appearance. Roles and text are escaped to prevent turn or attachment
injection: backslashes are doubled, and a backslash is inserted after any `<` that would start a marker.
"""

import math
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, fields
from typing import Any, NamedTuple, Protocol

TURN_START = "<turn>"
BODY_START = "<body>"
TURN_END = "</turn>\n"
TRAINED_ROLE = "assistant"

_NEEDS_ESCAPE = re.compile(r"\\|<(?=/?turn>|body>|(?:image|audio|document):)")
_ESCAPED = re.compile(r"\\(.)")
_TURN = re.compile(f"{TURN_START}(.*?){BODY_START}(.*?){TURN_END}", re.DOTALL)


def escape(text: str) -> str:
    return _NEEDS_ESCAPE.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Parse formatted text into `(role, content)` pairs, leaving attachment placeholders intact."""
    return ((unescape(role), unescape(body)) for role, body in _TURN.findall(formatted))


@dataclass(frozen=True)
class TextPart:
    text: str | None

    def accept(self, visitor: "PartVisitor") -> None:
        visitor.visit_text(self)


@dataclass(frozen=True)
class ImagePart:
    uri: str | None
    width: int | None
    height: int | None

    def accept(self, visitor: "PartVisitor") -> None:
        visitor.visit_image(self)


@dataclass(frozen=True)
class AudioPart:
    uri: str | None
    seconds: float | None

    def accept(self, visitor: "PartVisitor") -> None:
        visitor.visit_audio(self)


@dataclass(frozen=True)
class DocumentPart:
    uri: str | None
    pages: int | None

    def accept(self, visitor: "PartVisitor") -> None:
        visitor.visit_document(self)


Part = TextPart | ImagePart | AudioPart | DocumentPart
_PART_CLASSES = {
    "text": TextPart,
    "image": ImagePart,
    "audio": AudioPart,
    "document": DocumentPart,
}


def part_of(record: Mapping[str, Any]) -> Part:
    """Build a content part from a record, falling back to `TextPart` if its `type` is unknown or null."""
    part_class = _PART_CLASSES.get(record["type"], TextPart)
    return part_class(*(record[field.name] for field in fields(part_class)))


class PartVisitor(Protocol):
    def visit_text(self, part: TextPart) -> None: ...

    def visit_image(self, part: ImagePart) -> None: ...

    def visit_audio(self, part: AudioPart) -> None: ...

    def visit_document(self, part: DocumentPart) -> None: ...


@dataclass(frozen=True)
class AttachmentTokenConfig:
    """Token costs per attachment type. Attachments of unknown size count as one tile, second or page."""

    tile_pixels: int = 448
    tokens_per_tile: int = 256
    tokens_per_second: int = 25
    tokens_per_page: int = 512


class Attachment(NamedTuple):
    """An attachment at `uri` whose placeholder spans `start` to `end` and expands to `n_tokens` tokens."""

    kind: str
    uri: str | None
    start: int
    end: int
    n_tokens: int


class TemplateRenderer:
    """Visitor that renders turns with the chat template and records attachments and loss spans."""

    def __init__(self, token_config: AttachmentTokenConfig):
        self.attachments: list[Attachment] = []
        self.loss_spans: list[tuple[int, int]] = []
        self._expansion = token_config
        self._written: list[str] = []
        self._length = 0
        self._is_trained = False
        # Buffer adjacent text parts and escape them together, since a marker could span multiple parts.
        self._waiting: list[str] = []

    @property
    def formatted(self) -> str:
        return "".join(self._written)

    def add_turn(self, role: str, parts: Iterable[Part]) -> None:
        self._is_trained = role == TRAINED_ROLE
        self._write(TURN_START + escape(role) + BODY_START)
        for part in parts:
            part.accept(self)
        self._write_waiting()
        self._write(TURN_END)

    def visit_text(self, part: TextPart) -> None:
        self._waiting.append(part.text or "")

    def visit_image(self, part: ImagePart) -> None:
        tiles_x, tiles_y = (
            math.ceil(_known(size) / self._expansion.tile_pixels)
            for size in (part.width, part.height)
        )
        self._attach(
            "image", part.uri, tiles_x * tiles_y * self._expansion.tokens_per_tile
        )

    def visit_audio(self, part: AudioPart) -> None:
        self._attach(
            "audio",
            part.uri,
            math.ceil(_known(part.seconds) * self._expansion.tokens_per_second),
        )

    def visit_document(self, part: DocumentPart) -> None:
        self._attach(
            "document", part.uri, _known(part.pages) * self._expansion.tokens_per_page
        )

    def _attach(self, kind: str, uri: str | None, n_tokens: int) -> None:
        self._write_waiting()
        span = self._write(f"<{kind}:{len(self.attachments) + 1}>")
        self.attachments.append(Attachment(kind, uri, *span, n_tokens))

    def _write_waiting(self) -> None:
        start, end = self._write(escape("".join(self._waiting)))
        self._waiting.clear()
        if self._is_trained and start < end:
            self.loss_spans.append((start, end))

    def _write(self, text: str) -> tuple[int, int]:
        self._written.append(text)
        self._length += len(text)
        return self._length - len(text), self._length


def _known(size: float | None) -> float:
    return size if size is not None and 0 < size < math.inf else 1
