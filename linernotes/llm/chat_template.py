"""The chat template: typed content parts, a visitor that renders them as text, and a parser.

A turn is rendered as ``<turn>role``, a newline, its content, ``</turn>`` and a newline. An
attachment becomes a placeholder such as ``<image:0>``, numbered in order of appearance. In roles
and texts, the ``<`` of anything that looks like a marker is escaped as ``&lt;``, so content cannot
close a turn or inject a new one.
"""

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

_MARKER_PATTERN = r"/?turn>|(?:image|audio|document):\d+>"
_CHAR_TO_ENTITY = {"&": "&amp;", "<": "&lt;", "\n": "&#10;"}
_ENTITY_TO_CHAR = {entity: character for character, entity in _CHAR_TO_ENTITY.items()}
_ESCAPE_PATTERN = re.compile(rf"<(?={_MARKER_PATTERN})|&(?=amp;|lt;|#10;)")
_UNESCAPE_PATTERN = re.compile("|".join(_ENTITY_TO_CHAR))
_TURN_PATTERN = re.compile(r"<turn>([^\n]*)\n(.*?)</turn>\n", re.DOTALL)

MARKERS_PER_TURN = 2


@dataclass(frozen=True)
class TokenCosts:
    """Token costs of attachment placeholders. Attachments of unknown size use the default."""

    patch_pixels: int = 28
    max_image_tokens: int = 1024
    audio_tokens_per_second: float = 25
    tokens_per_page: int = 512
    default_tokens: int = 256


@dataclass(frozen=True)
class Text:
    text: str

    def accept(self, visitor) -> None:
        visitor.visit_text(self)


@dataclass(frozen=True)
class Image:
    uri: str | None
    width: int | None
    height: int | None

    def accept(self, visitor) -> None:
        visitor.visit_image(self)


@dataclass(frozen=True)
class Audio:
    uri: str | None
    seconds: float | None

    def accept(self, visitor) -> None:
        visitor.visit_audio(self)


@dataclass(frozen=True)
class Document:
    uri: str | None
    pages: int | None

    def accept(self, visitor) -> None:
        visitor.visit_document(self)


Part = Text | Image | Audio | Document


def parse_parts(records: Iterable[dict | None]) -> Iterator[Part]:
    """Parse records into typed parts. Missing types default to text, unknown types to document.

    Null parts are skipped. Adjacent texts are merged so that markers spanning them get escaped.
    """
    for part_type, group in groupby(
        filter(None, records), key=lambda part: part["type"] or "text"
    ):
        if part_type == "text":
            yield Text("".join(part["text"] or "" for part in group))
        elif part_type == "image":
            yield from (
                Image(part["uri"], part["width"], part["height"]) for part in group
            )
        elif part_type == "audio":
            yield from (Audio(part["uri"], part["seconds"]) for part in group)
        else:
            yield from (Document(part["uri"], part["pages"]) for part in group)


class ConversationRenderer:
    """A visitor that renders the parts of successive turns as a single string.

    ``loss_spans`` and the offsets of ``attachments`` are measured in code points. ``prose`` holds
    the text to tokenize, which excludes markers and placeholders.
    """

    def __init__(self, costs: TokenCosts, trained_role: str):
        self.loss_spans = []
        self.attachments = []
        self.prose = []
        self._costs = costs
        self._trained_role = trained_role
        self._chunks, self._length, self._role = [], 0, ""

    @property
    def text(self) -> str:
        return "".join(self._chunks)

    def add_turn(self, role: str, parts: Iterable[Part]) -> None:
        self._role = role
        header = escape(role).replace("\n", _CHAR_TO_ENTITY["\n"]) + "\n"
        self.prose.append(header)
        self._write(f"<turn>{header}")
        for part in parts:
            part.accept(self)
        self._write("</turn>\n")

    def visit_text(self, part: Text) -> None:
        start, escaped = self._length, escape(part.text)
        self.prose.append(escaped)
        self._write(escaped)
        if escaped and self._role == self._trained_role:
            self.loss_spans.append({"start": start, "end": self._length})

    def visit_image(self, part: Image) -> None:
        patch_cols = _ceil_units(part.width, 1, self._costs.patch_pixels)
        patch_rows = _ceil_units(part.height, 1, self._costs.patch_pixels)
        self._attach(
            "image",
            part.uri,
            min(patch_rows * patch_cols, self._costs.max_image_tokens),
        )

    def visit_audio(self, part: Audio) -> None:
        tokens = _ceil_units(part.seconds, self._costs.audio_tokens_per_second)
        self._attach("audio", part.uri, tokens)

    def visit_document(self, part: Document) -> None:
        self._attach(
            "document", part.uri, _ceil_units(part.pages, self._costs.tokens_per_page)
        )

    def _attach(self, part_type: str, uri: str | None, tokens: int) -> None:
        placeholder = f"<{part_type}:{len(self.attachments)}>"
        attachment = {"type": part_type, "uri": uri, "offset": self._length}
        self.attachments.append(
            attachment | {"tokens": tokens or self._costs.default_tokens}
        )
        self._write(placeholder)

    def _write(self, chunk: str) -> None:
        self._chunks.append(chunk)
        self._length += len(chunk)


def escape(text: str) -> str:
    """Escape template markers. Ordinary text, including HTML tags, is mostly unchanged."""
    return _ESCAPE_PATTERN.sub(lambda match: _CHAR_TO_ENTITY[match[0]], text)


def unescape(text: str) -> str:
    """Restore text that was encoded by ``escape``."""
    return _UNESCAPE_PATTERN.sub(lambda match: _ENTITY_TO_CHAR[match[0]], text)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Return the unescaped role and content of each turn, leaving placeholders in place."""
    return [
        (unescape(role), unescape(content))
        for role, content in _TURN_PATTERN.findall(formatted)
    ]


def _ceil_units(size: float | None, rate: float, divisor: int = 1) -> int:
    """Return ``ceil(size * rate / divisor)``, or 0 if ``size`` is missing or out of range."""
    return (
        math.ceil(size * rate / divisor) if size is not None and 0 < size < 2**31 else 0
    )
