"""Render canonical turns as training text with a loss mask, and parse that text back into turns."""

import re
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from evenkeel.llm.chat_layouts import LAYOUTS, Layout, normalize_turns
from evenkeel.llm.tasks import with_computed_columns

Turn = tuple[str, str]
Span = tuple[int, int]


class ChatTemplate:
    """A template that wraps each turn in its role's opening and closing control tokens.

    For roles missing from ``marks``, the first two ``other`` tokens enclose the role name and the
    third closes the turn. Control tokens within text are escaped by inserting a backslash after
    their first character, even if backslashes are already there. All other text is unchanged.
    """

    def __init__(
        self, begin: str, marks: Mapping[str, tuple[str, str]], other: Sequence[str]
    ):
        self._begin = begin
        self._marks = dict(marks)
        self._other = tuple(other)
        self._roles = {opening: role for role, (opening, _) in marks.items()}
        tokens = sorted(
            {begin, *other, *(token for pair in marks.values() for token in pair)}
        )
        all_bracketed = all(
            re.fullmatch(r"[<\[][^<>\[\]\\]+[>\]]", token) for token in tokens
        )
        if not all_bracketed or len({*self._roles, other[0]}) <= len(marks):
            raise ValueError(
                "control strings must be in brackets, and each role open differently"
            )
        self._control = re.compile(f"({'|'.join(map(re.escape, tokens))})")
        pattern = "|".join(
            rf"(?<={re.escape(t[0])})(?=\\*+{re.escape(t[1:])})" for t in tokens
        )
        self._to_escape = re.compile(rf"([<\[])(?:{pattern})")
        self._escaped = re.compile(rf"([<\[])(?:{pattern})\\")

    def escape(self, text: str) -> str:
        return self._to_escape.sub(r"\1\\", text)

    def unescape(self, text: str) -> str:
        return self._escaped.sub(r"\1", text)

    def render(self, turns: Iterable[Turn]) -> tuple[str, list[Span]]:
        """Return the formatted text and the start and end offsets of each assistant message."""
        parts = [self._begin]
        spans = []
        offset = len(self._begin)
        for role, text in turns:
            fallback = (
                self._other[0] + self.escape(role) + self._other[1],
                self._other[2],
            )
            (opening, closing), body = self._marks.get(role, fallback), self.escape(
                text
            )
            start = offset + len(opening)
            if role == "assistant":
                spans.append((start, start + len(body)))
            parts += opening, body, closing
            offset = start + len(body) + len(closing)
        return "".join(parts), spans

    def parse(self, formatted: str) -> list[Turn] | None:
        """Parse text into turns, or return None if `render` could not have produced it."""
        parts = self._control.split(formatted)
        tokens = parts[1::2]
        texts = [*map(self.unescape, parts[2::2]), ""]
        turns = [
            (
                (self._roles[token], texts[i])
                if token in self._roles
                else (texts[i], texts[i + 1])
            )
            for i, token in enumerate(tokens)
            if token in self._roles or token == self._other[0]
        ]
        return turns if self.render(turns)[0] == formatted else None


INSTRUCT = ChatTemplate(
    begin="<s>",
    marks={
        "system": ("[SYS]", "[/SYS]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[REPLY]", "</s>"),
    },
    other=("[ROLE]", "[/ROLE]", "[/TURN]"),
)


def format_chats(
    df: DataFrame,
    template: ChatTemplate = INSTRUCT,
    layouts: Sequence[Layout] = LAYOUTS,
) -> DataFrame:
    """Add the `normalize_turns` columns, the ``formatted`` text, and its ``loss_spans``.

    Spans cover the assistant messages, with zero-based ``start`` and ``end`` code point offsets. A
    record with no turns renders as just the begin token; an unknown layout produces nulls.
    """

    def render_batch(conversations: pa.Array) -> Iterable[Sequence]:
        rendered = (
            (
                (None, None)
                if turns is None
                else template.render(turn.values() for turn in turns)
            )
            for turns in conversations.to_pylist()
        )
        return zip(*rendered)

    schema = "formatted string, loss_spans array<struct<start: int, end: int>>"
    return with_computed_columns(
        normalize_turns(df, layouts), "turns", schema, render_batch
    )


def parse_chats(df: DataFrame, template: ChatTemplate = INSTRUCT) -> DataFrame:
    """Add ``turns`` parsed from ``formatted``, or null if the text does not match the template."""

    def parse_batch(texts: pa.Array) -> list[list]:
        return [[template.parse(text or "") for text in texts.to_pylist()]]

    schema = "turns array<struct<role: string, text: string>>"
    return with_computed_columns(df, "formatted", schema, parse_batch)
