"""Chat formatting: a state machine over roles, and text segments with loss flags.

A template declares the marks around each role's text, which roles are learned from,
and which role may follow which.  Every turn gives three segments: opening mark, text,
closing mark.  Only the text of learned roles carries the loss flag.  Marks that occur
inside a text are escaped by one backslash after their first character, and marks that
are escaped already get one more, so every text can be read back exactly.

Conversations are sorted and streamed through the tasks turn by turn; none is held as a
whole.  Turns are ordered by number (null first), then role and text.  Null texts and
roles are empty.  A role without marks of its own is named in a general mark.  A
conversation that breaks the turn order is formatted like any other and flagged from
the turn that breaks it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START = "start"


@dataclass(frozen=True)
class ChatTemplate:
    """Marks by role, the learned roles, and the turn order."""

    marks: dict[str, tuple[str, str]] = field(default_factory=lambda: {
        "system": ("<s>[SYS]", "[/SYS]"), "user": ("<s>[INST]", "[/INST]"), "assistant": ("<s>[ANSWER]", "</s>")})
    other: tuple[str, str, str] = ("<s>[ROLE]", "[TEXT]", "[/TEXT]")
    learned: frozenset = frozenset({"assistant"})
    follows: dict[str, frozenset] = field(default_factory=lambda: {
        START: frozenset({"system", "user"}), "system": frozenset({"user"}),
        "user": frozenset({"assistant"}), "assistant": frozenset({"user"})})

    def controls(self) -> list[str]:
        """The strings that a text must not contain unescaped."""
        marks = [m for pair in [*self.marks.values(), self.other] for m in pair]
        parts = {p for m in marks for p in re.findall(r"<[^<\[]*|\[[^<\[]*", m)}
        if any(not m.startswith(("<", "[")) for m in marks):
            raise ValueError("marks consist of parts that begin with < or [")
        return sorted(parts, key=len, reverse=True)


class Formatter:
    """Writes the turns of one template and reads them back."""

    def __init__(self, template: ChatTemplate):
        self.template = template
        parts = "|".join(rf"{re.escape(c[0])}(?=\\*{re.escape(c[1:])})" for c in template.controls())
        self._plain = re.compile(parts)
        self._escaped = re.compile("|".join(rf"(?<={re.escape(c[0])})\\(?=\\*{re.escape(c[1:])})"
                                            for c in template.controls()))
        self._role_of = {opening: role for role, (opening, _) in template.marks.items()}

    def escape(self, text: str) -> str:
        return self._plain.sub(lambda m: m.group() + "\\", text)

    def unescape(self, text: str) -> str:
        return self._escaped.sub("", text)

    def turn(self, role: str, text: str) -> list[tuple[str, bool]]:
        if role in self.template.marks:
            opening, closing = self.template.marks[role]
        else:
            before, after, closing = self.template.other
            opening = before + self.escape(role) + after
        return [(opening, False), (self.escape(text), role in self.template.learned), (closing, False)]

    def role(self, opening: str) -> str:
        """The role that an opening mark stands for."""
        if opening in self._role_of:
            return self._role_of[opening]
        before, after, _ = self.template.other
        return self.unescape(opening[len(before):len(opening) - len(after)])


SEGMENT_FIELDS = "segment long, text string, loss boolean, in_order boolean"


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[c.to_pylist() for c in batch.columns])


def _batched(rows: Iterator[tuple], schema: pa.Schema, most: int = 2000) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == most:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def format_chats(df: DataFrame, conversation: str, turn: str, role: str, text: str,
                 template: ChatTemplate | None = None) -> DataFrame:
    """(conversation, segment, text, loss, in_order), sorted within each partition, with a
    conversation's segments one after the other in one partition."""
    from pyspark.sql.pandas.types import to_arrow_schema

    template = template or ChatTemplate()
    schema = T.StructType([df.schema[conversation], *T.StructType.fromDDL(SEGMENT_FIELDS).fields])
    arrow = to_arrow_schema(schema)

    def segments(rows: Iterator[tuple]) -> Iterator[tuple]:
        formatter, current, state, at, in_order = Formatter(template), object(), START, 0, True
        for conv, who, said in rows:
            if conv != current:
                current, state, at, in_order = conv, START, 0, True
            who, said = who or "", said or ""
            in_order = in_order and who in template.follows.get(state, ())
            state = who
            for piece, loss in formatter.turn(who, said):
                yield conv, at, piece, loss, in_order
                at += 1

    turns = (df.select(conversation, turn, role, text).repartition(F.col(conversation))
             .sortWithinPartitions(conversation, turn, role, text).select(conversation, role, text))
    return turns.mapInArrow(lambda batches: _batched(segments(_rows(batches)), arrow), schema)


def read_back(segments: DataFrame, conversation: str, template: ChatTemplate | None = None) -> DataFrame:
    """What ``format_chats`` wrote, summed up per conversation from its segments alone:
    turns and their digest, learned text and its digest, formatted length, turn order."""
    from pyspark.sql.pandas.types import to_arrow_schema

    template = template or ChatTemplate()
    schema = T.StructType([segments.schema[conversation], *T.StructType.fromDDL(
        "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, "
        "in_order boolean").fields])
    arrow = to_arrow_schema(schema)

    def digests(rows: Iterator[tuple]) -> Iterator[tuple]:
        formatter, current, open_ = Formatter(template), None, False
        turns = learned = length = loss_chars = n = in_order = None
        for conv, segment, piece, loss, ok in rows:
            if segment == 0:
                if open_:
                    yield current, n, turns.hexdigest(), loss_chars, learned.hexdigest(), length, in_order
                current, open_ = conv, True
                turns, learned, length, loss_chars, n = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
            length, in_order = length + len(piece), ok
            if segment % 3 == 0:
                turns.update(formatter.role(piece).encode() + b"\n")
                n += 1
            elif segment % 3 == 1:
                said = formatter.unescape(piece)
                turns.update(said.encode() + b"\n")
                if loss:
                    learned.update(said.encode())
                    loss_chars += len(said)
        if open_:
            yield current, n, turns.hexdigest(), loss_chars, learned.hexdigest(), length, in_order

    return segments.mapInArrow(lambda batches: _batched(digests(_rows(batches)), arrow), schema)
