"""Conversations as training text: a finite-state machine over their roles
applies a declarative template and marks what the loss covers."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

START = "start"


@dataclass(frozen=True)
class Template:
    """How turns are written, and in which order roles may follow each other.

    `turns` gives each role the marks before and after its text; other roles are
    written with `other`, which names them.  `follows` maps the machine's state,
    the last role, to the roles that may come next; `may_end` holds the roles
    after which a conversation may end.
    """

    turns: dict[str, tuple[str, str]] = field(default_factory=lambda: {
        "system": ("<<SYS>>", "<</SYS>>"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("<s>", "</s>"),
    })
    other: tuple[str, str] = ("<<ROLE>>", "<</ROLE>>")
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",),
    })
    may_end: tuple[str, ...] = ("user", "assistant")
    trained: tuple[str, ...] = ("assistant",)

    @property
    def controls(self) -> list[str]:
        return sorted({m for pair in [*self.turns.values(), self.other] for m in pair}, key=len, reverse=True)


def escape(text: str, template: Template) -> str:
    r"""The text without control strings: each is split by \- after its first
    character, and a backslash is doubled."""
    text = text.replace("\\", "\\\\")
    return re.sub("|".join(map(re.escape, template.controls)), lambda m: m[0][0] + "\\-" + m[0][1:], text)


def unescape(text: str) -> str:
    return re.sub(r"\\(\\|-)", lambda m: "\\" if m[1] == "\\" else "", text)


def segments(role: str, text: str, template: Template) -> list[dict]:
    """A turn's (text, loss) segments; only the text of trained roles has loss."""
    if role in template.turns:
        before, after = template.turns[role]
        written = [before, escape(text, template), after]
    else:
        before, after = template.other
        written = [before + escape(role, template) + after, before + escape(text, template), after]
    return [{"text": t, "loss": i == 1 and role in template.trained} for i, t in enumerate(written)]


SEGMENTS = pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))


TURN = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("segments", SEGMENTS), ("in_order", pa.bool_())])
READ = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string()),
                  ("trained", pa.string()), ("formatted_chars", pa.int64())])
DIGEST = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                    ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
ROWS_AT_ONCE = 500


def _stream(df: DataFrame, order: list[str], work: Callable[[Iterator[dict]], Iterator[dict]], schema: pa.Schema) -> DataFrame:
    """Passes each conversation's rows in order through `work`, which sees one
    row after the other and so need not hold a conversation."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = work(row for batch in batches for row in batch.to_pylist())
        while rows := list(islice(out, ROWS_AT_ONCE)):
            yield pa.RecordBatch.from_pylist(rows, schema)

    return df.repartition(F.col("conv_id")).sortWithinPartitions("conv_id", *order).mapInArrow(run, from_arrow_schema(schema))


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per turn: (conv_id, position, segments, in_order).

    `turns` has conv_id, turn, role and text; other columns are left out.  The
    segments of a conversation, joined by position, are its training text.
    Turns are taken by turn, role and text, null first; repeated rows are turns
    of their own.  A null role or text is empty.  Rows with a null conv_id are
    one conversation.  `in_order` tells whether the roles up to this turn follow
    the template's machine, and, at the last turn, whether it may end there.

    Rows stream through sorted partitions, so memory holds two turns and not a
    conversation.
    """

    def formatted(rows: Iterator[dict]) -> Iterator[dict]:
        state, right, position = START, True, 0
        row = next(rows, None)
        while row is not None:
            after = next(rows, None)
            ends = after is None or after["conv_id"] != row["conv_id"]
            role = row["role"] or ""
            right = right and role in template.follows.get(state, ())
            yield {
                "conv_id": row["conv_id"],
                "position": position,
                "segments": segments(role, row["text"] or "", template),
                "in_order": right and (not ends or role in template.may_end),
            }
            state, right, position = (START, True, 0) if ends else (role, right, position + 1)
            row = after

    rows = turns.select(F.col("conv_id").cast("long"), "turn", "role", "text")
    return _stream(rows, ["turn", "role", "text"], formatted, TURN)


class Reader:
    """Reads turns back from training text that comes in pieces."""

    def __init__(self, template: Template):
        self.roles = {before: (role, after) for role, (before, after) in template.turns.items()}
        self.other, self.held = template.other, ""

    def read(self, text: str) -> Iterator[tuple[str, str]]:
        self.held += text
        while self.held:
            role, before, after = None, *self.other
            for mark, (name, closing) in self.roles.items():
                if self.held.startswith(mark):
                    role, before, after = name, mark, closing
            ends = [i for i in [self.held.find(after, len(before))] if i >= 0]
            if ends and role is None:
                role = unescape(self.held[len(before) : ends[0]])
                begin = ends[0] + len(after) + len(before)
                ends = [i for i in [self.held.find(after, begin)] if i >= 0]
            else:
                begin = len(before)
            if not ends:
                return
            yield role, unescape(self.held[begin : ends[0]])
            self.held = self.held[ends[0] + len(after) :]


def read_conversations(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """Reads the turns back from formatted text: (conv_id, position, role, text,
    trained, formatted_chars), where `trained` is the text under the loss mask."""

    def read(rows: Iterator[dict]) -> Iterator[dict]:
        for conversation, turns in groupby(rows, key=lambda row: row["conv_id"]):
            reader, position = Reader(template), 0
            for row in turns:
                whole = "".join(s["text"] for s in row["segments"])
                trained = unescape("".join(s["text"] for s in row["segments"] if s["loss"]))
                for role, text in reader.read(whole):
                    yield {"conv_id": conversation, "position": position, "role": role, "text": text, "trained": trained, "formatted_chars": len(whole)}
                    position += 1

    return _stream(formatted, ["position"], read, READ)


def conversation_digests(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per conversation, from what its formatted text reads back as:
    turns and their SHA-256 (role, line feed, text, line feed), characters and
    SHA-256 of the text under the loss mask, characters of the formatted text."""

    def digested(rows: Iterator[dict]) -> Iterator[dict]:
        for conversation, turns in groupby(rows, key=lambda row: row["conv_id"]):
            said, trained, count, chars, length = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
            for row in turns:
                said.update(f"{row['role']}\n{row['text']}\n".encode())
                trained.update(row["trained"].encode())
                count, chars, length = count + 1, chars + len(row["trained"]), length + row["formatted_chars"]
            yield {"conv_id": conversation, "n_turns": count, "turns_sha256": said.hexdigest(), "loss_chars": chars,
                   "loss_sha256": trained.hexdigest(), "formatted_chars": length}

    return _stream(read_conversations(formatted, template), ["position"], digested, DIGEST)
