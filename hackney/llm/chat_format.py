"""Chat formatting whose output is proved by reading it back.

Every turn becomes one piece of text in an instruction template:

    user        [INST] text [/INST]
    system      <<SYS>>, the text and <</SYS>> on lines of their own
    assistant   the text between a space and " </s>"
    others      [ROLE "name"] text [/ROLE], without a name for a null role

Every control string of the template inside a text is escaped, also where the parser
wouldn't be misled, since a tokenizer would read it as a control token: a backslash goes
behind its first character, and the parser takes one away. ``[/INST]`` is written
``[\\/INST]``, and a text that already says so gets a second backslash, so nothing is lost.
Each piece is parsed again and compared with its turn before it is given out.

The assistant's pieces carry the span that a training loss covers. Turns stream
through sorted, one at a time, so a conversation may be longer than memory.

Defined cases: a null text counts as empty; null turns come first; turns with equal
numbers go by role, then text; repeated rows are turns of their own; rows without a
conversation id form one conversation; an empty table gives an empty result. Extra
columns are ignored.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONTROL = r"(/?INST\]|/?ROLE\b|/?SYS>>|</?SYS>>|/?s>)"
UNESCAPED = re.compile(r"([\[<])(\\*)" + CONTROL)
ESCAPED = re.compile(r"([\[<])\\(\\*)" + CONTROL)
PIECE = re.compile(
    r"\[INST\] (?P<user>.*?) \[/INST\]"
    r"|<<SYS>>\n(?P<system>.*?)\n<</SYS>>\n"
    r'|\[ROLE(?: (?P<name>"(?:[^"\\]|\\.)*"))?\] (?P<other>.*?) \[/ROLE\]'
    r"| (?P<assistant>.*?) </s>",
    re.DOTALL,
)

PIECES = "turn_index long, role string, piece string, loss_start long, loss_length long"


class Turn(NamedTuple):
    role: str | None
    text: str


def escape(text: str) -> str:
    return UNESCAPED.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def template(role: str | None) -> tuple[str, str]:
    """What stands before and after a turn's text."""
    if role == "user":
        return "[INST] ", " [/INST]"
    if role == "system":
        return "<<SYS>>\n", "\n<</SYS>>\n"
    if role == "assistant":
        return " ", " </s>"
    return "[ROLE] " if role is None else f"[ROLE {json.dumps(role)}] ", " [/ROLE]"


def parse(formatted: str) -> list[Turn]:
    """The turns of a formatted text; an error where it departs from the template."""
    turns, at = [], 0
    while at < len(formatted):
        found = PIECE.match(formatted, at)
        if not found:
            raise ValueError(f"not in the template from character {at}")
        at = found.end()
        kind = found.lastgroup
        role = kind if kind != "other" else found["name"] and json.loads(found["name"])
        turns.append(Turn(role, unescape(found[kind])))
    return turns


def _recovers(piece: str, turn: Turn) -> bool:
    try:
        return parse(piece) == [turn]
    except ValueError:
        return False


def format_turn(role: str | None, text: str | None) -> tuple[str, int | None, int | None]:
    """A turn's piece, and the start and length of its loss span if it has one."""
    turn = Turn(role, text or "")
    before, after = template(role)
    content = escape(turn.text)
    piece = before + content + after
    if not _recovers(piece, turn):
        raise ValueError(f"a turn of role {role!r} can't be recovered from its piece")
    span = (len(before), len(content)) if role == "assistant" else (None, None)
    return piece, *span


def _text_or_none(value: object) -> str | None:
    return value if isinstance(value, str) else None


def format_conversations(
    rows: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row per turn with its piece, in order within each partition.

    A conversation's pieces lie one after another in one partition; joined as they
    come, they are its formatted text.
    """
    kind = rows.schema[id_col].dataType.simpleString()
    turns = (
        rows.select(
            F.col(id_col).alias("id"),
            F.col(turn_col).alias("turn"),
            F.col(role_col).alias("role"),
            F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        )
        .repartition("id")
        .sortWithinPartitions("id", "turn", "role", "text")
    )

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, index = object(), 0
        for batch in batches:
            out = []
            ids = batch["id"].astype(object).where(batch["id"].notna(), None)
            for conv, role, text in zip(ids, batch["role"], batch["text"]):
                index = index + 1 if conv == current else 0
                current = conv
                role = _text_or_none(role)
                out.append((conv, index, role, *format_turn(role, text)))
            yield pd.DataFrame(out, columns=_names(id_col)).astype(
                {"loss_start": "Int64", "loss_length": "Int64"}
            )

    return turns.mapInPandas(pieces, f"`{id_col}` {kind}, {PIECES}")


def _names(id_col: str) -> list[str]:
    return [id_col, *(column.split()[0] for column in PIECES.split(", "))]


class _Digest:
    """Running counts and hashes of one conversation, read back from its pieces."""

    def __init__(self, conv: object):
        self.conv = conv
        self.turns = self.loss_chars = self.formatted_chars = 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, piece: str, start: float | None, length: float | None) -> None:
        for role, text in parse(piece):
            self.turns += 1
            self.all.update(f"{role or ''}\n{text}\n".encode())
        if pd.notna(start):
            text = unescape(piece[int(start) : int(start) + int(length)])
            self.loss_chars += len(text)
            self.loss.update(text.encode())
        self.formatted_chars += len(piece)

    def row(self) -> tuple:
        return (
            self.conv,
            self.turns,
            self.all.hexdigest(),
            self.loss_chars,
            self.loss.hexdigest(),
            self.formatted_chars,
        )


def conversation_digests(pieces: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Per conversation, what a parser reads back from the pieces of ``format_conversations``.

    Turns, a hash of their roles and texts, the characters under the loss mask with
    their hash, and the formatted length.
    """
    kind = pieces.schema[id_col].dataType.simpleString()
    columns = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        digest = None
        for batch in batches:
            done = []
            ids = batch[id_col].astype(object).where(batch[id_col].notna(), None)
            for conv, piece, start, length in zip(
                ids, batch["piece"], batch["loss_start"], batch["loss_length"]
            ):
                if digest is None or digest.conv != conv:
                    if digest:
                        done.append(digest.row())
                    digest = _Digest(conv)
                digest.add(piece, start, length)
            yield pd.DataFrame(done, columns=[id_col, *columns])
        if digest:
            yield pd.DataFrame([digest.row()], columns=[id_col, *columns])

    return pieces.select(id_col, "piece", "loss_start", "loss_length").mapInPandas(
        digests,
        f"`{id_col}` {kind}, n_turns long, turns_sha256 string, loss_chars long, "
        "loss_sha256 string, formatted_chars long",
    )
