"""Conversations as training text, with a grammar that reads every turn back exactly.

A turn becomes a segment that carries its own limits, so segments can be rendered one by one
and a conversation is its segments in a row:

* user        ``[INST] text [/INST]``
* assistant   `` text </s>`` (after one space)
* system      ``<<SYS>> text <</SYS>>``
* any other   ``[ROLE] role [/ROLE] text </s>``

Each segment is parsed again at once. Where the parser does not return the turn, because its text
holds a control string, that text is escaped and the segment tried again until it does.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What opens and closes a turn of each role that has marks of its own.
MARKS = {"user": ("[INST] ", " [/INST]"), "system": ("<<SYS>> ", " <</SYS>>"), "assistant": (" ", " </s>")}
ROLE_MARKS = ("[ROLE] ", " [/ROLE] ")

#: The control strings, cut after their first character; escaping puts one more backslash there.
_CONTROL = re.compile(r"([\[<])(\\*)(/?INST\]|/?ROLE\]|/?s>|</?SYS>>|/SYS>>)")
_ESCAPED = re.compile(_CONTROL.pattern.replace(r"(\\*)", r"\\(\\*)"))


def escape(text: str) -> str:
    """Break every control string, and lengthen what looks like an escape already."""
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def parse(text: str, at: int = 0) -> tuple[str, int, int, int]:
    """Role, start and end of the text of the turn that begins at ``at``, and where it ends."""
    for role, (opening, closing) in MARKS.items():
        if text.startswith(opening, at):
            start = at + len(opening)
            break
    else:
        opening, closing = ROLE_MARKS[0], MARKS["assistant"][1]
        if not text.startswith(opening, at):
            raise ValueError(f"no turn begins at {at}")
        stop = text.index(ROLE_MARKS[1], at + len(opening))
        role, start = unescape(text[at + len(opening): stop]), stop + len(ROLE_MARKS[1])
    end = text.index(closing, start)
    return role, start, end, end + len(closing)


def render(role: str, text: str) -> str:
    """The turn's segment, escaped only as far as the parser needs to return the same turn."""
    name, body = role, text
    for _ in range(2):
        if role in MARKS:
            segment = f"{MARKS[role][0]}{body}{MARKS[role][1]}"
        else:
            segment = f"{ROLE_MARKS[0]}{name}{ROLE_MARKS[1]}{body}{MARKS['assistant'][1]}"
        try:
            found, start, end, after = parse(segment)
            if (found, unescape(segment[start:end]), after) == (role, text, len(segment)):
                return segment
        except ValueError:
            pass
        name, body = escape(role), escape(text)
    raise ValueError(f"a turn of role {role!r} can't be read back")


def _render_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        segments, starts, lengths = [], [], []
        for role, text in zip(batch.column("role").to_pylist(), batch.column("text").to_pylist(), strict=True):
            segment = render(role or "", text or "")
            found, start, end, _ = parse(segment)
            segments.append(segment)
            starts.append(start)
            lengths.append(end - start if found == "assistant" else 0)
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), batch.column("turn"), pa.array(segments, pa.string()),
             pa.array(starts, pa.int64()), pa.array(lengths, pa.int64())],
            ["conv_id", "turn", "segment", "loss_start", "loss_length"])


def format_conversations(turns: DataFrame) -> DataFrame:
    """Render every turn: ``conv_id``, ``turn``, ``segment`` and the part of it to train on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. A conversation's training text is
    its segments in the order of turns. ``loss_start`` and ``loss_length`` give the characters of
    an assistant's answer within its segment; other turns have length 0. A null text or role
    counts as empty. Repeated turns stay; other columns are ignored.
    """
    kinds = {c: turns.schema[c].dataType.simpleString() for c in ("conv_id", "turn")}
    return turns.select("conv_id", "turn", "role", "text").mapInArrow(
        _render_batches, f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, segment string, "
                         "loss_start bigint, loss_length bigint")


class _Reader:
    """Running digests of one conversation."""

    def __init__(self, conv_id):
        self.conv_id, self.turns, self.loss_chars, self.chars = conv_id, 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def read(self, segment: str, start: int, length: int) -> None:
        at = 0
        while at < len(segment):
            role, low, high, at = parse(segment, at)
            self.turns += 1
            self.all.update(f"{role}\n{unescape(segment[low:high])}\n".encode())
        learned = unescape(segment[start: start + length])
        self.loss_chars += len(learned)
        self.loss.update(learned.encode())
        self.chars += len(segment)

    def row(self) -> tuple:
        return (self.conv_id, self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars)


def _read_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    reader = None
    for batch in batches:
        done = []
        for conv_id, *rest in zip(*(batch.column(c).to_pylist() for c in (
                "conv_id", "segment", "loss_start", "loss_length")), strict=True):
            if reader is None or reader.conv_id != conv_id:
                done += [reader.row()] if reader else []
                reader = _Reader(conv_id)
            reader.read(*rest)
        yield _digest_batch(done, batch.schema.field("conv_id").type)
    if reader:
        yield _digest_batch([reader.row()], batch.schema.field("conv_id").type)


def _digest_batch(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) if rows else [[]] * 6
    kinds = (kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
    return pa.RecordBatch.from_arrays(
        [pa.array(x, k) for x, k in zip(columns, kinds, strict=True)],
        ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])


def read_back(formatted: DataFrame) -> DataFrame:
    """Parse formatted conversations and digest what they say, for comparison with the source.

    Returns for each ``conv_id``: ``n_turns``, ``turns_sha256`` (role, line feed, text, line feed
    for each turn), ``loss_chars`` and ``loss_sha256`` (all text to train on, as written by the
    assistant) and ``formatted_chars``. Turns with equal numbers are taken in the order of their
    segments; rows with a null ``conv_id`` are one conversation. A conversation's turns pass
    through one task in order, one at a time, as its digests demand; none is held.
    """
    kind = formatted.schema["conv_id"].dataType.simpleString()
    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "segment")
            .mapInArrow(_read_batches, f"conv_id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                                       "loss_sha256 string, formatted_chars bigint"))
