"""Format conversations into training windows of limited length, and read them back.

A window takes as many whole turns as its token budget allows. The next
window repeats the system turn and a limited part of the history, both
outside the loss mask, so every assistant text is learned exactly once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"
#: Tokens of one window, and how many of them may repeat earlier turns.
WINDOW_TOKENS = 1024
HISTORY_TOKENS = 256

_TURN = re.compile(re.escape(START) + "(.*?)" + re.escape(MESSAGE) + "(.*?)" + re.escape(END), re.DOTALL)


def escaped(text: str) -> str:
    """Keep control strings in a text from being read as marks: ``<|`` becomes ``<\\|``, ``<\\|`` becomes ``<\\\\|``."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text) if "|" in text else text


def unescaped(text: str) -> str:
    """The text that ``escaped`` was given."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text) if "|" in text else text


def word_count(text: str) -> int:
    """Tokens of a text, taken as its words."""
    return len(text.split())


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _batched(rows: Iterator[tuple], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    part: list[tuple] = []
    for row in rows:
        part.append(row)
        if len(part) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)
            part = []
    if part:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)


def _windows(turns: Iterator[tuple[str, str]], budget: int, history: int, count: Callable[[str], int]) -> Iterator[tuple]:
    """Yield each window's turns and how many of them earlier windows had.

    ``total`` is the running sum of the conversation's tokens. A turn that
    ends at ``total`` fits while the sum since the window's start, with what
    the window repeats, stays within the budget.
    """
    system: list[tuple] = []
    window: list[tuple] = []  # (role, text, tokens, running sum with this turn)
    repeated = total = start = 0
    for role, text in turns:
        tokens = count(text)
        if len(window) > repeated and total + tokens - start > budget:
            yield window, repeated
            fresh = window[max(repeated, len(system)):]
            room = min(history, budget - tokens - sum(t[2] for t in system))
            recent = [t for t in fresh if total - (t[3] - t[2]) <= room]
            window = system + recent
            repeated = len(window)
            start = total - sum(t[2] for t in window)
        total += tokens
        window.append((role, text, tokens, total))
        if role == "system" and len(window) == 1:
            system = window[:1]
    if window:
        yield window, repeated


def chat_windows(turns: DataFrame, budget: int = WINDOW_TOKENS, history: int = HISTORY_TOKENS,
                 count_tokens: Callable[[str], int] = word_count, conversation: str = "conv_id", turn: str = "turn",
                 role: str = "role", text: str = "text", learned: str = "assistant") -> DataFrame:
    """Turn conversations into formatted windows of at most ``budget`` tokens.

    Returns the conversation's id, ``window`` (from 0), ``formatted``,
    ``loss_spans`` (start and end, in characters, of each text to learn) and
    ``repeated``, the number of leading turns that an earlier window had.

    Turns are taken in the order of ``turn``, ties by role and text, nulls
    first; null roles and texts are empty. A turn is never split: one that is
    longer than the budget gets a window of its own. Only texts of the role
    ``learned`` are under the loss mask. Conversations without rows give
    nothing. Each task streams its sorted rows and holds one window at a time,
    so a conversation may have any number of turns.
    """
    kind = turns.schema[conversation].dataType
    out = pa.schema([("conversation", pa.int64() if kind.typeName() in ("long", "integer") else pa.string()), ("window", pa.int64()),
                     ("formatted", pa.string()), ("loss_spans", pa.list_(pa.int64())), ("repeated", pa.int64())])

    def format_window(window: list[tuple], repeated: int) -> tuple[str, list[int]]:
        parts, spans, at = [], [], 0
        for k, (who, said, *_) in enumerate(window):
            head, body = START + escaped(who) + MESSAGE, escaped(said)
            if k >= repeated and who == learned:
                spans += [at + len(head), at + len(head) + len(body)]
            parts += [head, body, END]
            at += len(head) + len(body) + len(END)
        return "".join(parts), spans

    def form(batches):
        def rows():
            for key, own in groupby(_rows(batches), key=lambda r: r[0]):
                said = ((r[1] or "", r[2] or "") for r in own)
                for n, (window, repeated) in enumerate(_windows(said, budget, history, count_tokens)):
                    yield key, n, *format_window(window, repeated), repeated
        return _batched(rows(), out, 200)

    ordered = (turns.select(F.col(conversation).cast("bigint" if out.field(0).type == pa.int64() else "string").alias("c"), role, text, turn)
               .repartition("c").sortWithinPartitions("c", turn, role, text).select("c", role, text))
    return ordered.mapInArrow(form, "conversation bigint, window bigint, formatted string, loss_spans array<bigint>, repeated bigint"
                              if out.field(0).type == pa.int64() else
                              "conversation string, window bigint, formatted string, loss_spans array<bigint>, repeated bigint"
                              ).withColumnRenamed("conversation", conversation)


def parsed_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted window."""
    return [(unescaped(m[1]), unescaped(m[2])) for m in _TURN.finditer(formatted)]


def conversation_digests(windows: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Read formatted windows back and sum up each conversation.

    ``turns_sha256`` covers role, newline, text, newline of each turn once;
    ``loss_chars`` and ``loss_sha256`` cover the unescaped texts under the
    loss mask. Windows are read in order, one at a time.
    """
    kind = windows.schema[conversation].dataType.simpleString()
    out = pa.schema([("c", pa.int64() if kind == "bigint" else pa.string()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                     ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def digest(batches):
        def rows():
            for key, own in groupby(_rows(batches), key=lambda r: r[0]):
                turns = chars = learned = 0
                all_text, loss = hashlib.sha256(), hashlib.sha256()
                for _, formatted, spans, repeated in own:
                    fresh = parsed_turns(formatted)[repeated:]
                    turns += len(fresh)
                    chars += len(formatted)
                    for role, text in fresh:
                        all_text.update(f"{role}\n{text}\n".encode())
                    for start, end in zip(spans[::2], spans[1::2]):
                        text = unescaped(formatted[start:end])
                        learned += len(text)
                        loss.update(text.encode())
                yield key, turns, all_text.hexdigest(), learned, loss.hexdigest(), chars
        return _batched(rows(), out)

    return (windows.repartition(conversation).sortWithinPartitions(conversation, "window")
            .select(conversation, "formatted", "loss_spans", "repeated")
            .mapInArrow(digest, f"c {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
            .withColumnRenamed("c", conversation))
