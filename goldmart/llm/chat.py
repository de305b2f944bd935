"""Training texts from chat logs.

A log holds what happened, not the final conversation: messages, streamed
additions to them, edits and regenerations. Events are partitioned by
conversation and sorted by sequence number, and each task folds them into final
messages as they stream by, holding one conversation at a time. The template
marks where turns begin and end; strings in a text that look like its marks get
a backslash, and reading back takes one away again.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BEGIN, END = "<s>", "</s>"
#: Control strings of common chat templates: ``<s>``, ``</s>``, ``[INST]``, ``[/INST]``, ``<<SYS>>``, ``<</SYS>>``.
_CONTROL = r"(/?s>|/?INST\]|/?SYS>)"
_PLAIN, _ESCAPED = re.compile(r"([<\[])(\\*)" + _CONTROL), re.compile(r"([<\[])\\(\\*)" + _CONTROL)


def escape(text: str) -> str:
    """``text`` without control strings: each gets one backslash more after its bracket."""
    return _PLAIN.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return _ESCAPED.sub(r"\1\2\3", text)


def fold(events: Iterable[tuple[str, int | None, str, str]]) -> list[tuple[str, str]]:
    """Final ``(role, text)`` messages of one conversation from its ``(kind, target, role, text)`` events in order.

    - ``message`` adds a message.
    - ``delta`` adds its text to message ``target``; without one to the last message, or begins a new one if its role differs.
    - ``edit`` gives message number ``target`` (the last if null) a new text; what came after it goes.
    - ``regenerate`` takes back message ``target`` (the last if null) and what came after it, and begins it anew.
    """
    messages: list[tuple[str, list[str]]] = []
    for kind, target, role, text in events:
        at = len(messages) - 1 if target is None else target
        known = 0 <= at < len(messages)
        if kind == "delta" and known and (target is not None or role in ("", messages[at][0])):
            messages[at][1].append(text)
        elif kind == "edit" and known:
            messages[at:] = [(messages[at][0], [text])]
        elif kind == "regenerate" and known:
            messages[at:] = [(role or messages[at][0], [text])]
        else:
            messages.append((role, [text]))
    return [(role, "".join(parts)) for role, parts in messages]


def render(messages: list[tuple[str, str]], learned: tuple[str, ...] = ("assistant",)) -> tuple[str, list[dict[str, int]]]:
    """The formatted conversation, and the spans of code points that the loss covers: the texts of ``learned`` roles."""
    parts, spans, size = [], [], 0
    for role, text in messages:
        head = f"{BEGIN}{escape(role.replace('\\', '\\\\').replace('\n', '\\n'))}\n"
        body = escape(text)
        start = size + len(head)
        size = start + len(body) + len(END)
        parts += [head, body, END]
        if role in learned:
            spans.append({"start": start, "end": start + len(body)})
    return "".join(parts), spans


def read_back(formatted: str) -> list[tuple[str, str]]:
    """The ``(role, text)`` messages that :func:`render` was given."""
    messages = []
    for turn in formatted.split(BEGIN)[1:]:
        role, _, text = turn.removesuffix(END).partition("\n")
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
        messages.append((role, unescape(text)))
    return messages


def format_conversations(events: DataFrame) -> DataFrame:
    """``(conv_id, formatted, loss)`` for each conversation of ``events (conv_id, seq, kind, target, role, text)``.

    ``loss`` lists the spans of the assistant's texts in ``formatted``, in code
    points. Events of equal ``seq`` follow each other in the order of their
    other columns. Null roles and texts are empty, a null ``kind`` is
    ``message``, and rows without ``conv_id`` form one conversation. A
    conversation ends as one text, so it must fit in a task's memory; events of
    others are never held beside it.
    """
    blank = F.lit("")
    columns = events.select(
        "conv_id",
        "seq",
        F.coalesce("kind", F.lit("message")).alias("kind"),
        F.col("target").cast("int").alias("target"),
        F.coalesce("role", blank).alias("role"),
        F.coalesce("text", blank).alias("text"),
    )
    ordered = columns.repartition("conv_id").sortWithinPartitions(*columns.columns)

    def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for conv_id, run in groupby(rows, itemgetter(0)):
            formatted, loss = render(fold(row[2:] for row in run))
            yield pa.RecordBatch.from_pylist([{"conv_id": conv_id, "formatted": formatted, "loss": loss}], schema)

    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    schema = pa.schema([("conv_id", pa.int64()), ("formatted", pa.string()), ("loss", pa.list_(span))])
    return ordered.withColumn("conv_id", F.col("conv_id").cast("long")).mapInArrow(
        conversations, "conv_id long, formatted string, loss array<struct<start: long, end: long>>"
    )
