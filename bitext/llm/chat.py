"""Training text from conversation logs.

A log is a table of events: whole messages, streamed pieces, edits and
regenerations. Each conversation is rebuilt by folding its events in order,
and its final messages are rendered with a template that marks turns. Control
strings inside messages are escaped so that the text reads back exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
# Strings that this template or common vocabularies read as control tokens.
CONTROLS = (START, END, "<|endoftext|>", "<|startoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
# A control string may hold backslashes after its first character; escaping adds one, reading back takes one away.
_RESTS = "|".join(sorted({re.escape(c[1:]) for c in CONTROLS}, key=len, reverse=True))
_PLAIN = re.compile(rf"([<\[])(\\*)(?={_RESTS})")
_ESCAPED = re.compile(rf"([<\[])\\(\\*)(?={_RESTS})")
MESSAGE, DELTA, EDIT, REGENERATE = "message", "delta", "edit", "regenerate"
FORMATTED = "n_turns long, formatted string, loss_spans array<struct<start:int,end:int>>"


def escape(text: str) -> str:
    return _PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def fold_events(events: Iterable[tuple[str, int | None, str, str]]) -> list[tuple[str, str]]:
    """The final (role, text) messages of one conversation's events (kind, target, role, text), in order.

    `message` adds a message. `delta` adds text to a message, `edit` replaces
    its text, and `regenerate` removes it with all later ones and puts the new
    text in its place. Their target is the message's number from 0, or null
    for the last. An event without an existing target adds a message.
    """
    messages: list[list[str]] = []
    for kind, target, role, text in events:
        at = len(messages) - 1 if target is None else target
        if kind == MESSAGE or not 0 <= at < len(messages):
            messages.append([role, text])
        elif kind == DELTA:
            messages[at].append(text)
        elif kind == EDIT:
            messages[at][1:] = [text]
        elif kind == REGENERATE:
            messages[at:] = [[role or messages[at][0], text]]
        else:
            raise ValueError(f"unknown kind of event: {kind!r}")
    return [(role, "".join(parts)) for role, *parts in messages]


def render(messages: Iterable[tuple[str, str]], trained_role: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation, and the spans of it that carry loss."""
    parts, size, spans = [], 0, []
    for role, text in messages:
        head, body = f"{START}{escape(role).replace(chr(10), chr(32))}\n", escape(text)
        if role == trained_role:
            spans.append((size + len(head), size + len(head) + len(body)))
        parts += [head, body, END, "\n"]
        size += len(head) + len(body) + len(END) + 1
    return "".join(parts), spans


def read_back(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) messages of a formatted conversation."""
    turns = formatted.split(START)[1:]
    return [(unescape(role), unescape(text.removesuffix(END + "\n")))
            for role, _, text in (turn.partition("\n") for turn in turns)]


def message_events(conversations: DataFrame) -> DataFrame:
    """The event log of a table whose rows are whole messages: conv_id, turn, role, text."""
    return conversations.select("conv_id", F.col("turn").alias("seq"), F.lit(MESSAGE).alias("kind"),
                                F.lit(None).cast("int").alias("target"), "role", "text")


def format_conversations(events: DataFrame) -> DataFrame:
    """One row per conversation of an event log (conv_id, seq, kind, target,
    role, text): conv_id, n_turns, formatted and loss_spans (code points of
    `formatted`, end exclusive).

    The log is partitioned by conversation and sorted by sequence; a task
    folds one conversation after the other and holds no more than one. Events
    of equal sequence follow their role and text; a null sequence comes first.
    Null texts and roles are empty, a null conv_id is a conversation of its
    own, repeated rows are repeated events. Line breaks in roles become
    blanks. Other columns are ignored; an empty log gives an empty result.
    """
    def rows(batches: Iterable[pd.DataFrame]) -> Iterator[tuple]:
        for batch in batches:
            yield from batch.itertuples(index=False, name=None)

    def fold(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        done, size = [], 0
        for _, own in groupby(rows(batches), lambda row: (row[1], None if row[1] else row[0])):
            first = next(own)
            messages = fold_events((kind, None if target < 0 else target, role, text)
                                   for _, _, kind, target, role, text in (first, *own))
            formatted, spans = render(messages)
            done.append((None if first[1] else first[0], len(messages), formatted,
                         [{"start": a, "end": b} for a, b in spans]))
            size += len(formatted)
            if size > 4_000_000:
                yield pd.DataFrame(done, columns=columns, dtype=object)
                done, size = [], 0
        if done:
            yield pd.DataFrame(done, columns=columns, dtype=object)

    columns = ["conv_id", "n_turns", "formatted", "loss_spans"]
    id_type = events.schema["conv_id"].dataType.simpleString()
    empty = {"bigint": 0, "int": 0, "string": ""}.get(id_type, 0)
    log = (events.repartition("conv_id").sortWithinPartitions("conv_id", "seq", "role", "text", "kind", "target")
           .select(F.coalesce("conv_id", F.lit(empty).cast(id_type)).alias("conv_id"), F.col("conv_id").isNull().alias("no_id"),
                   "kind", F.coalesce("target", F.lit(-1)).alias("target"),
                   F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))
    return log.mapInPandas(fold, f"conv_id {id_type}, {FORMATTED}")


def read_conversations(formatted: DataFrame) -> DataFrame:
    """`formatted` with two more columns read from the formatted text: turns
    (role and text of each) and loss_text, all text under the loss mask."""
    @F.pandas_udf("turns array<struct<role:string,text:string>>, loss_text string")
    def read(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, masks in parts:
            yield pd.DataFrame({
                "turns": [[{"role": role, "text": text} for role, text in read_back(x)] for x in texts],
                "loss_text": ["".join(unescape(x[s["start"]:s["end"]]) for s in spans)
                              for x, spans in zip(texts, masks)]})

    return formatted.withColumn("_read", read("formatted", "loss_spans")).select(
        *formatted.columns, "_read.turns", "_read.loss_text")
