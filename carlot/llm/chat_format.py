"""Format conversations as training text with a loss mask.

A template marks the turns and the parts a model should learn to write. Control
strings that occur inside a message are escaped so that they can't pass for
marks, and can be restored.

Turns are sorted by conversation and streamed through the template, and the
output comes as numbered pieces: a conversation of any length is formatted in
constant memory, and joining its pieces in order gives its text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carlot.llm.chat_template import Piece, compile_template

TURN, BODY, END = "<s>", "[TEXT]", "</s>"
CONTROLS = (TURN, BODY, END, "[INST]", "[/INST]")
TEMPLATE = (
    "{% for m in messages %}" + TURN + "{{ m.role | escape }}" + BODY
    + "{% if m.role == 'assistant' %}{% generation %}{{ m.text | escape }}{% endgeneration %}"
    "{% else %}{{ m.text | escape }}{% endif %}" + END + "{% endfor %}"
)
#: The first character of a control string, where the rest follows.
_CONTROL_START = re.compile("|".join(f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in CONTROLS))


def escape(text: str) -> str:
    """Double every backslash and put one after the first character of every control string."""
    return _CONTROL_START.sub(lambda m: m[0] + "\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


def _streamed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(zip(*(c.to_pylist() for c in b.columns)) for b in batches)


def _batches(rows: Iterator[tuple], names: list[str], types: list[pa.DataType], size: int = 1000) -> Iterator[pa.RecordBatch]:
    while block := [row for _, row in zip(range(size), rows)]:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*block), types)], names)


def format_conversations(conversations: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """``conv_id``, ``piece`` number, ``text`` and whether it is ``learned`` (under the loss mask).

    Turns are taken by ``turn``, null first; equal ones by role and text, and
    repeated rows are repeated turns. Null roles and texts count as empty. A
    conversation's pieces follow each other in order in one partition.
    """

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        formatted = compile_template(template, {"escape": escape})

        def pieces() -> Iterator[tuple]:
            for conv_id, turns in groupby(_streamed(batches), itemgetter(0)):
                messages = ({"role": role, "text": text} for _, role, text in turns)
                for number, (text, learned) in enumerate(formatted(messages)):
                    yield conv_id, number, text, learned

        return _batches(pieces(), ["conv_id", "piece", "text", "learned"], [pa.int64(), pa.int64(), pa.string(), pa.bool_()])

    turns = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (
        turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
        .select("conv_id", "role", "text").mapInArrow(render, "conv_id long, piece long, text string, learned boolean"))


def read_turns(pieces: Iterable[Piece]) -> Iterator[tuple[str, str]]:
    """Role and text of every turn, read back from formatted text."""
    waiting = ""
    for text, _ in pieces:
        waiting += text
        while END in waiting:
            turn, waiting = waiting.split(END, 1)
            role, body = turn.removeprefix(TURN).split(BODY, 1)
            yield unescape(role), unescape(body)


def summarize_formatted(formatted: DataFrame) -> DataFrame:
    """Per conversation: turns, text length and digests, all read back from the formatted pieces.

    ``formatted`` comes straight from ``format_conversations`` with its template;
    a digest needs a conversation's pieces in order, so each is read as one stream.
    """

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for conv_id, pieces in groupby(_streamed(batches), itemgetter(0)):
                turns, learned_text = hashlib.sha256(), hashlib.sha256()
                counts = {"turns": 0, "learned": 0, "all": 0}

                def counted() -> Iterator[Piece]:
                    for _, _, text, learned in pieces:
                        counts["all"] += len(text)
                        if learned:
                            plain = unescape(text)
                            counts["learned"] += len(plain)
                            learned_text.update(plain.encode())
                        yield text, learned

                for role, text in read_turns(counted()):
                    counts["turns"] += 1
                    turns.update(f"{role}\n{text}\n".encode())
                yield (conv_id, counts["turns"], turns.hexdigest(), counts["learned"], learned_text.hexdigest(), counts["all"])

        number, text = pa.int64(), pa.string()
        return _batches(rows(), ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"],
                        [number, number, text, number, text, number])

    return formatted.select("conv_id", "piece", "text", "learned").mapInArrow(
        summarize, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
