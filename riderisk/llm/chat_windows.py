"""Conversations as training text, in windows that keep to a token budget.

Running sums of turn tokens say which whole turns fit a window. Each later window repeats the system
turn and a few of the latest turns; only turns that are new in a window are targets of the loss.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riderisk.llm.packing import token_count
from riderisk.llm.scan import slices

OPEN, CLOSE = "<s>", "</s>"
#: Strings that chat models read as control tokens, split behind their first character.
_CONTROLS = r"/?s>|/?INST\]"
_CONTROL, _ESCAPED = re.compile(rf"([<\[])(\\*)({_CONTROLS})"), re.compile(rf"([<\[])\\(\\*)({_CONTROLS})")
PIECE = 1 << 20


def escape(text: str) -> str:
    """``text`` without control strings: each gets a backslash behind its first character."""
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    """The text before ``escape``."""
    return _ESCAPED.sub(r"\1\2\3", text)


def write_turn(role: str, text: str) -> str:
    """A turn as it stands in a window: ``<s>role``, a line break, the text and ``</s>``."""
    return f"{OPEN}{escape(role.encode('unicode_escape').decode())}\n{escape(text)}{CLOSE}"


def read_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a window."""
    turns = (turn[len(OPEN):].partition("\n") for turn in text.split(CLOSE)[:-1])
    return [(unescape(role).encode().decode("unicode_escape"), unescape(said)) for role, _, said in turns]


class Turn(NamedTuple):
    role: str
    text: str
    tokens: int
    #: Tokens of all turns before this one.
    before: int


def windows(turns: Iterable[tuple[str, str, int, bool]], budget: int, history: int) -> Iterator[tuple[list[Turn], int]]:
    """Windows over (role, written turn, tokens, old) in order, each with the number of turns it repeats.

    Running sums of tokens decide how far a window reaches and how much history it repeats. ``old``
    turns stood in a window already. Only the turns of one window are held.
    """
    held: list[Turn] = []
    system, seen, total = None, 0, 0

    def head() -> list[Turn]:
        return [system] if system and system.before < held[0].before else []

    def size() -> int:
        return total - held[0].before + sum(t.tokens for t in head())

    for role, text, tokens, old in turns:
        turn = Turn(role, text, tokens, total)
        total += tokens
        if len(held) > seen and size() > budget:
            yield head() + held, len(head()) + seen
            held = [t for t in held if turn.before - t.before <= history]
            seen = len(held)
        held.append(turn)
        seen += old
        if role == "system" and system is None:
            system = turn
        while seen and len(held) > 1 and size() > budget:
            held.pop(0)
            seen -= 1
    if len(held) > seen:
        yield head() + held, len(head()) + seen


def _parted(conversations: DataFrame, turns: int) -> DataFrame:
    """Turns dealt to parts of their conversation, with what each part repeats of earlier ones.

    Nearly all conversations have one part. In longer ones the last two turn numbers of a part also go
    to the next part, and each part begins with a row for the first system turn before it. These rows
    are ``old``; that first row has a null text if there is no such turn.
    """
    number = F.coalesce(F.col("turn").cast("long"), F.lit(-1))
    rows = conversations.select("conv_id", F.floor(number / turns).alias("part"), number.alias("turn"),
                                F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = Window.partitionBy("conv_id")
    system = F.min(F.when(F.col("role") == "system", F.struct("part", "turn", "text")))
    heads = (rows.groupBy("conv_id", "part").agg(system.alias("system"))
             .withColumns({"parts": F.count("*").over(whole), "system": F.min("system").over(whole)}).where("parts > 1")
             .select("conv_id", "part", "parts", F.lit(0).cast("long").alias("turn"), F.lit("system").alias("role"),
                     F.when(F.col("system.part") < F.col("part"), F.col("system.text")).alias("text"), F.lit(True).alias("old")))
    again = F.when((F.col("part") + 1) * turns - F.col("turn") <= 2, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    return heads.union(rows.withColumn("later", F.explode(again)).select(
        "conv_id", F.col("part") + F.col("later"), F.lit(1).cast("long"), "turn", "role", "text", F.col("later") == 1))


def _schema(rows: DataFrame, columns: str) -> StructType:
    return StructType([rows.schema["conv_id"], *StructType.fromDDL(columns)])


def _stream(batches: Iterable[pa.RecordBatch], names: str) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch.column(c).to_pylist() for c in names.split()))


def _batches(rows: Iterable[tuple], schema: StructType) -> Iterator[pa.RecordBatch]:
    """Rows as batches of about a million characters of their strings."""
    held, size, schema = [], 0, to_arrow_schema(schema)
    for row in chain(rows, [None]):
        if held and (row is None or size > PIECE):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
        if row:
            held.append(row)
            size += sum(len(v) for v in row if isinstance(v, str))


def chat_windows(conversations: DataFrame, tokenizer: str, budget: int = 2048, history: int = 512,
                 part_turns: int = 256) -> DataFrame:
    """Conversations as windows of whole turns: ``text``, its ``tokens`` and the ``targets`` of the loss.

    ``read_turns`` gives the turns of a text back. ``targets`` are the places of assistant texts, in code
    points. The first ``repeated`` turns of a window stood in an earlier one and are no targets: the
    first system turn, and the latest turns of up to ``history`` tokens. A turn over the budget stays
    whole, in a window of its own behind the system turn. ``tokenizer`` is a definition file that the
    Spark driver can read; turns are counted one by one.

    Turns stand in the order of ``turn``, null first, then role and text, so repeated rows follow each
    other and all stay. Null roles and texts are empty; rows with a null ``conv_id`` form one
    conversation. Conversations of over ``part_turns`` turn numbers are dealt out in ``parts``. Windows
    are in the order of ``part`` and ``number``. Other columns are left out.
    """
    with open(tokenizer, encoding="utf-8") as f:
        definition = conversations.sparkSession.sparkContext.broadcast(f.read())
    rows = _parted(conversations, part_turns)
    schema = _schema(rows, "part long, parts long, number long, repeated long, tokens long, text string, "
                           "targets array<struct<start: long, length: long>>")

    def written(batches):
        for batch in slices(batches):
            turns = [text if text is None else write_turn(role, text) for _, role, text in _stream([batch], "old role text")]
            yield from zip(_stream([batch], "conv_id part parts"), batch.column("role").to_pylist(), turns,
                           [token_count(t or "", definition.value) for t in turns], batch.column("old").to_pylist())

    def made(batches):
        for _, group in groupby(written(batches), key=lambda row: row[0][:2]):
            first = next(group)
            turns = (row[1:] for row in chain([first], group) if row[2] is not None)
            for number, (held, repeated) in enumerate(windows(turns, budget, history)):
                targets, place = [], 0
                for i, turn in enumerate(held):
                    lead = turn.text.index("\n") + 1
                    if turn.role == "assistant" and i >= repeated:
                        targets.append((place + lead, len(turn.text) - lead - len(CLOSE)))
                    place += len(turn.text)
                yield (*first[0], number, repeated, sum(t.tokens for t in held), "".join(t.text for t in held),
                       [{"start": a, "length": n} for a, n in targets])

    return (rows.repartition("conv_id", "part").sortWithinPartitions("conv_id", "part", F.desc("parts"), "turn", "role", "text")
            .mapInArrow(lambda batches: _batches(made(batches), schema), schema))


def conversation_digests(found: DataFrame) -> DataFrame:
    """What the windows of ``chat_windows`` hold, read back from their texts: one row for each conversation.

    ``turns_sha256`` covers role, line break, text and line break of every turn, ``loss_sha256`` the
    texts under the loss. Repeated turns count once, ``formatted_chars`` counts all text. Only
    conversations of several parts are brought together; a digest reads them in order, in one task.
    """
    schema = _schema(found, "part long, number long, whole boolean, n_turns long, loss_chars long, formatted_chars long, "
                            "turns string, loss string")

    def told(batches):
        for conv, part, parts, number, repeated, text, targets in _stream(batches, "conv_id part parts number repeated text targets"):
            turns = read_turns(text)[repeated:]
            loss = "".join(unescape(text[t["start"]:t["start"] + t["length"]]) for t in targets)
            yield (conv, part, number, parts == 1, len(turns), len(loss), len(text),
                   "".join(f"{role}\n{said}\n" for role, said in turns), loss)

    def joined(rows):
        counts, digests = [0, 0, 0], (hashlib.sha256(), hashlib.sha256())
        for row in rows:
            counts = [a + b for a, b in zip(counts, row[4:7])]
            for digest, text in zip(digests, row[7:]):
                digest.update(text.encode())
        return (row[0], 0, 0, True, *counts, *(d.hexdigest() for d in digests))

    def near(batches):
        for key, rows in groupby(told(batches), key=itemgetter(0, 1, 3)):
            yield from [joined(rows)] if key[2] else rows

    def far(batches):
        for key, rows in groupby(_stream(batches, " ".join(schema.names)), key=itemgetter(0, 3)):
            yield from rows if key[1] else [joined(rows)]

    return (found.mapInArrow(lambda batches: _batches(near(batches), schema), schema)
            .repartition("conv_id").sortWithinPartitions("conv_id", "part", "number")
            .mapInArrow(lambda batches: _batches(far(batches), schema), schema)
            .select("conv_id", "n_turns", F.col("turns").alias("turns_sha256"), "loss_chars",
                    F.col("loss").alias("loss_sha256"), "formatted_chars"))
