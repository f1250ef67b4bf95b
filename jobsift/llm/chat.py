"""Formats conversations for training as prefix trees.

Conversations that begin with the same turns share them: a pack holds the tree of its
conversations, every shared turn once, in depth-first order. Each turn carries its position
in its conversation and the stretches of the pack that it may attend to, its ancestors, so a
model reads every conversation as if it stood alone.

A turn is written `<|role|>`, line break, text, `<|end|>`, line break. Strings inside a text
that this or another common template would take for a mark get a backslash after their first
character, which reading takes out again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.llm.frames import col

#: A pack is closed once it has so many characters; a longer conversation has one of its own.
PACK_CHARS = 1 << 16
_MARKS = r"/?s>|/?INST\]|</?SYS>>|\|"
_MARK = re.compile(rf"([<\[])(\\*)({_MARKS})")
_ESCAPED = re.compile(rf"([<\[])\\(\\*)({_MARKS})")
_TURN = re.compile(r"<\|([^|]*)\|>\n(.*?)<\|end\|>\n", re.DOTALL)
_RANGE = "struct<start:int,end:int>"
PACKS = f"text string, turns array<struct<start:int,end:int,position:int,loss:{_RANGE},attends:array<{_RANGE}>>>, conversations array<struct<id:bigint,last_turn:int>>"


def escape(text: str) -> str:
    return _MARK.sub(r"\1\2\\\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def _write(role: str, text: str) -> tuple[str, int]:
    """A formatted turn, and how long its mark is."""
    mark = f"<|{role.replace('%', '%25').replace('|', '%7C')}|>\n"
    return f"{mark}{escape(text)}<|end|>\n", len(mark)


class _Pack:
    """The tree of some conversations that arrive in the order of their turns."""

    def __init__(self):
        self.parts: list[str] = []
        self.chars = 0
        self.turns: list[dict] = []
        self.conversations: list[dict] = []
        self.path: list[tuple[tuple[str, str], int]] = []  # turns of the last conversation, and their places

    def add(self, conversation: int | None, turns: list[tuple[str, str]], learn_from: str) -> None:
        shared = 0
        while shared < min(len(turns), len(self.path)) and self.path[shared][0] == turns[shared]:
            shared += 1
        del self.path[shared:]
        for role, text in turns[shared:]:
            above = self.turns[self.path[-1][1]] if self.path else None
            written, mark = _write(role, text)
            start, end = self.chars, self.chars + len(written)
            loss = {"start": start + mark, "end": end - len("<|end|>\n")} if role == learn_from else None
            attends = [*above["attends"], {"start": above["start"], "end": above["end"]}] if above else []
            # Neighbouring stretches are one.
            if len(attends) > 1 and attends[-2]["end"] == attends[-1]["start"]:
                attends[-2:] = [{"start": attends[-2]["start"], "end": attends[-1]["end"]}]
            position = above["position"] + above["end"] - above["start"] if above else 0
            self.path.append(((role, text), len(self.turns)))
            self.turns.append({"start": start, "end": end, "position": position, "loss": loss, "attends": attends})
            self.parts.append(written)
            self.chars = end
        self.conversations.append({"id": conversation, "last_turn": self.path[-1][1] if self.path else None})


def pack_conversations(turns: DataFrame, *, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", learn_from: str = "assistant", pack_chars: int = PACK_CHARS) -> DataFrame:
    """One row per pack: text, turns (place, position, loss range, what they attend to) and conversations (id, last turn).

    A conversation's rows are put in order of turn; rows that share a turn number follow by role
    and text, and all stay. Null roles and texts count as empty. Loss ranges cover the texts of
    the role `learn_from`, marks left out. Rows with a null id form one conversation. Other
    columns are not read. However many conversations share a beginning, they are dealt out over
    all tasks by their later turns and ids, and a pack stays near `pack_chars` characters.
    """
    empty = lambda c: F.coalesce(col(c).cast("string"), F.lit(""))
    rows = turns.select(col(key).cast("bigint").alias("id"), F.struct(col(turn).alias("turn"), empty(role).alias("role"), empty(text).alias("text")).alias("said"))
    whole = rows.groupBy("id").agg(F.array_sort(F.collect_list("said")).alias("said"))
    path = F.transform("said", lambda s: F.xxhash64(s["role"], s["text"]))
    ordered = whole.withColumn("path", path).repartitionByRange("path", "id").sortWithinPartitions("path", "id")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = _Pack()
        for batch in batches:
            for conversation, said in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                now.add(conversation, [(s["role"], s["text"]) for s in said], learn_from)
                if now.chars >= pack_chars or len(now.conversations) >= pack_chars:
                    yield _row(now)
                    now = _Pack()
        if now.conversations:
            yield _row(now)

    return ordered.select("id", "said").mapInArrow(pack, PACKS)


def _row(pack: _Pack) -> pa.RecordBatch:
    between = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    turn = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("position", pa.int32()), ("loss", between), ("attends", pa.list_(between))])
    conversation = pa.struct([("id", pa.int64()), ("last_turn", pa.int32())])
    return pa.RecordBatch.from_arrays(
        [pa.array(["".join(pack.parts)]), pa.array([pack.turns], pa.list_(turn)), pa.array([pack.conversations], pa.list_(conversation))], ["text", "turns", "conversations"]
    )


def read_conversations(packs: DataFrame) -> DataFrame:
    """Per conversation, from packs alone: id, turns (role, text), learned (texts under the loss ranges) and formatted text."""
    said = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                text, turns, out = row["text"], row["turns"], []
                by_start = {t["start"]: t for t in turns}
                for c in row["conversations"]:
                    last = turns[c["last_turn"]] if c["last_turn"] is not None else None
                    seen = [*last["attends"], last] if last else []
                    formatted = "".join(text[s["start"] : s["end"]] for s in seen)
                    learned = []
                    for s in seen:
                        at = s["start"]
                        while at < s["end"]:
                            if loss := by_start[at]["loss"]:
                                learned.append(unescape(text[loss["start"] : loss["end"]]))
                            at = by_start[at]["end"]
                    parts = [{"role": r.replace("%7C", "|").replace("%25", "%"), "text": unescape(t)} for r, t in _TURN.findall(formatted)]
                    out.append((c["id"], parts, learned, formatted))
                ids, parts, learned, formatted = zip(*out, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(parts, said), pa.array(learned, pa.list_(pa.string())), pa.array(formatted, pa.string())], ["id", "turns", "learned", "formatted"]
                )

    return packs.mapInArrow(read, "id bigint, turns array<struct<role:string,text:string>>, learned array<string>, formatted string")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Per conversation that was read back: counts and digests of its turns and of the texts to learn."""
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return conversations.select(
        F.col("id").alias("conv_id"),
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.length(learned).cast("bigint").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
