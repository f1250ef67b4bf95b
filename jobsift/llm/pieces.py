"""Encodes texts into SentencePiece ids and back, without loss.

An Aho-Corasick automaton over all pieces reads a text once. At each position it reports
every piece that ends there, longest first, and the best score up to that position is the
best among them (Viterbi). Characters without a piece become the pieces of their bytes.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobsift.llm import words as W
from jobsift.llm.frames import col, field
from jobsift.plans.tables import load

SPACE = "▁"  # how pieces write a space
#: Stretches of text whose encoding a task remembers, about 200 bytes each, and their characters together.
REMEMBERED, REMEMBERED_CHARS = 200_000, 8_000_000


@dataclass
class Pieces:
    """Text pieces with log probabilities, and the ids of the 256 byte pieces."""

    texts: dict[str, tuple[int, float]]
    bytes: list[int]

    def bytes_by_id(self) -> list[bytes]:
        """What each id stands for in a text."""
        out = [b""] * (1 + max(*self.bytes, *(i for i, _ in self.texts.values())))
        for text, (i, _) in self.texts.items():
            out[i] = text.replace(SPACE, " ").encode()
        for byte, i in enumerate(self.bytes):
            out[i] = bytes([byte])
        return out


def load_pieces(model_file: str) -> Pieces:
    """Pieces of a SentencePiece model with byte pieces.

    Scores are used as they are if they are log probabilities. The scores of a merge-based
    model only rank its pieces; they become log probabilities by Zipf's law.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    scores = [model.get_score(i) for i in plain]
    if all(float(s).is_integer() for s in scores):
        total = math.log(sum(1 / (2.7 - s) for s in scores))
        scores = [-math.log(2.7 - s) - total for s in scores]
    return Pieces({model.id_to_piece(i): (i, s) for i, s in zip(plain, scores, strict=True)}, [i for i in ids if model.is_byte(i)])


class Encoder:
    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self.automaton = ahocorasick.Automaton()
        for text, (i, score) in pieces.texts.items():
            self.automaton.add_word(text, (len(text), i, score))
        self.automaton.make_automaton()
        self.missing = min((s for _, s in pieces.texts.values()), default=0.0) - 10  # for each byte of a character without a piece
        # No piece goes on after one of these, so what they begin can be encoded by itself.
        inner = "".join(t.lstrip(SPACE) for t in pieces.texts)
        breaks = "" if SPACE in inner else " "
        breaks += "" if "\n" in inner else "\n"
        self.stretch = re.compile(f" +[^{breaks}]*|[^ ][^{breaks}]*" if " " in breaks else r"(?s).+")
        self.known: dict[str, int] = {}
        self.forget()

    def forget(self) -> None:
        self.known.clear()
        self.chars = 0
        self.ids, self.starts, self.sizes = array("i"), array("q"), array("q")

    def encode_stretch(self, text: str) -> list[int]:
        """Ids of the pieces with the greatest total score; of equal ones, the longer last piece wins."""
        plain = text.replace(SPACE, "\0" if "\0" not in self.pieces.texts else "\1").replace(" ", SPACE)
        best, step = [0.0] + [-math.inf] * len(text), [(0, 0)] * (len(text) + 1)
        ending: list[list[tuple[int, int, float]]] = [[] for _ in text]
        for end, piece in self.automaton.iter(plain):
            ending[end].append(piece)
        for at, found in enumerate(ending, 1):
            for size, i, score in found:
                if (total := best[at - size] + score) > best[at]:
                    best[at], step[at] = total, (size, i)
            if not found or found[-1][0] > 1:
                total = best[at - 1] + self.missing * len(text[at - 1].encode())
                if total > best[at]:
                    best[at], step[at] = total, (1, -1)
        ids, at = [], len(text)
        while at:
            size, i = step[at]
            ids += [i] if i >= 0 else [self.pieces.bytes[b] for b in reversed(text[at - 1].encode())]
            at -= size
        return ids[::-1]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text begins. As usual for such pieces, a space goes before each text."""
        if len(self.known) > REMEMBERED or self.chars > REMEMBERED_CHARS:
            self.forget()
        stretches: list[str] = []
        at = [0]
        for text in texts:
            stretches += self.stretch.findall(f" {text}") if text else []
            at.append(len(stretches))
        for s in set(stretches).difference(self.known):
            self.known[s] = len(self.starts)
            self.chars += len(s)
            found = self.encode_stretch(s)
            self.starts.append(len(self.ids))
            self.sizes.append(len(found))
            self.ids.extend(found)
        which = np.fromiter(map(self.known.__getitem__, stretches), np.int64, len(stretches))
        places, text_at = _spread(np.frombuffer(self.starts, np.int64)[which], np.frombuffer(self.sizes, np.int64)[which])
        return np.frombuffer(self.ids, np.int32)[places], text_at[at]


def _spread(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every place of the ranges, one range after another, and where each range begins in that row."""
    at = np.concatenate(([0], np.cumsum(sizes)))
    return np.repeat(starts - at[:-1], sizes) + np.arange(at[-1]), at


class Decoder:
    def __init__(self, pieces: Pieces):
        parts = pieces.bytes_by_id()
        self.sizes = np.array([len(p) for p in parts], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(parts), np.uint8)

    def decode(self, ids: np.ndarray, text_at: np.ndarray) -> pa.Array:
        """The texts, without the space that went before each."""
        places, at = _spread(self.starts[ids], self.sizes[ids])
        at = at[text_at]
        filled = np.diff(at) > 0
        keep = np.ones(len(places), bool)
        keep[at[:-1][filled]] = False
        offsets = at - np.concatenate(([0], np.cumsum(filled)))
        return pa.Array.from_buffers(pa.string(), len(filled), [None, pa.py_buffer(offsets.astype(np.int32).tobytes()), pa.py_buffer(self.data[places[keep]].tobytes())])


def encode_texts(docs: DataFrame, pieces: Pieces, *, text: str = "text", check: bool = True) -> DataFrame:
    """Adds to each row: tokens (ids), n_tokens and, with check, whether decoding them gives the text back.

    Null and empty texts have no tokens; the check is null for a null text. Every other text
    comes back character for character. Columns that bear the name of an added one are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)
    kept = [c for c in docs.columns if c.lower() not in ("tokens", "n_tokens", "restored")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = Encoder(shared.value), Decoder(shared.value)
        for batch in batches:
            texts = batch.column(text)
            for i, j in W.slices(W.text_buffers(texts)[1]):
                here = batch.slice(i, j - i)
                own = here.column(text)
                ids, at = encoder.encode(own.to_pylist())
                added = [pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids)), pa.array(np.diff(at), pa.int64())]
                if check:
                    added.append(pc.equal(own, decoder.decode(ids, at).cast(own.type)))
                yield pa.RecordBatch.from_arrays([*(here.column(c) for c in kept), *added], [*kept, "tokens", "n_tokens", "restored"][: len(kept) + len(added)])

    schema = T.StructType([*(docs.schema[c] for c in kept), field("tokens", "array<int>"), field("n_tokens", "bigint"), *([field("restored", "boolean")] if check else [])])
    return docs.mapInArrow(encode, schema)


def decode_texts(rows: DataFrame, pieces: Pieces, *, tokens: str = "tokens", text: str = "text") -> DataFrame:
    """Adds to each row the text that its ids stand for; null tokens give a null text."""
    shared = rows.sparkSession.sparkContext.broadcast(pieces)
    kept = [c for c in rows.columns if c.lower() != text.lower()]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(shared.value)
        for batch in batches:
            lists = batch.column(tokens)
            at = np.concatenate(([0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))))
            found = pc.if_else(lists.is_valid(), decoder.decode(lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64), at), None)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), found], [*kept, text])

    return rows.mapInArrow(decode, T.StructType([*(rows.schema[c] for c in kept), field(text, "string")]))


def document_pieces(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Per document: its SentencePiece ids, and whether they decode to the text. The model is the one in TOKENIZER_DIR unless given."""
    docs = load(spark, tables_dir, "documents").select(col("doc_id"), F.col("text"))
    return encode_texts(docs, load_pieces(model_file or default_model())).drop("text")


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
