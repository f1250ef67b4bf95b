"""Language of texts by a small recurrent network over their bytes.

A gated recurrent unit reads a piece of text forwards, another one backwards; from both
states every byte gets a probability for each language, and a text's are the mean over all
its bytes. The network is trained here, by backpropagation through time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from jobsift.llm import words as W
from jobsift.llm.frames import col, free_name
from jobsift.plans.tables import load

#: Bytes read in one go; each piece starts with an empty state.
PIECE = 64
HIDDEN = 12
#: Pieces of labelled texts that the network is trained on, one from each text.
TRAINING_PIECES = 6000
UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")


@dataclass
class LanguageModel:
    languages: list[str]
    weights: dict[str, np.ndarray]  # name and direction, such as "update_forward"

    def label(self, pieces: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Sum over its bytes of each piece's language probabilities. pieces: a column each, 0 after its end."""
        logits = self.weights["bias"] + sum(_read(self.weights, pieces, sizes, way, keep=False) for way in ("forward", "backward"))
        logits -= logits.max(axis=2, keepdims=True)
        p = np.exp(logits)
        p /= p.sum(axis=2, keepdims=True)
        p[np.arange(len(pieces))[:, None] >= sizes] = 0
        return p.sum(axis=0)


def _logistic(x: np.ndarray) -> np.ndarray:
    x *= 0.5
    np.tanh(x, out=x)
    x *= 0.5
    x += 0.5
    return x


def _read(w: dict[str, np.ndarray], pieces: np.ndarray, sizes: np.ndarray, way: str, keep: bool):
    """What one direction adds to the logits of each place; with keep, also its states for training."""
    length, n = pieces.shape
    gates = [(w[f"{g}_{way}"], w[f"{g}_own_{way}"]) for g in ("update", "reset", "new")]
    out_of = w[f"out_{way}"]
    h = np.zeros((n, len(out_of)), np.float32)
    logits = np.empty((length, n, out_of.shape[1]), np.float32)
    kept = {}
    shortest = int(sizes.min(initial=length))
    for t in range(length) if way == "forward" else range(length - 1, -1, -1):
        update, reset = (_logistic(np.take(a, pieces[t], axis=0) + h @ b) for a, b in gates[:2])
        own = h @ gates[2][1]
        new = np.tanh(np.take(gates[2][0], pieces[t], axis=0) + reset * own)
        before = h
        h = before + update * (new - before)
        if t >= shortest:
            h *= (sizes > t)[:, None]
        logits[t] = h @ out_of
        if keep:
            kept[t] = (before, update, reset, own, new, h)
    return (logits, kept) if keep else logits


def _learn_back(w: dict[str, np.ndarray], kept: dict, pieces: np.ndarray, sizes: np.ndarray, d_logits: np.ndarray, way: str, grad: dict[str, np.ndarray]) -> None:
    """Adds one direction's gradients, going through its states from last to first."""
    d_h = np.zeros_like(kept[0][0])
    for t in reversed(list(kept)):
        before, update, reset, own, new, h = kept[t]
        grad[f"out_{way}"] += h.T @ d_logits[t]
        d_h = (d_h + d_logits[t] @ w[f"out_{way}"].T) * (sizes > t)[:, None]
        d_new = d_h * update * (1 - new**2)
        d_update = d_h * (new - before) * update * (1 - update)
        d_own = d_new * reset
        d_reset = d_new * own * reset * (1 - reset)
        d_h = d_h * (1 - update)
        for gate, by_byte, by_state in (("update", d_update, d_update), ("reset", d_reset, d_reset), ("new", d_new, d_own)):
            np.add.at(grad[f"{gate}_{way}"], pieces[t], by_byte)
            grad[f"{gate}_own_{way}"] += before.T @ by_state
            d_h += by_state @ w[f"{gate}_own_{way}"].T


def train(pieces: list[bytes], labels: list[str], *, hidden: int = HIDDEN, rounds: int = 12, batch: int = 256, rate: float = 0.02) -> LanguageModel:
    """Trains the network on labelled pieces of text. Without any, every text is of unknown language."""
    languages = sorted(set(labels))
    rng = np.random.default_rng(0)
    w: dict[str, np.ndarray] = {"bias": np.zeros(max(len(languages), 1), np.float32)}
    for way in ("forward", "backward"):
        for gate in ("update", "reset", "new"):
            w[f"{gate}_{way}"] = rng.normal(0, 0.3, (256, hidden)).astype(np.float32)
            w[f"{gate}_own_{way}"] = rng.normal(0, hidden**-0.5, (hidden, hidden)).astype(np.float32)
        w[f"out_{way}"] = rng.normal(0, 0.3, (hidden, len(w["bias"]))).astype(np.float32)
    data, sizes = lay_out(pieces)
    truth = np.array([languages.index(x) for x in labels], np.int64)
    mean, square, step = {k: np.zeros_like(v) for k, v in w.items()}, {k: np.zeros_like(v) for k, v in w.items()}, 0
    for done in range(rounds):
        order = rng.permutation(len(pieces))
        for at in range(0, len(order), batch):
            own = order[at : at + batch]
            x, size = data[:, own], sizes[own]
            (forward, kept_f), (backward, kept_b) = (_read(w, x, size, way, keep=True) for way in ("forward", "backward"))
            logits = w["bias"] + forward + backward
            p = np.exp(logits - logits.max(axis=2, keepdims=True))
            p /= p.sum(axis=2, keepdims=True)
            p[:, np.arange(len(own)), truth[own]] -= 1
            p *= (np.arange(len(x))[:, None] < size)[:, :, None] / np.float32(size.sum())
            grad = {k: np.zeros_like(v) for k, v in w.items()}
            grad["bias"] = p.sum(axis=(0, 1))
            _learn_back(w, kept_f, x, size, p, "forward", grad)
            _learn_back(w, kept_b, x, size, p, "backward", grad)
            step += 1
            speed = rate * (1 - done / rounds)
            for k, g in grad.items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                w[k] -= (speed * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return LanguageModel(languages, w)


def lay_out(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Pieces as columns of bytes, and their sizes."""
    rows = np.frombuffer(b"".join(p[:PIECE].ljust(PIECE, b"\0") for p in pieces), np.uint8).reshape(-1, PIECE)
    return np.ascontiguousarray(rows.T), np.array([min(len(p), PIECE) for p in pieces], np.int64)


def fit_language(docs: DataFrame, *, key: str = "doc_id", text: str = "text", lang: str = "lang", training_pieces: int = TRAINING_PIECES) -> LanguageModel:
    """Trains on one piece, from anywhere in the text, of a bounded number of labelled texts: those with the smallest hash of their id."""
    start = 1 + F.pmod(F.xxhash64(col(key), F.lit("place")), F.greatest(F.length(col(text)) - PIECE, F.lit(1)))
    known = docs.where(col(lang).isNotNull() & col(text).rlike(r"\p{L}"))
    rows = known.select(F.xxhash64(col(key)).alias("order"), col(lang).alias("lang"), F.substring(col(text), start.cast("int"), F.lit(PIECE)).alias("piece"))
    sample = _smallest(rows, docs.where(col(lang).isNotNull()).count(), training_pieces)
    return train([r.piece.encode() for r in sample], [r.lang for r in sample])


def _smallest(rows: DataFrame, about: int, size: int) -> list[Row]:
    """The first `size` of `about` rows by their hash `order`.

    Each partition sends its own first rows to the driver. Only hashes below a bound that about
    four times the wanted rows meet are looked at, so that this does not grow with the partitions;
    the bound is raised if too few rows are left.
    """
    share = 4 * size / max(about, 1)
    while True:
        low = rows.where(F.col("order") < int((share - 0.5) * 2**64)) if share < 1 else rows
        found = low.orderBy("order", "piece", "lang").limit(size).collect()
        if len(found) == size or share >= 1:
            return found
        share *= 4


def identify_language(docs: DataFrame, model: LanguageModel, *, text: str = "text", lang_pred: str = "lang_pred", score: str = "score") -> DataFrame:
    """Adds to each row the most likely language and its mean probability over all bytes of the text.

    Null texts and texts without a letter are "und" with score 0. A column that bears the name
    of an added one is replaced; only the text is looked at.
    """
    kept = [c for c in docs.columns if c.lower() not in (lang_pred.lower(), score.lower())]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = shared.value.languages
        for batch in batches:
            data, offsets = W.text_buffers(batch.column(text))
            for i, j in W.slices(offsets):
                here = batch.slice(i, j - i)
                lettered = np.array([t is not None and _LETTER.search(t) is not None for t in here.column(text).to_pylist()], bool) & bool(languages)
                chance = _chances(shared.value, data, offsets[i : j + 1])
                names = [languages[k] if ok else UNKNOWN for k, ok in zip(chance.argmax(axis=1), lettered, strict=True)]
                best = np.where(lettered, np.minimum(chance.max(axis=1), 1.0), 0.0)
                yield pa.RecordBatch.from_arrays([*(here.column(c) for c in kept), pa.array(names, pa.string()), pa.array(best)], [*kept, lang_pred, score])

    schema = docs.select(*map(col, kept)).schema.add(lang_pred, "string").add(score, "double")
    return docs.mapInArrow(label, schema)


def _chances(model: LanguageModel, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of mean language probabilities for each text."""
    counts = -(-np.diff(offsets) // PIECE)
    owner = np.repeat(np.arange(len(counts)), counts)
    starts = offsets[owner] + (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)) * PIECE
    sizes = np.minimum(offsets[owner + 1] - starts, PIECE) if len(owner) else starts
    total = np.zeros((len(counts), len(model.weights["bias"])))
    for whole in (np.flatnonzero(sizes == PIECE), np.flatnonzero(sizes < PIECE)):
        for at in range(0, len(whole), 4096):
            own = whole[at : at + 4096]
            places = np.minimum(starts[own] + np.arange(PIECE)[:, None], len(data) - 1)
            found = model.label(data[places], sizes[own])
            for k in range(total.shape[1]):
                total[:, k] += np.bincount(owner[own], found[:, k], minlength=len(counts))
    return total / np.maximum(np.diff(offsets), 1)[:, None]


def held_out(key: str = "doc_id") -> Column:
    """A fixed quarter of ids, never trained on."""
    return F.coalesce(F.crc32(col(key).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: predicted language and its probability, and whether the document was kept out of the training."""
    docs = load(spark, tables_dir, "documents")
    model = fit_language(docs.where(~held_out()))
    return identify_language(docs.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")


def keep_known_languages(docs: DataFrame, model: LanguageModel, *, text: str = "text", least_score: float = 0.5) -> DataFrame:
    """Rows whose text is mostly in one of the model's languages, their columns as they are."""
    name, score = free_name(docs, "lang_pred"), free_name(docs, "score")
    found = identify_language(docs, model, text=text, lang_pred=name, score=score)
    return found.where((col(name) != UNKNOWN) & (col(score) >= least_score)).drop(name, score)
