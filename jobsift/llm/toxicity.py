"""Severity grades of texts by a cumulative-link ordinal regression.

P(grade <= k) = logistic(threshold_k - weights . features): one set of weights for all
grades, and thresholds in ascending order. Features are sparse: which words, and which word
beginnings, a text has.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.llm import words as W
from jobsift.llm.frames import col
from jobsift.plans.tables import load

FEATURES = 1 << 20
BEGINNINGS = (4, 5, 6)
#: The model is fitted on so many labelled texts at most, those with the smallest hash of their id.
TRAINING_TEXTS = 8000
#: Features that enter the fit: those that tell the grades apart most clearly.
CHOSEN_FEATURES = 3000


def text_features(found: W.Words, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) of each distinct word and word beginning; only wanted features, if given."""
    doc = found.text_of_word()
    docs, keys = [doc], [found.hashes]
    size = found.ends - found.starts
    part = np.zeros(len(found.starts), np.uint64)
    last = len(found.data) - 1
    for k in range(max(BEGINNINGS)):
        letter = found.data[np.minimum(found.starts + k, last)] if last >= 0 else found.data
        part = W.mix(part + np.where((letter >= 65) & (letter <= 90), letter + 32, letter).astype(np.uint64) + np.uint64(1))
        if k + 1 in BEGINNINGS:
            docs.append(doc[size > k + 1])
            keys.append(part[size > k + 1])
    doc, feature = np.concatenate(docs), (np.concatenate(keys) % np.uint64(FEATURES)).astype(np.int64)
    if wanted is not None:
        doc, feature = doc[wanted[feature]], feature[wanted[feature]]
    pairs = np.unique(doc * FEATURES + feature)
    return pairs // FEATURES, pairs % FEATURES


@dataclass
class OrdinalModel:
    weights: np.ndarray  # one for each feature, mostly 0
    thresholds: np.ndarray  # ascending, one fewer than grades

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        """A row of grade probabilities for each score."""
        below = _logistic(self.thresholds[None, :] - scores[:, None])
        return np.diff(below, prepend=0.0, append=1.0, axis=1)

    def expected_grade(self, scores: np.ndarray) -> np.ndarray:
        return self.probabilities(scores) @ np.arange(len(self.thresholds) + 1)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def fit_ordinal(doc: np.ndarray, feature: np.ndarray, grade: np.ndarray, *, chosen: int = CHOSEN_FEATURES, steps: int = 300, decay: float = 1e-5) -> OrdinalModel:
    """Fits weights and thresholds to graded texts by gradient steps on the likelihood.

    Without graded texts, or with one grade only, every text gets the lowest known grade's probability.
    """
    n, grades = len(grade), int(grade.max(initial=0)) + 1
    weights = np.zeros(FEATURES)
    if n == 0 or grades == 1:
        return OrdinalModel(weights, np.full(max(grades - 1, 1), 20.0))
    # How far a feature's texts lie from the mean grade, in standard errors.
    count = np.bincount(feature, minlength=FEATURES)
    apart = np.bincount(feature, grade[doc] - grade.mean(), minlength=FEATURES) / np.sqrt(np.maximum(count, 5) * max(grade.var(), 1e-9))
    best = np.sort(np.argsort(-np.abs(apart), kind="stable")[:chosen])
    best = best[np.abs(apart[best]) > 3]
    place = np.full(FEATURES, -1)
    place[best] = np.arange(len(best))
    doc, own = doc[place[feature] >= 0], place[feature][place[feature] >= 0]
    share = np.clip(np.cumsum(np.bincount(grade, minlength=grades))[:-1] / n, 1e-3, 1 - 1e-3)
    values = np.concatenate((np.log(share / (1 - share)), np.zeros(len(best))))
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        cuts = np.maximum.accumulate(values[: grades - 1])
        w = values[grades - 1 :]
        score = np.bincount(doc, w[own], minlength=n)
        below = _logistic(np.concatenate(([-40.0], cuts, [40.0]))[None, :] - score[:, None])
        slope = below * (1 - below)
        rows = np.arange(n)
        p = np.maximum(below[rows, grade + 1] - below[rows, grade], 1e-9)
        up, down = slope[rows, grade + 1] / p, slope[rows, grade] / p
        of_cut = np.bincount(grade + 1, up, minlength=grades + 1) - np.bincount(grade, down, minlength=grades + 1)
        gradient = np.concatenate((-of_cut[1:grades], np.bincount(own, (up - down)[doc], minlength=len(best)))) / n
        gradient[grades - 1 :] += decay * w
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        values -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weights[best] = values[grades - 1 :]
    return OrdinalModel(weights, np.maximum.accumulate(values[: grades - 1]))


def fit_severity(docs: DataFrame, grades: DataFrame, *, key: str = "doc_id", text: str = "text", grade: str = "grade", training_texts: int = TRAINING_TEXTS) -> OrdinalModel:
    """Fits the model to a bounded sample of graded texts. Grades are whole numbers from 0; null ones are left out."""
    known = grades.where(col(grade).isNotNull()).orderBy(F.xxhash64(col(key)), col(key)).limit(training_texts)
    rows = docs.select(col(key).alias("id"), col(text).alias("text")).join(known.select(col(key).alias("id"), col(grade).cast("int").alias("grade")), "id")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = W.Splitter(W.ALPHANUMERIC)
        for batch in batches:
            for found in splitter.split(batch.column(1)):
                n = len(found.at) - 1
                doc, feature = text_features(found)
                offsets = pa.array(np.searchsorted(doc, np.arange(n + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(found.first, n), pa.ListArray.from_arrays(offsets, pa.array(feature, pa.int32()))], ["grade", "features"])

    table = rows.select("grade", "text").mapInArrow(cut, "grade int, features array<int>").toArrow()
    lists = table.column("features").combine_chunks()
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    doc = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
    return fit_ordinal(doc, lists.flatten().to_numpy().astype(np.int64), table.column("grade").to_numpy().astype(np.int64))


def grade_severity(docs: DataFrame, model: OrdinalModel, *, key: str = "doc_id", text: str = "text", flag_from: float = 0.2) -> DataFrame:
    """Per row: id, expected severity (0 to the highest grade) and whether it reaches `flag_from`.

    Null and empty texts have no features and get the grade of a text without any. Repeated
    rows get a row each. Only id and text are read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = W.Splitter(W.ALPHANUMERIC)
        wanted = shared.value.weights != 0
        for batch in batches:
            for found in splitter.split(batch.column(1)):
                n = len(found.at) - 1
                doc, feature = text_features(found, wanted)
                severity = shared.value.expected_grade(np.bincount(doc, shared.value.weights[feature], minlength=n))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(found.first, n), pa.array(severity), pa.array(severity >= flag_from)], [key, "severity", "toxic"])

    rows = docs.select(col(key), col(text))
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(score, f"`{key}` {kind}, severity double, toxic boolean")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: expected severity of toxic language, learned from the labelled documents."""
    docs = load(spark, tables_dir, "documents")
    model = fit_severity(docs, load(spark, tables_dir, "labels").select("doc_id", F.col("toxic").alias("grade")))
    return grade_severity(docs, model)
