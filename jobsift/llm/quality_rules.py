"""Judges documents by quality rules that are evaluated once and combined later.

One scan measures each text, tests every rule and stores the measurements together with one
bit per rule: the ledger. A policy is a set of rules. Which documents a policy keeps, and what
it would keep without one of its rules, follows from the stored bits alone, so a new policy
needs no text again.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobsift.llm import words as W
from jobsift.llm.frames import col, field, without
from jobsift.plans.tables import load, new_work_dir

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3
#: What fails a text, by name. The place of a rule is its bit in stored ledgers: add new ones at the end.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 15 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
}


@dataclass(frozen=True)
class Policy:
    """A version's name and the rules that remove a document."""

    version: str
    rules: tuple[str, ...]

    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in set(self.rules))


BASE = Policy("base", ("few_words", "repeated_words"))
CURRENT = Policy("1", tuple(RULES))


def measure(found: W.Words, lines: W.Words) -> list[np.ndarray]:
    """The measurements of each text, in the order of MEASURES."""
    n = len(found.at) - 1
    text_of_byte = np.repeat(np.arange(n), np.diff(found.text_at))
    first_of_char = np.concatenate(([0], np.cumsum((found.data & 0xC0) != 0x80)))
    chars = first_of_char[found.ends] - first_of_char[found.starts]
    symbols = np.isin(np.arange(256), np.frombuffer(SYMBOLS.encode(), np.uint8))[found.data]

    words_before = np.searchsorted(found.starts, np.stack((lines.starts, lines.ends)))
    with_word = words_before[0] < words_before[1]
    line_text, line_hash = lines.text_of_word()[with_word], lines.hashes[with_word]

    windows, whole = found.windows(REPEAT_WINDOW)
    places = np.flatnonzero(whole)
    again = np.unique(_repeats(found.text_of_word()[places], windows[places]))
    repeated = W.covered(places[again], REPEAT_WINDOW, len(found.hashes))

    count = lambda texts: np.bincount(texts, minlength=n)
    return [
        np.diff(found.at),
        np.bincount(found.text_of_word(), weights=chars, minlength=n).astype(np.int64),
        count(text_of_byte[symbols]),
        count(line_text),
        count(line_text[_repeats(line_text, line_hash)[1]]),
        count(found.text_of_word()[repeated]),
    ]


def _repeats(text: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of neighbours, among the places of one text with one key."""
    both = W.mix(text.astype(np.uint64)) ^ key
    order = np.argsort(both)
    same = both[order[1:]] == both[order[:-1]]
    return order[:-1][same], order[1:][same]


def rule_ledger(docs: DataFrame, *, text: str = "text") -> DataFrame:
    """The table with the measurements of each text and `failed`, a bit for each rule that it fails, in place of the text.

    A null, empty or blank text has no words and fails `few_words` alone. Each row is judged by
    itself, so repeated rows get equal entries. Words are runs between white space; lines end
    at \\n, and one without a word doesn't count. Columns that bear the name of an added one are replaced.
    """
    kept = without(docs, text, *MEASURES, "failed")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter, liner = W.Splitter(W.VERBATIM), W.Splitter(W.LINES)
        for batch in batches:
            for found in splitter.split(batch.column(len(kept))):
                rows = batch.slice(found.first, len(found.at) - 1)
                measures = measure(found, liner.words(found.data, found.text_at))
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], *(pa.array(m, pa.int64()) for m in measures)], [*kept, *MEASURES])

    rows = docs.select(*map(col, kept), col(text).alias("text"))
    measured = rows.mapInArrow(scan, T.StructType([*(docs.schema[c] for c in kept), *(field(m, "bigint") for m in MEASURES)]))
    bits = [F.when(F.expr(rule), F.lit(1 << bit)).otherwise(0).cast("bigint") for bit, rule in enumerate(RULES.values())]
    return measured.withColumn("failed", sum(bits[1:], bits[0]))


def fails(policy: Policy) -> Column:
    """Whether a policy removes a row of a ledger."""
    return F.col("failed").bitwiseAND(F.lit(policy.mask())) != 0


def ablations(ledger: DataFrame, policies: Sequence[Policy]) -> DataFrame:
    """Per policy and rule of it: documents, how many the policy removes, how many fail the rule, and how many fail no other.

    The last number is what the policy would keep without the rule. Documents are first counted
    by their bits, so what follows has at most one row for each combination of failures.
    """
    combinations = ledger.groupBy("failed").agg(F.count("*").alias("n"))
    asked = [F.struct(F.lit(p.version).alias("version"), F.lit(p.mask()).alias("mask"), F.lit(r).alias("rule"), F.lit(Policy("", (r,)).mask()).alias("bit")) for p in policies for r in dict.fromkeys(p.rules)]
    each = combinations.select("failed", "n", F.inline(F.array(*asked)))
    number = lambda condition: F.coalesce(F.sum(F.when(F.expr(condition), F.col("n"))), F.lit(0))
    return each.groupBy("version", "rule").agg(
        F.sum("n").alias("documents"),
        number("failed & mask != 0").alias("removed"),
        number("failed & bit != 0").alias("failing"),
        number("failed & mask = bit").alias("failing_only_this"),
    )


def document_quality(spark: SparkSession, tables_dir: str, policy: Policy = CURRENT) -> DataFrame:
    """Per document: its measurements, whether it fails the base rules, and whether the policy keeps it."""
    folder = new_work_dir(spark, "rule-ledger")
    rule_ledger(load(spark, tables_dir, "documents").select("doc_id", "text")).write.parquet(folder)
    ledger = spark.read.parquet(folder)
    return ledger.select("doc_id", *MEASURES, "failed", fails(BASE).alias("base_failed"), (~fails(BASE) & ~fails(policy)).alias("kept"))
