"""Groups spelling variants: words that differ in one character from a much more frequent one.

Words are found through an index of grams of variable length. A short gram that many words
have is extended by the characters that follow it, until it is rare or has `LONGEST`
characters; so each place of a word begins one gram. An edit changes only the grams that cover
its place. The most that one edit can change bounds how many of a word's rarest grams have to
be looked up: two words that are one edit apart share a gram among these, at the same distance
from their beginning or from their end. Words found this way are compared in full.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.llm.frames import col, settled

RUN = re.compile("[A-Za-zÀ-ÿ]+")
#: Words have more characters than the longest gram, so that one edit leaves at least one gram as it was.
SHORTEST, LONGEST = 2, 5
MIN_CHARS = LONGEST + 1
END = "$"  # stands behind a word; no letter
#: Grams in more places than this are extended...
RARE = 20
#: ...and also in more than one of so many places, which bounds the grams that are sent to all tasks.
PLACES = 100_000
#: Different words that a task counts before it passes them on.
COUNTED = 500_000


def word_counts(docs: DataFrame, *, text: str = "text", min_chars: int = MIN_CHARS, min_times: int = 5) -> DataFrame:
    """word and n, its occurrences in all texts: runs of Latin letters, A-Z lower-cased. Null texts have none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            words = [w for w in counts if len(w) >= min_chars]
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([counts[w] for w in words], pa.int64())], ["word", "n"])

        for batch in batches:
            for value in batch.column(0):
                if value.is_valid:
                    counts.update(RUN.findall(value.as_py().encode().lower().decode()))
                if len(counts) > COUNTED:
                    yield counted()
                    counts.clear()
        yield counted()

    return docs.select(col(text)).mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_times)


def frequent_grams(words: DataFrame, rare: int = RARE, places: int = PLACES) -> frozenset[str]:
    """Grams below the greatest length that have to be extended. At most `places` of each length are frequent."""
    ended = F.concat("word", F.lit(END * (LONGEST - 1)))
    grams = lambda size: F.transform(F.sequence(F.lit(1), F.char_length("word")), lambda at: F.substring(ended, at, F.lit(size)))
    found = words.select(F.explode(F.concat(*(grams(size) for size in range(SHORTEST, LONGEST)))).alias("gram")).groupBy("gram").count()
    total = words.agg(F.coalesce(F.sum(F.char_length("word")), F.lit(0))).first()[0]
    return frozenset(found.where(F.col("count") > max(rare, total // places)).select("gram").toArrow().column(0).to_pylist())


def variable_grams(word: str, frequent: frozenset[str]) -> list[str]:
    """The gram that begins at each character of the word."""
    ended = word + END * (LONGEST - 1)
    out = []
    for at in range(len(word)):
        size = SHORTEST
        while size < LONGEST and ended[at : at + size] in frequent:
            size += 1
        out.append(ended[at : at + size])
    return out


def affected_grams(grams: list[str]) -> int:
    """The most grams that cover one character: one edit changes no more."""
    return max(sum(at + len(grams[at]) > place for at in range(max(0, place - LONGEST + 1), place + 1)) for place in range(len(grams)))


def _index(words: DataFrame, frequent: frozenset[str]) -> DataFrame:
    """Each word with its grams, their places, and how many of the rarest have to be looked up."""
    shared = words.sparkSession.sparkContext.broadcast(frequent)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [variable_grams(w, shared.value) for w in batch.column(0).to_pylist()]
            rows = [(n, gram, at, affected_grams(grams) + 1) for n, grams in enumerate(found) for at, gram in enumerate(grams)]
            which, gram, at, needed = zip(*rows) if rows else ((),) * 4
            kept = batch.take(pa.array(which, pa.int32()))
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(gram, pa.string()), pa.array(at, pa.int32()), pa.array(needed, pa.int32())], ["word", "n", "gram", "at", "needed"])

    return words.select("word", "n").mapInArrow(cut, "word string, n bigint, gram string, at int, needed int")


def near_words(words: DataFrame) -> DataFrame:
    """word, near and near_n: all words (of `word`, n; more than LONGEST characters) that are exactly one edit apart, both ways round.

    An edit inserts, deletes or replaces one character. Words may stand in the table once only.
    """
    index = settled(_index(words, frequent_grams(words)))
    order = F.array_sort(F.collect_list(F.struct("times", "gram", "at")))
    times = index.groupBy("gram").agg(F.count("*").alias("times"))
    rarest = index.join(times, "gram").groupBy("word", "n").agg(F.slice(order, F.lit(1), F.first("needed")).alias("grams"))
    each = rarest.select("word", "n", F.char_length("word").alias("size"), F.explode("grams").alias("g"))
    # The place of a gram before the edit counts from the beginning, behind it from the end (below 0).
    lists = settled(each.select("word", "n", "size", "g.gram", F.explode(F.array(F.col("g.at"), F.col("g.at") - F.col("size"))).alias("at")))
    a, b = (lists.select("gram", "at", *(F.col(c).alias(f"{c}_{x}") for c in ("word", "n", "size"))) for x in "ab")
    alike = (F.col("word_a") < F.col("word_b")) & (F.abs(F.col("size_a") - F.col("size_b")) <= 1) & (F.levenshtein("word_a", "word_b", 1) == 1)
    pairs = a.join(b, ["gram", "at"]).where(alike).select("word_a", "n_a", "word_b", "n_b").distinct()
    ways = F.array(*(F.struct(F.col(f"word_{x}").alias("word"), F.col(f"word_{y}").alias("near"), F.col(f"n_{y}").alias("near_n")) for x, y in ("ab", "ba")))
    return pairs.select(F.inline(ways))


def spelling_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """Per word: n, n_near (words one edit away), form, form_n and root.

    The form is the most frequent near word (of equal ones, the first in code-point order), if it
    is at least `times` as frequent; else null. The root is reached by going from form to form; it
    is the word itself if it has no form.
    """
    words = settled(words)
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    form_n = -F.col("best.less")
    usual = form_n >= times * F.col("n")
    found = settled(words.join(near, "word", "left").select("word", F.when(usual, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, form_n).alias("form_n")))
    roots = _roots(found.where("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(forms: DataFrame) -> DataFrame:
    """Where the forms lead to. Each turn doubles the steps taken; as counts multiply with each step, few turns are needed."""
    roots = settled(forms)
    while True:
        beyond = roots.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        further = settled(roots.join(beyond, "root").select("word", "beyond"))
        if further.isEmpty():
            return roots
        roots = settled(roots.join(further, "word", "left").select("word", F.coalesce("beyond", "root").alias("root")))
