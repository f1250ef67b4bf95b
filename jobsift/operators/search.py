"""Keyword search over bulletins: a term index on disk, and ranked answers from it.

The index holds one row per term and document with the term's frequency, sorted by term,
so a request reads only the row groups of its own terms. Scores are Okapi BM25.
"""

from __future__ import annotations

import re
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.operators.grouping import top_k_per_group

TERM = "[A-Za-z0-9]+"
#: Saturation of repeated terms, and how far long documents are discounted.
K1, B = 1.2, 0.75
#: Words of text whose index entries are sorted in one task and written to one file.
WORDS_PER_FILE = 1_000_000


def _term_counts(docs: DataFrame, key: str) -> DataFrame:
    """One row per document and distinct term of ``words``, counted within the row: no task holds the terms of many documents."""
    words, count = F.col("sorted"), F.size("sorted")
    # Each word beside the one before it; a last entry without a word marks the end. What stays begins a new word.
    beside = F.arrays_zip(words.alias("term"), F.concat(F.array(F.lit("")), words).alias("before"), F.sequence(F.lit(0), count).alias("at"))
    begins = F.filter(beside, lambda x: ~x["term"].eqNullSafe(x["before"]))
    runs = F.arrays_zip(F.col("begins").alias("this"), F.slice("begins", 2, F.size("begins")).alias("next"))
    ordered = docs.where(F.size("words") > 0).select(key, "length", F.sort_array(F.transform("words", F.lower)).alias("sorted"))
    found = ordered.select(key, "length", begins.alias("begins")).select(key, "length", F.explode(runs).alias("run")).where("run.next is not null")
    return found.select(key, "length", F.col("run.this.term").alias("term"), (F.col("run.next.at") - F.col("run.this.at")).cast("long").alias("frequency"))


def write_term_index(docs: DataFrame, folder: str, key: str = "path", text: str = "value") -> None:
    """Write the index of ``docs`` (one row per ``key``): term frequencies, and document count and length."""
    words = docs.select(key, F.regexp_extract_all(text, F.lit(TERM), 0).alias("words"))
    lengths = words.select(key, F.coalesce(F.size("words"), F.lit(0)).cast("long").alias("length"), "words")
    lengths.agg(F.count("*").alias("documents"), F.avg("length").alias("mean_length")).write.parquet(f"{folder}/totals")
    size = docs.sparkSession.read.parquet(f"{folder}/totals").select(F.col("documents") * F.col("mean_length")).first()[0] or 0
    # Ranges over term and document, so that a term found everywhere is split over files; more text gives more files, not larger ones.
    ranges = _term_counts(lengths, key).repartitionByRange(int(size // WORDS_PER_FILE) + 1, "term", key)
    ranges.sortWithinPartitions("term", key).write.parquet(f"{folder}/terms")


def search(spark: SparkSession, folder: str, requests: Sequence[str], key: str = "path", top: int = 20) -> DataFrame:
    """The ``top`` best documents for each request, ranked from 1, ties by ``key``; reads only the index."""
    asked = [(request, term) for request in dict.fromkeys(requests) for term in sorted(set(re.findall(TERM, request.lower())))]
    index = spark.read.parquet(f"{folder}/terms").where(F.col("term").isin(sorted({term for _, term in asked})))
    totals = spark.read.parquet(f"{folder}/totals")
    documents, mean_length = totals.select("documents").scalar(), totals.select("mean_length").scalar()
    having = index.groupBy("term").agg(F.count("*").alias("n"))
    weight = F.log(1 + (documents - F.col("n") + 0.5) / (F.col("n") + 0.5))
    weights = spark.createDataFrame(asked, "request string, term string").join(having, "term").select("request", "term", weight.alias("weight"))
    f = F.col("frequency")
    part = F.col("weight") * f * (K1 + 1) / (f + K1 * (1 - B + B * F.col("length") / mean_length))
    scores = index.join(F.broadcast(weights), "term").groupBy("request", key).agg(F.round(F.sum(part), 6).alias("score"))
    ranked = top_k_per_group(scores, ["request"], [F.desc("score"), F.asc(key)], top, salt_from=key)
    return ranked.select("request", "rank", key, "score")
