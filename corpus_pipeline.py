"""Turns raw documents into tokens for training, in five stages.

Each stage takes the documents that the one before it kept, and all but the last return the
same columns. Between stages the documents are written as Parquet to the shared folder, so a
failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.llm.decontaminate import decontaminate
from jobsift.llm.language import fit_language, keep_known_languages
from jobsift.llm.near_duplicates import one_of_each_group
from jobsift.llm.pieces import default_model, encode_texts, load_pieces
from jobsift.llm.repeats import remove_repeats
from jobsift.plans.tables import load, new_work_dir


#: Repeated passages of more words than this are cut. So many words are hardly ever shorter than the bytes.
PASSAGE_WORDS, PASSAGE_BYTES = 50, 230


def _counted(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, with n_chars (where there is one) counting the text as it is now."""
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return docs.select(*columns)


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leaves out documents without a letter, or in none of the languages that the labelled ones have."""
    return keep_known_languages(docs, fit_language(docs), least_score=0.4)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return one_of_each_group(docs)


def no_repeated_strings(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts passages of more than 50 words that occur more than once out of the texts."""
    return _counted(remove_repeats(docs, repeat_bytes=PASSAGE_BYTES, over_words=PASSAGE_WORDS), docs.columns)


def no_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts passages of the benchmark out of the texts."""
    return _counted(decontaminate(docs, load(spark, tables_dir, "benchmark")), docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Adds the SentencePiece ids of each text, and whether they decode to it."""
    return encode_texts(docs, load_pieces(default_model()))


STAGES = [
    ("language", known_languages),
    ("near_duplicates", one_of_near_duplicates),
    ("repeated_strings", no_repeated_strings),
    ("benchmark_passages", no_benchmark_passages),
    ("tokens", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents table and returns the last one's rows."""
    docs, folder = load(spark, tables_dir, "documents"), new_work_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES, 1):
        docs = stage(spark, docs, tables_dir)
        if number < len(STAGES):
            docs.write.parquet(f"{folder}/{number}-{name}")
            docs = spark.read.parquet(f"{folder}/{number}-{name}")
    return docs
