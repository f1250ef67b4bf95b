"""Groups documents whose word shingles are nearly the same.

One hash per shingle is dealt into bins, and the smallest of each bin is the signature
(one-permutation hashing); an empty bin borrows from a bin chosen by its own sequence of
random probes, the same for every document (optimal densification). Bands of the signature
are buckets. In a bucket, members are compared with one centre only, a star, so pairs grow
with members and not with their square. Candidates are confirmed on the full shingle sets.

A star alone could miss two members that are alike although neither is like the centre.
Buckets whose members still fall into different groups are therefore taken up again with
other centres, until each has one group or no member left to compare. Documents that no
other could match, for the shingles that only they have, are left out of that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.llm import words as W
from jobsift.llm.chunks import group_starts
from jobsift.llm.frames import col, free_name, id_type, settled
from jobsift.operators.similarity import connected_components
from jobsift.plans.tables import load

SHINGLE_WORDS = 5
#: With 32 bands of 5 bins, two documents of similarity 0.85 share no bucket once in 10^8 cases.
BANDS, BAND_BINS = 32, 5


def shingle_sets(found: W.Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of each distinct shingle, ascending. Texts of fewer words have one shingle, the whole."""
    hashes, whole = found.windows(size)
    doc = found.text_of_word()
    keys, docs = [hashes[whole]], [doc[whole]]
    counts = np.diff(found.at)
    for n in range(1, size):
        if len(short := np.flatnonzero(counts == n)):
            keys.append(found.windows(n)[0][found.at[short]])
            docs.append(short)
    key, doc = np.concatenate(keys), np.concatenate(docs)
    order = np.lexsort((key, doc))
    key, doc = key[order], doc[order]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (doc[1:] != doc[:-1])
    return doc[new], key[new]


def signatures(doc: np.ndarray, key: np.ndarray, texts: int, bins: int) -> np.ndarray:
    """A row of `bins` hashes for each text; rows of texts without shingles are 0."""
    place = doc * bins + (((key >> np.uint64(32)) * np.uint64(bins)) >> np.uint64(32)).astype(np.int64)
    first = group_starts(place)  # hashes ascend within a text, so the first of a bin is its smallest
    out = np.zeros(texts * bins, np.uint64)
    full = np.zeros(texts * bins, bool)
    out[place[first]], full[place[first]] = key[first], True
    some = np.repeat(full.reshape(texts, bins).any(axis=1), bins)
    empty, probe = np.flatnonzero(~full & some), 0
    while len(empty):
        probe += 1
        own = empty % bins
        other = empty - own + (W.mix(own.astype(np.uint64) << np.uint64(32) | np.uint64(probe)) % np.uint64(bins)).astype(np.int64)
        found = full[other]
        out[empty[found]] = out[other[found]]
        empty = empty[~found]
    return out.reshape(texts, bins)


def _sketches(docs: DataFrame, key: str, text: str, size: int, bands: int, band_bins: int, kind: str) -> DataFrame:
    """Per row: id, number of distinct shingles, 128-bit digest of their set, and its buckets."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = W.Splitter(W.CASELESS)
        for batch in batches:
            for found in splitter.split(batch.column(1)):
                n = len(found.at) - 1
                doc, keys = shingle_sets(found, size)
                digests = [np.zeros(n, np.uint64), np.zeros(n, np.uint64)]
                if len(doc):
                    at = group_starts(doc)
                    for k, digest in enumerate(digests):
                        digest[doc[at]] = np.add.reduceat(W.mix(keys + np.uint64(k + 1)), at)
                rows = signatures(doc, keys, n, bands * band_bins).reshape(n, bands, band_bins)
                buckets = np.tile(np.arange(bands, dtype=np.uint64), (n, 1))
                for k in range(band_bins):
                    buckets = W.mix(buckets * np.uint64(31) + rows[:, :, k])
                offsets = pa.array(np.arange(0, n * bands + 1, bands), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(found.first, n),
                        pa.array(np.bincount(doc, minlength=n), pa.int64()),
                        *(pa.array(d.view(np.int64)) for d in digests),
                        pa.ListArray.from_arrays(offsets, pa.array(buckets.ravel().view(np.int64))),
                    ],
                    ["id", "n_shingles", "digest_a", "digest_b", "buckets"],
                )

    rows = docs.select(col(key).cast(kind).alias("id"), col(text).alias("text"))
    return rows.mapInArrow(sketch, f"id {kind}, n_shingles bigint, digest_a bigint, digest_b bigint, buckets array<bigint>")


def _full_sets(docs: DataFrame, size: int, kind: str) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = W.Splitter(W.CASELESS)
        for batch in batches:
            for found in splitter.split(batch.column(1)):
                n = len(found.at) - 1
                doc, keys = shingle_sets(found, size)
                offsets = pa.array(np.searchsorted(doc, np.arange(n + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(found.first, n), pa.ListArray.from_arrays(offsets, pa.array(keys.view(np.int64)))], ["id", "shingles"])

    return docs.mapInArrow(cut, f"id {kind}, shingles array<bigint>")


def near_duplicate_groups(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    percent: int = 80,
    shingle_words: int = SHINGLE_WORDS,
    bands: int = BANDS,
    band_bins: int = BAND_BINS,
) -> DataFrame:
    """Per row: id, n_shingles, component_id (smallest id linked to it at any depth) and kept.

    Two documents are linked if 100 * shared shingles >= percent * shingles of either. Words are
    runs between white space, A-Z lower-cased; a text of fewer than `shingle_words` words is one
    shingle, and a null or empty one has none and is linked with nothing. Each row is judged by
    its own text, also where rows share an id. A row with a null id is linked by its text, and
    kept if no row with an id is in its group. Ids are whole numbers or text. Only id and text are read.
    """
    kind = id_type(docs, key)
    sketches = settled(_sketches(docs, key, text, shingle_words, bands, band_bins, kind))
    # Copies of one shingle set count once from here on.
    sets = settled(sketches.where("n_shingles > 0 and id is not null").groupBy("digest_a", "digest_b").agg(F.min("id").alias("node"), F.min("buckets").alias("buckets")))
    members = sets.select("node", F.explode("buckets").alias("bucket")).distinct()
    crowded = members.groupBy("bucket").count().where("count > 1").select("bucket")
    open_ = settled(members.join(crowded, "bucket"))
    texts = docs.select(col(key).cast(kind).alias("id"), col(text).alias("text"))
    shingles = settled(_full_sets(texts.join(open_.select(F.col("node").alias("id")).distinct(), "id", "left_semi"), shingle_words, kind))

    labels = sets.select("node", F.col("node").alias("component"))
    turn = 0
    while not (placed := settled(_undecided(open_, labels, turn))).isEmpty():
        links = settled(_confirmed(_star_pairs(placed), shingles, percent).select("group_a", "group_b").distinct())
        if not links.isEmpty():
            joined = connected_components(links, "group_a", "group_b").select(F.col("node").alias("component"), F.col("component").alias("joined"))
            labels = settled(labels.join(joined, "component", "left").select("node", F.coalesce("joined", "component").alias("component")))
        open_ = placed.where("not is_centre").drop("component", "is_centre")
        if turn == 0:
            reach = _reach(_undecided(open_, labels, turn), shingles, percent)
            open_ = settled(open_.select("bucket", "node").join(reach, "node").join(sets.select("node", "buckets"), "node"))
        turn += 1
    out = sketches.join(sets.join(labels, "node").select("digest_a", "digest_b", "component"), ["digest_a", "digest_b"], "left")
    component = F.coalesce("component", "id")
    return out.select(col("id").alias(key), "n_shingles", component.alias("component_id"), F.coalesce(F.col("id") == component, component.isNull()).alias("kept"))


def _reach(members: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """What each member can be linked with at all: its size, its own shingles and the largest partner.

    Shingles that no other undecided document has cannot be shared, so the rest bounds the
    similarity: a copy with many edits of its own is ruled out without comparing it.
    """
    nodes = members.select(F.col("node").alias("id")).distinct()
    sets = shingles.join(nodes, "id", "left_semi").select("id", F.size("shingles").alias("size"), "shingles")
    single = sets.select("id", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.count("*").alias("n"), F.min("id").alias("id")).where("n = 1")
    own = single.groupBy("id").agg(F.count("*").alias("own"))
    common = F.col("size") - F.col("own")
    facts = sets.select("id", "size").join(own, "id", "left").na.fill(0, ["own"])
    reach = F.floor(common * (100 + percent) / percent + 1e-6) - F.col("size")
    return facts.select(F.col("id").alias("node"), "size", reach.alias("reach"), "own")


def _undecided(members: DataFrame, labels: DataFrame, turn: int) -> DataFrame:
    """Members of buckets that still hold several groups, and whether each is a centre this time.

    The first centre of a bucket is its smallest id, so that most buckets of a group share it;
    the second is the document with the fewest shingles of its own, the likely origin of the
    copies. Members outside that document's group are then centres themselves, which decides
    every bucket.
    """
    if "reach" not in members.columns:
        members = members.selectExpr("bucket", "node", "0 size", "0 reach", "0 own", "array(bucket) buckets")
    smallest = members.groupBy("bucket").agg(F.min("size").alias("smallest"))
    placed = members.join(smallest, "bucket").where("reach >= smallest").drop("smallest").join(labels, "node")
    buckets = placed.groupBy("bucket").agg(
        F.min(F.struct("own", "node", "component")).alias("centre"), F.min("component").alias("least"), F.max("component").alias("most")
    )
    outside = F.col("component") != F.col("centre.component") if turn > 1 else F.lit(False)
    is_centre = (F.col("node") == F.col("centre.node")) | outside
    return placed.join(buckets.where("least < most"), "bucket").select(*placed.columns, is_centre.alias("is_centre"))


def _star_pairs(placed: DataFrame) -> DataFrame:
    """Each centre with the members of its bucket that are in another group, once for all buckets."""
    centres = placed.where("is_centre").selectExpr("bucket", "node a", "component group_a", "size size_a", "reach reach_a", "buckets buckets_a")
    others = placed.selectExpr("bucket", "node b", "component group_b", "size size_b", "reach reach_b", "buckets buckets_b", "is_centre")
    possible = (F.col("size_a") <= F.col("reach_b")) & (F.col("size_b") <= F.col("reach_a"))
    once = (F.col("a") < F.col("b")) | ~F.col("is_centre")
    first_shared = F.array_intersect("buckets_a", "buckets_b")[0] == F.col("bucket")
    return centres.join(others, "bucket").where((F.col("group_a") != F.col("group_b")) & possible & once & first_shared).select("a", "b", "group_a", "group_b").distinct()


def _confirmed(pairs: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """Pairs that are alike by their full shingle sets."""
    a, b = (shingles.select(F.col("id").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.join(b, "b").join(a, "a").where(100 * shared >= percent * (F.size("set_a") + F.size("set_b") - shared))


def one_of_each_group(docs: DataFrame, *, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The table with one document of each near-duplicate group: the one with the smallest id.

    A row that stands in the table several times, id and text alike, stays once. Columns stay.
    """
    groups = near_duplicate_groups(docs, key=key, text=text, **options)
    gone = groups.where("not kept").select(F.col(key).alias(free_name(docs, "gone"))).distinct()
    return docs.join(gone, col(key) == col(gone.columns[0]), "left_anti").dropDuplicates([key, text])


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: shingles, near-duplicate group at similarity 0.85, and whether it is the one to keep."""
    return near_duplicate_groups(load(spark, tables_dir, "documents"), percent=85)
