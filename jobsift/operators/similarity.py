"""Near-duplicate bulletins: exact Jaccard similarity of word 5-shingles, and families of copies.

Pairs are found with a prefix-filtered set-similarity join (the MapReduce method of
Vernica, Carey and Li, SIGMOD 2010), which never misses a pair at or above the
threshold and never compares all pairs:

1. Each text becomes its set of 5-word shingles, each fingerprinted with a 64-bit hash
   (two different shingles of one pair collide with probability below 1e-10).
2. Shingles are ordered globally from rarest to most common. Two sets with Jaccard
   similarity >= t must share one of the first ``|S| - ceil(t*|S|) + 1`` shingles of
   each set in that order (the prefix), so only sets sharing a prefix shingle become
   candidates, and prefixes hold the rarest shingles, which few texts share.
3. Candidates that pass the size filter (``|A| >= t*|B|``) are verified on their full
   fingerprint sets, so the reported similarity is the pair's true Jaccard value.

Texts with equal sets are compared as one. Their copies are added back at the end: as pairs
where pairs are asked for, and as members of a family without any pairing.

Families are connected components of the links at or above a threshold, computed by
iterated min-label propagation, each round written to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.functions.text import flatten
from jobsift.plans.tables import shared_dir, stored

SHINGLE_WORDS = 5
#: Tasks that share the pairs between the copies of one text.
COPY_PARTS = 16


def shingle_sets(docs: DataFrame, text: str = "value", key: str = "path", n: int = SHINGLE_WORDS) -> DataFrame:
    """``key``, ``shingles``: distinct n-word shingles of the lower-cased flat text (empty under n words).

    Shingles are built by zipping ``n`` shifted slices of the word array, so the word
    array is referenced only outside lambdas, where Spark computes it once per row.
    """
    words = F.regexp_extract_all(F.lower(flatten(F.col(text))), F.lit(r"(?U)\S+"), 0)
    w = F.col("_w")
    count = F.greatest(F.size(w) - (n - 1), F.lit(0))
    shifted = F.arrays_zip(*[F.slice(w, k + 1, count).alias(f"w{k}") for k in range(n)])
    joined = F.transform(shifted, lambda s: F.concat_ws(" ", *[s[f"w{k}"] for k in range(n)]))
    # Texts under n words get an empty set (never a candidate). No filter follows: Spark
    # would push it below this projection and evaluate the shingling twice.
    return docs.select(key, words.alias("_w")).select(key, F.array_distinct(joined).alias("shingles"))


def _fingerprints(sets: DataFrame, key: str) -> DataFrame:
    """``key``, ``fp`` (sorted fingerprints of the shingles) and ``set``, which is equal for equal sets; without empty sets.

    Candidate search, verification and membership all start from here, so the rows are written once to the
    shared checkpoint folder instead of re-reading and re-shingling every text.
    """
    shared_dir(sets.sparkSession)
    prints = sets.select(key, F.array_sort(F.array_distinct(F.transform("shingles", lambda s: F.xxhash64(s)))).alias("fp"))
    return prints.select(key, "fp", F.xxhash64("fp").alias("set")).checkpoint().where(F.size("fp") > 0)


def _similar_sets(prints: DataFrame, threshold: float) -> DataFrame:
    """``set_a``, ``set_b``, ``similarity`` of different sets with Jaccard similarity >= ``threshold``, each pair once.

    Exact copies of a text count as one set here, however many there are.
    """
    tokens = prints.select("set", F.size("fp").alias("n"), F.explode("fp").alias("tok"))
    # Shingles of a single text come first in the order and lead to no other text: they only shorten the prefix.
    shared = tokens.groupBy("tok").agg(F.count("*").alias("df")).where("df > 1")
    alone = F.col("n") - F.size("_shared")
    prefix_len = (F.col("n") - F.ceil(F.col("n") * F.lit(threshold)) + 1 - alone).cast("int")
    prefixes = (
        tokens.join(shared, "tok")
        .groupBy("set", "n")
        .agg(F.sort_array(F.collect_set(F.struct("df", "tok"))).alias("_shared"))
        .select("set", "n", F.explode(F.slice("_shared", 1, F.greatest(prefix_len, F.lit(0)))).alias("_p"))
        .select("set", "n", F.col("_p.tok").alias("tok"))
    )
    a = prefixes.select(F.col("set").alias("set_a"), F.col("n").alias("n_a"), "tok")
    b = prefixes.select(F.col("set").alias("set_b"), F.col("n").alias("n_b"), "tok")
    size_ok = F.least("n_a", "n_b") >= F.lit(threshold) * F.greatest("n_a", "n_b")
    candidates = a.join(b, "tok").where((F.col("set_a") < F.col("set_b")) & size_ok).select("set_a", "set_b").distinct()
    distinct = prints.select("set", "fp").dropDuplicates(["set"])
    inter = F.size(F.array_intersect("f_a", "f_b"))
    union = F.size("f_a") + F.size("f_b") - inter
    return (
        candidates.join(distinct.toDF("set_a", "f_a"), "set_a")
        .join(distinct.toDF("set_b", "f_b"), "set_b")
        .select("set_a", "set_b", (inter / union).cast("double").alias("similarity"))
        .where(F.col("similarity") >= threshold)
    )


def similar_pairs(sets: DataFrame, threshold: float, key: str = "path") -> DataFrame:
    """All pairs (``a < b``) with Jaccard similarity >= ``threshold``: ``path_a, path_b, similarity``."""
    prints = _fingerprints(sets, key)
    members = prints.select("set", key)
    copies = members.groupBy("set").count().where("count > 1").select(F.col("set").alias("set_a"), F.col("set").alias("set_b"), F.lit(1.0).alias("similarity"))
    # A text with very many copies has its pairs made in several tasks.
    part = F.pmod(F.xxhash64(key), F.lit(COPY_PARTS))
    first = members.select(F.col("set").alias("set_a"), F.col(key).alias("a"))
    second = members.select(F.col("set").alias("set_b"), F.col(key).alias("b"), part.alias("part"))
    parts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(COPY_PARTS - 1).cast("long"))).alias("part")
    return (
        _similar_sets(prints, threshold).unionByName(copies)
        .join(first, "set_a")
        .select("*", parts)
        .join(second, ["set_b", "part"])
        .where((F.col("set_a") != F.col("set_b")) | (F.col("a") < F.col("b")))
        .select(F.least("a", "b").alias("path_a"), F.greatest("a", "b").alias("path_b"), "similarity")
    )


def connected_components(edges: DataFrame, src: str = "path_a", dst: str = "path_b") -> DataFrame:
    """``node, component`` for every node with an edge; component = smallest node of its component.

    Each round gives every node the smallest label among itself and its neighbours and
    then jumps each label to its own label's label; rounds repeat until no label changes.
    Each round's labels are written to the shared folder.
    """
    und = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).union(edges.select(F.col(dst).alias("u"), F.col(src).alias("v")))
    und = stored(und.distinct())
    labels = stored(und.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("label")).withColumnRenamed("u", "node"))
    while True:
        neighbour_min = und.join(labels.withColumnRenamed("node", "v"), "v").groupBy("u").agg(F.min("label").alias("m"))
        stepped = labels.join(neighbour_min.withColumnRenamed("u", "node"), "node").select(
            "node", F.least("label", "m").alias("label"), F.col("label").alias("old")
        )
        jumped = stored(
            stepped.alias("s")
            .join(stepped.select(F.col("node").alias("l"), F.col("label").alias("ll")).alias("j"), F.col("s.label") == F.col("j.l"), "left")
            .select("node", F.least("label", F.coalesce("ll", "label")).alias("label"), "old")
        )
        changed = jumped.where(F.col("label") != F.col("old")).limit(1).count()
        labels = jumped.select("node", "label")
        if changed == 0:
            return labels.withColumnRenamed("label", "component")


def near_duplicate_families(sets: DataFrame, threshold: float, key: str = "path") -> DataFrame:
    """``path, family, size`` for paths linked (at any depth) by pairs of shingle sets with similarity >= ``threshold``.

    Links are followed between different sets; copies join the family of their set without being paired.
    """
    prints = _fingerprints(sets, key)
    joined = connected_components(_similar_sets(prints, threshold), "set_a", "set_b").withColumnRenamed("node", "set")
    members = prints.select("set", F.col(key).alias("path")).join(joined, "set", "left").select("path", F.coalesce("component", "set").alias("component"))
    families = members.groupBy("component").agg(F.min("path").alias("family"), F.count("*").alias("size")).where("size > 1")
    return members.join(families, "component").select("path", "family", "size")
