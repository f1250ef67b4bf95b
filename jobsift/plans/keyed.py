"""Keyed Parquet tables merged batch by batch: upserts and small keyed results.

A keyed table holds one row per key; merging keeps, per key, the row that wins an
ordering (the newest listing for an upsert). Rows that lose or tie change nothing, so
replaying a batch is harmless and a stream that restarts from its checkpoint has an
exactly-once effect.

Two layouts: :func:`merge_into` rewrites a small table (a result keyed by week or
kind) as a new version per merge; :class:`MergeOnReadTable` appends each batch as a
delta and resolves winners when read, so a merge into a large table (postings keyed
by path) costs the size of the batch.
"""

from __future__ import annotations

import time
import uuid
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.operators.extract import extract_postings
from jobsift.plans.publish import _committed_deltas, _read_text, _replace, current_version, write_version
from jobsift.schema import PUBLISHED_COLUMNS


def keep_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column], latest: bool) -> DataFrame:
    """One row per ``key``: the greatest (``latest``) or least row by ``order``, ties broken by all columns."""
    others = [c for c in df.columns if c not in key]
    ranked = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in others])
    pick = (F.max if latest else F.min)(ranked).alias("_k")
    return df.groupBy(*key).agg(pick).select(*key, *[F.col(f"_k.{c}").alias(c) for c in others]).select(*df.columns)


def merge_into(
    spark: SparkSession,
    root: str,
    batch: DataFrame,
    key: Sequence[str],
    order: Sequence[Column],
    latest: bool,
) -> str:
    """Merge ``batch`` into the keyed table at ``root``; returns the new version folder."""
    stored = current_version(spark, root)
    rows = batch if stored is None else spark.read.parquet(stored).select(*batch.columns).unionByName(batch)
    return write_version(keep_per_key(rows, key, order, latest), root)


def posting_records(listings: DataFrame) -> DataFrame:
    """Path-keyed published records: path, modification_time and the 13 published fields."""
    return extract_postings(listings.select("path", "modification_time", "value")).select(
        "path", "modification_time", *PUBLISHED_COLUMNS
    )


class MergeOnReadTable:
    """A keyed table kept as a compacted base plus appended delta batches.

    ``append`` writes a batch (already reduced to one row per key) as a new delta folder:
    the cost of a merge is the size of the batch, not of the table, and a replayed batch
    only adds an identical delta, which changes nothing. ``read`` keeps, per key, the
    winning row of base and deltas with a map-side-combined aggregation. ``compact``
    writes that result as a new base version (atomic pointer switch) and records the names
    of the deltas it folded in, so later reads skip exactly those. A delta counts once its
    write has finished: one that is still being written, or finishes late, is folded next
    time. Deltas are never deleted by the table; retention is left to the operator of the
    storage.
    """

    DELTAS = "deltas"
    FOLDED = "_FOLDED"

    def __init__(self, root: str, key: Sequence[str], order: Sequence[str], latest: bool = True):
        self.root = root.rstrip("/")
        self.key = list(key)
        self.order = list(order)
        self.latest = latest

    def _order_cols(self) -> list[Column]:
        return [F.col(c) for c in self.order]

    def append(self, batch: DataFrame) -> str:
        """Write one batch as a delta; returns its folder."""
        name = f"batch={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
        reduced = keep_per_key(batch, self.key, self._order_cols(), self.latest)
        reduced.write.mode("errorifexists").parquet(f"{self.root}/{self.DELTAS}/{name}")
        return name

    def _open_deltas(self, spark: SparkSession) -> list[str]:
        """Finished deltas that no compaction has folded in yet."""
        folded = set((_read_text(spark, f"{self.root}/{self.FOLDED}") or "").split(","))
        return [d for d in _committed_deltas(spark, f"{self.root}/{self.DELTAS}") if d not in folded]

    def read(self, spark: SparkSession, columns: Sequence[str]) -> DataFrame:
        """Current rows: one per key, the winner among the base and the deltas not yet folded."""
        return self._resolved(spark, columns, self._open_deltas(spark))

    def _resolved(self, spark: SparkSession, columns: Sequence[str], deltas: list[str]) -> DataFrame:
        base = current_version(spark, self.root)
        folders = [f"{self.root}/{self.DELTAS}/{d}" for d in deltas]
        parts = [spark.read.parquet(*paths).select(*columns) for paths in ([base] if base else [], folders) if paths]
        if not parts:
            raise FileNotFoundError(f"nothing written under {self.root}")
        rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        return keep_per_key(rows, self.key, self._order_cols(), self.latest)

    def compact(self, spark: SparkSession, columns: Sequence[str]) -> str:
        """Fold every finished delta into a new base version."""
        deltas = self._open_deltas(spark)
        version = write_version(self._resolved(spark, columns, deltas), self.root)
        # Names of folders that are gone need not be remembered.
        known = set(_committed_deltas(spark, f"{self.root}/{self.DELTAS}")) - set(self._open_deltas(spark))
        _replace(spark, f"{self.root}/{self.FOLDED}", ",".join(sorted(known | set(deltas))))
        return version


RECORD_COLUMNS = ["path", "modification_time", *PUBLISHED_COLUMNS]


def postings_table(root: str) -> MergeOnReadTable:
    """The path-keyed postings table: newest listing per path wins."""
    return MergeOnReadTable(root, ["path"], ["modification_time"], latest=True)


def upsert_postings_by_path(spark: SparkSession, root: str, listings: DataFrame) -> str:
    """Apply bulletin listings to the path-keyed postings table: insert new paths, replace with newer listings.

    The batch is first reduced to its newest listing per path, so only winning texts are
    extracted; the records are appended as one delta. An equal or older listing than the
    stored one changes nothing when the table is read.
    """
    newest = keep_per_key(
        listings.select("path", "modification_time", "value"), ["path"], [F.col("modification_time")], latest=True
    )
    return postings_table(root).append(posting_records(newest))


def read_table(spark: SparkSession, root: str) -> DataFrame:
    """Current rows of the path-keyed postings table."""
    return postings_table(root).read(spark, RECORD_COLUMNS)


def compact_table(spark: SparkSession, root: str) -> str:
    """Fold the postings table's deltas into a new base version."""
    return postings_table(root).compact(spark, RECORD_COLUMNS)
