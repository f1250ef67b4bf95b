"""A keyed table whose earlier versions stay readable until they are cleaned up.

Each batch adds one folder with its rows. A version is a list of folders, and its rows are the
newest of each key among them; from time to time the folders so far are merged into one. So
versions share most of their files, and cleaning up has to find out which folders no kept
version needs.
"""

from __future__ import annotations

import uuid
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobsift.plans.keyed import keep_per_key
from jobsift.plans.publish import _fs, _read_text, _replace

#: A version of more folders than this is merged into one.
MOST_FOLDERS = 12


class VersionedTable:
    """Writes the versions of one table, one after another, and removes old ones.

    Only folders that this object has finished writing are ever removed: what another run has
    made or is still writing stays.
    """

    def __init__(self, spark: SparkSession, root: str, key: Sequence[str], order: str, most_folders: int = MOST_FOLDERS):
        self.spark, self.root, self.key, self.order, self.most_folders = spark, root.rstrip("/"), list(key), order, most_folders
        self.versions: dict[str, list[str]] = {}
        listed = _read_text(spark, f"{self.root}/_VERSIONS")
        for entry in listed.split(";") if listed else []:
            name, folders = entry.split("=")
            self.versions[name] = folders.split(",")
        self._written: set[str] = set()
        self._schema: StructType | None = None

    def _save(self) -> None:
        _replace(self.spark, f"{self.root}/_VERSIONS", ";".join(f"{name}={','.join(folders)}" for name, folders in self.versions.items()))

    def _write(self, rows: DataFrame) -> str:
        folder = f"rows-{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.root}/{folder}")
        self._schema = rows.schema
        self._written.add(folder)
        return folder

    def _stored(self, folders: list[str]) -> DataFrame:
        """All rows of some folders. The columns are looked up in the files once, not at each read, which costs a Spark job."""
        paths = [f"{self.root}/{f}" for f in folders]
        if self._schema is None:
            self._schema = self.spark.read.parquet(*paths).schema
        return self.spark.read.schema(self._schema).parquet(*paths)

    def _rows(self, folders: list[str]) -> DataFrame:
        return keep_per_key(self._stored(folders), self.key, [F.col(self.order)], latest=True)

    def apply(self, batch: DataFrame, version: str) -> None:
        """Add the rows of a batch as a new version; the newest row of each key counts.

        Rows get a column ``version`` that tells which batch brought them. A version that exists already stays as it is, so a
        repeated batch changes nothing.
        """
        if version in self.versions:
            return
        folders = next(reversed(self.versions.values()), [])
        new = self._write(batch.withColumn("version", F.lit(version)))
        folders = [*folders, new]
        if len(folders) > self.most_folders:
            folders = [self._write(self._rows(folders))]
        self.versions[version] = folders
        self._save()

    def read(self, version: str) -> DataFrame:
        """The whole table as it was in a version."""
        return self._rows(self.versions[version])

    def expire(self, keep: int) -> list[str]:
        """Drop all but the newest ``keep`` versions and the folders that only they need; returns the removed folders."""
        self.versions = dict(list(self.versions.items())[-keep:])
        self._save()
        needed = {f for folders in self.versions.values() for f in folders}
        gone = sorted(self._written - needed)
        for folder in gone:
            fs, path, _ = _fs(self.spark, f"{self.root}/{folder}")
            fs.delete(path, True)
        self._written -= set(gone)
        return gone


def version_sizes(table: VersionedTable) -> DataFrame:
    """Per readable version of a postings table: postings, postings with pay, and those that its batch changed."""
    out = None
    for name in table.versions:
        rows = table.read(name).agg(F.count("*").alias("postings"), F.count("salary_start").alias("with_salary"), F.count_if(F.col("version") == name).alias("changed"))
        rows = rows.select(F.lit(name).cast("date").alias("version_month"), "*")
        out = rows if out is None else out.unionByName(rows)
    return out if out is not None else table.spark.createDataFrame([], "version_month date, postings bigint, with_salary bigint, changed bigint")
