"""Publishing posting records as Parquet folders for warehouse SQL.

Folders that readers may open while they change (compacted folders, the path-keyed
postings table) are published as versions: each write goes to a new version folder,
and a small pointer file naming the current version is replaced atomically through
the Hadoop file system (write a temporary file, then rename). A reader resolves the
pointer once and sees either the old or the new version, never a mix.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.schema import PUBLISHED_COLUMNS

POINTER = "_CURRENT"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hpath, jvm = _fs(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def _read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath, jvm = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine()
    finally:
        stream.close()


def folder_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def empty_files(spark: SparkSession, folder: str) -> list[tuple[str, dt.datetime]]:
    """Files without bytes under ``folder``: path, as Spark's readers spell it, and time of change; hidden files are left out."""
    fs, hpath, _ = _fs(spark, folder)
    found, folders = [], [hpath]
    while folders:
        # Not listFiles(): on a local disk it starts a process for each file to learn its owner.
        for status in fs.listStatus(folders.pop()):
            if status.getLen() and status.isFile():
                continue
            if status.isDirectory():
                folders.append(status.getPath())
            elif status.getPath().getName()[0] not in "._":
                changed = dt.datetime.fromtimestamp(status.getModificationTime() / 1000, dt.timezone.utc)
                found.append((status.getPath().toString(), changed))
    return found


def _committed_deltas(spark: SparkSession, folder: str) -> list[str]:
    """Names of the ``batch=...`` delta folders whose write has finished."""
    fs, hpath, jvm = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    folders = [st.getPath() for st in fs.listStatus(hpath) if st.isDirectory()]
    return sorted(f.getName() for f in folders if f.getName().startswith("batch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(f, "_SUCCESS")))


def _replace(spark: SparkSession, path: str, text: str) -> None:
    """Atomically replace a small text file (write a temporary file, then rename over)."""
    parent = path.rsplit("/", 1)[0]
    tmp = f"{parent}/.{path.rsplit('/', 1)[1]}.{uuid.uuid4().hex}"
    _write_text(spark, tmp, text)
    fs, src, jvm = _fs(spark, tmp)
    dst = jvm.org.apache.hadoop.fs.Path(path)
    if fs.exists(dst):
        ctx = jvm.org.apache.hadoop.fs.FileContext.getFileContext(src.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
        overwrite = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
        overwrite[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
        ctx.rename(src, dst, overwrite)
    else:
        fs.rename(src, dst)


def current_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the current version of a versioned table, or None if nothing is published."""
    name = _read_text(spark, f"{root}/{POINTER}")
    return f"{root}/{name}" if name else None


def commit_version(spark: SparkSession, root: str, version: str) -> None:
    """Atomically make ``version`` (a folder name under ``root``) the current one."""
    _replace(spark, f"{root}/{POINTER}", version)


def new_version_name() -> str:
    return f"v-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def read_versioned(spark: SparkSession, root: str) -> DataFrame:
    """The rows of the current version of a versioned table."""
    where = current_version(spark, root)
    if where is None:
        raise FileNotFoundError(f"no published version under {root}")
    return spark.read.parquet(where)


def write_version(df: DataFrame, root: str, files: int | None = None, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version under ``root`` and make it current; returns its folder."""
    spark = df.sparkSession
    name = new_version_name()
    out = df.repartition(files) if files else df
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{root}/{name}")
    commit_version(spark, root, name)
    return f"{root}/{name}"


def compact_folder(spark: SparkSession, source: str, root: str, target_file_bytes: int = 256 << 20) -> str:
    """Rewrite the Parquet rows of ``source`` into few large files as a new version under ``root``.

    The number of output files follows the input size (``target_file_bytes`` each, at least
    one), and rows are moved with a plain repartition, so none is lost or duplicated.
    """
    fs, hpath, _ = _fs(spark, source)
    size = fs.getContentSummary(hpath).getLength()
    files = max(1, -(-size // target_file_bytes))
    return write_version(spark.read.parquet(source), root, files=files)


def publish_partitioned_by_year(postings: DataFrame, out: str) -> None:
    """Write current postings partitioned by ``open_year`` (year of start date; NULL its own folder)."""
    rows = postings.select("path", F.year("start_date").alias("open_year"), *PUBLISHED_COLUMNS)
    # Rows are gathered by year, so each folder gets few files; a large year is split over several tasks.
    rows.hint("rebalance", "open_year").write.mode("errorifexists").partitionBy("open_year").parquet(out)


def read_partitioned_by_year(spark: SparkSession, out: str) -> DataFrame:
    """Read a year-partitioned folder back, ``open_year`` restored from the folder names."""
    df = spark.read.parquet(out)
    return df.select("path", F.col("open_year").cast("int").alias("open_year"), *PUBLISHED_COLUMNS)


PUBLISHED_BY_CHANNEL_SQL = """
SELECT application_location,
       COUNT(*)                  AS postings,
       COUNT(salary_start)       AS with_salary,
       COUNT(classcode)          AS with_classcode,
       COUNT(DISTINCT classcode) AS classcodes,
       AVG(salary_start)         AS avg_salary_start
FROM published_postings
GROUP BY application_location
"""


def query_published(spark: SparkSession, folder: str, sql: str = PUBLISHED_BY_CHANNEL_SQL, view: str = "published_postings") -> DataFrame:
    """Register a published Parquet folder as a SQL view and run ``sql`` over it."""
    spark.read.parquet(folder).createOrReplaceTempView(view)
    return spark.sql(sql)
