"""Loading intake tables and locating shared working folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``), read from the session.

    The setting is also applied to the context, so ``DataFrame.checkpoint()`` writes there.
    Only when it is unset and Spark runs in local mode (one machine is the whole cluster)
    is a fresh local folder taken; on a cluster an unset folder is an error.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: jobs that checkpoint or stage output need a folder "
                "shared by all executors (set it on the session or cluster)"
            )
        found = tempfile.mkdtemp(prefix="run-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(found)
    return (sc.getCheckpointDir() or found).rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder for one run of one job."""
    return f"{shared_dir(spark)}/jobsift/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame) -> DataFrame:
    """The table written to a fresh shared folder and read back: later steps start from there.

    Unlike a checkpoint, the written table carries nothing of its plan along. Loops need that: what the optimizer
    knows about a checkpointed column grows with every turn, until planning takes longer than the work.
    """
    folder = new_work_dir(df.sparkSession, "step")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
