"""Taking each key once, from its first row, out of a stream of deliveries.

An intake service may record one file several times: delivered again, or rewritten under its
name. A job that publishes each file once reads a log of first rows. Every micro-batch is first
reduced to one row per key, where rows of a common key meet in a running minimum, and then
loses the keys that the log holds. A batch that is repeated after a failure adds only what is missing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobsift.plans.keyed import keep_per_key
from jobsift.plans.publish import folder_exists


#: Rows in one file of a log, so that a stream over it can take small micro-batches.
ROWS_PER_FILE = 1000


def append_firsts(rows: DataFrame, log: str, key: str = "path", order: Sequence[str] = ("modification_time",)) -> None:
    """Append the first row (least by ``order``) of each key that ``log`` does not hold yet."""
    firsts = keep_per_key(rows, [key], [F.col(c) for c in order], latest=False)
    if folder_exists(rows.sparkSession, log):
        known = rows.sparkSession.read.schema(rows.schema).parquet(log).select(key)
        firsts = firsts.join(known, key, "left_anti").select(*rows.columns)
    firsts.write.mode("append").option("maxRecordsPerFile", ROWS_PER_FILE).parquet(log)


def log_firsts(
    deliveries: DataFrame, log: str, checkpoint: str, key: str = "path", order: Sequence[str] = ("modification_time",), trigger: str = "3 seconds", available_now: bool = False
) -> StreamingQuery:
    """Keep ``log`` at the first row of each key in a stream. Deliveries must arrive in ``order``, as far as micro-batches go."""
    writer = deliveries.writeStream.option("checkpointLocation", checkpoint).foreachBatch(lambda batch, _epoch: append_firsts(batch, log, key, order))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)).start()
