"""An append-only table of per-micro-batch partial aggregates, exactly once."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOG_SCHEMA = "batch_id long, attempt string"


class PartialsTable:
    """Partials of a streaming aggregation under ``root``.

    ``writer(aggregate)`` is a ``foreachBatch`` function: it aggregates the
    micro-batch with ``aggregate``, writes the rows to a folder of their own,
    and logs that attempt once it is complete.  Readers keep one logged attempt
    per batch, so an attempt that broke off is never read and a batch replayed
    after a restart is not counted twice.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.data = os.path.join(root, "partials")
        self.log = os.path.join(root, "complete")

    def writer(self, aggregate: Callable[[DataFrame], DataFrame]):
        def write(batch: DataFrame, batch_id: int) -> None:
            attempt = f"a{uuid.uuid4().hex}"
            aggregate(batch).write.parquet(os.path.join(self.data, f"batch_id={batch_id}", f"attempt={attempt}"))
            done = self.spark.createDataFrame([(int(batch_id), attempt)], _LOG_SCHEMA)
            done.coalesce(1).write.mode("append").json(self.log)

        return write

    def read(self, schema: str) -> DataFrame:
        """Partials with exactly one complete attempt per batch."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.log)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return self.spark.createDataFrame([], schema)
        complete = self.spark.read.schema(_LOG_SCHEMA).json(self.log).groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
        parts = self.spark.read.schema(f"{schema}, {_LOG_SCHEMA}").parquet(self.data)
        return parts.join(complete, ["batch_id", "attempt"], "left_semi").drop("batch_id", "attempt")


def run_until_caught_up(stream_writer) -> None:
    """Process everything available now, then stop (restartable from the checkpoint)."""
    q = stream_writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
