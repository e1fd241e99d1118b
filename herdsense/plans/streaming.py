"""Streaming jobs: readings are consumed as a stream, stopped, and resumed from checkpoints.

Each job runs its stream until it has caught up, then runs it again from the
same checkpoint (as after a restart, which must add nothing), and returns
the current result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdsense.streaming import readings as rs
from herdsense.tables import ARCHIVE_MEMBERS, ARCHIVES, fresh_dir, read_table


def streaming_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected workbook rows appended to the sample table exactly once across restarts."""
    root = fresh_dir(spark, "stream-ingest")
    sink, ckpt = os.path.join(root, "samples"), os.path.join(root, "ckpt")
    a, m = read_table(spark, data_dir, ARCHIVES), read_table(spark, data_dir, ARCHIVE_MEMBERS)
    for _ in range(2):
        rs.ingest_stream(rs.reading_stream(spark, data_dir), a, m, sink, ckpt)
    return spark.read.parquet(sink)


def streaming_window_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-animal 5-second motion means maintained from arriving readings, late ones included."""
    root = fresh_dir(spark, "stream-means")
    for _ in range(2):
        table = rs.window_means_stream(rs.reading_stream(spark, data_dir), root, 5)
    return rs.current_window_means(table)


def streaming_coherent_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-animal 10-second top labels, shares and coherent labels maintained from arriving rows."""
    root = fresh_dir(spark, "stream-labels")
    for _ in range(2):
        table = rs.label_counts_stream(rs.reading_stream(spark, data_dir), root, 10)
    return rs.current_coherent_labels(table, 0.7)


def streaming_sampling_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample counts, time spans and median-gap rates per animal, kept current as readings arrive."""
    root = fresh_dir(spark, "stream-rate")
    sink, ckpt = os.path.join(root, "timeline"), os.path.join(root, "ckpt")
    for _ in range(2):
        rs.timeline_stream(rs.reading_stream(spark, data_dir), sink, ckpt)
    return rs.current_sampling_rate(spark.read.parquet(sink))



def _sql():
    from herdsense.plans import _sql as base
    from herdsense.plans.ingest import INGEST_ARCHIVES_SQL
    from herdsense.plans.motion import SAMPLING_RATE_SQL
    from herdsense.plans.windows import COHERENT_LABEL_SQL

    means = ", ".join(f"avg({c}) AS {c}" for c in rs.MEANS)
    window_means = f"""
SELECT subject, make_timestamp(b) AS local_ts, count(*) AS n_samples, {means}
FROM ({base.bucketed(f"SELECT *, CASE WHEN mag IS NULL THEN NULL ELSE greatest(mag - 1.0, 0.0) END AS enmo FROM ({base.GRAVITY})", 5)})
GROUP BY subject, b
"""
    rate = f"""
WITH s AS ({base.SAMPLES})
SELECT s.subject, count(*) AS n_samples, min(local_ts) AS first_ts, max(local_ts) AS last_ts, any_value(r.fs_hz) AS fs_hz
FROM s LEFT JOIN ({SAMPLING_RATE_SQL}) r USING (subject) GROUP BY s.subject
"""
    return INGEST_ARCHIVES_SQL, window_means, COHERENT_LABEL_SQL, rate


STREAMING_INGEST_SQL, STREAMING_WINDOW_MEANS_SQL, STREAMING_COHERENT_LABELS_SQL, STREAMING_SAMPLING_RATE_SQL = _sql()
