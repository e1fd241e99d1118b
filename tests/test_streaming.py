"""Streams over several files and restarts, against the same aggregation of all rows at once."""

import datetime as dt
import os

from pyspark.sql import functions as F

from herdsense.plans import streaming
from herdsense.streaming import readings as rs
from herdsense.tables import read_table

START = dt.datetime(2024, 4, 1)


def _arrive(spark, folder, name, first, n):
    """One Parquet file of ``n`` made-up readings, a second apart."""
    rows = [(i, 1, i, "A1", START + dt.timedelta(seconds=i), 100.0 * i, 0.0, 16384.0, "Grazing" if i % 3 else "Resting") for i in range(first, first + n)]
    spark.createDataFrame(rows, rs.READINGS_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


def test_late_files_and_a_broken_attempt(spark, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "state")

    def stream():
        return rs.reading_stream(spark, f"{landing}/*", "*.parquet", max_files_per_trigger=1)

    _arrive(spark, landing, "b", 20, 15)
    _arrive(spark, landing, "c", 35, 9)
    rs.window_means_stream(stream(), root, 5)
    _arrive(spark, landing, "a", 0, 22)  # earlier times arrive last, and reach into a window already kept
    table = rs.window_means_stream(stream(), root, 5)

    # an attempt that stopped half way sorts before the complete one but is not logged
    part = spark.read.parquet(table.data).drop("batch_id", "attempt").limit(1)
    part.write.parquet(os.path.join(table.data, "batch_id=0", "attempt=a0"))

    got = {r.local_ts: (r.n_samples, round(r.x_g, 9)) for r in rs.current_window_means(table).collect()}
    every = spark.read.parquet(f"{landing}/*")
    want = every.groupBy(F.floor(F.unix_timestamp(F.col("local_ts").cast("timestamp")) / 5).alias("w")).agg(
        F.min("local_ts").alias("t"), F.count("*").alias("n"), F.avg(F.col("x") / 16384).alias("x")).collect()
    assert got == {r.t.replace(second=r.t.second // 5 * 5): (r.n, round(r.x, 9)) for r in want}


def test_readings_stored_as_a_folder_of_part_files(spark, tmp_path):
    for first in (0, 20, 40):
        _arrive(spark, str(tmp_path / "parts"), str(first), first, 20)
    every = spark.read.parquet(f"{tmp_path}/parts/*")
    every.repartition(3).write.parquet(str(tmp_path / "accel_readings.parquet"))
    rate = streaming.streaming_sampling_rate(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in rate] == [("A1", 60, START, START + dt.timedelta(seconds=59), 1.0)]
    assert streaming.streaming_window_means(spark, str(tmp_path)).agg(F.sum("n_samples")).first()[0] == 60
    assert streaming.streaming_coherent_labels(spark, str(tmp_path)).count() == 6


def test_part_files_are_ingested_once(spark, odd, tmp_path):
    for table in ("archives", "archive_members", "accel_readings"):
        read_table(spark, odd, table).repartition(3).write.parquet(str(tmp_path / f"{table}.parquet"))
    got, want = streaming.streaming_ingest(spark, str(tmp_path)), streaming.streaming_ingest(spark, odd)
    assert got.count() > 0 and got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
