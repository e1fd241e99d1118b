"""Streams of arriving readings and the streaming jobs built on them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdsense.functions.motion import enmo, magnitude, nan_to_null, to_gravity
from herdsense.functions.timecols import MICROS_PER_SECOND, bucket_micros, epoch_micros, micros_to_ntz
from herdsense.operators import rates
from herdsense.operators.samples import sample_gaps
from herdsense.sources import landing
from herdsense.streaming.partials import PartialsTable, run_until_caught_up

READINGS_SCHEMA = (
    "reading_id bigint, member_id bigint, row_no int, subject string, local_ts timestamp_ntz, "
    "x double, y double, z double, behavioral_category string"
)


def reading_stream(spark: SparkSession, folder: str, pattern: str = "accel_readings*.parquet",
                   max_files_per_trigger: int = 16) -> DataFrame:
    """Readings landing in ``folder`` as Parquet files, or folders of part files, that match ``pattern``."""
    return (
        spark.readStream.schema(READINGS_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(os.path.join(folder, pattern))
    )


def ingest_stream(stream: DataFrame, archives: DataFrame, members: DataFrame, sink: str, checkpoint: str) -> None:
    """Append sample rows of selected workbooks to ``sink`` exactly once (file sink + checkpoint)."""
    selected = landing.select_members(archives, members).select("member_id")
    out = landing.to_sample_table(landing.read_workbooks(selected, stream))
    run_until_caught_up(
        out.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
        .outputMode("append")
    )


def _motion(df: DataFrame, width_s: int) -> DataFrame:
    keyed = df.where(F.col("subject").isNotNull() & F.col("local_ts").isNotNull())
    g = keyed.select(
        "subject", "local_ts", "behavioral_category",
        *[to_gravity(a).alias(f"{a}_g") for a in ("x", "y", "z")],
    ).withColumn("mag", magnitude("x_g", "y_g", "z_g")).withColumn("enmo", enmo("mag"))
    return g.withColumn("bucket_us", bucket_micros(epoch_micros("local_ts"), int(width_s) * MICROS_PER_SECOND))


MEANS = ("x_g", "y_g", "z_g", "mag", "enmo")
MEANS_PARTIAL = "subject string, bucket_us bigint, n bigint, " + ", ".join(
    f"c_{c} bigint, s_{c} double" for c in MEANS
)


def window_means_stream(stream: DataFrame, root: str, width_s: int = 5) -> PartialsTable:
    """Keep per-window partial sums of the motion features as readings arrive."""
    table = PartialsTable(stream.sparkSession, root)

    def aggregate(batch: DataFrame) -> DataFrame:
        return _motion(batch, width_s).groupBy("subject", "bucket_us").agg(
            F.count(F.lit(1)).alias("n"),
            *[x for c in MEANS for x in (F.count(c).alias(f"c_{c}"), F.sum(c).alias(f"s_{c}"))],
        )

    run_until_caught_up(
        stream.writeStream.foreachBatch(table.writer(aggregate)).option("checkpointLocation", os.path.join(root, "ckpt"))
    )
    return table


def current_window_means(table: PartialsTable) -> DataFrame:
    merged = table.read(MEANS_PARTIAL).groupBy("subject", "bucket_us").agg(
        F.sum("n").alias("n_samples"), *[x for c in MEANS for x in (F.sum(f"c_{c}").alias(f"c_{c}"), F.sum(f"s_{c}").alias(f"s_{c}"))]
    )
    return merged.select(
        "subject", micros_to_ntz("bucket_us").alias("local_ts"), F.col("n_samples").cast("long"),
        *[F.try_divide(F.col(f"s_{c}"), F.col(f"c_{c}").cast("double")).alias(c) for c in MEANS],
    )


LABELS_PARTIAL = "subject string, bucket_us bigint, label string, n bigint"


def label_counts_stream(stream: DataFrame, root: str, width_s: int = 10) -> PartialsTable:
    """Keep per-window label counts as observations arrive."""
    table = PartialsTable(stream.sparkSession, root)

    def aggregate(batch: DataFrame) -> DataFrame:
        m = _motion(batch, width_s).where(F.col("behavioral_category").isNotNull())
        return m.groupBy("subject", "bucket_us", F.col("behavioral_category").alias("label")).agg(
            F.count(F.lit(1)).alias("n")
        )

    run_until_caught_up(
        stream.writeStream.foreachBatch(table.writer(aggregate)).option("checkpointLocation", os.path.join(root, "ckpt"))
    )
    return table


def current_coherent_labels(table: PartialsTable, threshold: float = 0.7) -> DataFrame:
    counts = table.read(LABELS_PARTIAL).groupBy("subject", "bucket_us", "label").agg(F.sum("n").alias("n"))
    top = counts.groupBy("subject", "bucket_us").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("label").alias("label"))).alias("t"),
        F.sum("n").alias("total"),
    )
    share = (-F.col("t.neg")).cast("double") / F.col("total").cast("double")
    return top.select(
        "subject", micros_to_ntz("bucket_us").alias("local_ts"), F.col("t.label").alias("top_label"),
        share.alias("share"), F.when(share >= F.lit(float(threshold)), F.col("t.label")).alias("label"),
    )


def timeline_stream(stream: DataFrame, sink: str, checkpoint: str) -> None:
    """Append each keyed reading's (subject, time, id) to a lean timeline table, exactly once."""
    lean = stream.where(F.col("subject").isNotNull() & F.col("local_ts").isNotNull()).select(
        "subject", "local_ts", F.col("reading_id").alias("sample_id")
    )
    run_until_caught_up(
        lean.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    )


def current_sampling_rate(timeline: DataFrame) -> DataFrame:
    """Per subject: sample count, first and last time, and the exact median-gap rate."""
    span = timeline.groupBy("subject").agg(
        F.count(F.lit(1)).alias("n_samples"), F.min("local_ts").alias("first_ts"), F.max("local_ts").alias("last_ts")
    )
    fs = rates.sampling_rate(sample_gaps(timeline)).select("subject", "fs_hz")
    return span.join(fs, "subject", "left").select("subject", "n_samples", "first_ts", "last_ts", "fs_hz")
