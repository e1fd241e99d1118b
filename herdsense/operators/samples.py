"""The sample table and per-animal series basics: order, gaps, time buckets.

A *sample* is one reading with a subject and a time.  Subjects are compared
exactly as written (case and white space matter).  ``sample_id`` breaks ties
between equal times, so every ordering here is total and repeatable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdsense.functions.motion import nan_to_null
from herdsense.functions.timecols import MICROS_PER_SECOND, bucket_micros, epoch_micros, micros_to_ntz
from herdsense.operators.ordered import with_positions, with_previous

SAMPLE_COLUMNS = ("sample_id", "subject", "local_ts", "x", "y", "z", "behavioral_category")

#: Default length of the time blocks that split one animal's series across tasks.
DEFAULT_BLOCK_SECONDS = 3600


def samples_from_readings(readings: DataFrame, require_key: bool = True) -> DataFrame:
    """Typed samples from workbook readings: NaN axes become NULL.

    With ``require_key`` (the default) rows without a subject or a time are
    left out, since they belong to no series.
    """
    df = readings
    if require_key:
        df = df.where(F.col("subject").isNotNull() & F.col("local_ts").isNotNull())
    return df.select(
        F.col("reading_id").alias("sample_id"),
        "subject",
        "local_ts",
        nan_to_null("x").alias("x"),
        nan_to_null("y").alias("y"),
        nan_to_null("z").alias("z"),
        "behavioral_category",
    )


def with_time_blocks(samples: DataFrame, block_seconds: int = DEFAULT_BLOCK_SECONDS) -> DataFrame:
    """Add ``us`` (epoch microseconds) and ``block`` (its time block number)."""
    block_us = int(block_seconds) * MICROS_PER_SECOND
    return samples.withColumn("us", epoch_micros("local_ts")).withColumn(
        "block", F.floor(F.col("us") / F.lit(block_us)).cast("long")
    )


def order_samples(samples: DataFrame, block_seconds: int = DEFAULT_BLOCK_SECONDS) -> DataFrame:
    """Add ``pos``, the 1-based position in the subject's (local_ts, sample_id) order."""
    blocked = with_time_blocks(samples, block_seconds)
    return with_positions(blocked, ["subject"], "block", ["us", "sample_id"]).drop("block")


def sample_gaps(samples: DataFrame, block_seconds: int = DEFAULT_BLOCK_SECONDS) -> DataFrame:
    """Positive gaps to the previous sample of the same subject.

    One row per sample that has a previous sample and a gap above zero:
    ``sample_id, subject, gap_us`` (whole microseconds) and ``gap_s``.
    """
    blocked = with_time_blocks(samples.select("sample_id", "subject", "local_ts"), block_seconds)
    prev = with_previous(blocked, ["subject"], "block", ["us", "sample_id"], "us", "prev_us")
    return (
        prev.withColumn("gap_us", F.col("us") - F.col("prev_us"))
        .where(F.col("gap_us") > 0)
        .select(
            "sample_id",
            "subject",
            "gap_us",
            (F.col("gap_us") / F.lit(float(MICROS_PER_SECOND))).alias("gap_s"),
        )
    )


def time_buckets(samples: DataFrame, width_s: int = 10) -> DataFrame:
    """Each sample's epoch-aligned tumbling window ``[start, start + width)``."""
    us = epoch_micros("local_ts")
    start = bucket_micros(us, int(width_s) * MICROS_PER_SECOND)
    return samples.select("sample_id", "subject", micros_to_ntz(start).alias("bucket_start"))




def parse_timestamps(df: DataFrame, text_col: str, out: str = "local_ts",
                     fmt: str = "yyyy-MM-dd HH:mm:ss.SSSSSS") -> DataFrame:
    """Parse reading times written as text into zoneless timestamps.

    Null text gives null; malformed text fails the job (ANSI parsing).  The
    result does not depend on the session time zone.
    """
    from herdsense.functions.timecols import parse_ntz

    return df.withColumn(out, parse_ntz(text_col, fmt))
