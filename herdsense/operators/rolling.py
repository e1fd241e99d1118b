"""Static and dynamic acceleration from a trailing rolling mean, per animal.

The static (gravity) estimate of a sample at time t is the mean of the same
animal's values in ``(t - n, t]``; rows with equal times share one frame.
The window is evaluated per ``(subject, time block)`` so that a long series
spreads over many tasks.  Rows in the last ``n`` seconds of a block are also
copied into the next block as look-back rows (a halo), which makes each
block's frames complete; the copies are dropped after the window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from herdsense.functions.motion import l1_norm, l2_norm
from herdsense.functions.timecols import MICROS_PER_SECOND
from herdsense.operators.ordered import with_block_halo
from herdsense.operators.posture import with_gravity
from herdsense.operators.samples import DEFAULT_BLOCK_SECONDS, with_time_blocks

AXES_G = ("x_g", "y_g", "z_g")


def with_static(
    with_g: DataFrame,
    window_s: float = 1.0,
    block_seconds: int = DEFAULT_BLOCK_SECONDS,
) -> DataFrame:
    """Add ``x_s, y_s, z_s``: trailing ``window_s`` means of the gravity axes."""
    span_us = int(round(window_s * MICROS_PER_SECOND))
    block_us = int(block_seconds) * MICROS_PER_SECOND
    if span_us > block_us:
        raise ValueError("the rolling window must not be longer than a time block")
    blocked = with_time_blocks(with_g, block_seconds)
    next_start = (F.col("block") + 1) * F.lit(block_us)
    halo = with_block_halo(blocked, "block", F.col("us") > next_start - F.lit(span_us))
    frame = Window.partitionBy("subject", "block").orderBy("us").rangeBetween(-(span_us - 1), 0)
    statics = {f"{a[0]}_s": F.avg(a).over(frame) for a in AXES_G}
    return halo.withColumns(statics).where(~F.col("_halo")).drop("_halo", "us", "block")


def with_dynamic(with_s: DataFrame) -> DataFrame:
    """Add ``x_d, y_d, z_d`` (axis minus static; 0 when missing), ``odba`` and ``vedba``."""
    dyn = {f"{a[0]}_d": F.coalesce(F.col(a) - F.col(f"{a[0]}_s"), F.lit(0.0)) for a in AXES_G}
    return (
        with_s.withColumns(dyn)
        .withColumn("odba", l1_norm("x_d", "y_d", "z_d"))
        .withColumn("vedba", l2_norm("x_d", "y_d", "z_d"))
    )


def enrich_rolling(
    samples: DataFrame,
    window_s: float = 1.0,
    block_seconds: int = DEFAULT_BLOCK_SECONDS,
) -> DataFrame:
    """Samples with gravity units, ``mag``, ``enmo`` and rolling ``odba`` and ``vedba``."""
    return with_dynamic(with_static(with_gravity(samples), window_s, block_seconds))
