"""The dominant movement rhythm of time windows."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdsense.functions.motion import AXES, to_gravity
from herdsense.functions.timecols import MICROS_PER_SECOND, epoch_micros, micros_to_ntz
from herdsense.operators.windows import with_window
from herdsense.tables import ensure_package_on_workers

#: Frequencies tried, in Hz: from slow chewing and breathing to a fast trot.
FREQUENCIES = np.arange(4, 101) / 20
#: Share of an animal's sampling rate up to which a frequency can be told from its mirror image.
USABLE_SHARE = 0.45
MIN_SAMPLES = 10
#: Strengths this close count as equal, and the slowest of them is reported.
SAME_STRENGTH = 1e-6
#: A wave whose root mean square beside the other terms of its fit is below this adds nothing.
_DEPENDENT = 1e-9
#: Windows of an animal that are fitted in one go, and values of waves held at once.
TOGETHER = 64
WAVE_VALUES = 100_000


def rhythm_strengths(seconds: np.ndarray, axes: np.ndarray, frequencies: np.ndarray, starts: Sequence[int] = (0,)) -> np.ndarray:
    """Share of each window's movement that a wave of each frequency explains, over all axes.

    ``starts`` holds the place of each window's first sample.  Each axis is
    fitted by a constant, a sine and a cosine with least squared error.  Sample
    times need not be regular.  Returns one row per frequency, one column per window.
    """
    sizes = np.diff([*starts, len(seconds)])

    def total(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, starts, axis=-1)

    def each(values: np.ndarray) -> np.ndarray:
        return np.repeat(values, sizes, axis=-1)

    moved = axes.T - each(total(axes.T) / sizes)
    since = seconds - each(total(seconds) / sizes)
    found = []
    # a bounded number of waves at a time, however many samples there are
    for some in np.array_split(frequencies, 1 + len(frequencies) * len(seconds) // WAVE_VALUES):
        phase = 2 * np.pi * some[:, None] * since
        explained, basis = np.zeros((len(some), len(sizes))), []
        for wave in (np.cos(phase), np.sin(phase)):
            wave -= each(total(wave) / sizes)
            for other in basis * 2:  # the second pass removes what rounding left
                wave -= each(total(wave * other)) * other
            rest = np.sqrt(total(wave * wave))
            wave *= each(np.where(rest > _DEPENDENT * np.sqrt(sizes), 1 / np.maximum(rest, 1e-300), 0.0))
            for axis in moved:
                explained += total(wave * axis) ** 2
            basis.append(wave)
        found.append(explained)
    return np.concatenate(found) / total(moved**2).sum(axis=0)


def _rhythms(rows: pd.DataFrame) -> pd.DataFrame:
    """The rhythm of each window of one animal that has enough samples."""
    rows = rows[rows.groupby("bucket_us").bucket_us.transform("size") >= MIN_SAMPLES].sort_values("bucket_us", kind="stable")
    buckets, starts, sizes = np.unique(rows.bucket_us.to_numpy(), return_index=True, return_counts=True)
    out = pd.DataFrame({"subject": rows.subject.to_numpy()[starts], "bucket_us": buckets, "n_samples": sizes})
    peak, strength = np.full(len(out), None), np.full(len(out), None)
    if len(out):
        axes = rows[list(AXES)].to_numpy()
        usable = FREQUENCIES[FREQUENCIES <= USABLE_SHARE * rows.fs_hz.iloc[0] + 1e-9]  # none if the rate is unknown
        moving = (np.maximum.reduceat(axes, starts) != np.minimum.reduceat(axes, starts)).any(axis=1)
        if len(usable) and moving.any():
            own = np.repeat(moving, sizes)
            first = np.cumsum([0, *sizes[moving][:-1]])
            strengths = rhythm_strengths(rows.seconds.to_numpy()[own], axes[own], usable, first)
            best = np.argmax(strengths >= strengths.max(axis=0) - SAME_STRENGTH, axis=0)
            peak[moving], strength[moving] = usable[best], strengths[best, np.arange(len(best))]
    return out.assign(peak_hz=pd.array(peak, "Float64"), strength=pd.array(strength, "Float64"))


def window_rhythm(samples: DataFrame, rates: DataFrame, width_s: int = 10) -> DataFrame:
    """``subject, local_ts, n_samples, peak_hz, strength`` of each window with ten complete samples or more.

    ``rates`` holds each animal's ``fs_hz``.  The rhythm does not depend on how
    the sensor sits on the animal.  It is null if nothing moved or the rate is
    too low or unknown.  A task fits ``TOGETHER`` neighbouring windows of one animal at a time.
    """
    ensure_package_on_workers(samples.sparkSession)
    complete = samples.select("subject", "local_ts", *[to_gravity(a).alias(a) for a in AXES]).dropna(subset=list(AXES))
    seconds = (epoch_micros("local_ts") - F.col("bucket_us")) / F.lit(float(MICROS_PER_SECOND))
    given = with_window(complete, width_s).withColumn("seconds", seconds).join(rates.select("subject", "fs_hz"), "subject", "left").select("subject", "bucket_us", "seconds", *AXES, "fs_hz")

    # the fits cost far more than their few bytes suggest, so partitions are not merged by size
    stretch = F.floor(F.col("bucket_us") / (TOGETHER * width_s * MICROS_PER_SECOND)).alias("stretch")
    spread = given.select("*", stretch).repartition(int(given.sparkSession.conf.get("spark.sql.shuffle.partitions")), "subject", "stretch")
    found = spread.groupBy("subject", "stretch").applyInPandas(
        _rhythms, "subject string, bucket_us long, n_samples long, peak_hz double, strength double")
    return found.select("subject", micros_to_ntz("bucket_us").alias("local_ts"), "n_samples", "peak_hz", "strength")
