"""Per-reading and per-animal series jobs over ``accel_readings``.

Each job reads the readings table from ``data_dir``, derives the requested
metric, and returns it keyed by ``reading_id`` (or ``subject``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdsense.functions.motion import enmo as enmo_expr
from herdsense.functions.motion import magnitude as magnitude_expr
from herdsense.functions.motion import to_gravity as to_gravity_expr
from herdsense.operators import posture, rates, rolling, samples
from herdsense.plans import _sql
from herdsense.tables import ACCEL_READINGS, read_table


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ACCEL_READINGS)


def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return samples.samples_from_readings(_readings(spark, data_dir))


def to_gravity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading's axes in units of g (16384 counts per g)."""
    r = _readings(spark, data_dir)
    return r.select("reading_id", *[to_gravity_expr(a).alias(f"{a}_g") for a in ("x", "y", "z")])


def magnitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading's Euclidean norm in g."""
    r = _readings(spark, data_dir)
    return r.select("reading_id", magnitude_expr(*[to_gravity_expr(a) for a in ("x", "y", "z")]).alias("mag"))


def enmo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading's ENMO: norm minus one g, floored at zero."""
    r = _readings(spark, data_dir)
    mag = magnitude_expr(*[to_gravity_expr(a) for a in ("x", "y", "z")])
    return r.select("reading_id", enmo_expr(mag).alias("enmo"))


def center_axes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sample's gravity axes minus the table-wide axis means."""
    c = posture.center_axes(posture.with_gravity(_samples(spark, data_dir)))
    return c.select(F.col("sample_id").alias("reading_id"), "x_c", "y_c", "z_c")


def odba_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """ODBA of each sample against the mean posture of all animals together."""
    e = posture.enrich_global(_samples(spark, data_dir))
    return e.select(F.col("sample_id").alias("reading_id"), "subject", "odba")


def rolling_static(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing one-second mean of each gravity axis per animal."""
    s = rolling.with_static(posture.with_gravity(_samples(spark, data_dir)))
    return s.select(F.col("sample_id").alias("reading_id"), "subject", "local_ts", "x_s", "y_s", "z_s")


def dynamic_accel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Axis minus trailing one-second static mean, missing as zero."""
    e = rolling.enrich_rolling(_samples(spark, data_dir))
    return e.select(F.col("sample_id").alias("reading_id"), "x_d", "y_d", "z_d")


def odba_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """L1 norm of the dynamic parts from the trailing one-second mean."""
    e = rolling.enrich_rolling(_samples(spark, data_dir))
    return e.select(F.col("sample_id").alias("reading_id"), "odba")


def vedba(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2 norm of the dynamic parts from the trailing one-second mean."""
    e = rolling.enrich_rolling(_samples(spark, data_dir))
    return e.select(F.col("sample_id").alias("reading_id"), "vedba")


def enrich_samples_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rolling-path features of every sample."""
    e = rolling.enrich_rolling(_samples(spark, data_dir))
    return e.select(
        "sample_id", "subject", "local_ts", "x_g", "y_g", "z_g", "mag", "enmo", "odba", "vedba", "behavioral_category"
    )


def order_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """1-based position of each sample in its animal's (time, id) order."""
    o = samples.order_samples(_samples(spark, data_dir))
    return o.select(F.col("sample_id").alias("reading_id"), "subject", "local_ts", "pos")


def sample_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive time gaps (seconds) to the previous sample of the same animal."""
    g = samples.sample_gaps(_samples(spark, data_dir))
    return g.select(F.col("sample_id").alias("reading_id"), "subject", "gap_s")


def sampling_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling rate per animal from the exact median positive gap."""
    return rates.sampling_rate(samples.sample_gaps(_samples(spark, data_dir)))


def approx_sampling_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling rate per animal from a quantile-sketch median gap."""
    return rates.approx_sampling_rate(samples.sample_gaps(_samples(spark, data_dir)))


def filter_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low-pass cutoff per animal for a 5 Hz target, or the reason it is skipped."""
    s = _samples(spark, data_dir)
    plan = rates.filter_plan(s.select("subject").distinct(), rates.sampling_rate(samples.sample_gaps(s)))
    return plan.select("subject", "fs_hz", "cutoff_hz", "wn", "skip_reason")


def time_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sample's 10-second epoch-aligned window start."""
    b = samples.time_buckets(_samples(spark, data_dir), 10)
    return b.select(F.col("sample_id").alias("reading_id"), "subject", "bucket_start")


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples per behaviour label as written, and each label's share."""
    s = _samples(spark, data_dir).where(F.col("behavioral_category").isNotNull())
    counts = s.groupBy("behavioral_category").agg(F.count(F.lit(1)).alias("n"))
    total = counts.select(F.sum("n")).scalar()
    return counts.withColumn("share", F.col("n").cast("double") / total.cast("double"))


TO_GRAVITY_SQL = """
SELECT reading_id,
       CASE WHEN isnan(x) THEN NULL ELSE x END / 16384.0 AS x_g,
       CASE WHEN isnan(y) THEN NULL ELSE y END / 16384.0 AS y_g,
       CASE WHEN isnan(z) THEN NULL ELSE z END / 16384.0 AS z_g
FROM accel_readings
"""

MAGNITUDE_SQL = f"SELECT reading_id, sqrt(x_g * x_g + y_g * y_g + z_g * z_g) AS mag FROM ({TO_GRAVITY_SQL})"

ENMO_SQL = f"""
SELECT reading_id, CASE WHEN mag IS NULL THEN NULL ELSE greatest(mag - 1.0, 0.0) END AS enmo
FROM ({MAGNITUDE_SQL})
"""

CENTER_AXES_SQL = f"""
WITH g AS ({_sql.GRAVITY})
SELECT sample_id AS reading_id,
       x_g - (SELECT avg(x_g) FROM g) AS x_c,
       y_g - (SELECT avg(y_g) FROM g) AS y_c,
       z_g - (SELECT avg(z_g) FROM g) AS z_c
FROM g
"""

ODBA_GLOBAL_SQL = f"SELECT sample_id AS reading_id, subject, odba FROM ({_sql.ENRICHED_GLOBAL})"

ROLLING_STATIC_SQL = f"SELECT sample_id AS reading_id, subject, local_ts, x_s, y_s, z_s FROM ({_sql.ENRICHED_ROLLING})"

DYNAMIC_ACCEL_SQL = f"SELECT sample_id AS reading_id, x_d, y_d, z_d FROM ({_sql.ENRICHED_ROLLING})"

ODBA_ROLLING_SQL = f"SELECT sample_id AS reading_id, odba FROM ({_sql.ENRICHED_ROLLING})"

VEDBA_SQL = f"SELECT sample_id AS reading_id, vedba FROM ({_sql.ENRICHED_ROLLING})"

ENRICH_SAMPLES_ROLLING_SQL = f"""
SELECT sample_id, subject, local_ts, x_g, y_g, z_g, mag, enmo, odba, vedba, behavioral_category
FROM ({_sql.ENRICHED_ROLLING})
"""

ORDER_SAMPLES_SQL = f"""
SELECT sample_id AS reading_id, subject, local_ts,
       row_number() OVER (PARTITION BY subject ORDER BY local_ts, sample_id) AS pos
FROM ({_sql.SAMPLES})
"""

_GAPS = f"""
SELECT sample_id, subject,
       epoch_us(local_ts) - lag(epoch_us(local_ts)) OVER (PARTITION BY subject ORDER BY local_ts, sample_id) AS gap_us
FROM ({_sql.SAMPLES})
"""

SAMPLE_GAPS_SQL = f"SELECT sample_id AS reading_id, subject, gap_us / 1000000.0 AS gap_s FROM ({_GAPS}) WHERE gap_us > 0"

SAMPLING_RATE_SQL = f"""
SELECT subject, count(*) AS n_gaps, median(gap_us / 1000000.0) AS median_gap_s,
       1.0 / median(gap_us / 1000000.0) AS fs_hz
FROM ({_GAPS}) WHERE gap_us > 0 GROUP BY subject
"""

FILTER_PLAN_SQL = f"""
WITH subj AS (SELECT DISTINCT subject FROM ({_sql.SAMPLES})),
r AS ({SAMPLING_RATE_SQL}),
j AS (SELECT subj.subject, coalesce(r.n_gaps, 0) AS n_gaps, r.fs_hz FROM subj LEFT JOIN r USING (subject)),
k AS (
  SELECT *, CASE WHEN n_gaps < 10 THEN 'too_few_gaps'
                 WHEN fs_hz <= 10 AND 0.9 * fs_hz / 2 < 1 THEN 'cutoff_below_1hz' END AS skip_reason,
            CASE WHEN fs_hz <= 10 THEN 0.9 * fs_hz / 2 ELSE 5.0 END AS c
  FROM j
)
SELECT subject, fs_hz,
       CASE WHEN skip_reason IS NULL THEN c END AS cutoff_hz,
       CASE WHEN skip_reason IS NULL THEN c / (fs_hz / 2) END AS wn,
       skip_reason
FROM k
"""

TIME_BUCKETS_SQL = f"""
SELECT sample_id AS reading_id, subject, make_timestamp(b) AS bucket_start
FROM ({_sql.bucketed(_sql.SAMPLES, 10)})
"""

CLASS_DISTRIBUTION_SQL = f"""
SELECT behavioral_category, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM ({_sql.SAMPLES}) WHERE behavioral_category IS NOT NULL GROUP BY behavioral_category
"""


def adaptive_lowpass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each animal's raw axes after the zero-phase Butterworth low-pass at its planned cutoff."""
    from herdsense.operators.lowpass import adaptive_lowpass as lowpass

    out = lowpass(_samples(spark, data_dir))
    return out.select(F.col("sample_id").alias("reading_id"), "subject", "x", "y", "z", "filtered")


def enrich_samples_adaptive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low-passed samples with gravity units, magnitude, ENMO and table-wide ODBA.

    Axes that hold a null are left unfiltered, so every axis is either smoothed or as recorded.
    The filtered samples are stored once, since
    both the table-wide means and the per-row values read them.
    """
    from herdsense.operators.lowpass import adaptive_lowpass as lowpass
    from herdsense.tables import stored

    filtered = stored(lowpass(_samples(spark, data_dir), whole_axes_only=True).drop("filtered"), "filtered-samples")
    e = posture.enrich_global(filtered)
    return e.select(
        "sample_id", "subject", "local_ts", "x_g", "y_g", "z_g", "mag", "enmo", "odba", "behavioral_category",
        "cutoff_hz",
    )
