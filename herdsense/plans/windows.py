"""Window-table jobs: labelled windows, rolling-path windows, label rules, yields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdsense.operators import posture, rates, rhythm, rolling, samples, windows
from herdsense.operators.windows import (
    EIGHTEEN_STATS, GRID_THRESHOLDS, GRID_WIDTHS, SEVEN_MEANS, SWEEP_WIDTHS, TWELVE_STATS,
)
from herdsense.plans import _sql
from herdsense.plans.motion import SAMPLING_RATE_SQL
from herdsense.tables import ACCEL_READINGS, cut_lineage, read_table


def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return samples.samples_from_readings(read_table(spark, data_dir, ACCEL_READINGS))


def labelled_windows(spark: SparkSession, data_dir: str, width_s: int = 10, threshold: float = 0.7) -> DataFrame:
    """Twelve motion statistics per animal and window, for windows with a coherent label."""
    return windows.coherent_windows(posture.enrich_global(_samples(spark, data_dir)), width_s, threshold)


def window_stats_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eighteen statistics (adds axis min and max) per coherently labelled window."""
    return windows.coherent_windows(posture.enrich_global(_samples(spark, data_dir)), 10, 0.7, EIGHTEEN_STATS)


def rolling_window_table(spark: SparkSession, data_dir: str, width_s: int = 5) -> DataFrame:
    """Rolling-path feature means and majority behaviour per 5-second window."""
    return windows.rolling_window_table(rolling.enrich_rolling(_samples(spark, data_dir)), width_s)


def interval_sweep_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rolling-path window table at widths 5, 30, 45, 60 and 90 s in one job."""
    return windows.interval_sweep_windows(rolling.enrich_rolling(_samples(spark, data_dir)), SWEEP_WIDTHS)


def window_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample count and rolling-path feature means per 5-second window."""
    return windows.window_means(rolling.enrich_rolling(_samples(spark, data_dir)), 5)


def majority_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent observed behaviour per 5-second window."""
    return windows.majority_label(_samples(spark, data_dir), 5)


def coherent_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top behaviour, its share and the coherent label (share >= 0.7) per 10-second window."""
    return windows.coherent_label(_samples(spark, data_dir), 10, 0.7)


def drop_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows that survive each path's training rule, with their count of null statistics."""
    s = _samples(spark, data_dir)
    return windows.drop_windows(rolling.enrich_rolling(s), posture.enrich_global(s))


def window_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coherent-window counts over the width x threshold grid, gated at 100 windows."""
    return windows.window_yield(_samples(spark, data_dir), GRID_WIDTHS, GRID_THRESHOLDS)


def grid_window_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grid width: every labelled window's 18 statistics, top label and share."""
    return windows.grid_window_cache(posture.enrich_global(_samples(spark, data_dir)), GRID_WIDTHS)


def window_rhythm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dominant movement frequency of each 10-second window and how much of the movement it explains."""
    s = _samples(spark, data_dir)
    return rhythm.window_rhythm(s, rates.sampling_rate(samples.sample_gaps(s)), 10)


def subject_window_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coherent windows per animal over the width x threshold grid, with each animal's share."""
    return windows.subject_window_yield(_samples(spark, data_dir), GRID_WIDTHS, GRID_THRESHOLDS)


def window_label_transitions(spark: SparkSession, data_dir: str, width_s: int = 10,
                             threshold: float = 0.7) -> DataFrame:
    """Behaviour pairs between each animal's consecutive coherently labelled 10-second windows."""
    labelled = windows.coherent_label(_samples(spark, data_dir), width_s, threshold).where(F.col("label").isNotNull())
    # the previous-window lookup reads its input in two branches: label the windows once
    return windows.label_transitions(cut_lineage(labelled.select("subject", "local_ts", "label")), width_s)


def _coherent_sql(width_s: int, threshold: float, stats) -> str:
    src = _sql.bucketed(_sql.ENRICHED_GLOBAL, width_s)
    names = ", ".join(s[0] for s in stats)
    return f"""
WITH e AS ({src}),
st AS (SELECT subject, b, {_sql.stat_exprs(stats)} FROM e GROUP BY subject, b),
tl AS ({_sql.top_label("e", "subject, b")})
SELECT st.subject, make_timestamp(st.b) AS local_ts, {names}, tl.top_label AS label
FROM st JOIN tl USING (subject, b)
WHERE tl.top_n / tl.n_labelled >= {float(threshold)}
"""


LABELLED_WINDOWS_SQL = _coherent_sql(10, 0.7, TWELVE_STATS)

WINDOW_STATS_EXTENDED_SQL = _coherent_sql(10, 0.7, EIGHTEEN_STATS)

_SEVEN = ", ".join(s[0] for s in SEVEN_MEANS)

ROLLING_WINDOW_TABLE_SQL = f"""
WITH e AS ({_sql.bucketed(_sql.ENRICHED_ROLLING, 5)}),
st AS (SELECT subject, b, {_sql.stat_exprs(SEVEN_MEANS)} FROM e GROUP BY subject, b),
tl AS ({_sql.top_label("e", "subject, b")})
SELECT st.subject, make_timestamp(st.b) AS local_ts, {_SEVEN}, tl.top_label AS behavioral_category
FROM st JOIN tl USING (subject, b)
WHERE {" AND ".join(f"{s[0]} IS NOT NULL" for s in SEVEN_MEANS)}
"""

INTERVAL_SWEEP_WINDOWS_SQL = f"""
WITH e AS ({_sql.swept(_sql.ENRICHED_ROLLING, SWEEP_WIDTHS)}),
st AS (SELECT window_s, subject, b, {_sql.stat_exprs(SEVEN_MEANS)} FROM e GROUP BY window_s, subject, b),
tl AS ({_sql.top_label("e", "window_s, subject, b")})
SELECT st.window_s, st.subject, make_timestamp(st.b) AS local_ts, {_SEVEN}, tl.top_label AS behavioral_category
FROM st JOIN tl USING (window_s, subject, b)
WHERE {" AND ".join(f"{s[0]} IS NOT NULL" for s in SEVEN_MEANS)}
"""

WINDOW_MEANS_SQL = f"""
SELECT subject, make_timestamp(b) AS local_ts, count(*) AS n_samples, {_sql.stat_exprs(SEVEN_MEANS)}
FROM ({_sql.bucketed(_sql.ENRICHED_ROLLING, 5)}) GROUP BY subject, b
"""

MAJORITY_LABEL_SQL = f"""
SELECT subject, make_timestamp(b) AS local_ts, top_label AS label, top_n AS n_label
FROM ({_sql.top_label(_sql.bucketed(_sql.SAMPLES, 5), "subject, b")})
"""

COHERENT_LABEL_SQL = f"""
SELECT subject, make_timestamp(b) AS local_ts, top_label, top_n / n_labelled AS share,
       CASE WHEN top_n / n_labelled >= 0.7 THEN top_label END AS label
FROM ({_sql.top_label(_sql.bucketed(_sql.SAMPLES, 10), "subject, b")})
"""

_TWELVE_NULLS = " + ".join(f"CAST({s[0]} IS NULL AS INTEGER)" for s in TWELVE_STATS)

DROP_WINDOWS_SQL = f"""
WITH r AS ({ROLLING_WINDOW_TABLE_SQL}),
c AS (
  WITH e AS ({_sql.bucketed(_sql.ENRICHED_GLOBAL, 10)}),
  st AS (SELECT subject, b, {_sql.stat_exprs(TWELVE_STATS)} FROM e GROUP BY subject, b),
  tl AS ({_sql.top_label("e", "subject, b")})
  SELECT st.*, tl.top_label AS label FROM st JOIN tl USING (subject, b)
  WHERE tl.top_n / tl.n_labelled >= 0.7
)
SELECT 'rolling' AS path, subject, local_ts, behavioral_category AS label, 0 AS n_null_stats FROM r
UNION ALL
SELECT 'coherent' AS path, subject, make_timestamp(b) AS local_ts, label, {_TWELVE_NULLS} AS n_null_stats FROM c
"""

_GRID_VALUES = ", ".join(f"({w}, {h})" for w in GRID_WIDTHS for h in GRID_THRESHOLDS)

WINDOW_YIELD_SQL = f"""
WITH tl AS ({_sql.top_label(_sql.swept(_sql.SAMPLES, GRID_WIDTHS), "window_s, subject, b")}),
g AS (SELECT CAST(w AS INTEGER) AS window_s, CAST(h AS DOUBLE) AS label_threshold FROM (VALUES {_GRID_VALUES}) v(w, h))
SELECT g.window_s, g.label_threshold,
       (SELECT count(*) FROM tl WHERE tl.window_s = g.window_s AND tl.top_n / tl.n_labelled >= g.label_threshold) AS n_windows,
       (SELECT count(*) FROM tl WHERE tl.window_s = g.window_s AND tl.top_n / tl.n_labelled >= g.label_threshold) >= 100 AS kept
FROM g
"""

GRID_WINDOW_CACHE_SQL = f"""
WITH e AS ({_sql.swept(_sql.ENRICHED_GLOBAL, GRID_WIDTHS)}),
st AS (SELECT window_s, subject, b, {_sql.stat_exprs(EIGHTEEN_STATS)} FROM e GROUP BY window_s, subject, b),
tl AS ({_sql.top_label("e", "window_s, subject, b")})
SELECT st.window_s, st.subject, make_timestamp(st.b) AS local_ts, {", ".join(s[0] for s in EIGHTEEN_STATS)},
       tl.top_label, tl.top_n / tl.n_labelled AS share
FROM st JOIN tl USING (window_s, subject, b)
"""

SUBJECT_WINDOW_YIELD_SQL = f"""
WITH tl AS ({_sql.top_label(_sql.swept(_sql.SAMPLES, GRID_WIDTHS), "window_s, subject, b")}),
h AS (SELECT CAST(h AS DOUBLE) AS label_threshold FROM (VALUES {", ".join(f"({float(h)})" for h in GRID_THRESHOLDS)}) v(h)),
per AS (
  SELECT tl.window_s, h.label_threshold, tl.subject, count(*) AS n_labelled_windows,
         count(*) FILTER (WHERE tl.top_n / tl.n_labelled >= h.label_threshold) AS n_windows
  FROM tl, h GROUP BY tl.window_s, h.label_threshold, tl.subject
)
SELECT *, CASE WHEN sum(n_windows) OVER s > 0 THEN n_windows / sum(n_windows) OVER s END AS share
FROM per WINDOW s AS (PARTITION BY window_s, label_threshold)
"""

WINDOW_LABEL_TRANSITIONS_SQL = f"""
WITH tl AS ({_sql.top_label(_sql.bucketed(_sql.SAMPLES, 10), "subject, b")}),
lw AS (SELECT subject, b, top_label AS label FROM tl WHERE top_n / n_labelled >= 0.7),
p AS (
  SELECT subject, label, b, lag(label) OVER w AS from_label, lag(b) OVER w AS prev_b
  FROM lw WINDOW w AS (PARTITION BY subject ORDER BY b)
)
SELECT subject, from_label, label AS to_label, count(*) AS n_pairs,
       count(*) FILTER (WHERE b - prev_b = 10000000) AS n_adjacent
FROM p WHERE prev_b IS NOT NULL
GROUP BY subject, from_label, label
"""

WINDOW_RHYTHM_SQL = f"""
WITH s AS (SELECT subject, b, (epoch_us(local_ts) - b) / 1e6 AS t, x_g, y_g, z_g FROM ({_sql.bucketed(_sql.GRAVITY, 10)}) WHERE mag IS NOT NULL),
n AS (SELECT subject, b, count(*) AS n_samples FROM s GROUP BY ALL HAVING count(*) >= 10),
w AS (SELECT s.*, f, cos(2 * pi() * f * t) AS c, sin(2 * pi() * f * t) AS d
      FROM s JOIN ({SAMPLING_RATE_SQL}) r USING (subject) JOIN (SELECT range / 20.0 AS f FROM range(4, 101)) ON f <= 0.45 * fs_hz + 1e-9),
m AS (SELECT subject, b, f, var_pop(c) AS cc, var_pop(d) AS dd, covar_pop(c, d) AS cd, var_pop(x_g) + var_pop(y_g) + var_pop(z_g) AS v,
             {", ".join(f"covar_pop({a}_g, {k}) AS {a}{k}" for a in "xyz" for k in "cd")} FROM w GROUP BY ALL),
p AS (SELECT subject, b, f, ({" + ".join(f"{a}c * {a}c * dd - 2 * {a}c * {a}d * cd + {a}d * {a}d * cc" for a in "xyz")}) / (cc * dd - cd * cd) / v AS strength
      FROM m WHERE v > 1e-20),
best AS (SELECT *, max(strength) OVER (PARTITION BY subject, b) AS top FROM p)
SELECT subject, make_timestamp(b) AS local_ts, n_samples, peak_hz, strength
FROM n LEFT JOIN (SELECT subject, b, min(f) AS peak_hz, arg_min(strength, f) AS strength FROM best WHERE strength >= top - 1e-6 GROUP BY ALL) USING (subject, b)
"""
