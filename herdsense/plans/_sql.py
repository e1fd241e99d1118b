"""Building blocks of the DuckDB statements that state what the jobs compute."""

from __future__ import annotations

from collections.abc import Sequence

SAMPLES = """
SELECT reading_id AS sample_id, subject, local_ts,
       CASE WHEN isnan(x) THEN NULL ELSE x END AS x,
       CASE WHEN isnan(y) THEN NULL ELSE y END AS y,
       CASE WHEN isnan(z) THEN NULL ELSE z END AS z,
       behavioral_category
FROM accel_readings
WHERE subject IS NOT NULL AND local_ts IS NOT NULL
"""

GRAVITY = f"""
SELECT *, sqrt(x_g * x_g + y_g * y_g + z_g * z_g) AS mag
FROM (SELECT *, x / 16384.0 AS x_g, y / 16384.0 AS y_g, z / 16384.0 AS z_g FROM ({SAMPLES}))
"""

#: Samples with gravity units, magnitude, ENMO and table-wide-mean ODBA.
ENRICHED_GLOBAL = f"""
WITH g AS ({GRAVITY}),
mm AS (SELECT avg(x_g) AS mx, avg(y_g) AS my, avg(z_g) AS mz FROM g)
SELECT g.*,
       CASE WHEN mag IS NULL THEN NULL ELSE greatest(mag - 1.0, 0.0) END AS enmo,
       abs(x_g - (SELECT mx FROM mm)) + abs(y_g - (SELECT my FROM mm)) + abs(z_g - (SELECT mz FROM mm)) AS odba
FROM g
"""

#: Samples with trailing one-second static means, dynamic parts, ODBA and VeDBA.
ENRICHED_ROLLING = f"""
WITH g AS (SELECT *, epoch_us(local_ts) AS us FROM ({GRAVITY})),
st AS (
  SELECT g.*,
         avg(x_g) OVER w AS x_s, avg(y_g) OVER w AS y_s, avg(z_g) OVER w AS z_s
  FROM g
  WINDOW w AS (PARTITION BY subject ORDER BY us RANGE BETWEEN 999999 PRECEDING AND CURRENT ROW)
),
d AS (
  SELECT st.*, coalesce(x_g - x_s, 0.0) AS x_d, coalesce(y_g - y_s, 0.0) AS y_d, coalesce(z_g - z_s, 0.0) AS z_d
  FROM st
)
SELECT d.*,
       CASE WHEN mag IS NULL THEN NULL ELSE greatest(mag - 1.0, 0.0) END AS enmo,
       abs(x_d) + abs(y_d) + abs(z_d) AS odba,
       sqrt(x_d * x_d + y_d * y_d + z_d * z_d) AS vedba
FROM d
"""


def bucketed(src: str, width_s: int) -> str:
    """``src`` plus ``b``, the epoch-microsecond start of its window."""
    w = int(width_s) * 1_000_000
    return f"SELECT *, epoch_us(local_ts) - (epoch_us(local_ts) % {w}) AS b FROM ({src})"


def swept(src: str, widths: Sequence[int]) -> str:
    """``src`` once per width, plus ``window_s`` and ``b``."""
    ws = ", ".join(f"({int(w)})" for w in widths)
    return (
        f"SELECT s.*, CAST(v.window_s AS INTEGER) AS window_s, "
        f"epoch_us(local_ts) - (epoch_us(local_ts) % (v.window_s * 1000000)) AS b "
        f"FROM ({src}) s, (VALUES {ws}) v(window_s)"
    )


def stat_exprs(stats: Sequence[tuple[str, str, str]]) -> str:
    fn = {"mean": "avg", "std": "stddev_samp", "min": "min", "max": "max"}
    return ", ".join(f"{fn[k]}({src}) AS {name}" for name, src, k in stats)


def top_label(src: str, keys: str) -> str:
    """Per ``keys``: top_label (most frequent non-null label, smallest on ties), top_n, n_labelled."""
    return f"""
SELECT {keys}, lab AS top_label, n AS top_n, tot AS n_labelled FROM (
  SELECT *, sum(n) OVER (PARTITION BY {keys}) AS tot,
         row_number() OVER (PARTITION BY {keys} ORDER BY n DESC, lab) AS rn
  FROM (SELECT {keys}, behavioral_category AS lab, count(*) AS n FROM ({src})
        WHERE behavioral_category IS NOT NULL GROUP BY {keys}, behavioral_category)
) WHERE rn = 1
"""
