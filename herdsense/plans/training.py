"""Training-set jobs: sequences, label codes, scaling, splits, folds, feature sets, grid sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdsense.operators import encoding, posture, rolling, samples, sequences, splits, windows
from herdsense.operators.features import resolve_feature_sets
from herdsense.operators.windows import GRID_THRESHOLDS, GRID_WIDTHS, MIN_WINDOWS, TWELVE_STATS, stat_names
from herdsense.plans import _sql
from herdsense.plans.windows import LABELLED_WINDOWS_SQL, ROLLING_WINDOW_TABLE_SQL
from herdsense.tables import ACCEL_READINGS, cut_lineage, read_table

GRID_TIME_STEPS = (5, 10, 15, 20)
SEED = 42
#: Six rolling-path features of the model comparison.
SIX_FEATURES = ["x_g", "y_g", "z_g", "odba", "vedba", "mag"]
WINDOW_KEY = ["subject", "local_ts"]


def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return samples.samples_from_readings(read_table(spark, data_dir, ACCEL_READINGS))


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.coherent_windows(posture.enrich_global(_samples(spark, data_dir)), 10, 0.7)


def _rolling_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.rolling_window_table(rolling.enrich_rolling(_samples(spark, data_dir)), 5)


def sequence_table(spark: SparkSession, data_dir: str, time_steps: int = 5) -> DataFrame:
    """Look-back sequences of T = 5 labelled windows with the next window's label."""
    return sequences.sequence_table(_labelled(spark, data_dir), stat_names(TWELVE_STATS), time_steps)


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class ids of the window labels in sorted order, with window counts."""
    return encoding.encode_labels(_labelled(spark, data_dir))


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class id and length-K indicator vector of every labelled window."""
    lw = _labelled(spark, data_dir)
    out = encoding.one_hot(lw, encoding.encode_labels(lw))
    return out.select("subject", "local_ts", "label_id", "onehot")


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scored window statistics (population std fitted on all complete windows)."""
    names = stat_names(TWELVE_STATS)
    lw = _labelled(spark, data_dir).dropna(subset=names)
    return encoding.standardize(lw, names)


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split of the look-back sequences with an exact test size."""
    seq = sequence_table(spark, data_dir).select(*WINDOW_KEY)
    return splits.random_split(seq, WINDOW_KEY, 0.2, SEED).select(*WINDOW_KEY, "split")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-preserving 70/30 split of the 5-second rolling windows."""
    # the split reads its input in several branches: build the windows once
    rw = cut_lineage(_rolling_windows(spark, data_dir).select(*WINDOW_KEY, "behavioral_category"))
    return splits.stratified_split(rw, WINDOW_KEY, "behavioral_category", 0.3, SEED).select(
        *WINDOW_KEY, "behavioral_category", "split"
    )


def fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three stratified cross-validation folds over the 5-second rolling windows."""
    rw = cut_lineage(_rolling_windows(spark, data_dir).select(*WINDOW_KEY, "behavioral_category"))
    return splits.stratified_folds(rw, WINDOW_KEY, "behavioral_category", 3, SEED).select(
        *WINDOW_KEY, "behavioral_category", "fold"
    )


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight named feature sets, whether the window table has them, and its size."""
    rw = _rolling_windows(spark, data_dir)
    n_rows = rw.select(F.count(F.lit(1))).scalar()
    sets = resolve_feature_sets(rw.columns)
    defs = spark.createDataFrame(
        [(i, name, cols, ok) for i, (name, cols, ok) in enumerate(sets)],
        "ord int, feature_set string, features array<string>, available boolean",
    )
    return defs.orderBy("ord").select(
        "feature_set", "features", "available", F.when(F.col("available"), n_rows).cast("long").alias("n_rows")
    )


def sequence_grid_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows, sequences and split sizes for every cell of the sequence grid."""
    top = windows.label_counts(
        windows.with_swept_windows(_samples(spark, data_dir), GRID_WIDTHS), ["window_s", "subject", "bucket_us"]
    )
    share = F.col("top_n").cast("double") / F.col("n_labelled").cast("double")
    per_subject = top.groupBy("window_s", "subject").agg(
        *[F.sum((share >= F.lit(h)).cast("long")).alias(f"n{i}") for i, h in enumerate(GRID_THRESHOLDS)]
    )
    cells = []
    for i, h in enumerate(GRID_THRESHOLDS):
        cells.append(F.sum(f"n{i}").alias(f"w{i}"))
        for j, t in enumerate(GRID_TIME_STEPS):
            cells.append(F.sum(F.greatest(F.col(f"n{i}") - F.lit(t), F.lit(0))).alias(f"s{i}_{j}"))
    per_width = per_subject.groupBy("window_s").agg(*cells)
    rows = F.explode(F.array(*[
        F.struct(
            F.lit(float(h)).alias("label_threshold"),
            F.lit(int(t)).alias("time_steps"),
            F.col(f"w{i}").alias("n_windows"),
            F.col(f"s{i}_{j}").alias("n_sequences"),
        )
        for i, h in enumerate(GRID_THRESHOLDS) for j, t in enumerate(GRID_TIME_STEPS)
    ]))
    got = per_width.select(F.col("window_s").cast("int").alias("window_s"), rows.alias("c")).select(
        "window_s", "c.*"
    )
    grid = spark.createDataFrame(
        [(int(w), float(h), int(t)) for w in GRID_WIDTHS for h in GRID_THRESHOLDS for t in GRID_TIME_STEPS],
        "window_s int, label_threshold double, time_steps int",
    )
    full = grid.join(got, ["window_s", "label_threshold", "time_steps"], "left").withColumn(
        "n_windows", F.coalesce(F.col("n_windows"), F.lit(0)).cast("long")
    )
    gated = F.col("n_windows") < F.lit(MIN_WINDOWS)
    n_seq = F.when(~gated, F.coalesce(F.col("n_sequences"), F.lit(0)).cast("long"))
    n_test = splits.exact_count(0.2, n_seq)
    return full.select(
        "window_s", "label_threshold", "time_steps", "n_windows", gated.alias("gated"),
        n_seq.alias("n_sequences"), (n_seq - n_test).alias("n_train"), n_test.alias("n_test"),
    )


_TWELVE = [s[0] for s in TWELVE_STATS]

SEQUENCE_TABLE_SQL = f"""
WITH lw AS ({LABELLED_WINDOWS_SQL}),
n AS (
  SELECT *, row_number() OVER (PARTITION BY subject ORDER BY local_ts) AS pos,
         [{", ".join(f"CAST({c} AS DOUBLE)" for c in _TWELVE)}] AS r
  FROM lw
),
q AS (
  SELECT subject, local_ts, pos, label AS target,
         list(r ORDER BY pos) OVER (PARTITION BY subject ORDER BY pos ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS features
  FROM n
)
SELECT subject, local_ts, features, target FROM q WHERE pos > 5
"""

ENCODE_LABELS_SQL = f"""
SELECT label, CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS label_id, count(*) AS n_windows
FROM ({LABELLED_WINDOWS_SQL}) GROUP BY label
"""

ONE_HOT_SQL = f"""
WITH lw AS ({LABELLED_WINDOWS_SQL}), c AS ({ENCODE_LABELS_SQL})
SELECT subject, local_ts, label_id,
       [CASE WHEN i = label_id THEN 1.0 ELSE 0.0 END FOR i IN range(CAST((SELECT count(*) FROM c) AS INTEGER))]
         AS onehot
FROM lw JOIN c USING (label)
"""

STANDARDIZE_SQL = f"""
WITH lw AS (SELECT * FROM ({LABELLED_WINDOWS_SQL}) WHERE {" AND ".join(f"{c} IS NOT NULL" for c in _TWELVE)}),
m AS (SELECT {", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in _TWELVE)} FROM lw)
SELECT subject, local_ts,
       {", ".join(f"({c} - m_{c}) / (CASE WHEN s_{c} = 0 THEN 1.0 ELSE s_{c} END) AS {c}" for c in _TWELVE)},
       label
FROM lw, m
"""


def _hash_sql(key: str = "subject, local_ts") -> str:
    return "md5(concat_ws('|', '42', subject, CAST(epoch_us(local_ts) AS VARCHAR)))"


RANDOM_SPLIT_SQL = f"""
WITH s AS (SELECT subject, local_ts, {_hash_sql()} AS h FROM ({SEQUENCE_TABLE_SQL}))
SELECT subject, local_ts,
       CASE WHEN row_number() OVER (ORDER BY h, subject, local_ts)
                 <= ceil(CAST(0.2 AS DECIMAL(10,4)) * (SELECT count(*) FROM s)) THEN 'test' ELSE 'train' END AS split
FROM s
"""

_QUOTAS = """
q0 AS (
  SELECT behavioral_category, count(*) AS n_class,
         CAST(0.3 AS DECIMAL(10,4)) * count(*) AS e
  FROM w GROUP BY behavioral_category
),
q1 AS (
  SELECT *, CAST(floor(e) AS BIGINT) AS fl, e - floor(e) AS fr,
         sum(n_class) OVER () AS total, count(*) OVER () AS k,
         CAST(ceil(CAST(0.3 AS DECIMAL(10,4)) * sum(n_class) OVER ()) AS BIGINT) AS n_test_total,
         min(n_class) OVER () AS min_class
  FROM q0
),
q AS (
  SELECT *, fl + CASE WHEN row_number() OVER (ORDER BY fr DESC, behavioral_category)
                          <= n_test_total - sum(fl) OVER () THEN 1 ELSE 0 END AS quota,
         min_class > 1 AND n_test_total >= k AND total - n_test_total >= k AS stratified
  FROM q1
)
"""

STRATIFIED_SPLIT_SQL = f"""
WITH w AS (SELECT subject, local_ts, behavioral_category, {_hash_sql()} AS h FROM ({ROLLING_WINDOW_TABLE_SQL})),
{_QUOTAS},
r AS (
  SELECT w.*, row_number() OVER (PARTITION BY behavioral_category ORDER BY h, subject, local_ts) AS rk,
         row_number() OVER (ORDER BY h, subject, local_ts) AS rk_all
  FROM w
)
SELECT r.subject, r.local_ts, r.behavioral_category,
       CASE WHEN (q.stratified AND r.rk <= q.quota) OR (NOT q.stratified AND r.rk_all <= q.n_test_total)
            THEN 'test' ELSE 'train' END AS split
FROM r JOIN q USING (behavioral_category)
"""

FOLD_ASSIGNMENT_SQL = f"""
WITH w AS (SELECT subject, local_ts, behavioral_category, {_hash_sql()} AS h FROM ({ROLLING_WINDOW_TABLE_SQL}))
SELECT subject, local_ts, behavioral_category,
       CAST((row_number() OVER (PARTITION BY behavioral_category ORDER BY h, subject, local_ts) - 1) % 3 AS INTEGER)
         AS fold
FROM w
"""

_GRID_T = ", ".join(f"({w}, {h}, {t})" for w in GRID_WIDTHS for h in GRID_THRESHOLDS for t in GRID_TIME_STEPS)

SEQUENCE_GRID_SIZES_SQL = f"""
WITH tl AS ({_sql.top_label(_sql.swept(_sql.SAMPLES, GRID_WIDTHS), "window_s, subject, b")}),
g AS (SELECT CAST(w AS INTEGER) AS window_s, CAST(h AS DOUBLE) AS label_threshold, CAST(t AS INTEGER) AS time_steps
      FROM (VALUES {_GRID_T}) v(w, h, t)),
ps AS (
  SELECT g.window_s, g.label_threshold, g.time_steps, tl.subject, count(*) AS n
  FROM g JOIN tl ON tl.window_s = g.window_s AND tl.top_n / tl.n_labelled >= g.label_threshold
  GROUP BY ALL
),
c AS (
  SELECT g.*, coalesce(sum(ps.n), 0) AS n_windows, coalesce(sum(greatest(ps.n - g.time_steps, 0)), 0) AS n_seq
  FROM g LEFT JOIN ps USING (window_s, label_threshold, time_steps) GROUP BY ALL
)
SELECT window_s, label_threshold, time_steps, CAST(n_windows AS BIGINT) AS n_windows, n_windows < 100 AS gated,
       CASE WHEN n_windows >= 100 THEN CAST(n_seq AS BIGINT) END AS n_sequences,
       CASE WHEN n_windows >= 100 THEN CAST(n_seq - ceil(CAST(0.2 AS DECIMAL(10,4)) * n_seq) AS BIGINT) END AS n_train,
       CASE WHEN n_windows >= 100 THEN CAST(ceil(CAST(0.2 AS DECIMAL(10,4)) * n_seq) AS BIGINT) END AS n_test
FROM c
"""

SELECT_FEATURES_SQL = f"""
WITH n AS (SELECT count(*) AS n FROM ({ROLLING_WINDOW_TABLE_SQL}))
SELECT feature_set, features, true AS available, (SELECT n FROM n) AS n_rows FROM (VALUES
  (0, 'Indiv: Raw Accel', ['x_g', 'y_g', 'z_g']), (1, 'Indiv: ODBA', ['odba']), (2, 'Indiv: VeDBA', ['vedba']),
  (3, 'Indiv: Magnitude', ['mag']), (4, 'Seq: Raw Accel', ['x_g', 'y_g', 'z_g']),
  (5, 'Seq: Raw Accel + ODBA', ['x_g', 'y_g', 'z_g', 'odba']),
  (6, 'Seq: Raw Accel + ODBA + VeDBA', ['x_g', 'y_g', 'z_g', 'odba', 'vedba']),
  (7, 'Seq: Raw Accel + ODBA + VeDBA + Magnitude', ['x_g', 'y_g', 'z_g', 'odba', 'vedba', 'mag'])
) v(ord, feature_set, features)
"""
