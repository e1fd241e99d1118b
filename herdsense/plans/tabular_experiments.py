"""Tabular model comparison jobs: cross-validation, tuning, feature ablation, width sweep.

Windows of every swept width are built in one aggregation and materialised;
splits (70/30) and folds (3) are stratified per width with seed 42.  Feature
sets naming the same columns are fitted once and reported under each name.
Every search tries ten candidates per algorithm unless ``n_trials`` says otherwise;
with boosted trees that takes hours, so run these jobs on a schedule of their own.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from herdsense.models.logistic import Candidate, fit_logistic, held_out_counts
from herdsense.models.tabular import ALGORITHMS
from herdsense.models.tuning import cross_validate as cv_score
from herdsense.models.tuning import sample_candidates, tune_and_score
from herdsense.operators import metrics, rolling, samples, splits, windows
from herdsense.operators.features import feature_sets
from herdsense.tables import ACCEL_READINGS, cut_lineage, ensure_package_on_workers, read_table

SEED = 42
KEY = ["subject", "local_ts"]
LABEL = "behavioral_category"
SIX = ["x_g", "y_g", "z_g", "odba", "vedba", "mag"]
PARALLEL_FITS = 8

RESULT_SCHEMA = (
    "window_s int, algorithm string, feature_set string, features_used array<string>, accuracy double, "
    "precision_w double, recall_w double, f1_score double, params string, n_train bigint, n_test bigint"
)


def prepared_windows(spark: SparkSession, data_dir: str, widths) -> DataFrame:
    """Rolling-path windows at every width with ``split`` and (train rows) ``fold``, materialised."""
    s = samples.samples_from_readings(read_table(spark, data_dir, ACCEL_READINGS))
    # the split and the folds read the windows in several branches: build them once
    sweep = cut_lineage(windows.interval_sweep_windows(rolling.enrich_rolling(s), widths))
    split = splits.stratified_split(sweep, KEY, LABEL, 0.3, SEED, group_cols=["window_s"])
    folds = splits.stratified_folds(split.where(F.col("split") == "train").select("window_s", *KEY, LABEL),
                                    KEY, LABEL, 3, SEED, group_cols=["window_s"]).select("window_s", *KEY, "fold")
    return cut_lineage(split.join(folds, ["window_s", *KEY], "left"))


def compare_models(prepared: DataFrame, widths, algorithms=ALGORITHMS, sets=None, n_trials: int = 10,
                   parallel_fits: int = PARALLEL_FITS) -> DataFrame:
    """One tuned-and-scored result per (width, feature set, algorithm)."""
    spark = prepared.sparkSession
    ensure_package_on_workers(spark)
    sets = sets if sets is not None else feature_sets()
    jobs = []
    for w in widths:
        for algo in algorithms:
            seen: dict[tuple, list[tuple[str, list[str]]]] = {}
            for name, cols in sets:
                seen.setdefault(tuple(cols), []).append((name, cols))
            for cols, names in seen.items():
                jobs.append((int(w), algo, list(cols), names))
    sizes = {r["window_s"]: (r["n_train"], r["n_test"]) for r in prepared.groupBy("window_s").agg(
        F.sum((F.col("split") == "train").cast("long")).alias("n_train"),
        F.sum((F.col("split") == "test").cast("long")).alias("n_test")).collect()}

    with ThreadPoolExecutor(parallel_fits) as pool, ThreadPoolExecutor(parallel_fits) as inner:
        def run(job):
            w, algo, cols, names = job
            data = prepared.where(F.col("window_s") == w)
            train, test = data.where(F.col("split") == "train"), data.where(F.col("split") == "test")
            r = tune_and_score(algo, train, test, cols, LABEL, KEY, n_trials, 3, SEED, inner)
            n_train, n_test = sizes.get(w, (0, 0))
            return [(w, algo, name, cols, r["accuracy"], r["precision_w"], r["recall_w"], r["f1_w"], r["params"],
                     n_train, n_test) for name, _ in names]

        rows = [row for part in pool.map(run, jobs) for row in part]
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean weighted F1 of kNN (k = 5) over three stratified folds of the 5-second training windows."""
    prepared = prepared_windows(spark, data_dir, [5])
    train = prepared.where(F.col("split") == "train")
    params = {"n_neighbors": 5, "weights": "uniform", "p": 2}
    with ThreadPoolExecutor(3) as pool:
        f1 = cv_score("KNN", params, train, SIX, LABEL, KEY, 3, pool)
    return spark.createDataFrame([("KNN", json.dumps(params), 3, f1)],
                                 "algorithm string, params string, folds int, mean_f1 double")


def search_logistic(table: DataFrame, sets: Sequence[tuple[str, Sequence[str]]], n_trials: int = 10) -> DataFrame:
    """The best penalty of each feature set by cross-validated F1, refitted and scored on the test rows.

    ``table`` has ``split`` and, on training rows, ``fold``.  All candidates,
    folds and feature sets train in the same passes over the rows.
    """
    spark = table.sparkSession
    train = cut_lineage(table.where(F.col("split") == "train").withColumn("fold", F.col("fold").cast("string")))
    folds = sorted(r[0] for r in train.select("fold").distinct().collect())
    penalties = [p["C"] for p in sample_candidates("LogisticRegression", n_trials, SEED)]
    trials = [Candidate(f, c, tuple(cols)) for _, cols in sets for c in penalties for f in folds]
    models = fit_logistic(train, SIX, LABEL, trials, "fold")
    scores = metrics.metrics_of_counts(held_out_counts(train, SIX, LABEL, "fold", trials, models), ["model"])
    f1 = {r["model"]: r.f1_w for r in scores.collect()}  # a row per model
    mean = np.array([f1.get(i, 0.0) for i in range(len(trials))]).reshape(len(sets), len(penalties), len(folds)).mean(axis=2)
    best = [Candidate("test", penalties[i], tuple(cols)) for i, (_, cols) in zip(mean.argmax(axis=1), sets, strict=True)]
    refitted = fit_logistic(table, SIX, LABEL, best, "split")
    tested = metrics.metrics_of_counts(held_out_counts(table, SIX, LABEL, "split", best, refitted), ["model"])
    chosen = spark.createDataFrame(
        [(i, name, list(cols), c.c, float(m)) for i, ((name, cols), c, m) in enumerate(zip(sets, best, mean.max(axis=1), strict=True))],
        "model long, feature_set string, features_used array<string>, C double, cv_f1 double")
    return chosen.join(tested, "model").select(
        "feature_set", "features_used", "C", "cv_f1", "accuracy", "precision_w", "recall_w", F.col("f1_w").alias("f1_score"),
        F.lit(train.count()).alias("n_train"), F.col("n").alias("n_test"))


def tune_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression tuned over ten penalties on each of the eight feature sets at 5 s."""
    return search_logistic(prepared_windows(spark, data_dir, [5]), feature_sets())


def tune_model(spark: SparkSession, data_dir: str, n_trials: int = 10) -> DataFrame:
    """Tuned test scores of all five algorithms on the six features at 5 s."""
    prepared = prepared_windows(spark, data_dir, [5])
    return compare_models(prepared, [5], ALGORITHMS, [("Six features", SIX)], n_trials)


def feature_ablation(spark: SparkSession, data_dir: str, n_trials: int = 10) -> DataFrame:
    """Five algorithms on each of the eight feature sets at 5 s."""
    return compare_models(prepared_windows(spark, data_dir, [5]), [5], ALGORITHMS, None, n_trials)


def interval_sweep(spark: SparkSession, data_dir: str, n_trials: int = 10) -> DataFrame:
    """The feature ablation at widths 5, 30, 45, 60 and 90 s: 200 results."""
    widths = list(windows.SWEEP_WIDTHS)
    return compare_models(prepared_windows(spark, data_dir, widths), widths, ALGORITHMS, None, n_trials)


def tabular_model_comparison(spark: SparkSession, data_dir: str, n_trials: int = 10) -> DataFrame:
    """The 200 sweep results ranked by weighted F1 within each width."""
    res = interval_sweep(spark, data_dir, n_trials)
    return res.withColumn("rank", F.rank().over(Window.partitionBy("window_s").orderBy(F.col("f1_score").desc())).cast("int"))
