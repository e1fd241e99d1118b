"""Seeded parameter search, stratified cross-validation and the model comparison.

Candidates are drawn with a seeded generator from each algorithm's search
space.  A candidate is scored by the mean weighted F1 over stratified folds of
the training rows; the best is refitted on all training rows and scored on the
test rows.  Independent fits run concurrently as Spark jobs from a thread pool,
so small fits share the cluster instead of queueing.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdsense.models.knn import knn_neighbours, knn_sweep
from herdsense.models.tabular import ALGORITHMS, fit_predict, prepare_split
from herdsense.operators.metrics import weighted_metrics
from herdsense.tables import cut_lineage

#: Search spaces of the model comparison.
SEARCH_SPACES = {
    "XGBoost": {"n_estimators": ("int", 50, 300), "max_depth": ("int", 3, 10),
                "learning_rate": ("log", 0.01, 0.3), "subsample": ("float", 0.5, 1.0),
                "colsample_bytree": ("float", 0.5, 1.0)},
    "RandomForest": {"n_estimators": ("int", 50, 300), "max_depth": ("int", 5, 30),
                     "min_samples_split": ("int", 2, 10)},
    "SVM (RBF)": {"C": ("log", 0.1, 100.0), "gamma": ("choice", "scale", "auto")},
    "KNN": {"n_neighbors": ("int", 3, 20), "weights": ("choice", "uniform", "distance"), "p": ("choice", 1, 2)},
    "LogisticRegression": {"C": ("log", 0.01, 100.0)},
}


def sample_candidates(algorithm: str, n: int, seed: int = 42) -> list[dict]:
    """``n`` parameter sets drawn from the algorithm's search space."""
    if algorithm not in SEARCH_SPACES:
        raise ValueError(f"unknown algorithm {algorithm!r}")
    rng = np.random.default_rng([seed, ALGORITHMS.index(algorithm)])
    out = []
    for _ in range(n):
        p = {}
        for name, (kind, *args) in SEARCH_SPACES[algorithm].items():
            if kind == "int":
                p[name] = int(rng.integers(args[0], args[1] + 1))
            elif kind == "float":
                p[name] = float(rng.uniform(args[0], args[1]))
            elif kind == "log":
                p[name] = float(math.exp(rng.uniform(math.log(args[0]), math.log(args[1]))))
            else:
                p[name] = args[int(rng.integers(0, len(args)))]
        out.append(p)
    return out


def score(pred: DataFrame) -> dict:
    r = weighted_metrics(pred, "label", "prediction").first()
    return {"accuracy": r.accuracy, "precision_w": r.precision_w, "recall_w": r.recall_w, "f1_w": r.f1_w}


def cross_validate(algorithm: str, params: dict, train: DataFrame, features: Sequence[str], label_col: str,
                   key_cols: Sequence[str], folds: int = 3, pool: ThreadPoolExecutor | None = None) -> float:
    """Mean weighted F1 over the ``fold`` column of ``train``."""
    def one(f: int) -> float:
        tr, va = train.where(F.col("fold") != f), train.where(F.col("fold") == f)
        return score(fit_predict(algorithm, params, tr, va, features, label_col, key_cols))["f1_w"]

    scores = list(pool.map(one, range(folds))) if pool else [one(f) for f in range(folds)]
    return float(np.mean(scores))


def _knn_setting(params: dict) -> tuple[str, str, int]:
    metric = "l1" if int(params.get("p", 2)) == 1 else "l2"
    return metric, params.get("weights", "uniform"), int(params.get("n_neighbors", 5))


def knn_cross_validate(cands: Sequence[dict], train: DataFrame, features: Sequence[str], label_col: str,
                       key_cols: Sequence[str], folds: int = 3, pool: ThreadPoolExecutor | None = None) -> list[float]:
    """Mean weighted F1 over the folds for every kNN candidate, in candidate order.

    Per fold, one exact search per distance finds the largest k any candidate
    asks for; every smaller k and both vote rules are scored from those rows.
    The scores equal those of :func:`cross_validate` run per candidate, at
    ``folds x distances`` searches instead of ``folds x candidates``.
    """
    settings = [_knn_setting(p) for p in cands]
    ks = sorted({k for _, _, k in settings})

    def one(f: int) -> dict:
        tr, va = train.where(F.col("fold") != f), train.where(F.col("fold") == f)
        tr, va, _ = prepare_split(tr, va, features, label_col)
        truth = va.select(*key_cols, F.col(label_col).alias("label"))
        out = {}
        for metric in sorted({m for m, _, _ in settings}):
            nb = cut_lineage(knn_neighbours(tr, va, features, key_cols, label_col, max(ks), metric))
            for weights in sorted({w for m, w, _ in settings if m == metric}):
                pred = knn_sweep(nb, key_cols, ks, metric, weights).join(truth, list(key_cols), "inner")
                for r in weighted_metrics(pred, "label", "prediction", group_cols=["k"]).collect():
                    out[(metric, weights, int(r["k"]))] = r["f1_w"]
        return out

    per_fold = list(pool.map(one, range(folds))) if pool else [one(f) for f in range(folds)]
    return [float(np.mean([pf[s] for pf in per_fold])) for s in settings]


def tune_and_score(algorithm: str, train: DataFrame, test: DataFrame, features: Sequence[str], label_col: str,
                   key_cols: Sequence[str], n_trials: int = 10, folds: int = 3, seed: int = 42,
                   pool: ThreadPoolExecutor | None = None) -> dict:
    """Best candidate by cross-validated F1, refitted and scored on ``test``.

    ``train`` needs a ``fold`` column.  With one candidate there is nothing
    to choose between, so it is fitted directly.
    """
    cands = sample_candidates(algorithm, n_trials, seed)
    if len(cands) > 1:
        if algorithm == "KNN":
            cv = knn_cross_validate(cands, train, features, label_col, key_cols, folds, pool)
        else:
            cv = [cross_validate(algorithm, p, train, features, label_col, key_cols, folds, pool) for p in cands]
        best = cands[int(np.argmax(cv))]
    else:
        best = cands[0]
    result = score(fit_predict(algorithm, best, train, test, features, label_col, key_cols, seed))
    result["params"] = json.dumps(best)
    return result
