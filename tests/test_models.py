"""Classifiers: exact kNN against brute force, logistic regression against Newton's method."""

import numpy as np
import pytest
from pyspark.sql import functions as F


def _blobs(spark, n=120, seed=0):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        c = i % 3
        v = rng.normal(loc=[c * 2.0, -c, c * 0.5], scale=0.7)
        rows.append((i, f"c{c}", float(v[0]), float(v[1]), float(v[2])))
    return spark.createDataFrame(rows, "id long, cls string, a double, b double, c double")


def _brute_knn(tr, q, k, metric, weights):
    diff = tr[["a", "b", "c"]] - q[["a", "b", "c"]].to_numpy(dtype=float)
    d = (diff ** 2).sum(axis=1) if metric == "l2" else diff.abs().sum(axis=1)
    near = tr.assign(d=d).sort_values(["d", "id"]).head(k)
    if weights == "uniform":
        votes = near.groupby("cls").size().astype(float)
    elif (near.d == 0).any():
        votes = near.assign(v=(near.d == 0).astype(float)).groupby("cls").v.sum()
    else:
        dist = near.d ** 0.5 if metric == "l2" else near.d
        votes = near.assign(v=1.0 / dist).groupby("cls").v.sum()
    return sorted(votes[votes == votes.max()].index)[0]


def _newton_softmax(X, y, k, C):
    n, d = X.shape
    Xb = np.hstack([X, np.ones((n, 1))])
    W = np.zeros((d + 1, k))
    Y = np.eye(k)[y]
    reg = np.eye(d + 1) / C
    reg[-1, -1] = 0.0
    for _ in range(50):
        Z = Xb @ W
        P = np.exp(Z - Z.max(axis=1, keepdims=True))
        P /= P.sum(axis=1, keepdims=True)
        G = Xb.T @ (P - Y) + reg @ W
        H = np.zeros(((d + 1) * k, (d + 1) * k))
        for i in range(k):
            for j in range(k):
                wij = P[:, i] * ((i == j) - P[:, j])
                H[i::k, j::k] = Xb.T @ (Xb * wij[:, None]) + (reg if i == j else 0)
        step = np.linalg.lstsq(H, G.reshape(-1), rcond=None)[0]
        W -= step.reshape(d + 1, k)
        if np.abs(step).max() < 1e-12:
            break
    return W


def test_knn_cross_validation_shares_searches_exactly(spark):
    from herdsense.models.tuning import cross_validate, knn_cross_validate

    df = _blobs(spark, 150, seed=5).withColumn("fold", (F.col("id") % 3).cast("int"))
    cands = [{"n_neighbors": 3, "weights": "uniform", "p": 2}, {"n_neighbors": 11, "weights": "distance", "p": 2},
             {"n_neighbors": 7, "weights": "uniform", "p": 1}]
    shared = knn_cross_validate(cands, df, ["a", "b", "c"], "cls", ["id"], folds=3)
    alone = [cross_validate("KNN", p, df, ["a", "b", "c"], "cls", ["id"], folds=3) for p in cands]
    assert np.allclose(shared, alone, rtol=0, atol=1e-12)
