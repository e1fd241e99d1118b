"""Workbook checks, movement rhythm and ranks on small made-up rows with odd cases."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from herdsense.operators.rhythm import FREQUENCIES, rhythm_strengths, window_rhythm
from herdsense.operators.runs import rank_results
from herdsense.sources.audit import audit_workbooks

START = dt.datetime(2024, 5, 1)
READING = "reading_id long, member_id long, row_no int, subject string, local_ts timestamp_ntz, x double, y double, z double, behavioral_category string"


def test_twins_among_copies_and_longer_workbooks(spark):
    spans = {1: (0, 9), 2: (3, 6), 3: (3, 6), 4: (3, 6), 5: (8, 12), 6: (20, 22), 7: (20, 22)}
    rows = [(100 * m + i, m, i, f"A{m}", START + dt.timedelta(seconds=i), float(i), -0.0 if m % 2 else 0.0, 1.0, None)
            for m, (a, b) in spans.items() for i in range(a, b)]
    rows += [(900 + i, m, 90, "A", START, None if m == 8 else float("nan"), 0.0, 32767.0, "x") for i, m in enumerate((8, 9))]
    selected = spark.createDataFrame([(m,) for m in range(1, 11)], "member_id long")
    got = {r.member_id: r for r in audit_workbooks(selected, spark.createDataFrame(rows, READING)).collect()}
    assert {m: (r.twin_id, r.n_shared) for m, r in got.items()} == {
        1: (2, 3), 2: (1, 3), 3: (1, 3), 4: (1, 3), 5: (1, 1), 6: (7, 2), 7: (6, 2), 8: (None, 0), 9: (None, 0), 10: (None, 0)}
    assert (got[8].n_null_axis, got[9].n_null_axis, got[9].n_clipped, got[10].n_rows) == (1, 1, 1, 0)


def test_times_that_go_back(spark):
    seconds = [5, None, 4, 6, None, 6, 1]
    rows = [(i, 1, i, None if i else " ", None if s is None else START + dt.timedelta(seconds=s), 0.0, 0.0, 0.0, None) for i, s in enumerate(seconds)]
    got = audit_workbooks(spark.createDataFrame([(1,)], "member_id long"), spark.createDataFrame(rows, READING)).first()
    assert (got.n_backward, got.n_unplaced, got.n_rows) == (2, 7, 7)


def test_strengths_equal_least_squares():
    rng = np.random.default_rng(2)
    for times in (np.sort(rng.uniform(0, 10, 50)), np.repeat([1.0, 4.0], 6), np.full(12, 3.0)):
        axes = rng.normal(size=(len(times), 3))
        moved = ((axes - axes.mean(axis=0)) ** 2).sum()
        for f, got in zip(FREQUENCIES, rhythm_strengths(times, axes, FREQUENCIES)):
            wave = 2 * np.pi * f * times
            terms = np.column_stack([np.ones(len(times)), np.cos(wave), np.sin(wave)])
            left = axes - terms @ np.linalg.lstsq(terms, axes, rcond=1e-9)[0]
            assert np.isclose(got, 1 - (left**2).sum() / moved, atol=1e-9)


def test_windows_fitted_together_and_alone():
    rng = np.random.default_rng(3)
    starts = [0, 10, 75, 90]
    times, axes = rng.uniform(0, 10, 400), rng.normal(size=(400, 3))
    together = rhythm_strengths(times, axes, FREQUENCIES, starts)
    for i, (low, high) in enumerate(zip(starts, [*starts[1:], 400])):
        alone = rhythm_strengths(times[low:high], axes[low:high], FREQUENCIES)
        assert np.allclose(together[:, i], alone[:, 0], rtol=1e-9)


def test_rhythm_of_a_turned_sensor(spark):
    rng = np.random.default_rng(4)
    t = np.arange(0, 10, 0.1)
    walk = np.column_stack([np.sin(2 * np.pi * 1.5 * t), 0.5 * np.cos(2 * np.pi * 1.5 * t), 0 * t]) * 9000 + rng.normal(size=(100, 3)) * 500
    turn = np.linalg.qr(rng.normal(size=(3, 3)))[0]
    series = {"straight": walk, "turned": walk @ turn, "still": np.full((100, 3), 0.1), "no rate": walk, "short": walk[:9]}
    rows = [(s, START + dt.timedelta(seconds=float(a)), *map(float, v), None) for s, m in series.items() for a, v in zip(t, m)]
    samples = spark.createDataFrame(rows, "subject string, local_ts timestamp_ntz, x double, y double, z double, behavioral_category string")
    rates = samples.select("subject").distinct().withColumn("fs_hz", F.when(F.col("subject") != "no rate", 10.0))
    got = {r.subject: r for r in window_rhythm(samples, rates).collect()}
    assert set(got) == set(series) - {"short"}
    assert got["straight"].peak_hz == got["turned"].peak_hz == 1.5 and got["straight"].strength > 0.9
    assert np.isclose(got["straight"].strength, got["turned"].strength, atol=1e-9)
    assert got["still"].peak_hz is None and got["still"].strength is None and got["no rate"].peak_hz is None


def test_ranks_with_ties_and_odd_scores(spark):
    rng = np.random.default_rng(6)
    scores = [None, float("nan"), 1.0, 1.5, -0.5, 0.0, -0.0] + [float(v) for v in np.round(rng.random(200), 2)] + [0.5001, 0.5002]
    rows = [(i, "LSTM" if i % 3 == 0 else "KNN", "f", [5, 30, None][i % 5 % 3], 1, 0.5, 0.5, s) for i, s in enumerate(scores * 2)]
    runs = spark.createDataFrame(
        rows + rows[:9], "run_id long, algorithm string, feature_set string, window_s int, time_steps int, label_threshold double, accuracy double, f1_score double")
    size = [np.inf if s is not None and np.isnan(s) else s for s in scores * 2]
    group = ["all" if r[1] == "LSTM" else r[3] for r in rows]
    want = {i: None if size[i] is None else 1 + sum(group[j] == group[i] and size[j] is not None and size[j] > size[i] for j in range(len(rows)))
            for i in range(len(rows))}
    assert {r.run_id: r["rank"] for r in rank_results(runs).collect()} == want
