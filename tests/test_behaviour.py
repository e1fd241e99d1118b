"""Cleaning, logistic regression and behaviour records."""

import datetime as dt
import itertools
import os

import numpy as np
import pytest
from herdsense.tables import cut_lineage

READING = "reading_id long, member_id long, row_no int, subject string, local_ts timestamp_ntz, x double, y double, z double, behavioral_category string"


@pytest.fixture(scope="module")
def labelled(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(600, 3)) * (1, 50, 0.1) + (0, 9, 1)
    label = np.array(["a", "b", "c"])[np.argmax(x @ [[1, 0, -1], [0.01, -0.02, 0], [3, -9, 4]] + rng.gumbel(size=(600, 3)), axis=1)]
    rows = [(float(a), float(b), float(c), str(l), f"p{i % 4}") for i, ((a, b, c), l) in enumerate(zip(x, label))]
    return cut_lineage(spark.createDataFrame(rows, "u double, v double, w double, label string, part string"))


def _gradient(model, x, y, c):
    """Slope of the summed log loss plus penalty, by the definition."""
    z = np.column_stack([(x - x.mean(axis=0)) / x.std(axis=0), np.ones(len(x))])
    slope = (model.probabilities(x) - (y[:, None] == np.array(model.labels))).T @ z
    slope[:, :-1] += model.weights[:, :-1] / c
    return np.abs(slope).max()


def _scores(truth, guess):
    out = np.zeros(4)
    for c in set(truth):
        hit, n, m = sum(t == g == c for t, g in zip(truth, guess)), truth.count(c), guess.count(c)
        p, r = hit / m if m else 0, hit / n
        out += np.array([hit, p * n, r * n, n * (2 * p * r / (p + r) if p + r else 0)]) / len(truth)
    return out


def test_course_is_the_best_of_all(spark):
    """Made-up stretches with every mix of observed and unobserved windows, against a trial of all courses."""
    from herdsense.models.course import complete_course

    rng, labels, start = np.random.default_rng(3), ["a", "b", "c"], dt.datetime(2024, 5, 1)
    known, unknown = {}, {}
    for animal in ("x", "y"):
        for i in range(60):
            at = (animal, start + dt.timedelta(seconds=5 * i))
            if i % 7 == 6:
                continue  # nothing recorded
            if rng.random() < 0.5:
                known[at] = str(rng.choice(labels, p=[0.6, 0.3, 0.1]))
            else:
                unknown[at] = rng.dirichlet([0.5] * 3)
    observed = spark.createDataFrame([(*at, v) for at, v in known.items()], "subject string, local_ts timestamp_ntz, label string")
    scored = spark.createDataFrame([(*at, p.tolist()) for at, p in unknown.items()], "subject string, local_ts timestamp_ntz, p array<double>")
    got = {(r.subject, r.local_ts): r.label for r in complete_course(observed, scored, labels, 5).collect()}
    assert set(got) == set(unknown)

    def then(at):
        return at[0], at[1] + dt.timedelta(seconds=5)

    pairs = [(v, known[then(at)]) for at, v in known.items() if then(at) in known]
    share = {c: list(known.values()).count(c) / len(known) for c in labels}

    def total(stretch, course):
        value = sum(np.log(unknown[at][labels.index(c)] / share[c]) for at, c in zip(stretch, course) if at in unknown)
        return value + sum(np.log((pairs.count((a, b)) + 1) / (sum(p[0] == a for p in pairs) + 3)) for a, b in itertools.pairwise(course))

    for animal, first in itertools.product("xy", range(0, 60, 7)):
        stretch = [at for i in range(first, first + 6) if (at := (animal, start + dt.timedelta(seconds=5 * i))) in known or at in unknown]
        best = max(total(stretch, c) for c in itertools.product(*[[known[at]] if at in known else labels for at in stretch]))
        assert np.isclose(total(stretch, [known.get(at) or got[at] for at in stretch]), best)
