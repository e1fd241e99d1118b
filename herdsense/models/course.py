"""The likeliest course of behaviour between observations, from movement and usual transitions."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from herdsense.tables import cut_lineage, ensure_package_on_workers

COURSE_SCHEMA = "subject string, local_ts timestamp_ntz, label string"


def likeliest_course(fit: np.ndarray, move: np.ndarray, before: int | None = None, after: int | None = None) -> np.ndarray:
    """The classes, one per row of ``fit``, with the highest sum of fits and moves.

    ``fit[i, c]`` rates class c at step i, ``move[a, b]`` rates b right after a.
    ``before`` and ``after`` are the known classes around the steps, if any.
    """
    best = fit[0] + (0 if before is None else move[before])
    came_from = np.zeros(fit.shape, np.int16)
    for i in range(1, len(fit)):
        ways = best[:, None] + move
        came_from[i] = ways.argmax(axis=0)
        best = ways.max(axis=0) + fit[i]
    course = np.empty(len(fit), np.int64)
    course[-1] = (best + (0 if after is None else move[:, after])).argmax()
    for i in range(len(fit) - 1, 0, -1):
        course[i - 1] = came_from[i, course[i]]
    return course


def complete_course(known: DataFrame, unknown: DataFrame, labels: Sequence[str], step_s: int) -> DataFrame:
    """``subject, local_ts, label`` of the unknown windows, as the likeliest course through them.

    ``known`` windows have a ``label``; ``unknown`` ones have ``p``, the
    probabilities of ``labels`` by their movement.  A probability is rated
    against the label's share of the known windows, and a transition by how
    often it was observed.  Windows follow each other if they start ``step_s``
    seconds apart.  Known windows fix the course, so only the unknown windows
    between two of them are solved together, in one task.
    """
    spark = known.sparkSession
    ensure_package_on_workers(spark)
    labels = list(labels)
    place = (F.array_position(F.array(*[F.lit(v) for v in labels]), F.col("label")) - 1).cast("int")
    rows = known.select("subject", "local_ts", place.alias("place"), F.lit(None).cast("array<double>").alias("p")).unionByName(
        unknown.select("subject", "local_ts", F.lit(None).cast("int").alias("place"), "p"))
    # an animal has 6.3 million windows of 5 seconds a year at most, however many samples they hold
    order = Window.partitionBy("subject").orderBy("local_ts")
    step = F.make_dt_interval(secs=F.lit(step_s))
    follows = F.coalesce(F.lag("local_ts").over(order) + step == F.col("local_ts"), F.lit(False))
    followed = F.lead("local_ts").over(order) == F.col("local_ts") + step
    rows = rows.select(
        "*", follows.alias("follows"), F.when(follows, F.lag("place").over(order)).alias("before"),
        F.when(followed, F.lead("place").over(order)).alias("after"))
    starts = (~F.col("follows") | F.col("before").isNotNull()).cast("long")
    rows = cut_lineage(rows.withColumn("run", F.sum(starts).over(order)))

    k = len(labels)
    seen = np.zeros((k, k))
    share = np.zeros(k)
    for r in rows.where("place IS NOT NULL").groupBy("place", "after").agg(F.count(F.lit(1)).alias("n")).collect():  # labels x labels
        share[r.place] += r.n
        if r.after is not None:
            seen[r.place, r.after] += r.n
    move = np.log((seen + 1) / (seen.sum(axis=1, keepdims=True) + k))
    log_share = np.log(np.maximum(share, 1) / max(share.sum(), 1))

    def solve(run: pd.DataFrame) -> pd.DataFrame:
        run = run.sort_values("local_ts")
        fit = np.log(np.maximum(np.stack(run.p), 1e-300)) - log_share
        ends = [None if pd.isna(v) else int(v) for v in (run.before.iloc[0], run.after.iloc[-1])]
        return pd.DataFrame({
            "subject": run.subject, "local_ts": run.local_ts, "label": [labels[c] for c in likeliest_course(fit, move, *ends)]})

    return rows.where("place IS NULL").groupBy("subject", "run").applyInPandas(solve, COURSE_SCHEMA)
