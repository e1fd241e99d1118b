"""Operators over the experiment log: de-duplication, ranking, summaries, expansion.

The log may hold a run twice as identical rows; every summary here counts a
run once, keyed by ``run_id``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEQUENCE_ALGORITHM = "LSTM"


def distinct_runs(runs: DataFrame) -> DataFrame:
    """One row per ``run_id`` (repeated log rows are identical copies)."""
    return runs.dropDuplicates(["run_id"])


#: Scores from 0 to 1 are ranked in this many ranges.
SCORE_RANGES = 1000


def rank_results(runs: DataFrame) -> DataFrame:
    """Rank by weighted F1: tabular runs within their width, sequence runs all together.

    ``rank`` is 1 + the number of runs of the group with a strictly larger
    F1; a run without F1 gets no rank.  Ranks come from the number of runs per
    score, added up within ranges of scores and over the ranges, so no task
    sorts a whole group.
    """
    group = F.when(F.col("algorithm") == F.lit(SEQUENCE_ALGORITHM), F.lit("sequence")).otherwise(
        F.concat(F.lit("width:"), F.coalesce(F.col("window_s").cast("string"), F.lit("")))
    )
    scored = distinct_runs(runs).withColumn("_group", F.coalesce(group, F.lit("")))
    span = F.floor(F.least(F.greatest(F.col("f1_score") * SCORE_RANGES, F.lit(0.0)), F.lit(float(SCORE_RANGES))))
    counts = scored.where(F.col("f1_score").isNotNull()).groupBy("_group", "f1_score").agg(F.count(F.lit(1)).alias("_n")).withColumn("_span", span)

    def above(*within: str, by: str):
        larger = Window.partitionBy(*within).orderBy(F.col(by).desc()).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("_n").over(larger), F.lit(0))

    spans = counts.groupBy("_group", "_span").agg(F.sum("_n").alias("_n")).select("_group", "_span", above("_group", by="_span").alias("_higher"))
    ranks = counts.withColumn("_above", above("_group", "_span", by="f1_score")).join(spans, ["_group", "_span"]).select(
        "_group", "f1_score", (F.col("_higher") + F.col("_above") + 1).cast("int").alias("rank"))
    return scored.join(ranks, ["_group", "f1_score"], "left").select(
        "run_id", "algorithm", "feature_set", "window_s", "time_steps", "label_threshold", "accuracy", "f1_score", "rank")


def best_run_per_algorithm(runs: DataFrame) -> DataFrame:
    """The highest-F1 run of each algorithm; ties go to the smallest ``run_id``."""
    scored = distinct_runs(runs).where(F.col("f1_score").isNotNull())
    payload = F.struct("run_id", "feature_set", "accuracy", "f1_score", "params", "window_s", "time_steps")
    order = F.struct((-F.col("f1_score")).alias("neg_f1"), F.col("run_id"))
    best = scored.groupBy("algorithm").agg(F.min_by(payload, order).alias("b"))
    return best.select(
        "algorithm", "b.run_id", "b.feature_set", "b.accuracy", "b.f1_score", "b.params", "b.window_s", "b.time_steps"
    )


#: Feature sets that grow group by group are named with this prefix, their groups joined by `` + ``.
GROWING = "Seq: "


def feature_set_gains(runs: DataFrame) -> DataFrame:
    """Best F1 of each growing feature set, and its gain over the set without the last group.

    ``gain`` is null for sets of one group and where the smaller set was never
    run with that algorithm and width.
    """
    scored = distinct_runs(runs).where(F.col("feature_set").startswith(GROWING) & F.col("f1_score").isNotNull() & ~F.isnan("f1_score"))
    best = scored.groupBy("algorithm", "window_s", "feature_set").agg(
        F.count(F.lit(1)).alias("n_runs"), F.max("f1_score").alias("best_f1"))
    last = F.substring_index(F.substring("feature_set", len(GROWING) + 1, 1 << 30), " + ", -1)
    grown = best.withColumn("added_group", last).withColumn(
        "smaller", F.left("feature_set", F.length("feature_set") - F.length("added_group") - F.lit(3)))
    before = best.select("algorithm", "window_s", F.col("feature_set").alias("smaller"), F.col("best_f1").alias("_before"))
    return grown.join(before, ["algorithm", "window_s", "smaller"], "left").select(
        "algorithm", "window_s", "feature_set", "added_group", "n_runs", "best_f1", (F.col("best_f1") - F.col("_before")).alias("gain"))


#: A tenth of the runs of an algorithm and width count as its best.
BEST_SHARE = 0.1


def best_parameter_ranges(runs: DataFrame) -> DataFrame:
    """Parameter values of the best runs of each algorithm and width, beside all that were tried.

    The best runs are the top tenth by F1, rounded up, and those that tie with
    the last of them.  ``low`` and ``high`` bound numbers, ``choices`` lists
    texts; other values in ``params`` are left out.
    """
    group = ["algorithm", "window_s"]
    scored = distinct_runs(runs).where(F.col("f1_score").isNotNull() & ~F.isnan("f1_score"))
    least = scored.groupBy(*group).agg(F.expr(f"percentile_disc({BEST_SHARE}) WITHIN GROUP (ORDER BY f1_score DESC)").alias("_least"))
    same = F.col("r.algorithm").eqNullSafe(F.col("l.algorithm")) & F.col("r.window_s").eqNullSafe(F.col("l.window_s"))
    rated = scored.alias("r").join(least.alias("l"), same).select(
        "r.algorithm", "r.window_s", (F.col("f1_score") >= F.col("_least")).alias("best"),
        F.explode(F.from_json("params", "map<string,variant>")).alias("parameter", "value"))
    kind = F.schema_of_variant("value")
    text = F.when(kind == "STRING", F.try_variant_get("value", "$", "string"))
    number = F.when(kind.rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)"), F.try_variant_get("value", "$", "double"))
    values = rated.select(*group, "best", "parameter", text.alias("text"), number.alias("number")).where("text IS NOT NULL OR number IS NOT NULL")
    good = F.when(F.col("best"), F.col("number"))
    return values.groupBy(*group, "parameter").agg(
        F.count(F.lit(1)).alias("n_runs"), F.count_if("best").alias("n_best"), F.min(good).alias("low"), F.max(good).alias("high"),
        F.min("number").alias("tried_low"), F.max("number").alias("tried_high"),
        F.array_sort(F.collect_set(F.when(F.col("best"), F.col("text")))).alias("choices"),
    ).where("n_best > 0")


def run_score_summary(runs: DataFrame) -> DataFrame:
    """Run count and mean/max of F1 and accuracy per algorithm and width."""
    return distinct_runs(runs).groupBy("algorithm", "window_s").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.avg("f1_score").alias("mean_f1"),
        F.max("f1_score").alias("max_f1"),
        F.avg("accuracy").alias("mean_accuracy"),
        F.max("accuracy").alias("max_accuracy"),
    )


def sequence_test_class_counts(runs: DataFrame) -> DataFrame:
    """One row per run and test class: the logged count and its share of the test set."""
    exploded = distinct_runs(runs).where(F.col("test_label_counts").isNotNull()).select(
        "run_id", "n_test", F.explode("test_label_counts").alias("e")
    )
    return exploded.select(
        "run_id",
        F.col("e.label").alias("label"),
        F.col("e.n").alias("n"),
        F.try_divide(F.col("e.n").cast("double"), F.col("n_test").cast("double")).alias("share"),
    )


def union_results(tables: Mapping[object, DataFrame], tag: str) -> DataFrame:
    """Union-all of per-setting result tables by column name, each tagged with its setting."""
    out = None
    for value, df in tables.items():
        tagged = df.withColumn(tag, F.lit(value))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    if out is None:
        raise ValueError("no result tables to stack")
    return out


#: Columns of the written experiment log, in order.
RESULT_COLUMNS = (
    "run_id", "algorithm", "feature_set", "features_used", "window_s", "label_threshold", "time_steps", "params",
    "accuracy", "precision_w", "recall_w", "f1_score", "n_train", "n_test", "test_label_counts",
)

RESULT_CSV_SCHEMA = (
    "run_id bigint, algorithm string, feature_set string, features_used string, window_s int, "
    "label_threshold double, time_steps int, params string, accuracy double, precision_w double, "
    "recall_w double, f1_score double, n_train bigint, n_test bigint, test_label_counts string"
)


def results_as_text(runs: DataFrame) -> DataFrame:
    """The log with list and struct cells as JSON text (CSV cannot hold them)."""
    counts = F.when(
        F.col("test_label_counts").isNotNull(),
        F.to_json(F.map_from_entries(F.col("test_label_counts"))),
    )
    return runs.select(
        *[
            F.to_json("features_used").alias(c) if c == "features_used"
            else counts.alias(c) if c == "test_label_counts"
            else F.col(c)
            for c in RESULT_COLUMNS
        ]
    )
