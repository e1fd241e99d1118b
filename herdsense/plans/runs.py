"""Jobs over the logged model experiments (``model_runs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from herdsense.operators import runs
from herdsense.sources import results
from herdsense.tables import MODEL_RUNS, fresh_dir, read_table


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MODEL_RUNS)


def rank_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """F1 rank of each run: tabular runs within their width, LSTM runs overall."""
    return runs.rank_results(_runs(spark, data_dir))


def best_run_per_algorithm(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best run of every algorithm by weighted F1."""
    return runs.best_run_per_algorithm(_runs(spark, data_dir))


def run_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run counts and F1/accuracy summaries per algorithm and width."""
    return runs.run_score_summary(_runs(spark, data_dir))


def feature_set_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each added feature group raises the best F1, per algorithm and width."""
    return runs.feature_set_gains(_runs(spark, data_dir))


def best_parameter_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which parameter values the best runs used, to narrow the next search."""
    return runs.best_parameter_ranges(_runs(spark, data_dir))


def sequence_test_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged test class counts of sequence runs, one row per run and class."""
    return runs.sequence_test_class_counts(_runs(spark, data_dir))


def write_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log as a headed CSV folder and return what the folder holds."""
    target = fresh_dir(spark, "results-csv")
    results.write_results(_runs(spark, data_dir), target)
    return results.read_results(spark, target)


_DISTINCT = "(SELECT * FROM model_runs QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY logged_at) = 1)"

RANK_RESULTS_SQL = f"""
SELECT run_id, algorithm, feature_set, window_s, time_steps, label_threshold, accuracy, f1_score,
       CASE WHEN f1_score IS NOT NULL THEN CAST(rank() OVER (
         PARTITION BY CASE WHEN algorithm = 'LSTM' THEN 'sequence' ELSE 'width:' || window_s END
         ORDER BY f1_score DESC NULLS LAST) AS INTEGER) END AS rank
FROM {_DISTINCT}
"""

BEST_RUN_PER_ALGORITHM_SQL = f"""
SELECT algorithm, run_id, feature_set, accuracy, f1_score, params, window_s, time_steps FROM (
  SELECT *, row_number() OVER (PARTITION BY algorithm ORDER BY f1_score DESC, run_id) AS rn
  FROM {_DISTINCT} WHERE f1_score IS NOT NULL
) WHERE rn = 1
"""

RUN_SCORE_SUMMARY_SQL = f"""
SELECT algorithm, window_s, count(*) AS n_runs, avg(f1_score) AS mean_f1, max(f1_score) AS max_f1,
       avg(accuracy) AS mean_accuracy, max(accuracy) AS max_accuracy
FROM {_DISTINCT} GROUP BY algorithm, window_s
"""

FEATURE_SET_GAINS_SQL = f"""
WITH b AS (
  SELECT algorithm, window_s, feature_set, string_split(substr(feature_set, 6), ' + ') AS g, count(*) AS n_runs, max(f1_score) AS best_f1
  FROM {_DISTINCT} WHERE feature_set LIKE 'Seq: %' AND f1_score IS NOT NULL AND NOT isnan(f1_score) GROUP BY ALL
)
SELECT b.algorithm, b.window_s, b.feature_set, b.g[-1] AS added_group, b.n_runs, b.best_f1, b.best_f1 - s.best_f1 AS gain
FROM b LEFT JOIN b s ON s.algorithm = b.algorithm AND s.window_s = b.window_s AND s.g = b.g[:-2]
"""

BEST_PARAMETER_RANGES_SQL = f"""
WITH r AS (
  SELECT algorithm, window_s, params,
         10 * (rank() OVER (PARTITION BY algorithm, window_s ORDER BY f1_score DESC) - 1) < count(*) OVER (PARTITION BY algorithm, window_s) AS best
  FROM {_DISTINCT} WHERE f1_score IS NOT NULL AND NOT isnan(f1_score)
),
k AS (SELECT *, unnest(json_keys(params)) AS parameter FROM r),
v AS (SELECT *, json_extract(params, '$."' || parameter || '"') AS v FROM k),
t AS (
  SELECT algorithm, window_s, parameter, best,
         CASE WHEN json_type(v) = 'VARCHAR' THEN v ->> '$' END AS txt,
         CASE WHEN json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(v AS DOUBLE) END AS num
  FROM v
)
SELECT algorithm, window_s, parameter, count(*) AS n_runs, count(*) FILTER (best) AS n_best, min(num) FILTER (best) AS low,
       max(num) FILTER (best) AS high, min(num) AS tried_low, max(num) AS tried_high,
       coalesce(list_sort(list(DISTINCT txt) FILTER (best AND txt IS NOT NULL)), []) AS choices
FROM t WHERE txt IS NOT NULL OR num IS NOT NULL GROUP BY algorithm, window_s, parameter HAVING count(*) FILTER (best) > 0
"""

SEQUENCE_TEST_CLASS_COUNTS_SQL = f"""
SELECT run_id, e.label AS label, e.n AS n,
       CASE WHEN n_test = 0 THEN NULL ELSE e.n / n_test END AS share
FROM (SELECT run_id, n_test, unnest(test_label_counts) AS e FROM {_DISTINCT} WHERE test_label_counts IS NOT NULL)
"""

WRITE_RESULTS_SQL = """
SELECT run_id, algorithm, feature_set, CAST(to_json(features_used) AS VARCHAR) AS features_used, window_s,
       label_threshold, time_steps, params, accuracy, precision_w, recall_w, f1_score, n_train, n_test,
       CASE WHEN test_label_counts IS NULL THEN NULL
            ELSE CAST(to_json(map_from_entries([(e.label, e.n) FOR e IN test_label_counts])) AS VARCHAR) END
         AS test_label_counts
FROM model_runs
"""
