"""Writing the experiment log as a headed CSV folder, and reading it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from herdsense.operators.runs import RESULT_CSV_SCHEMA, results_as_text

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true"}


def write_results(runs: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the log to ``path`` as CSV with a header; by default replaces earlier output."""
    results_as_text(runs).write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_results(spark: SparkSession, path: str) -> DataFrame:
    """The written log as typed rows, list and struct cells still JSON text."""
    return spark.read.options(**CSV_OPTIONS).schema(RESULT_CSV_SCHEMA).csv(path)
