"""Filter design, zero-phase filtering and chunked equality."""

import numpy as np
import pytest


def _series(spark, n):
    from pyspark.sql import functions as F

    i = F.col("id")
    return spark.range(n).select(
        i.alias("sample_id"), F.lit("cow").alias("subject"), F.timestamp_micros(i * 50_000).cast("timestamp_ntz").alias("local_ts"),
        (F.sin(i) * 900).alias("x"), F.when((i < 9_000) | (i > 39_990), F.cos(i * i) * 100).alias("y"),
        F.when(i % 7 > 1, F.cos(i * i)).alias("z"), F.lit("Grazing").alias("behavioral_category"))


def _shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_enriched_samples_come_from_a_stored_table(spark, sf001):
    from herdsense.plans.motion import enrich_samples_adaptive

    plan = _plan(enrich_samples_adaptive(spark, sf001))
    assert "FileScan parquet" in plan and "ExistingRDD" not in plan
