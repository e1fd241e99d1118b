"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled rows that a fit uses at most.
MOST_ROWS = 20_000


def held_out(doc_id: str, parts: int, part: int) -> Column:
    """Whether a document belongs to the part that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == part, F.lit(False))


def training_labels(labels: DataFrame, label: str, parts: int, part: int, most: int = MOST_ROWS) -> DataFrame:
    """doc_id, label and a random ``draw`` of up to ``most`` rows outside the held-out part.

    The result is small enough to broadcast.  Rows without an id or a label are left out.
    """
    rows = labels.filter(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out("doc_id", parts, part))
    rows = rows.select("doc_id", F.col(label).cast("double").alias("label"), F.xxhash64("doc_id", F.lit(label)).alias("draw"))
    return F.broadcast(rows.dropDuplicates(["doc_id"]).orderBy("draw").limit(most))
