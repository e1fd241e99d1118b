"""Text quality classifier: histogram gradient-boosted trees over document statistics.

The trees are fitted on a bounded sample of labelled documents.  They are kept
as arrays of complete trees, so scoring a batch is one comparison per level for
all rows and trees at once.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from herdsense.llm.labelled import MOST_ROWS, held_out, training_labels
from herdsense.llm.quality_rules import FEATURES, ratios, text_counts
from herdsense.llm.tables import documents, map_batches, map_texts, stored
from herdsense.tables import read_table

BINS, DEPTH, TREES, RATE = 64, 3, 60, 0.2
#: Added to every sum of second derivatives, and the least sum in a child.
RIDGE, LEAST = 1.0, 2.0
#: Statistics per text: the ratios, its length, and its repeated lines and words.
STATISTICS = len(FEATURES) + 3


class Trees(NamedTuple):
    """Complete binary trees; node ``i`` has the children ``2i + 1`` and ``2i + 2``."""

    start: float
    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray
    leaf: np.ndarray  # trees x leaves

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        tree, node = np.arange(len(self.feature)), np.zeros((len(x), len(self.feature)), np.int64)
        for _ in range(DEPTH):
            value = np.take_along_axis(x, self.feature[tree, node], axis=1)
            node = 2 * node + 1 + (value > self.threshold[tree, node])
        margin = self.start + self.leaf[tree, node - (2**DEPTH - 1)].sum(axis=1)
        return 1 / (1 + np.exp(-margin))


def fit_trees(x: np.ndarray, y: np.ndarray) -> Trees:
    """Boosts trees for log loss; with one class or no rows the score is constant."""
    n, width = x.shape
    inner, leaves = 2**DEPTH - 1, 2**DEPTH
    mean = float(np.clip((y.sum() + 0.5) / (n + 1), 0.01, 0.99))
    start = float(np.log(mean / (1 - mean)))
    feature = np.zeros((TREES, inner), np.int64)
    threshold, leaf = np.full((TREES, inner), np.inf), np.zeros((TREES, leaves))
    if n == 0 or y.min() == y.max():
        return Trees(start, feature, threshold, leaf)
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, BINS)[1:-1], method="lower")) for f in range(width)]
    binned = np.column_stack([np.searchsorted(e, x[:, f]) for f, e in enumerate(edges)])
    margin = np.full(n, start)
    for t in range(TREES):
        p = 1 / (1 + np.exp(-margin))
        slope, bend, node = y - p, p * (1 - p), np.zeros(n, np.int64)
        for level in range(DEPTH):
            first, nodes = 2**level - 1, 2**level
            gains = np.full((nodes, width, BINS), -np.inf)
            for f in range(width):
                key = (node - first) * BINS + binned[:, f]
                g, h = (np.bincount(key, w, nodes * BINS).reshape(nodes, BINS).cumsum(axis=1) for w in (slope, bend))
                right_g, right_h = g[:, -1:] - g, h[:, -1:] - h
                gain = g**2 / (h + RIDGE) + right_g**2 / (right_h + RIDGE) - g[:, -1:] ** 2 / (h[:, -1:] + RIDGE)
                gains[:, f] = np.where((h >= LEAST) & (right_h >= LEAST), gain, -np.inf)
            for i in range(nodes):
                f, b = np.unravel_index(int(np.argmax(gains[i])), gains[i].shape)
                if gains[i, f, b] > 1e-9 and b < len(edges[f]):
                    feature[t, first + i], threshold[t, first + i] = f, edges[f][b]
            node = 2 * node + 1 + (x[np.arange(n), feature[t, node]] > threshold[t, node])
        node -= inner
        leaf[t] = RATE * np.bincount(node, slope, leaves) / (np.bincount(node, bend, leaves) + RIDGE)
        margin += leaf[t, node]
    return Trees(start, feature, threshold, leaf)


def statistics(docs: DataFrame) -> DataFrame:
    """doc_id and ``x``: ratios of each text, its length, and its repeated lines and words."""
    rows = docs.select("doc_id", "text")
    schema = rows.select("doc_id").schema.add("x", ArrayType(DoubleType()))

    def run(part: pa.RecordBatch) -> list[pa.Array]:
        c = text_counts(part.column("text"))
        x = np.column_stack([ratios(c), np.log1p(c["n_words"]), np.log1p(c["n_dup_lines"]), np.log1p(c["n_repeat_words"])])
        return [part.column("doc_id"), pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]).cast(pa.list_(pa.float64()))]

    return map_texts(rows, run, schema)


def score_quality(docs: DataFrame, labels: DataFrame, most: int = MOST_ROWS) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted for each row of ``docs`` (doc_id, text).

    Fitted on at most ``most`` rows of ``labels`` (doc_id, quality), none of
    them held out.  Null and empty texts are scored as texts without words;
    repeated rows get equal scores; more columns are ignored; without labels
    all scores are one half, and an empty table gives an empty result.
    """
    table = stored(statistics(docs), "text-statistics")
    sample = table.join(training_labels(labels, "quality", 4, 2, most), "doc_id").select("x", "label").toPandas()
    x = np.array(sample["x"].tolist(), float).reshape(len(sample), STATISTICS)
    trees = fit_trees(x, sample["label"].to_numpy(float))
    schema = table.select("doc_id").schema.add("score", DoubleType())

    def run(batches):
        for batch in batches:
            values = batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(trees.score(values))], names=schema.names)

    return map_batches(table, run, schema).select(
        "doc_id", held_out("doc_id", 4, 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents."""
    return score_quality(documents(spark, data_dir), read_table(spark, data_dir, "labels"))
