"""Toxicity classifier: a small convolutional network over hashed word embeddings.

A word is looked up as a whole and by its first few bytes, since most
languages inflect a word at its end: an insult is then known in forms that no
training text holds.  Each of these parts has a bucket of an embedding table.
A bucket starts from the log-odds of toxicity of the training documents that
hold it and a small random number, and is trained together with the filters.
Filters over one, two and three words slide over the whole text; the strongest
answer of each goes to a logistic output.  Everything is trained in NumPy.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType

from herdsense.llm.labelled import MOST_ROWS, held_out, training_labels
from herdsense.llm.tables import documents, map_texts, stored
from herdsense.llm.words import ALPHANUMERIC, LOWER, Texts, mixed, texts, words
from herdsense.tables import read_table

BUCKETS = 1 << 17  # for each part of a word
#: Bytes of a word's beginning that have embeddings of their own, besides the whole word.
BEGINNINGS = (4, 5, 6, 7)
PARTS = len(BEGINNINGS) + 1
WIDTHS, FILTERS = (1, 2, 3), 4
#: Documents without a verdict that each bucket starts with.
PRIOR = 6.0
EPOCHS, RATE, DECAY = 60, 0.08, 1e-3
#: Step for the embeddings: a word that many documents share moves, a word of one document hardly does.
WORD_RATE = 10.0
#: Documents of each class that the network trains on, drawn at random; all labelled ones shape the start and the thresholds.
TRAINED = 1000
SIZE = 2 * PARTS  # values per word


def word_buckets(source: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Text row of each word and the bucket of each of its parts; every part has a range of the table."""
    found = words(source, ALPHANUMERIC, lower=True)
    keys, beginning = [found.hash], np.zeros(len(found.hash), np.uint64)
    for i in range(max(BEGINNINGS)):
        at = found.start + i
        letter = np.where(at < found.end, LOWER[source.data[np.minimum(at, len(source.data) - 1)]], 0)
        beginning = (beginning << np.uint64(8)) | letter.astype(np.uint64)
        if i + 1 in BEGINNINGS:
            keys.append(mixed(beginning))
    return found.text, np.column_stack([(key & np.uint64(BUCKETS - 1)).astype(np.int32) + i * BUCKETS for i, key in enumerate(keys)])


class Network(NamedTuple):
    table: np.ndarray  # PARTS * BUCKETS x 2
    filters: list[np.ndarray]  # per width: width * SIZE + 1 (bias) x FILTERS
    output: np.ndarray  # weights and bias

    def pooled(self, row: np.ndarray, x: np.ndarray, n: int, locate: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Strongest answer of each filter in each text; with ``locate`` also the word where it begins (-1: none above 0).

        ``x`` holds the values of each word.
        """
        best, at = np.zeros((n, len(WIDTHS) * FILTERS)), np.full((n, len(WIDTHS) * FILTERS), -1)
        for k, width in enumerate(WIDTHS):
            places = len(row) - width + 1
            if places <= 0:
                continue
            weights = self.filters[k].astype(np.float32)
            answer = np.full((places, FILTERS), weights[-1])
            for i in range(width):
                answer += x[i : i + places] @ weights[i * SIZE : (i + 1) * SIZE]
            answer[row[:places] != row[width - 1 :]] = -np.inf
            first = np.flatnonzero(np.diff(row[:places], prepend=-1))
            top, texts_here = np.maximum.reduceat(answer, first), row[first]
            best[texts_here, k * FILTERS : (k + 1) * FILTERS] = np.maximum(top, 0)
            if locate:
                hit = answer == np.repeat(top, np.diff(np.append(first, places)), axis=0)
                for f in range(FILTERS):
                    where = np.flatnonzero(hit[:, f])[::-1]
                    at[row[where], k * FILTERS + f] = where  # the first of equals is set last
        at[best <= 0] = -1
        return best, at

    def score(self, row: np.ndarray, buckets: np.ndarray, n: int) -> np.ndarray:
        x = self.table[buckets].reshape(len(row), SIZE)
        return _sigmoid(self.pooled(row, x, n)[0] @ self.output[:-1] + self.output[-1])


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def fit_network(starts: np.ndarray, row: np.ndarray, buckets: np.ndarray, y: np.ndarray) -> Network:
    """Trains embeddings, filters and output on whole texts; both classes weigh the same.

    ``starts`` are the tables of ``starting_values``.
    """
    random = np.random.default_rng(5)
    filters = [random.normal(0, 0.1, (w * SIZE + 1, FILTERS)) for w in WIDTHS]
    for k in range(len(WIDTHS)):
        filters[k][:-1:2] += 0.3  # log-odds count from the start
    output = np.concatenate((np.full(len(WIDTHS) * FILTERS, 0.1), [-1.0]))
    values = [*filters, output]
    steps = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    known, place = np.unique(buckets, return_inverse=True)
    place = place.reshape(buckets.shape)
    first, learnt = starts[1 + y[row].astype(int)[:, None], buckets], np.zeros((len(known), 2), np.float32)
    weight = np.where(y > 0, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1))
    for epoch in range(1, EPOCHS + 1 if 0 < y.sum() < len(y) else 1):
        x = (first + learnt[place]).reshape(len(row), SIZE)
        best, at = Network(starts[0], filters, output).pooled(row, x, len(y), locate=True)
        error = (_sigmoid(best @ output[:-1] + output[-1]) - y) * weight
        slopes, word_slope = [np.zeros_like(v) for v in values], np.zeros_like(learnt)
        slopes[-1][:-1], slopes[-1][-1] = error @ best, error.sum()
        for k, width in enumerate(WIDTHS):
            for f in range(FILTERS):
                column = k * FILTERS + f
                used = np.flatnonzero(at[:, column] >= 0)
                back = error[used] * output[column]
                for i in range(width):
                    word, weights = at[used, column] + i, filters[k][i * SIZE : (i + 1) * SIZE, f]
                    slopes[k][i * SIZE : (i + 1) * SIZE, f] = back @ x[word]
                    np.add.at(word_slope, place[word], np.multiply.outer(back, weights.reshape(PARTS, 2)))
                slopes[k][-1, f] = back.sum()
        learnt -= WORD_RATE * word_slope
        for value, slope, (mean, square) in zip(values, slopes, steps, strict=True):
            slope += DECAY * value
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope**2 - square)
            value -= RATE * (mean / (1 - 0.9**epoch)) / (np.sqrt(square / (1 - 0.999**epoch)) + 1e-8)
    table = starts[0].copy()
    table[known] += learnt
    return Network(table, filters, output)


def best_threshold(score: np.ndarray, y: np.ndarray) -> float:
    """The score from which on F1 is highest; one half without both classes."""
    if not 0 < y.sum() < len(y):
        return 0.5
    order = np.argsort(-score)
    hits = np.cumsum(y[order])
    f1 = 2 * hits / (np.arange(1, len(y) + 1) + y.sum())
    f1[:-1][np.diff(score[order]) == 0] = 0  # equal scores fall on the same side
    i = int(np.argmax(f1))
    return float((score[order[i]] + score[order[min(i + 1, len(y) - 1)]]) / 2)


def starting_values(docs: DataFrame) -> np.ndarray:
    """Three embedding tables from labelled documents: for new texts, and for a clean and a toxic one among them.

    The latter two leave one such document out, so that a word which only one
    training text holds says nothing about that text.
    """
    size = PARTS * BUCKETS
    schema = StructType().add("bucket", LongType()).add("n", DoubleType()).add("toxic", DoubleType())

    def run(part: pa.RecordBatch) -> list[pa.Array]:
        row, buckets = word_buckets(texts(part.column("text")))
        each = np.unique((row[:, None] * size + buckets).ravel())
        label = part.column("label").to_numpy()[each // size]
        n, toxic = np.bincount(each % size, minlength=size), np.bincount(each % size, label, size)
        held = np.flatnonzero(n)
        return [pa.array(held), pa.array(n[held].astype(float)), pa.array(toxic[held])]

    sums = map_texts(docs.select("text", "label"), run, schema).groupBy("bucket").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    sums = sums.toPandas()  # a row per bucket at most
    n, toxic = np.zeros(size), np.zeros(size)
    n[sums["bucket"]], toxic[sums["bucket"]] = sums["n"], sums["toxic"]
    mean = min(max(docs.agg(F.avg("label")).first()[0] or 0.0, 0.01), 0.99)
    noise, tables = np.random.default_rng(3).normal(0, 0.1, size), []
    for fewer, fewer_toxic in ((0, 0), (1, 0), (1, 1)):
        share = (np.maximum(toxic - fewer_toxic, 0) + PRIOR * mean) / (np.maximum(n - fewer, 0) + PRIOR)
        share = np.clip(share, 1e-6, 1 - 1e-6)
        tables.append(np.column_stack([np.log(share / (1 - share)) - np.log(mean / (1 - mean)), noise]))
    return np.array(tables, np.float32)


class ToxicityModel(NamedTuple):
    network: Network
    thresholds: dict[str | None, float]  # by language


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = MOST_ROWS, trained: int = TRAINED) -> ToxicityModel:
    """Fits on at most ``most`` labelled documents of any length, none of them held out.

    All of them shape the embeddings and calibrate a threshold for each
    language; the network trains on up to ``trained`` of each class, drawn at
    random.  Only the words of those reach the driver.
    """
    rows = docs.select("doc_id", "text", "lang").join(training_labels(labels, "toxic", 5, 0, most), "doc_id")
    rows = stored(rows, "labelled-texts")
    starts = starting_values(rows)
    order = Window.partitionBy("label").orderBy("draw", "doc_id")  # at most ``most`` ids
    drawn = rows.select("doc_id", "label", "draw").distinct().withColumn("place", F.row_number().over(order)).filter(F.col("place") <= trained)
    schema = StructType().add("label", "double").add("buckets", "binary")

    def run(part: pa.RecordBatch) -> list[pa.Array]:
        row, buckets = word_buckets(texts(part.column("text")))
        ends = np.searchsorted(row, np.arange(part.num_rows + 1))
        return [part.column("label"), pa.array([buckets[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())]

    sample = map_texts(rows.join(F.broadcast(drawn.select("doc_id")), "doc_id", "left_semi").select("text", "label"), run, schema).toPandas()
    buckets = np.frombuffer(b"".join(sample["buckets"]), np.int32).reshape(-1, PARTS)
    row = np.repeat(np.arange(len(sample)), np.array([len(b) // (4 * PARTS) for b in sample["buckets"]], int))
    network = fit_network(starts, row, buckets, sample["label"].to_numpy(float))

    scored = _scored(rows.select("lang", "label", "text"), network).toPandas()  # a number for each labelled document
    score, y, lang = scored["score"].to_numpy(), scored["label"].to_numpy(float), scored["lang"].to_numpy()
    # the output's bias makes one half the best threshold over all languages
    middle = np.clip(best_threshold(score, y), 1e-6, 1 - 1e-6)
    shift = np.log(middle / (1 - middle))
    network.output[-1] -= shift
    score = _sigmoid(np.log(np.clip(score, 1e-15, 1 - 1e-15) / np.clip(1 - score, 1e-15, 1)) - shift)
    return ToxicityModel(network, {k: best_threshold(score[lang == k], y[lang == k]) for k in set(lang) - {None}})


def _scored(rows: DataFrame, network: Network) -> DataFrame:
    """``rows``, with ``text`` as last column, with a score in its place."""
    schema = rows.drop("text").schema.add("score", DoubleType())
    shared = rows.sparkSession.sparkContext.broadcast(network)  # a table of fixed size

    def run(part: pa.RecordBatch) -> list[pa.Array]:
        row, buckets = word_buckets(texts(part.column("text")))
        return [*part.columns[:-1], pa.array(shared.value.score(row, buckets, part.num_rows))]

    return map_texts(rows, run, schema)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score (0 to 1) and flagged for each row of ``docs`` (doc_id, text, lang).

    The score depends on the text alone; ``flagged`` compares it with the
    threshold of the row's language, one half for languages without one.  Null
    and empty texts are scored as texts without words; repeated rows get equal
    scores; more columns are ignored; an empty table gives an empty result.
    """
    least = F.lit(0.5)
    for lang, threshold in model.thresholds.items():
        least = F.when(F.col("lang") == lang, threshold).otherwise(least)
    return _scored(docs.select("doc_id", "lang", "text"), model.network).select("doc_id", "score", (F.col("score") >= least).alias("flagged"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores of all documents."""
    docs = documents(spark, data_dir)
    scored = score_toxicity(docs, fit_toxicity(docs, read_table(spark, data_dir, "labels")))
    return scored.select(
        "doc_id", held_out("doc_id", 5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "flagged")
