"""Language-model scores of documents: prediction by partial matching over bytes, and a word baseline.

The model predicts each byte of a text, and its end, from the bytes before it.
It looks for the byte behind the longest known context; if it was not seen
there, the model pays for an escape and tries the context without its first
byte, where the symbols that it has ruled out no longer take up probability.

All contexts of the training texts count, however rare.  Every worker gets the
probabilities of the frequent grams; those of all others come from a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from herdsense.llm.labelled import held_out
from herdsense.llm.tables import documents, map_batches, stored
from herdsense.llm.words import Texts, slices, texts, words

#: Bytes of context.  A gram is a context and the symbol behind it.
ORDER = 4
#: A gram or word that every worker knows is at least one in so many of its kind.
SHARED = 1 << 22
#: The end of a text as a symbol, and the bytes before its start: no UTF-8 text has this byte.
END = 0xFF
SYMBOLS = 256
#: Key of the end of a text as a word.
END_WORD = np.uint64(0)
#: Symbols handled at once, and distinct keys that a task counts before it hands them on.
CHUNK, HELD = 4 << 20, 1 << 21


def gram_chunks(source: Texts) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Grams of all symbols in order: keys, which of them are symbols, and row and start of each text in the chunk."""
    size = source.ends - source.starts
    if not len(size):
        return
    first = ORDER * np.arange(1, len(size) + 1) + np.cumsum(size) - size
    last = first + size
    data = np.full(last[-1] + 1, END, np.uint8)
    turns = np.zeros(len(data) + 1, np.int8)
    turns[first] += 1
    turns[last] -= 1
    inside = np.cumsum(turns[:-1], dtype=np.int8).astype(bool)
    data[inside] = np.delete(source.data, source.ends)
    inside[last] = True
    for low in range(ORDER, len(data), CHUNK):
        high = min(low + CHUNK, len(data))
        key = np.zeros(high - low, np.uint64)
        for i in range(ORDER + 1):
            key = (key << np.uint64(8)) | data[low - ORDER + i : high - ORDER + i]
        row = np.arange(np.searchsorted(last, low), np.searchsorted(first, high))
        yield key, inside[low:high], row, np.maximum(first[row] - low, 0)


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
    return at, keys[at] == wanted if len(keys) else np.zeros(len(wanted), bool)


def _last(key: Column, n: int) -> Column:
    return key.bitwiseAND(F.lit((1 << 8 * n) - 1))


def log_probabilities(grams: DataFrame, wanted: DataFrame) -> DataFrame:
    """Adds ``p`` to the grams ``wanted`` (key): log10 probability of the symbol behind its context, learnt from ``grams`` (key, n)."""
    key, p, found, seen, symbol = F.col("key"), F.col("p"), F.col("found"), F.col("seen"), _last(F.col("key"), 1)
    none = F.array().cast("array<bigint>")
    rows = wanted.select("key", F.lit(0.0).alias("p"), F.lit(False).alias("found"), none.alias("ruled_out"))
    for length in reversed(range(ORDER + 1)):
        counts = grams.groupBy(_last(key, length + 1).alias("gram")).agg(F.sum("n").alias("n"))
        contexts = counts.groupBy(F.shiftright("gram", 8).alias("context")).agg(  # 256 symbols at most
            (F.sum("n") + F.count("*")).alias("weight"),
            F.map_from_entries(F.collect_list(F.struct(_last(F.col("gram"), 1), "n"))).alias("seen"))
        if length < 2:
            contexts = F.broadcast(contexts)  # 256 rows at most
        rows = rows.withColumn("context", _last(F.shiftright("key", 8), length)).join(contexts, "context", "left")
        taken = F.aggregate("ruled_out", F.lit(0).cast("long"), lambda total, other: total + seen[other])
        step = F.log10(F.coalesce(seen[symbol], F.size(seen)) / (F.col("weight") - taken))
        tried = ~found & seen.isNotNull()
        rows = rows.select(
            "key", F.when(tried, p + step).otherwise(p).alias("p"), (found | seen[symbol].isNotNull()).alias("found"),
            F.when(tried & seen[symbol].isNull(), F.map_keys(seen)).otherwise(none).alias("ruled_out"))
    return rows.select("key", F.when(found, p).otherwise(p - F.log10(SYMBOLS - F.size("ruled_out"))).alias("p"))


def _summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, at = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(at, n, len(distinct)).astype(np.int64)


def _word_keys(source: Texts) -> tuple[np.ndarray, np.ndarray]:
    found = words(source, lower=True)
    return found.text, np.where(found.hash == END_WORD, np.uint64(1), found.hash)


def _counted(text: np.ndarray, key: np.ndarray, n: int) -> list[pa.ListArray]:
    """The distinct keys of each of ``n`` texts, and how often each occurs there."""
    order = np.lexsort((key, text))
    text, key = text[order], key[order]
    new = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(key, prepend=0) != 0))
    ends = pa.array(np.searchsorted(text[new], np.arange(n + 1)).astype(np.int32))
    return [pa.ListArray.from_arrays(ends, pa.array(v)) for v in (key[new], np.diff(np.append(new, len(key))))]


def count_corpus(docs: DataFrame) -> DataFrame:
    """is_word, key and n: how often each word, text end and gram occurs in the texts of ``docs``."""
    schema = StructType.fromDDL("is_word boolean, key long, n long")

    def rows(held: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for is_word, (key, n) in enumerate(held):
            for low in range(0, len(key), CHUNK // 16):
                piece = key[low : low + CHUNK // 16].view(np.int64)
                columns = [pa.array(np.full(len(piece), bool(is_word))), pa.array(piece), pa.array(n[low : low + len(piece)])]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        held = [nothing, nothing]
        for batch in batches:
            for low, high in slices(batch.column("text")):
                source = texts(batch.column("text").slice(low, high - low))
                found = [(False, key[symbol]) for key, symbol, _, _ in gram_chunks(source)]
                found.append((True, np.append(_word_keys(source)[1], np.full(high - low, END_WORD))))
                for is_word, key in found:
                    key, n = np.unique(key, return_counts=True)
                    before = held[is_word]
                    held[is_word] = _summed(np.append(before[0], key), np.append(before[1], n))
                if max(len(key) for key, _ in held) > HELD:
                    yield from rows(held)
                    held = [nothing, nothing]
        yield from rows(held)

    return map_batches(docs.select("text"), run, schema).groupBy("is_word", "key").agg(F.sum("n").alias("n"))


def score_documents(docs: DataFrame, training: DataFrame, shared: int = SHARED) -> DataFrame:
    """Scores each row of ``docs`` (doc_id, text) by models of all texts of ``training`` (text).

    Returns doc_id, n_tokens (words and the end of the text), n_known (those
    seen in training), train_tokens, base_score by word frequencies with one
    added to each, and score by partial matching; both are log10 probabilities.
    Words are told apart by 64-bit hashes.  A null text counts as empty; repeated
    rows are scored each, and learnt from each; more columns are ignored.  Without
    training texts all bytes are equally likely.

    Words and grams that are at least one in ``shared`` of their kind are looked
    up on the workers, all others in one join.  The scores do not depend on it.
    """
    counts = stored(count_corpus(training), "corpus-counts")
    grams, vocabulary = (counts.filter(kind).select("key", "n") for kind in (~F.col("is_word"), F.col("is_word")))
    behind = Window.partitionBy(F.shiftright("key", 8))  # 256 grams at most
    seen = stored(grams.select("key", "n", F.log10(F.col("n") / (F.sum("n").over(behind) + F.count("*").over(behind))).alias("p")), "seen-grams")
    symbols = seen.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    total, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    known = []
    for table, size, value in ((seen, symbols, "p"), (vocabulary, total, "n")):
        frequent = table.filter(F.col("n") >= size / shared).select("key", value).toArrow().sort_by("key")  # ``shared`` rows at most
        known.append((frequent["key"].to_numpy(), frequent[value].to_numpy()))
    frequent_ones = docs.sparkSession.sparkContext.broadcast(known)
    space = float(total + distinct + 1)

    rows = docs.select("doc_id", "text")
    columns = "row long, n_tokens long, n_known long, base_score double, score double, words array<long>, word_times array<long>, grams array<long>, gram_times array<long>"
    schema = StructType([rows.schema["doc_id"], *StructType.fromDDL(columns)])

    def score(part: pa.RecordBatch, row: int) -> pa.RecordBatch:
        (gram_key, probability), (key, count) = frequent_ones.value
        source, n = texts(part.column("text")), part.num_rows
        result, rare = np.zeros(n), [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for gram, symbol, text, start in gram_chunks(source):
            each, place = np.unique(gram.view(np.int64), return_inverse=True)
            at, found = _find(gram_key, each)
            value = np.where(found, probability[at], 0.0) if len(probability) else np.zeros(len(each))
            result[text] += np.add.reduceat(np.where(symbol, value[place], 0.0), start)
            other = np.flatnonzero(symbol & ~found[place])
            rare.append((text[np.searchsorted(start, other, "right") - 1], each[place[other]]))
        text, word = _word_keys(source)
        text, word = np.append(text, np.arange(n)), np.append(word, np.full(n, END_WORD)).view(np.int64)
        at, found = _find(key, word)
        base = np.log10(((count[at] if len(count) else np.zeros(len(word))) + 1) / space)
        lists = _counted(text[~found], word[~found], n) + _counted(*map(np.concatenate, zip(*rare, strict=True)), n)
        frequent = np.bincount(text[found], base[found], n).astype(float)  # of no words it is a whole number
        values = [np.arange(row, row + n), np.bincount(text, minlength=n), np.bincount(text[found], minlength=n), frequent, result]
        return pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, values), *lists], names=schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for low, high in slices(batch.column("text")):
                yield score(batch.slice(low, high - low), row)
                row += high - low

    scored = stored(map_batches(rows, run, schema), "partial-scores")
    unseen = scored.select(F.explode("grams").alias("key")).distinct().join(seen, "key", "left_anti")
    learnt = vocabulary.select(F.lit(True).alias("is_word"), "key", F.log10((F.col("n") + 1) / space).alias("p")).unionByName(
        seen.select("key", "p").unionByName(log_probabilities(grams, unseen)).withColumn("is_word", F.lit(False)))
    left = [scored.select("row", F.lit(word).alias("is_word"), F.explode(F.arrays_zip(F.col(keys).alias("key"), F.col(times).alias("times"))).alias("one"))
            for word, keys, times in ((True, "words", "word_times"), (False, "grams", "gram_times"))]
    left = left[0].unionByName(left[1]).select("row", "is_word", "one.*").join(learnt, ["is_word", "key"], "left")
    value = F.col("times") * F.coalesce("p", F.lit(-math.log10(space)))  # only words can be missing
    left = left.groupBy("row").agg(
        F.sum(F.when(F.col("is_word") & F.col("p").isNotNull(), F.col("times")).otherwise(0)).alias("more_known"),
        F.sum(F.when(F.col("is_word"), value).otherwise(0.0)).alias("more_base"),
        F.sum(F.when(F.col("is_word"), 0.0).otherwise(value)).alias("more_score"))
    more = {c: F.coalesce(f"more_{c}", F.lit(0)) for c in ("known", "base", "score")}
    return scored.join(left, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + more["known"]).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") + more["base"]).alias("base_score"), (F.col("score") + more["score"]).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents by models of those that are not held out."""
    docs, held = documents(spark, data_dir), held_out("doc_id", 7, 2)
    scores = score_documents(docs, docs.filter(~held))
    return scores.select("doc_id", held.alias("held_out"), *scores.columns[1:])
