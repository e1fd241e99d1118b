"""Finds benchmark passages in documents by spaced-seed hashing.

A mask picks 8 of 12 consecutive words and ignores the rest, so a passage still
matches where single words were replaced.  Benchmark seeds are hashed under
every mask, and so is each position of each document.  A fixed-size bit table of
the benchmark seeds drops positions that cannot match; the others are joined
with the seeds on the hash.  Around each hit the two texts are laid side by
side, and the share of equal words decides.

Items of fewer than 12 words are found by their whole word sequence.  Items of
12 to 23 words also have each run of 6 words as a seed, so one replaced word
never hides them, wherever it stands.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from herdsense.llm.tables import documents, map_batches, map_texts, stored
from herdsense.llm.words import ALPHANUMERIC, Words, mixed, per_text, slices, texts, windows, words
from herdsense.tables import read_table

#: Positions that each mask compares, out of 12.
MASKS = ((0, 1, 2, 4, 7, 8, 10, 11), (0, 1, 3, 4, 5, 8, 9, 11), (0, 2, 3, 5, 6, 7, 10, 11))
SPAN = 12
#: Words in a row that are a seed of items shorter than two masks.
PART = 6
#: Bits of the seed table, a power of two; 2 MB whatever the benchmark's size.
TABLE_BITS = 1 << 24
#: Words compared around a hit, on either side of its start, before whole texts are.
REACH = 64
#: Least run of words that counts as a copied passage; most of an item's words count however few they are.
LEAST = 13
#: Share of equal words that an overlap must reach.
ALIKE = 0.75

_STEP = np.uint64(0x9E3779B97F4A7C15)


def seeds(found: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each mask: first words and hashes of all its placements within one text."""
    n = len(found.hash) - SPAN + 1
    if n <= 0:
        return
    at = np.flatnonzero(found.text[:n] == found.text[SPAN - 1 :])
    for number, mask in enumerate(MASKS, 1):
        key = np.full(len(at), number, np.uint64)
        for i in mask:
            key = key * _STEP + found.hash[at + i]
        yield at, mixed(key)


def _runs(found: Words, count: np.ndarray, sizes: set[int] | None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Sizes, first words and hashes of the runs of words that find short items.

    With ``sizes`` those of documents, else those of the items themselves.
    """
    for size in range(1, SPAN) if sizes is None else sizes:
        at, key = windows(found, size)
        if sizes is None:
            own = count[found.text[at]]
            mine = (own == size) | ((size == PART) & (own >= SPAN) & (own < 2 * SPAN))
            at, key = at[mine], key[mine]
        yield size, at, key


def _contexts(found: Words, at: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The words around each position as lists, and where the position is in them."""
    first = np.searchsorted(found.text, found.text[at])
    last = np.searchsorted(found.text, found.text[at], "right")
    low, high = np.maximum(first, at - REACH), np.minimum(last, at + REACH)
    size = high - low
    ends = np.concatenate(([0], np.cumsum(size)))
    take = np.repeat(low - ends[:-1], size) + np.arange(ends[-1])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found.hash[take].view(np.int64))), at - low


def _seed_rows(table: DataFrame, key: str, prefix: str, bits: object = None, sizes: set[int] | None = None) -> DataFrame:
    """Rows (key, seed, position, context, place, words in the text) of all seeds, or of those that ``bits`` may hold."""
    rows = table.select(key, "text")
    schema = StructType([
        rows.schema[key], StructField("seed", LongType()), StructField(f"{prefix}_at", LongType()),
        StructField(f"{prefix}_words", ArrayType(LongType())), StructField(f"{prefix}_place", LongType()),
        StructField(f"{prefix}_count", LongType())])

    def run(part: pa.RecordBatch) -> list[pa.Array]:
        found = words(texts(pc.utf8_lower(part.column("text"))), ALPHANUMERIC)
        places, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        count = np.bincount(found.text, minlength=part.num_rows)
        masked = ((SPAN, at, seed) for at, seed in seeds(found))
        for size, at, seed in chain(masked, _runs(found, count, sizes)):
            if bits is not None:
                slot = seed & np.uint64(TABLE_BITS - 1)
                held = (bits.value[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1
                at, seed = at[held > 0], seed[held > 0]
            if size not in (SPAN, PART):  # whole items: one place in a text is enough
                first = np.unique(per_text(seed, found.text[at]), return_index=True)[1]
                at, seed = at[first], seed[first]
            places.append(at)
            keys.append(seed)
        at, seed = np.concatenate(places), np.concatenate(keys)
        row = found.text[at]
        around, place = _contexts(found, at)
        start = at - np.searchsorted(found.text, row)
        return [part.column(key).take(pa.array(row)), pa.array(seed.view(np.int64)), pa.array(start), around, pa.array(place), pa.array(count[row])]

    return map_texts(rows, run, schema)


def _bit_table(seed_rows: DataFrame) -> np.ndarray:
    """One bit per seed hash.  At most TABLE_BITS / 64 words reach the driver."""
    slot = F.col("seed").bitwiseAND(TABLE_BITS - 1)
    bit = F.expr("shiftleft(1L, cast(seed & 63 AS int))")
    filled = seed_rows.groupBy(F.shiftright(slot, 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toPandas()
    table = np.zeros(TABLE_BITS // 64, np.int64)
    table[filled["word"].to_numpy(np.int64)] = filled["bits"].to_numpy(np.int64)
    return table.view(np.uint8)


def _overlap(doc: np.ndarray, at: int, item: np.ndarray, place: int, count: int, least: int) -> tuple[int, int, int]:
    """First word, length and equal words of the overlap when the two positions lie side by side.

    The best overlap is the run with the highest sum of one per equal word and
    minus three per different one, so a run ends where texts part.  If it is too
    short, all that lies side by side counts, provided that it has enough of the
    item's ``count`` words.  Without an overlap all three are 0.
    """
    before, after = min(at, place), min(len(doc) - at, len(item) - place)
    same = doc[at - before : at + after] == item[place - before : place + after]
    total = np.concatenate(([0.0], np.cumsum(np.where(same, 1.0, -ALIKE / (1 - ALIKE)))))
    gain = total - np.minimum.accumulate(total)
    end = int(np.argmax(gain))
    start = int(np.argmin(total[: end + 1]))
    equal, whole = int(same[start:end].sum()), int(same.sum())
    if end - start >= least and equal >= ALIKE * (end - start):
        return start - before, end - start, equal
    return (-before, before + after, whole) if whole >= ALIKE * count else (0, 0, 0)


def _kept(batch: pa.RecordBatch, found: list[tuple[int, int, int, int]], schema: StructType) -> pa.RecordBatch:
    """The ids of a batch with the overlaps found, without rows that have none."""
    rows = np.array(found, np.int64).reshape(-1, 4)
    numbers = [pa.array(rows[:, k]) for k in range(4)]
    return pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("item_id"), *numbers], names=schema.names).filter(pa.array(rows[:, 1] > 0))


def _best(overlaps: DataFrame) -> DataFrame:
    """The overlap with most equal words for each document and item, the first of equals."""
    best = F.max(F.struct("n_equal", "n_words", (-F.col("first_word")).alias("minus"), "shift")).alias("best")
    return overlaps.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", (-F.col("best.minus")).alias("first_word"), "best.n_words", "best.n_equal", "best.shift")


def find_passages(docs: DataFrame, benchmark: DataFrame, least: int = LEAST) -> DataFrame:
    """Overlaps between ``docs`` (doc_id, text) and ``benchmark`` (item_id, text).

    One row per document and item with an overlap of ``least`` words or more of
    which at least three quarters are equal, or with three quarters of the item's
    words in their places (all of them if the item has fewer than 12): doc_id, item_id, first_word (of the
    overlap in the document), n_words, n_equal.  Words are runs of letters and
    digits; case and punctuation do not count.  Texts without words match
    nothing, a repeated row counts once, more columns are ignored, and an empty
    table gives an empty result.
    """
    tested = stored(_seed_rows(benchmark.dropDuplicates(["item_id", "text"]), "item_id", "item"), "benchmark-seeds")
    bits = docs.sparkSession.sparkContext.broadcast(_bit_table(tested))
    short = tested.filter(F.col("item_count") < 2 * SPAN).select("item_count").distinct().collect()  # 23 rows at most
    sizes = {n if n < SPAN else PART for n, in short}
    hits = _seed_rows(docs, "doc_id", "doc", bits, sizes).drop("doc_count").join(tested, "seed")
    numbers = ("first_word", "n_words", "n_equal", "shift")
    schema = StructType([hits.schema["doc_id"], hits.schema["item_id"], *(StructField(c, LongType()) for c in numbers)])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c) for c in ("doc_at", "doc_place", "item_at", "item_place", "item_count")]
            doc, item = batch.column("doc_words"), batch.column("item_words")
            out = []
            for i, (start, at, item_start, place, count) in enumerate(zip(*(c.to_pylist() for c in columns), strict=True)):
                first, n, equal = _overlap(doc[i].values.to_numpy(), at, item[i].values.to_numpy(), place, count, least)
                out.append((start + first, n, equal, start - item_start))
            yield _kept(batch, out, schema)

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compares whole texts side by side, as the hit with the best overlap has placed them."""
        for batch in batches:
            for low, high in slices(batch.column("text")):
                part, out = batch.slice(low, high - low), []
                sides = [words(texts(pc.utf8_lower(part.column(c))), ALPHANUMERIC) for c in ("text", "item_text")]
                ends = [np.searchsorted(side.text, np.arange(part.num_rows + 1)) for side in sides]
                for i, shift in enumerate(part.column("shift").to_pylist()):
                    doc, item = (side.hash[end[i] : end[i + 1]] for side, end in zip(sides, ends, strict=True))
                    at, place = max(shift, 0), max(-shift, 0)
                    # another text under the same id may be too short
                    first, n, equal = _overlap(doc, at, item, place, len(item), least) if at < len(doc) and place < len(item) else (0, 0, 0)
                    out.append((at + first, n, equal, shift))
                yield _kept(part, out, schema)

    near = stored(_best(map_batches(hits, verify, schema)), "passages")
    d, b = docs.select("doc_id", "text").alias("d"), benchmark.select("item_id", F.col("text").alias("item_text")).dropDuplicates().alias("b")
    sides = near.alias("n").join(b, F.col("n.item_id").eqNullSafe(F.col("b.item_id"))).join(d, F.col("n.doc_id").eqNullSafe(F.col("d.doc_id")))
    whole = map_batches(sides.select("n.doc_id", "n.item_id", "n.shift", "d.text", "b.item_text"), extend, schema)
    return _best(whole).drop("shift")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the item and the overlap."""
    return find_passages(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
