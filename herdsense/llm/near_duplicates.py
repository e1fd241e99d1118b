"""Near-duplicate documents by MinHash signatures and a multi-index Hamming join.

A document is its set of word shingles.  Its signature has 40 MinHash values in
8 chunks of 5.  Two signatures that differ in at most 15 places differ at most
once in some chunk (pigeonhole), so each chunk is indexed five times, each time
without one of its values: such a pair meets in an index entry for certain.
At a similarity of 0.8 a pair misses every entry with a chance of about 2e-5.

Equal sets form one class first.  Entries of up to 24 classes yield all their
pairs.  In a larger entry each class is first compared with one hub, the class
that shares most entries, which joins most copies of a text.  Where that leaves
an entry in several components, its classes go through an exact join: two alike
sets share one of their few rarest shingles (prefix filter), with enough
shingles after it in both (positional filter).  So no link between components is
missed.  Every link is confirmed on the full sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from herdsense.llm.components import connected_components
from herdsense.llm.tables import documents, map_texts, stored
from herdsense.llm.words import Words, mixed, per_text, texts, windows, words

CHUNKS, CHUNK = 8, 5
SMALL_ENTRY = 24

_FACTORS = mixed(np.arange(1, CHUNKS * CHUNK + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text row and hash of each distinct shingle, ordered by text.

    Words are separated by ASCII white space, with A-Z lower-cased.  A text of
    fewer than ``size`` words has its whole sequence as one shingle.
    """
    found = words(texts(column), lower=True)
    at, key = windows(found, size)
    rows, keys = [found.text[at]], [key]
    counts = np.bincount(found.text, minlength=len(column))
    for short in range(1, size):
        few = counts[found.text] == short
        part = Words(*(x[few] for x in found))
        at, key = windows(part, short)
        rows.append(part.text[at])
        keys.append(key)
    row, key = np.concatenate(rows), np.concatenate(keys)
    salted = per_text(key, row)
    order = np.argsort(salted)
    first = order[np.concatenate(([True], np.diff(salted[order]) != 0))[: len(order)]]
    first = first[np.argsort(row[first], kind="stable")]
    return row[first], key[first]


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, text_key, n_shingles, ``class`` (hash of the set) and the 40 ``entries`` of each row.

    Texts without a word have null ``class`` and ``entries``.
    """
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    schema = rows.drop("text").schema.add("n_shingles", "long").add("class", "long")
    keys = CHUNKS * CHUNK

    def run(part: pa.RecordBatch) -> list[pa.Array]:
        row, key = shingle_sets(part.column("text"), size)
        count = np.bincount(row, minlength=part.num_rows)
        filled = count > 0
        starts = (np.cumsum(count) - count)[filled]
        totals, entries = np.zeros(len(count), np.uint64), np.zeros((len(count), keys), np.uint64)
        if len(starts):
            totals[filled] = np.add.reduceat(mixed(key), starts)
            least = np.stack([np.minimum.reduceat(key * a, starts) for a in _FACTORS], axis=1)
            least = mixed(mixed(least) + _FACTORS).reshape(-1, CHUNKS, CHUNK)
            without = least.sum(axis=2, keepdims=True, dtype=np.uint64) - least  # each value left out in turn
            entries[filled] = mixed(without.reshape(-1, keys) + np.arange(1, keys + 1, dtype=np.uint64) * _FACTORS)
        entry_lists = pa.FixedSizeListArray.from_arrays(pa.array(entries.view(np.int64).ravel()), keys)
        return [
            *part.columns[:2], pa.array(count), pa.array(totals.view(np.int64), mask=~filled),
            entry_lists.cast(pa.list_(pa.int64())),
        ]

    out = _with_array(schema, "entries")
    return map_texts(rows, run, out)


def _with_array(schema: StructType, name: str) -> StructType:
    return schema.add(name, ArrayType(LongType()))


def _sets_of(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """``class``, ``shingles`` for the classes in ``wanted`` (class, doc_id, text_key)."""
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").alias("d")
    w = wanted.alias("w")
    match = F.col("d.doc_id").eqNullSafe(F.col("w.doc_id")) & (F.col("d.text_key") == F.col("w.text_key"))
    rows = rows.join(w, match).select("w.class", "d.text")
    schema = _with_array(rows.drop("text").schema, "shingles")

    def run(part: pa.RecordBatch) -> list[pa.Array]:
        row, key = shingle_sets(part.column("text"), size)
        ends = np.concatenate(([0], np.cumsum(np.bincount(row, minlength=part.num_rows))))
        return [part.column("class"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(key.view(np.int64)))]

    return map_texts(rows, run, schema).dropDuplicates(["class"])


def _alike(threshold: int, a: Column, b: Column) -> Column:
    """Whether sets of these sizes can reach the similarity at all."""
    return 100 * F.least(a, b) >= threshold * F.greatest(a, b)


def _ordered(pairs: DataFrame) -> DataFrame:
    """Each pair (a, b) once, the smaller class first."""
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _first_pairs(shared: DataFrame, threshold: int) -> DataFrame:
    """All pairs (a, b) of small entries, and each class of a large entry with its hub.

    ``shared`` has rows (entry, class, n, members).
    """
    few = shared.filter(F.col("members") <= SMALL_ENTRY)
    x, y = few.alias("x"), few.alias("y")
    small = x.join(y, (F.col("x.entry") == F.col("y.entry")) & (F.col("x.class") < F.col("y.class")) & _alike(threshold, F.col("x.n"), F.col("y.n")))
    small = small.select(F.col("x.class").alias("a"), F.col("y.class").alias("b"))

    many = shared.filter(F.col("members") > SMALL_ENTRY)
    rank = many.groupBy("class").agg(F.sum("members").alias("reach"))
    hubs = many.join(rank, "class").groupBy("entry").agg(
        F.max(F.struct("reach", "class", "n")).alias("top")).select("entry", F.col("top.class").alias("b"), F.col("top.n").alias("hub_n"))
    star = many.join(hubs, "entry").filter((F.col("class") != F.col("b")) & _alike(threshold, F.col("n"), F.col("hub_n")))
    return _ordered(small.union(star.select(F.col("class").alias("a"), "b")))


def _rarest(sets: DataFrame, threshold: int) -> DataFrame:
    """The rarest shingles of each set, one of which any alike set has too, with their place in that order.

    ``sets`` has class, component, weight and shingles; the result has shingle,
    place and n (size of the set) instead of shingles.
    """
    each = stored(sets.withColumn("shingle", F.explode("shingles")).drop("shingles"), "open-shingles")
    often = each.groupBy("shingle").agg(F.count("*").alias("often"))
    ranked = each.join(often, "shingle").groupBy("class", "component", "weight").agg(
        F.sort_array(F.collect_list(F.struct("often", "shingle"))).alias("ranked")).withColumn("n", F.size("ranked"))
    first = F.slice("ranked", 1, F.floor(F.col("n") * (100 - threshold) / 100).cast("int") + 1)
    return ranked.select("class", "component", "weight", "n", F.posexplode(first).alias("place", "top")).select(
        "class", "component", "weight", "n", "place", F.col("top.shingle").alias("shingle"))


def _pairs_between(shared: DataFrame, sets: DataFrame, joined: DataFrame, threshold: int) -> DataFrame:
    """Pairs (a, b) that may be alike, of classes of large entries in different components of ``joined``."""
    many = shared.filter(F.col("members") > SMALL_ENTRY).select("entry", "class").join(joined, "class", "left")
    many = many.withColumn("component", F.coalesce("component", "class"))
    several = many.groupBy("entry").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    unsettled = stored(many.join(several, "entry").select("class", "component").distinct(), "unsettled")
    weights = unsettled.groupBy("component").agg(F.count("*").alias("weight"))
    rare = stored(_rarest(sets.join(unsettled.join(weights, "component"), "class"), threshold), "rarest-shingles")

    # of two components one is not the largest with that shingle, so pairs within the largest never meet
    largest = rare.groupBy("shingle").agg(F.max(F.struct("weight", "component"))["component"].alias("largest"))
    x, y = rare.join(largest, "shingle").filter(F.col("component") != F.col("largest")).alias("x"), rare.alias("y")
    left = F.least(F.col("x.n") - F.col("x.place"), F.col("y.n") - F.col("y.place"))  # most shingles in common
    enough = (100 + threshold) * left >= threshold * (F.col("x.n") + F.col("y.n"))
    met = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") != F.col("y.component")) & enough)
    return _ordered(met.select(F.col("x.class").alias("a"), F.col("y.class").alias("b")))


def _linked(pairs: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """The pairs whose full sets reach the similarity."""
    left = sets.select(F.col("class").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("class").alias("b"), F.col("shingles").alias("of_b"))
    both = pairs.join(left, "a").join(right, "b").withColumn("common", F.size(F.array_intersect("of_a", "of_b")))
    union = F.size("of_a") + F.size("of_b") - F.col("common")
    return both.filter(100 * F.col("common") >= threshold * union).select("a", "b")


def near_duplicates(docs: DataFrame, size: int = 5, threshold: int = 80) -> DataFrame:
    """Groups documents whose shingle sets have a Jaccard similarity of ``threshold`` percent or more.

    Returns per row of ``docs`` (doc_id, text; more columns are ignored)
    doc_id, n_shingles, component_id (the smallest doc_id reachable over links)
    and kept (whether that is the row itself).  Texts without words, nulls
    included, are linked with nothing.  Rows without an id count in a group but
    never name it, unless no row of it has an id; then all of them are kept.
    An empty table gives an empty result.
    """
    rows = stored(signatures(docs, size), "signatures")
    first = F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "text_key")))
    any_row = F.min(F.struct("doc_id", "text_key"))
    classes = rows.filter(F.col("class").isNotNull()).groupBy("class").agg(
        F.coalesce(first, any_row).alias("row"), F.max("n_shingles").alias("n"), F.max("entries").alias("entries"))
    classes = stored(classes.select("class", "row.*", "n", "entries"), "classes")

    entries = classes.select("class", "n", F.explode("entries").alias("entry"))
    sizes = entries.groupBy("entry").agg(F.count("*").alias("members")).filter("members > 1")
    shared = stored(entries.join(sizes, "entry"), "shared-entries")
    pairs = stored(_first_pairs(shared, threshold), "pairs")
    met = pairs.select(F.col("a").alias("class")).union(pairs.select("b"))
    met = met.union(shared.filter(F.col("members") > SMALL_ENTRY).select("class")).distinct()
    sets = stored(_sets_of(docs, classes.select("class", "doc_id", "text_key").join(met, "class"), size), "shingle-sets")
    links = stored(_linked(pairs, sets, threshold), "links")

    joined = connected_components(links).withColumnRenamed("node", "class")
    between = stored(_pairs_between(shared, sets, joined, threshold).join(pairs, ["a", "b"], "left_anti"), "pairs-between")
    more = stored(_linked(between, sets, threshold), "links-between")
    if not more.isEmpty():
        joined = connected_components(links.union(more)).withColumnRenamed("node", "class")
    named = joined.join(classes, "class").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = joined.join(named, "component").select("class", "component_id")
    labels = classes.select("class", "doc_id").join(named, "class", "left").select(
        "class", F.coalesce("component_id", "doc_id").alias("component_id"))
    out = rows.select("doc_id", "n_shingles", "class").join(labels, "class", "left")
    own = F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return out.select("doc_id", "n_shingles", own.alias("component_id"), own.eqNullSafe(F.col("doc_id")).alias("kept"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, on two-word shingles."""
    return near_duplicates(documents(spark, data_dir), size=2)
