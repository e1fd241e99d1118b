"""How the wording of each source differs from the other sources of its language.

The first pass counts in how many documents each term stands and keeps the terms
of enough documents.  They get consecutive slots from minimal perfect hashes,
built in shards of bounded size.  The second pass reads the texts again with the
hashes at hand and increments one dense array of slots per source.  A hash sends
any word to some slot, so each slot also stores its term's key: a word that was
not kept is told apart and counts nowhere.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from herdsense.llm.tables import documents, map_batches, map_texts, stored
from herdsense.llm.words import LOWER, Texts, Words, byte_class, mixed, slices, texts, words

#: Terms of one shard, about, and terms whose hashes are broadcast at once (9 bytes each).
SHARD_TERMS, PASS_TERMS = 1 << 18, 1 << 23
#: Bytes of dense slots that a task holds before it hands their counts on.
HELD_BYTES = 256 << 20
#: Cells of the sources x terms matrices that sources are compared on.
CELLS = 1 << 17
#: Bits per key in each level of a perfect hash.
SPARE = 2
#: Shares are whole numbers of this many parts.
PARTS = 1_000_000_000

LETTERS = byte_class(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)))


class PerfectHash(NamedTuple):
    """Slots 0 to n-1 for n keys: the place of a key's bit in the first level where it has one of its own."""

    sizes: np.ndarray  # bits of each level
    bits: np.ndarray
    rank: np.ndarray  # set bits before each word of ``bits``
    keys: np.ndarray  # by slot

    @staticmethod
    def build(keys: np.ndarray) -> PerfectHash:
        left, sizes, bits = np.unique(keys), [], [np.zeros(0, np.uint64)]
        if len(left) < len(keys):
            raise ValueError("two terms have the same key")
        while len(left):
            size = 64 * -(-SPARE * len(left) // 64)
            place = _place(left, len(sizes), size)
            alone = np.bincount(place, minlength=size) == 1
            sizes.append(size)
            bits.append(np.packbits(alone, bitorder="little").view(np.uint64))
            left = left[~alone[place]]
        return PerfectHash.of(np.array(sizes, np.int64), np.concatenate(bits), keys)

    @staticmethod
    def of(sizes: np.ndarray, bits: np.ndarray, keys: np.ndarray, ordered: bool = False) -> PerfectHash:
        count = np.bitwise_count(bits).astype(np.int64)
        found = PerfectHash(sizes, bits, np.cumsum(count) - count, keys)
        if ordered:
            return found
        by_slot = np.empty_like(keys)
        by_slot[found._slots(keys)] = keys
        return found._replace(keys=by_slot)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        slot, left, start = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            place = start + _place(keys[left], level, size)
            word, bit = self.bits[place >> 6], (place & 63).astype(np.uint64)
            own = (word >> bit) & np.uint64(1) == 1
            before = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            slot[left[own]] = (self.rank[place >> 6] + before)[own]
            left, start = left[~own], start + size
        return slot

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, -1 for keys that the hash was not built for."""
        slot = self._slots(keys)
        return np.where(self.keys[slot] == keys, slot, -1) if len(self.keys) else slot


def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    salt = np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    return (mixed(keys + salt) % np.uint64(size)).astype(np.int64)


def _strings(source: Texts, found: Words, at: np.ndarray) -> pa.Array:
    """The lower-cased words at ``at`` as a string column."""
    size = found.end[at] - found.start[at]
    offsets = np.concatenate(([0], np.cumsum(size)))
    data = LOWER[source.data[np.repeat(found.start[at] - offsets[:-1], size) + np.arange(offsets[-1])]]
    return pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))


def document_frequencies(docs: DataFrame) -> DataFrame:
    """lang, term, its 64-bit ``key`` and ``n_docs``, the documents of the language that hold it."""
    schema = StructType([docs.schema["lang"]]).add("term", "string").add("key", "long").add("n_docs", "long")

    def run(part: pa.RecordBatch) -> list[pa.Array]:
        source = texts(part.column("text"))
        found = words(source, LETTERS, lower=True)
        lang = part.column("lang").dictionary_encode()
        code = lang.indices.to_numpy()[found.text].astype(np.uint64)
        # one row for each language and term, counting each document once
        order = np.lexsort((found.text, found.hash, code))
        key, code, text = found.hash[order], code[order], found.text[order]
        new = np.ones(len(key), bool)
        new[1:] = (key[1:] != key[:-1]) | (code[1:] != code[:-1])
        once = new.copy()
        once[1:] |= text[1:] != text[:-1]
        first = np.flatnonzero(new)
        n = np.add.reduceat(once, first, dtype=np.int64) if len(first) else first
        return [lang.dictionary.take(pa.array(code[first].astype(np.int64))), _strings(source, found, order[first]), pa.array(key[first].view(np.int64)), pa.array(n)]

    counts = map_texts(docs.select("lang", "text"), run, schema)
    return counts.groupBy("lang", "term").agg(F.first("key").alias("key"), F.sum("n_docs").alias("n_docs"))


def build_shards(kept: DataFrame, shard_terms: int = SHARD_TERMS) -> DataFrame:
    """One row per shard of a language's terms: its perfect hash, and its terms by slot."""
    sizes = kept.groupBy("lang").agg(F.ceil(F.count("*") / shard_terms).alias("shards"))
    rows = kept.join(sizes, "lang").withColumn("shard", F.shiftrightunsigned("key", 32) % F.col("shards"))
    columns = StructType.fromDDL("shards long, shard long, n_terms long, levels binary, bits binary, keys binary, terms array<string>")
    columns = StructType([kept.schema["lang"], *columns])

    def build(table: pa.Table) -> pa.Table:
        keys = table["key"].to_numpy().view(np.uint64)
        found = PerfectHash.build(keys)
        terms = table["term"].take(pa.array(np.argsort(found._slots(keys))))
        row = [table["lang"][0].as_py(), table["shards"][0].as_py(), table["shard"][0].as_py(), len(keys),
               found.sizes.tobytes(), found.bits.tobytes(), found.keys.tobytes(), terms.to_pylist()]
        kinds = [table.schema.field("lang").type, *[pa.int64()] * 3, *[pa.binary()] * 3, pa.list_(pa.string())]
        return pa.table([pa.array([v], k) for v, k in zip(row, kinds, strict=True)], names=columns.names)

    return rows.groupBy("lang", "shard").applyInArrow(build, columns)


class Shard(NamedTuple):
    number: int
    first: int  # slot of its first term among those of the pass and language
    slots: PerfectHash


def _count_terms(docs: DataFrame, shards: DataFrame, numbers: list[int]) -> DataFrame:
    """Occurrences of the terms of some shards: group, shard number, slot and n, in parts to be summed."""
    languages, sizes = defaultdict(dict), defaultdict(int)
    for r in shards.filter(F.col("number").isin(numbers)).drop("terms").toLocalIterator():
        found = PerfectHash.of(np.frombuffer(r.levels, np.int64), np.frombuffer(r.bits, np.uint64), np.frombuffer(r.keys, np.uint64), ordered=True)
        languages[r.lang, r.shards][r.shard] = Shard(r.number, sizes[r.lang], found)
        sizes[r.lang] += r.n_terms
    known = docs.sparkSession.sparkContext.broadcast({lang: (n, held) for (lang, n), held in languages.items()})  # PASS_TERMS at most
    schema = StructType().add("group", "long").add("number", "long").add("slot", "long").add("n", "long")

    def tally(totals: dict[tuple, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for (lang, group), total in totals.items():
            for shard in known.value[lang][1].values():
                n = total[shard.first : shard.first + len(shard.slots.keys)]
                slot = np.flatnonzero(n)
                same = [np.full(len(slot), value) for value in (group, shard.number)]
                yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in (*same, slot, n[slot])], names=schema.names)
        totals.clear()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple, np.ndarray] = {}
        for batch in batches:
            for low, high in slices(batch.column("text")):
                part = batch.slice(low, high - low)
                found = words(texts(part.column("text")), LETTERS, lower=True)
                ends = np.searchsorted(found.text, np.arange(part.num_rows + 1))
                members = defaultdict(list)
                for row, place in enumerate(zip(part.column("lang").to_pylist(), part.column("group").to_pylist(), strict=True)):
                    members[place].append(row)
                for (lang, group), rows in members.items():
                    if lang not in known.value:
                        continue
                    n, held = known.value[lang]
                    if (lang, group) not in totals:
                        totals[lang, group] = np.zeros(sum(len(s.slots.keys) for s in held.values()), np.int64)
                    keys = np.concatenate([found.hash[ends[row] : ends[row + 1]] for row in rows])
                    place = (keys >> np.uint64(32)) % np.uint64(n)
                    for number, shard in held.items():
                        slot = shard.slots.slots(keys[place == number] if n > 1 else keys)
                        np.add.at(totals[lang, group], shard.first + slot[slot >= 0], 1)
                if sum(total.nbytes for total in totals.values()) > HELD_BYTES:
                    yield from tally(totals)
        yield from tally(totals)

    return map_batches(docs.select("lang", "group", "text"), run, schema)


def _share(n: Column, total: Column, terms: Column) -> Column:
    """1 + floor(PARTS * (n + 2) / (total + 2 * terms)) in whole numbers of any size."""
    wide = lambda c: c.cast("decimal(19,0)")
    quotient = F.call_function("div", wide(n + 2) * F.lit(PARTS).cast("decimal(10,0)"), wide(total + 2 * terms))
    return 1 + quotient


def _distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _pair_distances(cells: DataFrame, groups: DataFrame, terms: DataFrame) -> DataFrame:
    """group, other and value, summed over all terms, for groups of one language."""
    width = groups.groupBy("lang").agg(F.greatest(F.lit(1), F.floor(F.lit(CELLS) / F.count("*"))).alias("width"))
    block = F.floor(F.col("slot") / F.col("width"))
    spans = terms.join(width, "lang").groupBy("lang", "number", block.alias("block")).agg(F.min("slot").alias("slot"), F.count("*").alias("size"))
    # a first row with the share of an absent term for each group and block, then the terms that the group has
    absent = groups.join(spans, "lang").select("lang", "number", "block", "group", "slot", "size", F.col("absent").alias("p"))
    present = cells.join(width, "lang").select("lang", "number", block.alias("block"), "group", "slot", F.lit(0).cast("long").alias("size"), "p")
    schema = "group long, other long, value long"

    def compare(table: pa.Table) -> pa.Table:
        group, slot, size, p = (table[c].to_numpy() for c in ("group", "slot", "size", "p"))
        names, row = np.unique(group, return_inverse=True)
        base = size > 0
        shares = np.empty((len(names), size.max()), np.int64)
        shares[row[base]] = p[base][:, None]
        shares[row[~base], slot[~base] - slot[base][0]] = p[~base]
        value = np.array([_distance(mine, shares).sum(axis=1) for mine in shares])
        return pa.table({"group": np.repeat(names, len(names)), "other": np.tile(names, len(names)), "value": value.ravel()})

    parts = absent.unionByName(present).groupBy("lang", "number", "block").applyInArrow(compare, schema)
    return parts.groupBy("group", "other").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, least_docs: int = 10, top: int = 10, shard_terms: int = SHARD_TERMS, pass_terms: int = PASS_TERMS) -> DataFrame:
    """lang, source, part, item, value and rank for each source of a language in ``docs`` (text, lang, source).

    Part ``pair`` compares a source with each other one of its language, part
    ``term`` lists the ``top`` terms that it uses more than its language does.
    Only terms in ``least_docs`` documents of the language count.  Nulls count as
    empty text; a source without terms is compared too; repeated rows count each;
    more columns are ignored; an empty table gives an empty result.

    The broadcast hashes cover ``pass_terms`` terms at most; more terms take more passes over the texts.
    """
    filled = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    filled = filled.withColumn("group", F.xxhash64("lang", "source"))
    kept = stored(document_frequencies(filled).filter(F.col("n_docs") >= least_docs), "kept-terms")
    shards = build_shards(kept, shard_terms).withColumn("number", F.xxhash64("lang", "shard"))
    shards = stored(shards, "perfect-hashes")
    passes, room = [[]], pass_terms
    for number, n in shards.select("number", "n_terms").orderBy("number").toLocalIterator():
        if n > room and passes[-1]:
            passes.append([])
            room = pass_terms
        passes[-1].append(number)
        room -= n
    counts = None
    for numbers in passes:
        part = _count_terms(filled, shards, numbers)
        counts = part if counts is None else counts.union(part)
    counts = stored(counts.groupBy("group", "number", "slot").agg(F.sum("n").alias("n")), "term-counts")

    vocabulary = shards.groupBy("lang").agg(F.sum("n_terms").alias("n_terms"))
    groups = filled.select("lang", "source", "group").distinct().join(vocabulary, "lang", "left")
    groups = groups.join(counts.groupBy("group").agg(F.sum("n").alias("total")), "group", "left").fillna(0, ["n_terms", "total"])
    none = F.lit(0).cast("long")
    groups = stored(groups.withColumn("absent", F.when(F.col("n_terms") > 0, _share(none, F.col("total"), F.col("n_terms")))), "sources")
    cells = counts.join(groups, "group").select("lang", "group", "number", "slot", "n", _share(F.col("n"), F.col("total"), F.col("n_terms")).alias("p"))
    terms = shards.select("lang", "number", F.posexplode("terms").alias("at", "term")).withColumn("slot", F.col("at").cast("long"))

    others = groups.select("lang", F.col("source").alias("item"), F.col("group").alias("other"))
    pairs = groups.join(others, "lang").filter(F.col("group") != F.col("other"))
    pairs = pairs.join(_pair_distances(cells, groups, terms), ["group", "other"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", none).alias("value"))

    whole = groups.groupBy("lang").agg(F.sum("total").alias("total"), F.first("n_terms").alias("n_terms"))
    usual = cells.groupBy("lang", "number", "slot").agg(F.sum("n").alias("n")).join(whole, "lang")
    usual = usual.select("number", "slot", _share(F.col("n"), F.col("total"), F.col("n_terms")).alias("q"))
    p, q = F.col("p"), F.col("q")
    more = cells.join(usual.join(terms.drop("lang"), ["number", "slot"]), ["number", "slot"]).filter(p > q)
    more = more.join(groups.select("group", "source"), "group").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.call_function("div", (p - q) * (p - q), p + q).alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).union(more.withColumn("rank", rank).filter(F.col("rank") <= top))


def divergence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergence of all sources of the documents, with their ten most telling terms."""
    return source_divergence(documents(spark, data_dir))
