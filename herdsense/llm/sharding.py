"""Balanced shards that keep equal texts together, by label propagation.

Documents start in the shard that their hash names.  In each round the copies
of a text move towards the shard that holds most of them, as far as its quota
allows.  Copies of one text in one shard move as a block, so a round works on
counts, however often a text occurs.  At the end, documents without copies even
the shards out exactly: row counts differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from herdsense.llm.tables import documents, stored

ROUNDS = 4
#: Parts of a shard that are numbered on their own; more of them make smaller tasks.
BUCKETS = 1024
_SCALE = 1_000_000


def _choice(shards: int, values: dict[int, float]) -> Column:
    """The value of the column ``to``, by shard."""
    return F.element_at(F.array(*(F.lit(float(values.get(s, 0))) for s in range(shards))), F.col("to") + 1)


def gathered_copies(blocks: DataFrame, shards: int, quota: float) -> DataFrame:
    """Final ``shard`` of each block (text_key, origin, n) of copies.

    Blocks of one text move together, unless the text alone would fill much of
    a shard; then each block moves on its own.  Shards that have reached
    ``quota`` copies take no more.
    """
    state = stored(blocks.withColumn("shard", F.col("origin")), "copy-blocks")
    for turn in range(ROUNDS):
        load = {s: n for s, n in state.groupBy("shard").agg(F.sum("n")).collect()}  # a row per shard
        full = [s for s, n in load.items() if n >= 0.98 * quota]
        open_blocks = state.filter(~F.col("shard").isin(full)) if full else state
        held = open_blocks.groupBy("text_key", "shard").agg(F.sum("n").alias("held"))
        tie = F.xxhash64("text_key", "shard")
        best = held.groupBy("text_key").agg(
            F.max(F.struct("held", tie.alias("tie"), "shard"))["shard"].alias("to"), F.sum("held").alias("total"))
        wish = state.join(best, "text_key", "left")
        moves = F.col("to").isNotNull() & (F.col("to") != F.col("shard")) & ~F.col("shard").isin(full or [-1])
        flows = wish.filter(moves).groupBy("shard", "to").agg(F.sum("n").alias("n")).collect()  # a row per pair of shards
        if not flows:
            break
        share = {}
        for s in range(shards):
            arriving = sum(f.n for f in flows if f.to == s)
            leaving = sum(f.n for f in flows if f.shard == s)
            room = quota - load.get(s, 0) + leaving
            share[s] = max(0.0, min(1.0, room / arriving)) if arriving else 0.0
        alone = F.col("total") > quota / 8
        draw = F.pmod(F.xxhash64("text_key", F.when(alone, F.col("origin")), F.lit(turn)), F.lit(_SCALE))
        accepted = moves & (draw < _SCALE * _choice(shards, share))
        state = stored(wish.select("text_key", "origin", "n", F.when(accepted, F.col("to")).otherwise(F.col("shard")).alias("shard")), "copy-blocks")
    return state.select("text_key", "origin", "shard")


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Puts every row of ``docs`` (doc_id, text) into one of ``shards`` shards of equal row counts.

    Returns doc_id, size (UTF-8 bytes and one more), text_crc32, shard and slot
    (the row's number in its shard, without gaps).  A null text counts as empty;
    repeated rows are copies like any other; more columns are ignored; an empty
    table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text, F.octet_length(text)).alias("text_key"))
    rows = stored(rows.withColumn("origin", F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(shards)).cast("int")), "shard-rows")
    total = rows.count()

    copies = rows.groupBy("text_key", "origin").agg(F.count("*").alias("n"))
    several = copies.groupBy("text_key").agg(F.sum("n").alias("copies")).filter("copies > 1")
    blocks = gathered_copies(copies.join(several.select("text_key"), "text_key"), shards, total / shards)

    # what stays longest in a full shard: gathered copies, then single documents
    placed = rows.join(blocks.withColumnRenamed("shard", "to"), ["text_key", "origin"], "left")
    single = F.col("to").isNull()
    placed = placed.select(
        "doc_id", "size", "text_crc32", "text_key", F.coalesce("to", "origin").alias("shard"), single.alias("single"),
        F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(BUCKETS)).alias("bucket"))
    placed = stored(placed, "placed-rows")
    parts = placed.groupBy("shard", "single", "bucket").agg(F.count("*").alias("rows"))
    before = Window.partitionBy("shard").orderBy("single", "bucket").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("rows").over(before), F.lit(0))).drop("rows")
    inside = Window.partitionBy("shard", "single", "bucket").orderBy("text_key", "doc_id")
    numbered = placed.withColumn("place", F.row_number().over(inside) - 1).join(F.broadcast(parts), ["shard", "single", "bucket"])  # 2 * BUCKETS rows per shard at most
    place = F.col("before") + F.col("place")

    have = {s: n for s, n in placed.groupBy("shard").count().collect()}
    want = {s: total // shards + (s < total % shards) for s in range(shards)}
    surplus_before, missing, over, under = {}, [], 0, 0
    for s in range(shards):
        spare = have.get(s, 0) - want[s]
        if spare > 0:
            surplus_before[s], over = over, over + spare
        elif spare < 0:
            missing.append((under, s, have.get(s, 0)))
            under -= spare
    wanted = F.element_at(F.array(*(F.lit(want[s]) for s in range(shards))), F.col("shard") + 1)
    queue = place - wanted + F.element_at(F.array(*(F.lit(surplus_before.get(s, 0)) for s in range(shards))), F.col("shard") + 1)
    shard, slot = F.col("shard"), place
    for begin, s, held in missing:  # later shards override, as their part of the queue begins later
        here = (place >= wanted) & (queue >= begin)
        shard, slot = F.when(here, F.lit(s)).otherwise(shard), F.when(here, queue - begin + held).otherwise(slot)
    return numbered.select("doc_id", "size", "text_crc32", shard.cast("int").alias("shard"), slot.cast("long").alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 8 shards of equal row counts."""
    out = shard_documents(documents(spark, data_dir))
    return out.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
