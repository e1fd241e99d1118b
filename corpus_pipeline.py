"""Prepares a text corpus for training, stage by stage.

Rejects low-quality documents, keeps one document of each near-duplicate group,
drops documents with benchmark passages, redacts personal data, and packs what
is left into token windows.  Each stage reads what the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdsense.llm.decontamination import find_passages
from herdsense.llm.near_duplicates import near_duplicates
from herdsense.llm.packing import pack_documents
from herdsense.llm.personal_data import fit_selector, redact
from herdsense.llm.quality_rules import judge_documents
from herdsense.llm.tables import documents, stored
from herdsense.llm.tokens import default_tokenizer
from herdsense.tables import read_table


#: Words of a benchmark passage from which on a document goes; a shared word or two means nothing.
LEAST_SHARED = 8


def _spare_name(docs: DataFrame) -> str:
    """A column name that ``docs`` does not use."""
    name, taken = "_key", {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def quality_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules.  Null texts go."""
    rejected = judge_documents(docs).filter(~F.col("kept")).select("doc_id", "text_key", "lang", "source").distinct()
    key = _spare_name(docs)
    d, r = docs.withColumn(key, F.xxhash64("text")).alias("d"), rejected.alias("r")
    same = F.col(f"d.{key}") == F.col("r.text_key")  # a verdict depends on text, language and source alone
    for column in ("doc_id", "lang", "source"):
        same &= F.col(f"d.{column}").eqNullSafe(F.col(f"r.{column}"))
    return d.join(r, same, "left_anti").select(docs.columns)


def deduplication_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group with five-word shingles at least 80 % alike.

    A document is an id with a text, so different texts under one id, or without
    an id, are judged apart.  Of equal rows one stays.
    """
    key = F.xxhash64("text")
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", key.alias("text_key"))  # named ones come first
    kept = near_duplicates(docs.select(row.alias("doc_id"), "text"), size=5, threshold=80).filter("kept").select("doc_id.*").distinct()
    name = _spare_name(docs)
    d, k = docs.withColumn(name, key).dropDuplicates(["doc_id", name]).alias("d"), kept.alias("k")
    same = F.col("d.doc_id").eqNullSafe(F.col("k.doc_id")) & (F.col(f"d.{name}") == F.col("k.text_key"))
    return d.join(k, same, "left_semi").select(docs.columns)


def decontamination_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that share ``LEAST_SHARED`` words or more in place with a benchmark item, whatever their id.

    Shorter items, such as one-word answers, drop nothing.
    """
    key = _spare_name(docs)
    keyed = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    found = find_passages(keyed, read_table(spark, sf_dir, "benchmark")).filter(F.col("n_equal") >= LEAST_SHARED).select(F.col("doc_id").alias(key)).distinct()
    return docs.withColumn(key, F.xxhash64("text")).join(stored(found, "contaminated"), key, "left_anti").select(docs.columns)


def redaction_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data in texts by its kind and updates their length."""
    clean = redact(docs, fit_selector(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents into windows of 1024 token ids."""
    return pack_documents(docs, default_tokenizer(), with_ids=True)


STAGES = [
    ("quality rules", quality_stage),
    ("near duplicates", deduplication_stage),
    ("decontamination", decontamination_stage),
    ("personal data", redaction_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``sf_dir``, keeping each result as a table."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
