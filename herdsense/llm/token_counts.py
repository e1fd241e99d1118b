"""Token counts of whole documents, without keeping any token."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdsense.llm.tables import documents, map_texts
from herdsense.llm.tokens import default_tokenizer, encoder
from herdsense.llm.words import texts


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit for each row of ``docs``.

    ``tokenizer`` is a byte-level BPE file every worker can read.  Batches are
    balanced by bytes, and long texts are cut where no token can span the cut.
    A null text counts as empty; repeated rows are counted each; more columns
    are ignored; an empty table gives an empty result.
    """
    rows = docs.select("doc_id", "text")
    schema = rows.select("doc_id").schema.add("n_tokens", "long").add("n_bytes", "long")

    def run(part: pa.RecordBatch) -> list[pa.Array]:
        source = texts(part.column("text"))
        return [part.column("doc_id"), pa.array(encoder(tokenizer).lengths(source)), pa.array(source.ends - source.starts)]

    return map_texts(rows, run, schema).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, marking those that exceed a 1024-token window."""
    return token_counts(documents(spark, data_dir), default_tokenizer())
