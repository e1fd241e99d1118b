"""Reading document tables and keeping intermediate ones."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from herdsense.llm.words import slices
from herdsense.tables import ensure_package_on_workers, read_table, stored

__all__ = ["documents", "map_batches", "map_texts", "stored"]


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table: doc_id, text, lang, source, n_chars."""
    return read_table(spark, data_dir, "documents")


def map_batches(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: StructType) -> DataFrame:
    """``mapInArrow`` with this package at hand on the workers."""
    ensure_package_on_workers(df.sparkSession)
    return df.mapInArrow(run, schema)


def map_texts(df: DataFrame, run: Callable[[pa.RecordBatch], list[pa.Array]], schema: StructType) -> DataFrame:
    """Columns computed from ``text``, a few megabytes of rows at a time."""
    names = schema.names

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in slices(batch.column("text")):
                yield pa.RecordBatch.from_arrays(run(batch.slice(low, high - low)), names=names)

    return map_batches(df, over, schema)
