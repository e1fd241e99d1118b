"""Packing documents into fixed token windows by the sum-of-squares rule.

Each task packs its own rows as they come.  A document's full windows are cut
off first.  What remains goes to the fill level that keeps the sum of squared
counts of partly filled windows smallest, tracked in an array with one counter
per level.  At the end of a task the few open windows are merged by cutting
pieces, so a task pads one window at most.  Nothing is shuffled.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType

from herdsense.llm.tables import documents, map_batches
from herdsense.llm.tokens import default_tokenizer, encoder
from herdsense.llm.words import slices, texts

WINDOW = 1024
#: Id that ends each document.
END = 0


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray


class SquaresPacker:
    """Open windows of one task, by fill level."""

    def __init__(self, window: int, first_id: int) -> None:
        self.window, self.next_id = window, first_id
        self.levels = np.zeros(window + 1, np.int64)  # open windows of each fill; ends stay 0
        self.open: dict[int, list[list[Piece]]] = defaultdict(list)
        self.closed: list[tuple[int, int, Piece]] = []  # sequence, offset, piece

    def close(self, pieces: list[Piece]) -> None:
        offset = 0
        for piece in pieces:
            self.closed.append((self.next_id, offset, piece))
            offset += len(piece.ids)
        self.next_id += 1

    def place(self, piece: Piece) -> None:
        """Puts a piece shorter than a window where the sum of squares grows least."""
        size = len(piece.ids)
        room = self.window - size
        growth = self.levels[size : self.window + 1] - self.levels[: room + 1]  # half the growth, less one
        cost = np.where(self.levels[: room + 1] > 0, growth + 1.0, np.inf)
        cost[room] -= 0.5 if self.levels[room] else 0  # a full window leaves the count
        cost[0] = self.levels[size] + 0.5  # a new window
        level = int(np.argmin(cost))
        pieces = self.open[level].pop() if level else []
        self.levels[level] -= level > 0
        pieces.append(piece)
        if level == room:
            self.close(pieces)
        else:
            self.open[level + size].append(pieces)
            self.levels[level + size] += 1

    def finish(self) -> None:
        """Merges the open windows, cutting pieces at window ends."""
        window, room = [], self.window
        for level in sorted(self.open, reverse=True):
            for piece in (p for pieces in self.open[level] for p in pieces):
                while len(piece.ids) >= room:
                    self.close([*window, piece._replace(ids=piece.ids[:room])])
                    piece = piece._replace(start=piece.start + room, ids=piece.ids[room:])
                    window, room = [], self.window
                if len(piece.ids):
                    window.append(piece)
                    room -= len(piece.ids)
        if window:
            self.close(window)
        self.open.clear()
        self.levels[:] = 0


def pack_documents(docs: DataFrame, tokenizer: str, window: int = WINDOW, with_ids: bool = False) -> DataFrame:
    """Packs the tokens of every row of ``docs`` (doc_id, text) into windows.

    One row per piece: doc_id, start (ids of the document before it), length,
    ids_crc32 (of its ids as little-endian 32-bit numbers), doc_tokens (with the
    closing id 0), sequence_id and offset there; with ``with_ids`` also ``ids``.
    A null text is an empty document: one closing id.  Repeated rows are packed
    each; more columns are ignored; an empty table gives an empty result.
    """
    rows = docs.select("doc_id", "text")
    schema = rows.select("doc_id").schema
    for name in ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"):
        schema = schema.add(name, "long")
    names = [*schema.names, "ids"] if with_ids else schema.names

    def emit(packer: SquaresPacker) -> pa.RecordBatch:
        sequence, offset, pieces = zip(*packer.closed, strict=True)
        packer.closed = []
        length = [len(p.ids) for p in pieces]
        columns = [
            pa.array([p.doc_id for p in pieces], pa.int64()), pa.array([p.start for p in pieces], pa.int64()),
            pa.array(length, pa.int64()), pa.array([zlib.crc32(p.ids.tobytes()) for p in pieces], pa.int64()),
            pa.array([p.doc_tokens for p in pieces], pa.int64()), pa.array(sequence, pa.int64()), pa.array(offset, pa.int64()),
        ]
        if with_ids:
            flat = np.concatenate([p.ids for p in pieces]).astype(np.int32)
            columns.append(pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(length))), pa.int32()), pa.array(flat)))
        return pa.RecordBatch.from_arrays(columns, names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = SquaresPacker(window, TaskContext.get().partitionId() << 36)
        for batch in batches:
            for low, high in slices(batch.column("text")):
                part = batch.slice(low, high - low)
                ids, count = encoder(tokenizer).encode(texts(part.column("text")))
                ends = np.cumsum(count)
                ids = np.insert(ids, ends, END).astype("<u4")
                at = 0
                for doc_id, n in zip(part.column("doc_id").to_pylist(), (count + 1).tolist(), strict=True):
                    start, last = 0, at + n
                    while n - start >= window:
                        packer.close([Piece(doc_id, start, n, ids[at : at + window])])
                        start, at = start + window, at + window
                    if at < last:
                        packer.place(Piece(doc_id, start, n, ids[at:last].copy()))
                    at = last
                if packer.closed:
                    yield emit(packer)
        packer.finish()
        if packer.closed:
            yield emit(packer)

    if with_ids:
        schema = schema.add("ids", ArrayType(IntegerType()))
    return map_batches(rows, run, schema)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into windows of 1024 tokens."""
    return pack_documents(documents(spark, data_dir), default_tokenizer())
