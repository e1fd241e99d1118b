"""Token ids of whole text columns, encoding each distinct piece of text once.

Byte-level BPE never joins a visible character with the white space after it,
so a text may be cut there: its ids are those of the pieces in a row.  Words
recur, so a worker remembers the ids of short pieces that it has seen and only
hands new ones to the tokenizer.  Text without white space is one long piece,
which is encoded each time and not remembered.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np

from herdsense.llm.words import NOT_SPACE, Texts, hashes

#: Text bytes that one call of the tokenizer gets at most, unless one piece is longer.
CALL_BYTES = 1 << 20
#: Longest piece that is remembered, and the bytes of all remembered ones before a worker starts anew.
PIECE_BYTES, REMEMBERED = 64, 16 << 20


def default_tokenizer() -> str:
    """``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def safe_pieces(source: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each piece, cut before white space that follows a visible character.

    Visible are ASCII characters and those of two bytes from U+00C0 on.  After
    any other character, such as a Unicode space, the text is left in one piece.
    """
    data = source.data
    cut = np.zeros(len(data), bool)
    space = ~NOT_SPACE[data]
    cut[1:] = space[1:] & (data[:-1] > 0x20) & (data[:-1] < 0x7F)
    cut[2:] |= space[2:] & (data[1:-1] >= 0x80) & (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    cut[source.starts] = True
    closing = np.zeros(len(data), bool)
    closing[source.ends] = True
    bounds = np.append(np.flatnonzero(cut | closing), len(data))
    text = ~closing[bounds[:-1]]
    return bounds[:-1][text], bounds[1:][text]


class PieceEncoder:
    """Ids of pieces by one byte-level BPE tokenizer file."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)  # sorted hashes of pieces
        self.first = np.zeros(0, np.int64)  # where their ids begin in ``ids``
        self.count = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)
        self.size = 0

    def _tokenize(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each piece, and the ids of all pieces in a row."""
        raw, done = np.cumsum(end - start), 0
        counts, ids = [], [np.zeros(0, np.uint32)]
        while done < len(start):
            low = raw[done - 1] if done else 0
            high = max(done + 1, int(np.searchsorted(raw, low + CALL_BYTES, "right")))
            batch = [data[a:b].tobytes().decode() for a, b in zip(start[done:high], end[done:high], strict=True)]
            encoded = [e.ids for e in self.tokenizer.encode_batch_fast(batch, add_special_tokens=False)]
            counts.extend(map(len, encoded))
            ids.append(np.fromiter((i for e in encoded for i in e), np.uint32))
            done = high
        return np.array(counts, np.int64), np.concatenate(ids)

    def _remember(self, key: np.ndarray, count: np.ndarray, ids: np.ndarray, size: np.ndarray) -> None:
        """Keeps new pieces for later texts; those at hand do not depend on it."""
        short = size <= PIECE_BYTES
        ids, key, count, size = ids[np.repeat(short, count)], key[short], count[short], int(size[short].sum())
        if self.size + size > REMEMBERED:
            self._forget()
        if size > REMEMBERED:
            return
        known = np.concatenate((self.known, key))
        order = np.argsort(known)
        self.first = np.concatenate((self.first, len(self.ids) + np.cumsum(count) - count))[order]
        self.count = np.concatenate((self.count, count))[order]
        self.known, self.ids, self.size = known[order], np.concatenate((self.ids, ids)), self.size + size

    def _pieces(self, source: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Text row of each piece, where its ids begin and how many there are, and the ids."""
        start, end = safe_pieces(source)
        if not len(start):
            return start, start, start, self.ids
        key, at, inverse = np.unique(hashes(source.data, start, end), return_index=True, return_inverse=True)
        slot = np.minimum(np.searchsorted(self.known, key), max(len(self.known) - 1, 0))
        new = self.known[slot] != key if len(self.known) else np.ones(len(key), bool)
        first, count = np.zeros(len(key), np.int64), np.zeros(len(key), np.int64)
        first[~new], count[~new] = self.first[slot[~new]], self.count[slot[~new]]
        ids = self.ids
        if new.any():
            count[new], more = self._tokenize(source.data, start[at[new]], end[at[new]])
            first[new] = len(ids) + np.cumsum(count[new]) - count[new]
            ids = np.concatenate((ids, more))
            self._remember(key[new], count[new], more, (end - start)[at[new]])
        return np.searchsorted(source.ends, start), first[inverse], count[inverse], ids

    def lengths(self, source: Texts) -> np.ndarray:
        """Number of ids of each text."""
        row, _, count, _ = self._pieces(source)
        return np.bincount(row, weights=count, minlength=len(source.ends)).astype(np.int64)

    def encode(self, source: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the number of ids of each text."""
        row, first, count, known = self._pieces(source)
        done = np.cumsum(count) - count
        ids = known[np.repeat(first - done, count) + np.arange(count.sum())]
        return ids, np.bincount(row, weights=count, minlength=len(source.ends)).astype(np.int64)


@lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    """This worker's encoder for a tokenizer file, kept between tasks."""
    return PieceEncoder(path)
