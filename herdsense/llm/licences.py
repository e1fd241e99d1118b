"""Licence notices in texts: exact phrases, and an exact set-similarity join with notice templates.

A text block matches a template when it holds at least 90 % of the template's
distinct words.  Blocks are all runs of words a quarter longer than the
template, wherever lines break, so a wrapped notice is found and words that are
scattered over a long line are not.  Template words are ordered by how many
documents have them, rarest first.  A matching block must hold enough template
words in all (length filter), one of the template's few first words (prefix
filter), and enough words can follow the rarest one that it holds (positional
filter).  Only blocks that pass are counted out, and none that match can be missed.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from herdsense.llm.tables import documents, map_texts
from herdsense.llm.words import ALPHANUMERIC, Texts, Words, texts, words

#: Phrases whose words stand in a row, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Usual wording of public licence notices, by label.
TEMPLATES = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "cc-by-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0",
    "gpl-3.0": "licensed under the GNU General Public License, version 3",
    "mit": "Released under the MIT License",
    "mit-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "unlicense": "This is free and unencumbered software released into the public domain",
}
CONTAINMENT = 0.9


def _words(source: Texts) -> Words:
    return words(source, ALPHANUMERIC, lower=True)


def _hashes(text: str) -> np.ndarray:
    return _words(texts(pa.array([text]))).hash


class Template(NamedTuple):
    label: str
    ranks: np.ndarray  # of its distinct words, rarest first
    need: int  # words that a matching block holds at least
    block: int  # words of a block: those of the template, repeated ones too, and a quarter more


class Index(NamedTuple):
    """All template words, sorted by hash, with their rank in the order by frequency."""

    hashes: np.ndarray
    ranks: np.ndarray
    templates: list[Template]

    def rank_of(self, key: np.ndarray) -> np.ndarray:
        """Rank of each word, -1 for words of no template."""
        at = np.minimum(np.searchsorted(self.hashes, key), len(self.hashes) - 1)
        return np.where(self.hashes[at] == key, self.ranks[at], -1)


def build_index(docs: DataFrame, templates: dict[str, str], containment: float = CONTAINMENT) -> Index:
    """Orders the template words by the number of rows of ``docs`` that have them."""
    sets = {label: np.unique(_hashes(text)) for label, text in templates.items()}
    known = np.unique(np.concatenate(list(sets.values())))
    schema = StructType().add("word", LongType()).add("n", LongType())

    def run(part: pa.RecordBatch) -> list[pa.Array]:
        found = _words(texts(part.column("text")))
        at = np.minimum(np.searchsorted(known, found.hash), len(known) - 1)
        mine = known[at] == found.hash
        each = np.unique(found.text[mine] * len(known) + at[mine]) % len(known)
        count = np.bincount(each, minlength=len(known))
        return [pa.array(np.flatnonzero(count)), pa.array(count[count > 0])]

    # a row per template word reaches the driver at most
    rows = map_texts(docs.select("text"), run, schema).groupBy("word").agg(F.sum("n").alias("n")).collect()
    frequency = np.zeros(len(known), np.int64)
    for word, n in rows:
        frequency[word] = n
    ranks = np.empty(len(known), np.int64)
    ranks[np.lexsort((known, frequency))] = np.arange(len(known))
    ordered = [
        Template(label, np.sort(ranks[np.searchsorted(known, own)]), math.ceil(containment * len(own) - 1e-9),
                 len(_hashes(templates[label])) * 5 // 4)
        for label, own in sets.items()]
    return Index(known, ranks, ordered)


def _matching_blocks(template: Template, word: np.ndarray, place: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text rows of the matching blocks, and the share of the template that each holds.

    ``word`` are the places of template words in the text, ``place`` their
    places in the template's order.  A block begins with a template word.
    """
    size = len(template.ranks)
    start = np.arange(len(word))
    stop = np.minimum(np.searchsorted(word, word + template.block), np.searchsorted(text, text, "right"))
    enough = stop - start >= template.need  # length filter
    start, stop = start[enough], stop[enough]
    rarest = np.minimum.reduceat(np.append(place, size), np.column_stack([start, stop]).ravel())[::2]
    enough = size - rarest >= template.need  # prefix and positional filter
    start, stop = start[enough], stop[enough]
    held = stop - start
    which = np.repeat(np.arange(len(start)), held)
    inside = np.arange(held.sum()) + np.repeat(start - np.cumsum(held) + held, held)
    count = np.bincount(np.unique(which * size + place[inside]) // size, minlength=len(start))
    found = count >= template.need
    return text[start[found]], count[found] / size


def template_matches(found: Words, index: Index) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each template the text rows of its matching blocks, and the share of the template they hold."""
    rank = index.rank_of(found.hash)
    known = np.flatnonzero(rank >= 0)
    out = []
    for template in index.templates:
        places = np.full(len(index.hashes), -1)
        places[template.ranks] = np.arange(len(template.ranks))
        place = places[rank[known]]
        word = known[place >= 0]
        out.append(_matching_blocks(template, word, place[place >= 0], found.text[word]))
    return out


def find_licences(docs: DataFrame, index: Index) -> DataFrame:
    """Licence phrases and notices in each row of ``docs`` (doc_id, text).

    Returns doc_id, n_words, n_base (places of the exact phrases), first_word
    and last_word (their first and last start, null without any), base_labels,
    labels (with those of the templates) and score: the largest share of a
    template that a block holds if it matches, 1 for an exact phrase, else 0.
    Null and empty texts have no words; repeated rows are reported each; more
    columns are ignored; an empty table gives an empty result.
    """
    rows = docs.select("doc_id", "text")
    schema = rows.select("doc_id").schema
    for name in ("n_words", "n_base", "first_word", "last_word"):
        schema = schema.add(name, LongType())
    schema = schema.add("base_labels", StringType()).add("labels", StringType()).add("score", DoubleType())
    phrases = [(label, _hashes(phrase)) for phrase, label in PHRASES.items()]

    def run(part: pa.RecordBatch) -> list[pa.Array]:
        n = part.num_rows
        found = _words(texts(part.column("text")))
        count = np.bincount(found.text, minlength=n)
        first_of = np.cumsum(count) - count
        base: list[set[str]] = [set() for _ in range(n)]
        extra: list[set[str]] = [set() for _ in range(n)]
        score, starts = np.zeros(n), [np.zeros(0, np.int64)]
        for label, phrase in phrases:
            at = np.flatnonzero(found.hash[: max(len(found.hash) - len(phrase) + 1, 0)] == phrase[0])
            for i, word in enumerate(phrase[1:], 1):
                at = at[(found.hash[at + i] == word) & (found.text[at + i] == found.text[at])]
            starts.append(at)
            for row in found.text[at]:
                base[row].add(label)
                score[row] = 1.0
        for template, (row, share) in zip(index.templates, template_matches(found, index), strict=True):
            np.maximum.at(score, row, share)
            for r in np.unique(row):
                extra[r].add(template.label)
        at = np.concatenate(starts)
        row, place = found.text[at], at - first_of[found.text[at]]
        low, high = np.full(n, np.iinfo(np.int64).max), np.full(n, -1)
        np.minimum.at(low, row, place)
        np.maximum.at(high, row, place)
        n_base = np.bincount(row, minlength=n)
        return [
            part.column("doc_id"), pa.array(count), pa.array(n_base), pa.array(low, mask=n_base == 0), pa.array(high, mask=n_base == 0),
            pa.array([",".join(sorted(b)) for b in base]), pa.array([",".join(sorted(b | e)) for b, e in zip(base, extra, strict=True)]), pa.array(score)]

    return map_texts(rows, run, schema)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices of all documents."""
    docs = documents(spark, data_dir)
    return find_licences(docs, build_index(docs, TEMPLATES))
