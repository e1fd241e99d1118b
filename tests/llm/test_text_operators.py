"""Text operators against brute-force versions on small made-up texts, with odd rows."""

import os
import random
import re
import textwrap
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from herdsense.llm.decontamination import find_passages
from herdsense.llm.labelled import held_out
from herdsense.llm.licences import TEMPLATES, build_index, find_licences
from herdsense.llm.near_duplicates import near_duplicates
from herdsense.llm.packing import pack_documents
from herdsense.llm.personal_data import Selector, find_personal_data, redact
from herdsense.llm.quality_model import score_quality
from herdsense.llm.quality_rules import judge_documents
from herdsense.llm.sharding import shard_documents
from herdsense.llm.token_counts import token_counts
from herdsense.llm.tokens import default_tokenizer
from herdsense.llm.toxicity import fit_toxicity, score_toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, text_key string, label string"
WORDS = [a + b for a in ("ba", "ko", "mi", "tu", "ré", "su", "la", "ne") for b in ("n", "lo", "rit", "s", "mek", "da", "ßo", "vu")]


def _text(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) * (rng.random() < 0.3) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Random texts, near and exact copies, and odd rows; two columns clash with names the operators use."""
    rng = random.Random(1)
    texts = [_text(rng, rng.randint(20, 150)) for _ in range(60)]
    for t in texts[:12]:
        w = t.split()
        for _ in range(6):
            v = list(w)
            for _ in range(rng.randint(0, len(w) // 6)):
                v[rng.randrange(len(v))] = rng.choice(WORDS)
            texts.append(" ".join(v))
    texts += [texts[0]] * 40 + ["", "   ", "one", "\n\n a \t", None, "x" * 300_000, _text(rng, 30_000)]
    out = [(i, t, rng.choice(["en", "fr", None]), rng.choice(["a", "b", None]), len(t or ""), "k", "l") for i, t in enumerate(texts)]
    return [*out, out[3], out[3], (None, texts[5], None, None, None, None, None), (None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_counts(docs, rows):
    def counts(text):
        w = _split(text)
        runs = [tuple(w[i : i + 5]) for i in range(len(w) - 4)]
        often = Counter(runs)
        return len(w), sum(map(len, w)), len({j for i, r in enumerate(runs) if often[r] > 1 for j in range(i, i + 5)})

    got = judge_documents(docs).collect()
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_repeat_words) for r in got) == Counter((r[0], *counts(r[1])) for r in rows)
    assert all(not r.kept for r in got if r.n_words < 10)


def test_near_duplicates_equal_brute_force(docs, rows):
    lower = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
    sets = {}
    for doc_id, text, *_ in rows:
        w = _split((text or "").translate(lower))
        sets[doc_id] = set(zip(w, w[1:])) if len(w) > 1 else {tuple(w)} - {()}
    ids = sorted(i for i in sets if i is not None)
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in ids:
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 80 * (len(sets[i]) + len(sets[j]) - both):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    got = near_duplicates(docs, size=2).filter("doc_id IS NOT NULL").collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == {(i, len(sets[i]), root(i)) for i in ids}
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_near_duplicates_among_texts_of_common_passages(spark):
    """Every index entry is large, and few of the texts are alike."""
    rng = random.Random(5)
    passages = [[f"p{i}w{k}" for k in range(12)] for i in range(50)]
    texts = [[w for i in sorted(rng.sample(range(50), 40)) for w in passages[i]] for _ in range(400)]
    sets = [set(zip(w, w[1:])) for w in texts]
    component = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 80 * len(a | b):
                old, new = sorted((component[i], component[j]), reverse=True)
                component = [new if c == old else c for c in component]
    assert 50 < len(set(component)) < 380
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates(docs, size=2).collect()} == dict(enumerate(component))


def test_passages_with_replaced_words(spark):
    rng = random.Random(2)
    item = [f"w{i}" for i in range(40)]
    changed = list(item)
    for i in (6, 17, 29):
        changed[i] = "other"
    filler = _text(rng, 50)
    docs = spark.createDataFrame(
        [(1, f"{filler} {' '.join(item)} {filler}"), (2, f"{filler} {' '.join(changed).upper()}!"), (3, filler), (4, " ".join(item[:9])), (5, None)],
        "doc_id long, text string")
    bench = spark.createDataFrame([(7, " ".join(item)), (8, "short"), (9, None)], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.first_word, r.n_words, r.n_equal) for r in find_passages(docs, bench).collect()}
    assert got == {(1, 7, 50, 40, 40), (2, 7, 50, 40, 37)}


def test_passages_of_short_items(spark):
    items = {n: [f"i{n}w{k}" for k in range(n)] for n in (4, 11, 12, 15)}
    texts, expected = [], set()
    for n, item in items.items():
        for replaced in [None, *range(n * (n >= 12))]:
            expected.add((len(texts), n))
            texts.append(" ".join(["some", "words", *("other" if k == replaced else w for k, w in enumerate(item)), "follow"]))
    texts.append(" ".join(items[11][:9] + items[15][:7]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(n, " ".join(w)) for n, w in items.items()], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_passages(docs, bench).collect()} == expected


def test_shards_are_even_and_keep_copies_together(docs, rows):
    got = shard_documents(docs, shards=4).toPandas()
    sizes = got.groupby("shard").size()
    assert len(got) == len(rows) and sizes.max() - sizes.min() <= 1
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in got.groupby("shard"))
    assert (got.groupby(["text_crc32", "size"])["shard"].nunique() == 1).all()


def test_packing_is_a_round_trip(docs, rows):
    path = default_tokenizer()
    tokenizer = Tokenizer.from_file(path)
    got = pack_documents(docs, path, with_ids=True).toPandas()
    filled = got.groupby("sequence_id").length.sum()
    assert filled.max() <= 1024 and (filled < 1024).sum() <= docs.rdd.getNumPartitions()
    once = [r for r in rows if [x[0] for x in rows].count(r[0]) == 1]
    for doc_id, text, *_ in once:
        pieces = got[got.doc_id == doc_id].sort_values("start")
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert np.concatenate(pieces.ids.tolist()).tolist() == ids
        assert all(zlib.crc32(np.asarray(p, "<u4").tobytes()) == c for p, c in zip(pieces.ids, pieces.ids_crc32, strict=True))


def test_token_counts_of_odd_texts(spark):
    texts = ["a b<|endoftext|> c", "a  b", "é è　 ü", "\x1c a \x1d b", "don't  I'll\n\n x", "🎉 🎉", "1 22  333", "", None]
    tokenizer = Tokenizer.from_file(default_tokenizer())
    got = token_counts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), default_tokenizer()).collect()
    assert {r.doc_id: r.n_tokens for r in got} == {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}


def test_personal_data_formats_and_redaction(spark):
    # made-up addresses and numbers
    texts = ["a@b.c-d%x@e.f", "ip 1.2.3.4 and 1.2.3.256", "pay 4111 1111-1111 1111.", "call +1 (017) 555-7713 now", "é🎉 q@w.org", "1" * 40_000, None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    none = Selector([], {})
    got = {r.doc_id: [(s.start, s.end) for s in r.found] for r in find_personal_data(docs, none).collect()}
    assert got == {0: [(0, 7), (7, 13)], 1: [(3, 10)], 2: [(4, 23)], 3: [(5, 22)], 4: [(3, 10)], 5: [], 6: []}
    clean = {r.doc_id: r.text for r in redact(docs, none).collect()}
    assert clean[3] == "call [phone] now" and clean[4] == "é🎉 [email]" and clean[6] is None


def test_licences(spark):
    texts = ["x\nReleased under the MIT license!\ny", "under CC-BY terms. All  rights\nreserved", "the license", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_base, r.first_word, r.base_labels, r.labels, r.score) for r in find_licences(docs, build_index(docs, TEMPLATES)).collect()}
    assert got == {0: (0, None, "", "mit", 1.0), 1: (2, 1, "cc-by,reserved", "cc-by,reserved", 1.0), 2: (0, None, "", "", 0.0), 3: (0, None, "", "", 0.0)}


def test_licences_over_several_lines(spark):
    notices = [" * " + "\n * ".join(textwrap.wrap(text, width)) for text in TEMPLATES.values() for width in (20, 80)]
    texts = [f"Copyright the authors\n{n} and so on\nmore" for n in notices] + ["released\n" + "word " * 30 + "\nunder the MIT license"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.labels.split(",") for r in find_licences(docs, build_index(docs, TEMPLATES)).collect()}
    assert all(label in got[2 * i + k] for i, label in enumerate(TEMPLATES) for k in (0, 1))
    assert got[len(notices)] == [""]


def test_classifiers_on_held_out_documents(spark):
    rng = random.Random(4)
    rows = []
    for i in range(900):  # made-up insults and shouting
        toxic, good, words = rng.random() < 0.3, rng.random() < 0.7, _text(rng, 60).split()
        for _ in range(3 * toxic):
            words[rng.randrange(60)] = rng.choice(["grobbel", "snarf", "fnord"])
        rows.append((i, " ".join(words) if good else "!! ".join(words).upper(), "en", int(good), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int, toxic int").cache()
    labels = table.select("doc_id", "quality", "toxic")
    quality = score_quality(table, labels).join(labels, "doc_id").filter("held_out").toPandas()
    assert ((quality.score >= 0.7) == quality.quality).mean() > 0.97
    toxic = score_toxicity(table, fit_toxicity(table, labels)).join(labels, "doc_id").filter(held_out("doc_id", 5, 0)).toPandas()
    assert ((toxic.score >= 0.5) == toxic.toxic).mean() > 0.95


def test_pipeline_stages_take_odd_and_empty_tables(spark, docs, empty, tmp_path):
    spark.createDataFrame([(1, "a b c")], "item_id long, text string").write.parquet(os.path.join(tmp_path, "benchmark.parquet"))
    for table in (docs, empty):
        for _, stage in corpus_pipeline.STAGES:
            out = stage(spark, table, str(tmp_path))
            assert out.columns[0] == "doc_id"
            assert out.count() >= 0


def test_pipeline_judges_rows_with_missing_and_shared_ids(spark, tmp_path):
    rng = random.Random(6)
    one, two, three, item = (_text(rng, 80) for _ in range(4))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(os.path.join(tmp_path, "benchmark.parquet"))
    rows = [(1, one), (1, two), (None, one + " end"), (None, three), (None, three + " end"), (None, item), (1, item + " end"), (1, one)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    once = corpus_pipeline.deduplication_stage(spark, docs, str(tmp_path)).collect()
    assert len(once) == 4 and {(1, one), (1, two), (1, item + " end")} < {tuple(r) for r in once}
    clean = corpus_pipeline.decontamination_stage(spark, docs, str(tmp_path)).collect()
    assert Counter(map(tuple, clean)) == Counter(r for r in rows if item not in r[1])


def test_empty_tables(spark, empty):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    results = [shard_documents(empty), token_counts(empty, default_tokenizer()), find_licences(empty, build_index(empty, TEMPLATES)),
               score_quality(empty, labels), score_toxicity(empty, fit_toxicity(empty, labels))]
    assert [r.count() for r in results] == [0] * 5
