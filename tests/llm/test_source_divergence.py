"""Source divergence against plain counting, on texts made up for the test."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from herdsense.llm.source_divergence import PerfectHash, source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, group long, term string"
LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def test_perfect_hash_numbers_its_keys_and_no_others():
    keys = np.random.default_rng(2).integers(0, 1 << 63, 5000, dtype=np.uint64)
    found = PerfectHash.build(keys[:4000])
    assert sorted(found.slots(keys[:4000])) == list(range(4000))
    assert (found.slots(keys[4000:]) == -1).all()
    assert (found.keys[found.slots(keys[:4000])] == keys[:4000]).all()
    assert (PerfectHash.build(keys[:0]).slots(keys) == -1).all()


def expected(rows, least, top):
    docs = [tuple(v or "" for v in r[1:4]) for r in rows]
    terms = [re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.translate(LOWER)) for text, _, _ in docs]
    seen, counts = Counter(), defaultdict(Counter)
    for (_, lang, source), found in zip(docs, terms):
        seen.update((lang, t) for t in set(found))
        counts[lang, source].update(found)
    out = set()
    for lang in {lang for lang, _ in counts}:
        kept = {t for (l, t), n in seen.items() if l == lang and n >= least}
        shares, sources = {}, {s: c for (l, s), c in counts.items() if l == lang}
        for source, count in [*sources.items(), (None, sum(sources.values(), Counter()))]:
            total = sum(count[t] for t in kept)
            shares[source] = {t: 1 + 1_000_000_000 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}
        f = lambda p, q: (p - q) * (p - q) // (p + q)
        for source in sources:
            pairs = [(sum(f(shares[source][t], shares[o][t]) for t in kept), o) for o in sources if o != source]
            more = [(f(shares[source][t], shares[None][t]), t) for t in kept if sources[source][t] and shares[source][t] > shares[None][t]]
            for part, found, most in (("pair", pairs, len(pairs)), ("term", more, top)):
                found.sort(key=lambda r: (-r[0], r[1].encode()))
                out |= {(lang, source, part, item, value, i + 1) for i, (value, item) in enumerate(found[:most])}
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    words = [a + b for a in ("Ba", "ko", "ré", "ÉT", "ß", "x") for b in ("n", "lo", "rit", "s", "mek", "da", "'t", "9k")]
    out = []
    for i in range(400):
        source = rng.choice(["s1", "s1", "s1", "S2", "é3", None, ""])
        n = rng.choice([0, 1, 5, 40])
        text = rng.choice([" ", "-", "\n"]).join(rng.choice(words[: 30 if source == "s1" else 48]) for _ in range(n))
        out.append((i, text, rng.choice(["en", "fr", None]), source, 7, "t"))
    return [*out, (400, "ko " * 100_000, "en", "long", 0, ""), (401, None, "xx", "a", 0, ""), (402, "12", "xx", "b", 0, ""), *out[:3]]


@pytest.mark.parametrize("limits", [{}, {"shard_terms": 7, "pass_terms": 20}])
def test_report_equals_plain_counting(spark, rows, limits):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = source_divergence(docs, 10, 4, **limits).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == expected(rows, 10, 4)


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []
