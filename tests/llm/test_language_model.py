"""Language-model scores against plain counting, on texts made up for the test."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from herdsense.llm.language_model import END, ORDER, count_corpus, log_probabilities, score_documents

SCHEMA = "doc_id long, text string, row long, key string, n long"
LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


class PlainTrie:
    """Partial matching by dictionaries, symbol by symbol."""

    def __init__(self, texts):
        self.counts = defaultdict(Counter)
        for text in texts:
            data = bytes([END] * ORDER) + text.encode() + bytes([END])
            for i in range(ORDER, len(data)):
                for k in range(ORDER + 1):
                    self.counts[data[i - k : i]][data[i]] += 1

    def probability(self, context, symbol):
        p, ruled_out = 1.0, set()
        for k in range(ORDER + 1):
            seen = self.counts.get(context[k:])
            if not seen:
                continue
            weight = sum(seen.values()) + len(seen) - sum(seen[s] for s in ruled_out)
            if symbol in seen:
                return p * seen[symbol] / weight
            p *= len(seen) / weight
            ruled_out = set(seen)
        return p / (256 - len(ruled_out))

    def score(self, text):
        data = bytes([END] * ORDER) + text.encode() + bytes([END])
        return sum(math.log10(self.probability(data[i - ORDER : i], data[i])) for i in range(ORDER, len(data)))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    words = [a + b for a in ("ba", "Ko", "mi", "tu", "ré") for b in ("n", "lo", "rit", "ßo", "vu")]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(0, 60))) for _ in range(80)]
    texts += [None, "", " \n", "Zebra zebra 77 zebra", "x" * 30_000, texts[0], texts[0]]
    return [(i if i % 9 else None, t, 1, "k", 5) for i, t in enumerate(texts)]


@pytest.mark.parametrize("shared", [1 << 20, 500])
def test_scores_equal_plain_counting(spark, rows, shared):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    learnt = [r[1] or "" for r in rows[:70]]
    got = score_documents(docs, spark.createDataFrame(rows[:70], SCHEMA), shared).collect()

    tokens = lambda text: [*re.findall(r"[^\x20\x09-\x0D]+", text.translate(LOWER)), None]
    counts = Counter(t for text in learnt for t in tokens(text))
    total, trie = sum(counts.values()), PlainTrie(learnt)
    expected = []
    for doc_id, text, *_ in rows:
        own = tokens(text or "")
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own)
        expected.append((doc_id or -1, len(own), sum(counts[t] > 0 for t in own), total, base, trie.score(text or "")))
    got = sorted((r[0] or -1, *r[1:]) for r in got)
    assert [r[:4] for r in got] == [r[:4] for r in sorted(expected)]
    assert np.allclose([r[4:] for r in got], [r[4:] for r in sorted(expected)], rtol=1e-9)


def test_probabilities_add_up_to_one(spark, rows):
    learnt = count_corpus(spark.createDataFrame(rows, SCHEMA)).filter("not is_word")
    for context in (b"ba n", b"\xff\xff\xff\xff", b"zzzz", b"xxxx"):
        first = int.from_bytes(context, "big") << 8
        found = log_probabilities(learnt, spark.range(first, first + 256).withColumnRenamed("id", "key")).collect()
        assert len(found) == 256 and math.isclose(sum(10**r.p for r in found), 1, rel_tol=1e-9)


def test_no_documents_and_nothing_learnt(spark, rows):
    empty, docs = spark.createDataFrame([], SCHEMA), spark.createDataFrame(rows, SCHEMA)
    assert score_documents(empty, docs).collect() == []
    for r in score_documents(docs.filter("doc_id = 1"), empty).collect():
        assert (r.n_known, r.train_tokens, r.base_score) == (0, 0, 0)
        assert math.isclose(r.score, -math.log10(256) * (len(rows[1][1].encode()) + 1))
